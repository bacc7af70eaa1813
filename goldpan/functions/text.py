"""Column expressions for tokenizing and splitting text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    expr,
    lit,
    regexp_extract_all,
    split,
    transform,
    trim,
)


def tokens(text: Column) -> Column:
    """Tokenize ``text`` on ASCII whitespace without normalizing it. Null text yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(r"[^\x09-\x0D ]+"), 0)


def to_bag_of_words(words_col: str) -> Column:
    """Return the distinct terms of an array column and their counts as ``array<struct<term, n>>``, sorted by term.

    Counts come from run-length encoding the sorted array, so no grouping or shuffle is needed.
    """
    run_ends = "filter(transform(ordered, (word, i) -> i), i -> NOT ordered[i] <=> get(ordered, i + 1))"
    counts = "transform(ends, (last, i) -> struct(ordered[last] AS term, last - coalesce(get(ends, i - 1), -1L) AS n))"
    return expr(
        _let("ordered", f"sort_array(`{words_col}`)", _let("ends", run_ends, counts))
    )


def choices(answer: Column, separator: str = ";") -> Column:
    """Split a multiple-choice answer into its distinct, trimmed, non-empty options."""
    options = transform(split(answer, rf"\Q{separator}\E"), lambda option: trim(option))
    return array_distinct(array_remove(options, ""))


def _let(name: str, value: str, body: str) -> str:
    """Return SQL for ``body`` with ``name`` bound to ``value``, so lambdas do not re-evaluate it for every element."""
    return f"transform(array({value}), {name} -> {body})[0]"
