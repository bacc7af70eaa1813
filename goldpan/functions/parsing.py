"""Strict parsers for text fields. Each returns null for malformed input."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    trim,
    when,
)

MIN_RATING, MAX_RATING = 1.0, 5.0

# Anchor with \A and \z because $ would also accept a trailing line break.
_AMOUNT_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_RATING_PATTERN = r"\A[0-9]++(?:\.[0-9]++)?\z"

# Possessive quantifiers match iteratively; greedy ones recurse and overflow the JVM stack on long lines.
_CSV_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'


def parse_amount(text: Column) -> Column:
    """Parse a number with an optional sign, decimal point and exponent, ignoring commas and surrounding spaces."""
    cleaned = trim(replace(text, lit(",")))
    return when(cleaned.rlike(_AMOUNT_PATTERN), cleaned.try_cast("double"))


def is_rating(text: Column) -> Column:
    """Check whether ``text`` is a star rating from 1 to 5, written as digits with an optional fractional part."""
    in_range = text.rlike(_RATING_PATTERN) & text.try_cast("double").between(
        MIN_RATING, MAX_RATING
    )
    # Fast path: most ratings are a single digit and can skip the regex.
    return text.isin("5", "4", "3", "2", "1") | in_range


def parse_rating(text: Column) -> Column:
    return when(is_rating(text), text.try_cast("double"))


def parse_csv_line(line: Column) -> Column:
    """Split a CSV line into unquoted, untrimmed fields.

    A valid field either contains no double quotes or is fully quoted with inner quotes doubled. Spark's built-in CSV
    parser silently repairs malformed lines, so it cannot be used to decide which lines to quarantine.
    """
    terminated_line = concat(line, lit(","))
    is_well_formed = terminated_line.rlike(rf"\A(?:(?:{_CSV_FIELD_PATTERN}),)*+\z")
    fields = regexp_extract_all(terminated_line, lit(f"({_CSV_FIELD_PATTERN}),"), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        is_well_formed, transform(fields, _unquote_csv_field)
    )


def quote_csv_field(text: Column) -> Column:
    """Quote ``text`` as a CSV field, doubling any inner quotes."""
    return concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))


def _unquote_csv_field(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
