"""Deleting later copies of repeated runs of lines, found in a suffix array over line ids. Built-in functions only.

Lines end at a line feed and are compared, without the spaces, tabs and carriage returns around them, by 128-bit
hashes. A run is a later copy if the same lines start at an earlier line of its document or anywhere in a document
with a smaller id. It counts if it has ``min_chars`` characters, one for each line end included, so that short lines
which recur by chance stay. It also counts if it holds a line of ``Boilerplate``, in whatever script. Every deletion is
read off the suffix array's intervals, and the first occurrence of every line is always kept.

Null ids come first, and documents that share an id are ordered by a hash of their texts. Rows with the same id and
text are one document and get the same result. Null and empty texts stay as they are, as does an empty table. A
text of any length is split whole, and its lines are sorted as rows that can spill.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    flatten,
    greatest,
    lead,
    least,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
    zip_with,
)

from goldpan.llm.execution import (
    join_to_documents,
    make_corpus_lookup,
    row_key,
    temp_column_name,
    stored,
    sanitize_text,
    replace_text,
)
from goldpan.llm.suffix_array import SuffixArray
from goldpan.plans.ranking import number_rows

_HASH_COLUMNS = ["low", "high"]


@dataclass(frozen=True)
class BoilerplateThresholds:
    """A short line with ``min_bytes`` in UTF-8 that occurs ``min_count`` times and is ``min_share`` of all lines.

    The share keeps a larger corpus from losing lines that are only common phrases.
    """

    min_bytes: int = 8
    min_count: int = 10
    min_share: float = 1e-5


def find_repeated_runs(
    docs: DataFrame,
    min_chars: int = 50,
    *,
    boilerplate: BoilerplateThresholds = BoilerplateThresholds(),
) -> DataFrame:
    """``doc_id``, ``first_line`` (from 0) and ``n_lines`` of each longest stretch of lines in later copies."""
    stretches = _find_duplicate_ranges(docs, min_chars, boilerplate)
    return stretches.selectExpr(
        "key.doc_id", "start AS first_line", "stop - start AS n_lines"
    )


def remove_repeated_runs(
    docs: DataFrame,
    min_chars: int = 50,
    *,
    boilerplate: BoilerplateThresholds = BoilerplateThresholds(),
    drop_emptied: bool = False,
    count_as: str | None = None,
) -> DataFrame:
    """``docs`` without the lines of later copies. ``n_chars`` follows the text; other columns are unchanged.

    With ``drop_emptied``, a document that lost lines and is left blank goes. ``count_as`` names a column to add, or
    replace, for the number of lines removed.
    """
    cuts = sort_array(collect_list(struct("start", "stop"))).alias("cuts")
    n_lines = F.sum(col("stop") - col("start")).alias("n_lines")
    name = temp_column_name("removed")
    lines = temp_column_name("lines")
    docs = join_to_documents(
        docs,
        _find_duplicate_ranges(docs, min_chars, boilerplate)
        .groupBy("key")
        .agg(cuts, n_lines),
        name,
    )
    removed = col(name)
    docs = docs.withColumn(
        lines, when(removed.isNotNull(), split(sanitize_text(), "\n"))
    )
    docs = replace_text(
        docs, removed.isNotNull(), _remove_line_ranges(col(lines), removed["cuts"])
    )
    if drop_emptied:
        # A filter would be pushed below the rewriting and repeat it, splitting the text once for every cut.
        stays = when(removed.isNull() | col("text").rlike(r"\S"), array(lit(True)))
        docs = docs.withColumn(lines, explode(stays))
    if count_as:
        docs = docs.withColumn(count_as, coalesce(removed["n_lines"], lit(0)))
    return docs.drop(name, lines)


def _find_duplicate_ranges(
    docs: DataFrame, min_chars: int, boilerplate: BoilerplateThresholds
) -> DataFrame:
    """``key`` and the lines from ``start`` up to ``stop`` of later copies, merged where they overlap or touch."""
    if min_chars < 2:
        raise ValueError("min_chars must be at least 2")
    hashed = stored(_hash_lines(docs), "lines")
    lines = stored(
        _group_into_sequences(
            _find_repeated_lines(hashed, min_chars, boilerplate), min_chars
        ),
        "repeated-lines",
    )
    starts = lines.filter(col("shortest").isNotNull())
    entries = (
        SuffixArray(lines)
        .entries()
        .join(starts.selectExpr("at AS first", "shortest", "longest"), "first")
    )
    entries = stored(entries, "suffix-array")

    # A suffix that is not the first of its entry repeats whole. The first repeats as far as its intervals say.
    firsts = entries.select("first").join(
        _match_earlier_occurrences(entries), "first", "left"
    )
    firsts = firsts.selectExpr("first AS at", "coalesce(shared, 0) AS shared")
    runs = starts.join(firsts, "at", "left")
    runs = runs.selectExpr(
        "key", "line AS start", "line + coalesce(shared, length) AS stop"
    )

    in_order = Window.partitionBy("key").orderBy("start")
    reached = F.max("stop").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.filter("stop > start").withColumn("opens", col("start") > reached)
    stretches = runs.withColumn("stretch", count_if("opens").over(in_order)).groupBy(
        "key", "stretch"
    )
    return stretches.agg(
        F.min("start").alias("start"), F.max("stop").cast("int").alias("stop")
    )


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Each line's document, ``line`` number, ``chars``, ``bytes`` and hashes."""
    texts = docs.select(row_key().alias("key"), sanitize_text().alias("text"))
    lines = texts.select(
        "key", posexplode(split("text", "\n")).alias("line", "content")
    )
    content = btrim("content", lit(" \t\r"))
    hashes = {"low": xxhash64(content), "high": xxhash64(lit(1), content)}
    lines = lines.withColumns(
        {**hashes, "chars": length(content) + 1, "bytes": octet_length(content)}
    )
    return lines.select("key.*", "line", "chars", "bytes", *_HASH_COLUMNS)


def _find_repeated_lines(
    lines: DataFrame, min_chars: int, boilerplate: BoilerplateThresholds
) -> DataFrame:
    """``key``, ``line`` number, ``chars`` and id (``symbol``) of each line that occurs again. No text is shuffled.

    A line of boilerplate weighs ``min_chars``, so that it makes a run by itself.
    """
    short = lines.filter(
        (col("chars") < min_chars) & (col("bytes") >= boilerplate.min_bytes)
    ).distinct()
    often = max(boilerplate.min_count, boilerplate.min_share * lines.count())
    frequent = (
        short.groupBy(*_HASH_COLUMNS)
        .agg((count("*") >= often).alias("is_frequent"))
        .filter("is_frequent")
    )
    repeated = (
        lines.groupBy(*_HASH_COLUMNS)
        .count()
        .filter("count > 1")
        .join(frequent, _HASH_COLUMNS, "left")
    )
    repeated = repeated.withColumn("symbol", monotonically_increasing_id())
    lines = make_corpus_lookup(repeated, matches="count").attach_to(
        lines, _HASH_COLUMNS
    )
    chars = when(col("is_frequent"), min_chars).otherwise(col("chars")).alias("chars")
    return lines.select(
        struct("doc_id", "content").alias("key"), "line", chars, "symbol"
    )


def _group_into_sequences(lines: DataFrame, min_chars: int) -> DataFrame:
    """Number the lines in corpus order and group them into sequences, which end wherever a line is unique.

    ``shortest`` is the fewest lines from here that count as a run, or null. Beyond ``longest`` lines, a run from here
    is covered by its first ``shortest`` lines together with the run from the next line.
    """
    ordered = (
        lines.repartitionByRange("key")
        .dropDuplicates(["key", "line"])
        .sortWithinPartitions("key", "line")
    )
    lines = ordered.withColumn("at", monotonically_increasing_id()).withColumn(
        "sequence", expr("at - line")
    )
    sequence = Window.partitionBy("key", "sequence")
    in_order = sequence.orderBy("line")
    lines = lines.withColumns(
        {
            "size": count("*").over(sequence),
            "length": F.max("at").over(sequence) - col("at") + 1,
            "total": F.sum("chars").over(sequence),
            "offset": F.sum("chars").over(in_order) - col("chars"),
        }
    )
    within_reach = count("*").over(
        sequence.orderBy("offset").rangeBetween(0, min_chars - 1)
    )
    lines = lines.filter(col("total") >= min_chars)
    lines = lines.withColumn(
        "shortest", when(col("total") - col("offset") >= min_chars, within_reach)
    )
    longest = greatest(
        "shortest", coalesce(lead("shortest").over(in_order), "length")
    ).alias("longest")
    return lines.select(
        "key", "line", "at", "symbol", "size", "length", "shortest", longest
    )


def _match_earlier_occurrences(entries: DataFrame) -> DataFrame:
    """The ``first`` position of each entry that starts with a later copy, and the lines ``shared`` with the earlier.

    Neighbouring entries that share at least ``depth`` lines form an interval, and the least that they share is a
    repeated run that cannot be extended for all of them. Each entry but the one that occurs first has a later copy.
    """
    depths = explode(F.sequence("shortest", least("longest", "lcp"))).alias("depth")
    ties = entries.filter("lcp >= shortest").select(
        "index", "first", "previous", "lcp", depths
    )
    # Along an interval the index and the row number rise together, so their difference names it.
    ties = number_rows(ties, ["depth", "index"], "number").withColumn(
        "interval", expr("index - number")
    )
    intervals = ties.groupBy("depth", "interval").agg(
        F.min("lcp").alias("shared"),
        F.min(least("first", "previous")).alias("earliest"),
        count("*").alias("ties"),
    )
    members = make_corpus_lookup(intervals, matches="ties").attach_to(
        ties, ["depth", "interval"]
    )
    members = members.select(
        explode(array("first", "previous")).alias("first"), "shared", "earliest"
    )
    return (
        members.filter("first > earliest")
        .groupBy("first")
        .agg(F.max("shared").alias("shared"))
    )


def _remove_line_ranges(lines: Column, cuts: Column) -> Column:
    """The text of ``lines`` without the given ordered ranges."""
    starts = concat(array(lit(0)), cuts["stop"])
    stops = concat(cuts["start"], array(size(lines)))
    kept = zip_with(
        starts, stops, lambda start, stop: F.slice(lines, start + 1, stop - start)
    )
    return array_join(flatten(kept), "\n")
