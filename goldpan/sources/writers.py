"""Writers for the reports and the four input formats.

Every output is a directory of part files that form the full text when concatenated in name order. A report can only
replace a previous report at its path. Nothing is deleted: the previous report is archived in ``<path>.earlier``.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    format_string,
    lit,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from goldpan.functions.numeric import saturated_int
from goldpan.functions.parsing import quote_csv_field
from goldpan.sources.filesystem import Location

# Marks a directory as a report, and holds the job's summary if it has one.
SUMMARY_FILE = "_summary.txt"

# Round-trips through the readers: inner quotes are doubled, whitespace is kept, and empty strings differ from null.
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_count_report(lines: DataFrame, path: str) -> None:
    """Write the ``line`` column in ``line_no`` order."""
    _write_report(lines.orderBy("line_no").select("line"), path, "text")


def write_stats_report(stats: DataFrame, path: str) -> None:
    """Write ``"key",count,min,max,mean`` lines sorted by key. ``stats`` must have those five columns in that order.

    Min and max are clamped to 32-bit integers, and the mean is rounded half up to two decimals.
    """
    key, n, low, high, mean = map(col, stats.columns)
    line = format_string(
        "%s,%d,%d,%d,%.2f",
        quote_csv_field(key),
        n,
        saturated_int(low),
        saturated_int(high),
        mean,
    )
    _write_report(stats.orderBy(key).select(line), path, "text")


def write_partition_report(layouts: DataFrame, path: str) -> None:
    """Write each layout's label and its row count per partition, with 'standard' first."""
    line = concat_ws(",", "layout", col("partition_rows").cast("array<string>"))
    _write_report(
        layouts.orderBy(col("layout") != "standard").select(line), path, "text"
    )


def write_predictions(predictions: DataFrame, path: str, summary: str = "") -> None:
    """Write headerless ``user,item,prediction`` lines sorted by user, then item."""
    lines = predictions.select("user_id", "item_id", "prediction").orderBy(
        "user_id", "item_id"
    )
    _write_report(lines, path, "csv", summary=summary, **_CSV_OPTIONS)


def write_weights(weights: DataFrame, path: str) -> None:
    """Write a single row of named model weights as a JSON object."""
    _write_report(weights, path, "json")


def write_itemsets(itemsets: DataFrame, path: str) -> None:
    """For each ``size``, write a line of itemsets in ``position`` order, as ``(a, b), (a, c)``, then a blank line."""
    itemset_text = concat(lit("("), array_join("itemset", ", "))
    # A line may be too long for one task, so write one record per itemset, terminated by the closing parenthesis.
    separator = (
        when(col("position") > 1, ", ").when(col("size") > 1, "\n\n").otherwise("")
    )
    records = itemsets.orderBy("size", "position").select(
        concat(separator, itemset_text)
    )
    _write_report(
        records, path, "text", ending="" if itemsets.isEmpty() else "\n\n", lineSep=")"
    )


def write_cluster_report(clusters: DataFrame, algorithm: str, path: str) -> None:
    """Write one JSON object: ``algorithm``, ``WSSE`` and the ``clusters`` (id, size, error, terms) in id order."""
    cluster = struct(col("cluster_id").alias("id"), "size", "error", "terms")
    report = clusters.agg(
        lit(algorithm).alias("algorithm"),
        coalesce(F.sum("error"), lit(0.0)).alias("WSSE"),
        sort_array(collect_list(cluster)).alias("clusters"),
    )
    _write_report(report, path, "json")


def write_csv(frame: DataFrame, path: str, header: bool) -> None:
    """Export survey responses, ratings or basket pairs to a new path."""
    frame.write.csv(path, header=header, **_CSV_OPTIONS)


def write_corpus(documents: DataFrame, path: str) -> None:
    """Export one ``id<TAB>text`` line per document. Line breaks become spaces, which does not affect tokenization."""
    line = concat_ws(
        "\t", col("doc_id").cast("string"), regexp_replace("text", r"[\r\n]", " ")
    )
    documents.select(line).write.text(path)


def validate_report_path(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` contains anything but a previous report, so a mistyped path cannot replace unrelated data.

    Jobs also call this at startup to fail fast.
    """
    entries = set(Location(spark, path).names()) - {"_temporary"}
    if entries and {name for name in entries if not name.startswith("part-")} - {
        "_SUCCESS"
    } != {SUMMARY_FILE}:
        raise FileExistsError(
            f"{path} holds something other than an earlier report and was left alone"
        )


def _write_report(
    frame: DataFrame,
    path: str,
    file_format: str,
    *,
    summary: str = "",
    ending: str = "",
    **options: str | bool,
) -> None:
    """Write a report. If one already exists, write to a staging directory and swap it in only when complete."""
    spark, path = frame.sparkSession, path.rstrip("/")
    validate_report_path(spark, path)
    target = Location(spark, path)
    timestamp = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
    write_path = f"{path}.draft-{timestamp}" if target.names() else path
    frame.write.save(write_path, file_format, mode="append", **options)
    if ending:
        Location(spark, f"{write_path}/part-last.txt").create(ending)
    Location(spark, f"{write_path}/{SUMMARY_FILE}").create(summary)
    if write_path != path:
        target.move_to(Location(spark, f"{path}.earlier/{timestamp}"))
        Location(spark, write_path).move_to(target)
