"""Table profiling: row distributions across partitions, keys and answer values."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    max_by,
    nullif,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from goldpan.operators.tabular import count_by_key

# Spark disables whole-stage codegen for very wide rows, so wide tables are scanned in batches of columns.
COLUMNS_PER_SCAN = 16


def count_in_partitions(df: DataFrame, key: str) -> DataFrame:
    """Count the rows per key in each physical partition of ``df``, returning ``partition, key, n``."""
    return count_by_key(
        df.select(spark_partition_id().alias("partition"), key), "partition", key
    )


def count_prepartitioned(df: DataFrame, key: str, num_partitions: int = 2) -> DataFrame:
    """Return ``partition, key, n``: each key's row count and its hash partition out of ``num_partitions``.

    Aggregates before repartitioning, so a hot key shuffles a single count instead of all its rows.
    """
    partitioned_counts = count_by_key(df, key).repartition(num_partitions, key)
    return partitioned_counts.select(spark_partition_id().alias("partition"), key, "n")


def profile_partitions(counts: DataFrame, key: str, num_partitions: int) -> DataFrame:
    """Summarize ``partition, key, n`` in one row: ``total``, ``n_keys``, ``partition_rows`` and ``partition_keys``.

    Both arrays have ``num_partitions`` elements, with 0 for empty partitions.
    """
    partition_stats = counts.groupBy("partition").agg(
        F.sum("n").alias("rows"), count("*").alias("keys")
    )
    all_partitions = counts.sparkSession.range(num_partitions, numPartitions=1).toDF(
        "partition"
    )
    sorted_stats = sort_array(collect_list(struct("partition", "rows", "keys")))
    profile = (
        all_partitions.join(partition_stats, "partition", "left")
        .fillna(0)
        .agg(
            coalesce(F.sum("rows"), lit(0)).alias("total"),
            sorted_stats["rows"].alias("partition_rows"),
            sorted_stats["keys"].alias("partition_keys"),
        )
    )
    n_keys = counts.select(key).distinct().agg(count("*")).scalar()
    return profile.select(
        "total", n_keys.alias("n_keys"), "partition_rows", "partition_keys"
    )


def profile_key_skew(tables_by_key: Mapping[str, DataFrame]) -> DataFrame:
    """Compute one row of skew statistics per key column, given a mapping from column name to table.

    Returns ``key_name``, null and non-null row counts, the distinct key count, the most frequent key and its row
    count, the median rows per key, and ``row_pairs``: the number of pairs a self-join on the key would produce.
    ``row_pairs`` is null if it overflows 64 bits, which happens at about 4.3 billion rows for a single key.
    """
    histograms = [
        count_by_key(df, col(name).alias("key"))
        .groupBy(
            lit(name).alias("key_name"), col("key").isNotNull().alias("present"), "n"
        )
        .agg(count("*").alias("keys"), F.min("key").alias("lowest_key"))
        for name, df in tables_by_key.items()
    ]
    return _skew_from_histogram(
        reduce(DataFrame.unionByName, histograms), list(tables_by_key)
    )


def _skew_from_histogram(histogram: DataFrame, key_names: Sequence[str]) -> DataFrame:
    """Compute the skew profile from a histogram of rows per key: ``key_name, present, n, keys, lowest_key``."""
    # N rows yield at most sqrt(2N) distinct row counts, so these window partitions stay small.
    key_window = Window.partitionBy("key_name", "present")
    histogram = histogram.withColumn(
        "past_half",
        2 * F.sum("keys").over(key_window.orderBy("n"))
        >= F.sum("keys").over(key_window),
    )
    rows_per_key = when(col("present"), col("n"))
    profile = histogram.groupBy("key_name").agg(
        F.sum(when(~col("present"), col("n"))).alias("n_null"),
        F.sum(rows_per_key * col("keys")).alias("n_rows"),
        F.sum(when(col("present"), col("keys"))).alias("n_keys"),
        max_by("lowest_key", rows_per_key).alias("top_key"),
        F.max(rows_per_key).alias("top_rows"),
        F.min(when(col("past_half"), rows_per_key)).alias("median_rows"),
        expr("sum(if(present, CAST(n AS decimal(19)) * (n - 1) * keys, 0))").alias(
            "row_pairs"
        ),
    )
    names_df = _build_names_df(histogram.sparkSession, key_names, "key_name").drop(
        "position"
    )
    profile = names_df.join(profile, "key_name", "left").fillna(0)
    return profile.withColumn("row_pairs", (col("row_pairs") / 2).try_cast("bigint"))


def profile_answers(df: DataFrame, columns: Sequence[str], missing: str) -> DataFrame:
    """Return one row per string column with its missing, answered and distinct counts and its most common answer.

    A value is missing if it is null or equals ``missing``. Each column of a columnar file is read once.
    """

    def unpivot_batch(start: int) -> DataFrame:
        quoted_columns = ", ".join(
            f"`{name}`" for name in columns[start : start + COLUMNS_PER_SCAN]
        )
        return df.selectExpr(f"posexplode(array({quoted_columns}))").selectExpr(
            f"pos + {start} AS position", "col AS answer"
        )

    answers = reduce(
        DataFrame.union, map(unpivot_batch, range(0, len(columns), COLUMNS_PER_SCAN))
    )
    counts = count_by_key(
        answers, "position", nullif("answer", lit(missing)).alias("answer")
    )
    answered_count = when(col("answer").isNotNull(), col("n"))
    profile = counts.groupBy("position").agg(
        F.sum(when(col("answer").isNull(), col("n"))).alias("n_missing"),
        F.sum(answered_count).alias("n_answered"),
        count("answer").alias("n_distinct"),
        F.min(when(col("answer").isNotNull(), struct(-col("n"), "answer")))[
            "answer"
        ].alias("top_answer"),
        F.max(answered_count).alias("top_n"),
    )
    names_df = _build_names_df(df.sparkSession, columns, "column_name")
    return names_df.join(profile, "position", "left").drop("position").fillna(0)


def _build_names_df(
    spark: SparkSession, names: Sequence[str], column: str
) -> DataFrame:
    """Build a ``position, <column>`` row per name, so a profile includes every name even for an empty table."""
    return spark.tvf.posexplode(lit(list(names))).toDF("position", column)
