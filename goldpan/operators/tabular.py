"""General-purpose DataFrame operators shared by the survey, rating and basket jobs."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, lit, sort_array, struct

from goldpan.functions.numeric import overflow_safe_mean
from goldpan.plans.workspace import materialize_with_metrics
from goldpan.sources.tables import single_row_df


def select_fields(df: DataFrame, **fields: int | str) -> DataFrame:
    """Select and alias columns by zero-based position or by name, e.g. ``select_fields(df, country=3)``."""
    return df.select(*(df[field].alias(name) for name, field in fields.items()))


def drop_sentinels(df: DataFrame, column: str, sentinels: Sequence[str]) -> DataFrame:
    """Drop rows whose raw value in ``column`` exactly matches one of ``sentinels``. Nulls are kept."""
    return df.filter(col(column).isNull() | ~col(column).isin(*sentinels))


def equals_row(columns: Sequence[str], values: Sequence[str | None]) -> Column:
    """Return a null-safe predicate that checks whether ``columns`` equal ``values``."""
    return struct(*columns) == struct(
        *(lit(v).cast("string").alias(c) for c, v in zip(columns, values))
    )


def drop_header_rows(df: DataFrame, header: Sequence[str | None]) -> DataFrame:
    """Drop all rows equal to ``header``, including duplicate headers from concatenated files."""
    return df.filter(~equals_row(df.columns, header))


def union_with_label(label_col: str, dfs: Mapping[str | int, DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns, prepending ``label_col`` with each one's key in ``dfs``."""
    labelled_dfs = [
        df.select(lit(key).alias(label_col), "*") for key, df in dfs.items()
    ]
    return reduce(DataFrame.unionByName, labelled_dfs)


def count_by_key(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Count rows per key, returning the key columns and ``n``."""
    return df.groupBy(*keys).agg(count("*").alias("n"))


def count_with_total(df: DataFrame, key: str) -> DataFrame:
    """Count rows per key as ``key, n, is_total``, adding a grand total row with a null key even for empty input."""
    counts, metrics = materialize_with_metrics(count_by_key(df, key), n=F.sum("n"))
    total_df = single_row_df(df.sparkSession, n=metrics["n"] or 0, is_total=True)
    return counts.withColumn("is_total", lit(False)).unionByName(
        total_df, allowMissingColumns=True
    )


def summary_aggregates(value_col: str, suffix: str) -> list[Column]:
    """Return the ``n``, ``min_<suffix>``, ``max_<suffix>`` and ``mean_<suffix>`` aggregates for a numeric column."""
    return [
        count(value_col).alias("n"),
        F.min(value_col).alias(f"min_{suffix}"),
        F.max(value_col).alias(f"max_{suffix}"),
        overflow_safe_mean(col(value_col)).alias(f"mean_{suffix}"),
    ]


def stats_by_key(
    df: DataFrame, key: str, value_col: str, suffix: str | None = None
) -> DataFrame:
    """Compute the count, min, max and mean of ``value_col`` per key in one pass. Supports streaming input."""
    return df.groupBy(key).agg(*summary_aggregates(value_col, suffix or value_col))


def group_to_sets(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Collect each key's distinct values in ascending order, returning ``key, itemset, size, n_rows``.

    Rows with a null key or value are ignored. Values are deduplicated before the shuffle by key, so a task receives
    only the distinct values that it returns.
    """
    pair_counts = count_by_key(df.dropna(subset=[key, value_col]), key, value_col)
    return pair_counts.groupBy(key).agg(
        sort_array(collect_list(value_col)).alias("itemset"),
        count("*").cast("int").alias("size"),
        F.sum("n").alias("n_rows"),
    )


def minmax_rescale(
    df: DataFrame,
    input_col: str,
    output_col: str,
    scale: float = 5.0,
    offset: float = 1.0,
) -> DataFrame:
    """Min-max scale ``input_col`` to ``[offset, offset + scale]`` as ``output_col``. A constant column is copied."""
    df, bounds = materialize_with_metrics(
        df, low=F.min(input_col), high=F.max(input_col)
    )
    low = bounds["low"]
    high = bounds["high"]
    value = col(input_col)
    return df.withColumn(
        output_col,
        value if low == high else (value - low) / (high - low) * scale + offset,
    )
