"""Distributed ranking and row numbering that never process an entire table or skewed group in a single task."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from goldpan.plans.lookup import Lookup, deterministic_salt
from goldpan.plans.workspace import materialize_with_metrics

# Number of salt buckets per group when Spark cannot apply the group limit before the shuffle.
TOP_K_SALTS = 256


def top_k(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    max_group_size: int | None = None,
) -> DataFrame:
    """Return the top ``k`` rows per group with a one-based ``rank``. ``order_by`` must define a total order.

    For small ``k``, Spark applies the group limit map-side. For large ``k`` it does not, so a partial top-k is computed
    per salt bucket first, unless ``max_group_size`` shows that the groups are too small to benefit.
    """

    def rank_and_limit(
        input_df: DataFrame, partition_cols: Sequence[Column | str]
    ) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by))
        return input_df.withColumn("rank", rank).filter(col("rank") <= k)

    has_limit_pushdown = k <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if not has_limit_pushdown and (
        max_group_size is None or max_group_size > k * TOP_K_SALTS
    ):
        df = rank_and_limit(df, [*by, deterministic_salt(df, TOP_K_SALTS)])
    return rank_and_limit(df, by)


def with_ordered_codes(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add unique 64-bit IDs that increase monotonically in the given total order but may have gaps.

    The IDs depend on the partitioning, so the result must be materialized before it is used more than once.
    """
    return df.orderBy(*order_by).withColumn(output_col, monotonically_increasing_id())


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    start: int = 0,
    by: Sequence[str] = (),
) -> DataFrame:
    """Assign consecutive row numbers in the given total order, restarting for each ``by`` group.

    The ``by`` columns must be non-null. Rows are range-partitioned, sorted and numbered within each partition, so a
    large group spans many tasks. Only one count per partition is collected to the driver.
    """
    indexed = with_ordered_codes(df, [*by, *order_by], "_code").withColumn(
        "_part", spark_partition_id()
    )
    indexed, metrics = materialize_with_metrics(
        indexed, have_gaps=F.max("_code") >= count("*")
    )
    numbered = indexed.withColumn(
        output_col,
        col("_code")
        - (_unused_codes_before(indexed) if metrics["have_gaps"] else 0)
        + start,
    )
    if by:
        group_stats = numbered.groupBy(*by).agg(
            F.min(output_col).alias("_first"), count("*").alias("_size")
        )
        numbered = Lookup.of(group_stats, matches="_size").attach_to(numbered, by)
        numbered = numbered.withColumn(
            output_col, col(output_col) - col("_first") + start
        )
    return numbered.select(*df.columns, output_col)


def _unused_codes_before(indexed: DataFrame) -> Column:
    """Return the number of unused IDs below the first ID in each row's partition."""
    partition_stats = sorted(
        indexed.groupBy("_part").agg(F.min("_code"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1]["_part"] + 1)
    cumulative_rows = 0
    for partition_id, min_code, n_rows in partition_stats:
        offsets[partition_id], cumulative_rows = (
            min_code - cumulative_rows,
            cumulative_rows + n_rows,
        )
    # Use a single JSON literal, because a list literal is sent to the JVM one element at a time.
    return from_json(lit(json.dumps(offsets)), "array<bigint>")[col("_part")]
