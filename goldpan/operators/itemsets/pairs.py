"""Item pair counting at low support thresholds, where nearly all observed pairs are infrequent.

The first scan only counts pairs per hash bucket (PCY: Park, Chen and Yu, SIGMOD 1995). A pair cannot be frequent unless
its bucket is, so the second scan emits only the pairs in frequent buckets, and the rest are never materialized as rows.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from goldpan.kernels.pairs import BucketCounts
from goldpan.plans.parallelism import estimate_partitions, cap_partitions

# Limits a task's counters to 128 MB, and the bucket bitmap that is collected and broadcast to 2 MB.
MAX_BUCKET_BITS = 24

# Use enough buckets that the average bucket count is at most this fraction of the threshold.
BUCKET_LOAD_FACTOR = 1 / 4


def count_pair_support(baskets: DataFrame, n_pairs: float, threshold: int) -> DataFrame:
    """Return ``a, b, n_common`` for the pairs that occur in at least ``threshold`` baskets.

    ``baskets`` has one short ``codes`` array per row, and ``n_pairs`` is the total number of pairs in those arrays.
    """
    bucket_bits = max(
        3,
        min(
            MAX_BUCKET_BITS,
            int(n_pairs / (BUCKET_LOAD_FACTOR * threshold)).bit_length(),
        ),
    )
    if threshold == 1 or n_pairs >= threshold * 2**bucket_bits:
        # Most buckets would be frequent, so hashing would prune nothing.
        partial_counts = count_all_pairs(baskets)
    else:
        partial_counts = _pairs_in_frequent_buckets(
            baskets, BucketCounts(bucket_bits, threshold), n_pairs
        )
    return (
        partial_counts.groupBy("a", "b")
        .agg(F.sum("n").alias("n_common"))
        .filter(col("n_common") >= threshold)
    )


def count_all_pairs(baskets: DataFrame) -> DataFrame:
    """Return an unaggregated ``a, b, n`` row, with ``n`` = 1, for every pair in each ``codes`` array."""
    exploded = baskets.select("codes", posexplode("codes").alias("place", "a"))
    return exploded.selectExpr(
        "a", "explode(slice(codes, place + 2, size(codes))) AS b", "1L AS n"
    )


def _pairs_in_frequent_buckets(
    baskets: DataFrame, buckets: BucketCounts, n_pairs: float
) -> DataFrame:
    def flag_frequent_buckets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield buckets.full_buckets(batches)

    spark = baskets.sparkSession
    baskets = baskets.select("codes")
    # Every task shuffles a full set of counters, so use no more partitions than the workload needs.
    coalesced = baskets.coalesce(
        cap_partitions(spark, estimate_partitions(spark, n_pairs))
    )
    parts = coalesced.mapInArrow(buckets.of_task, "part bigint, counts binary").groupBy(
        "part"
    )
    parts = sorted(
        parts.applyInArrow(flag_frequent_buckets, "part bigint, flags binary").collect()
    )
    bitmap_bc = spark.sparkContext.broadcast(b"".join(part.flags for part in parts))
    return baskets.mapInArrow(
        lambda batches: buckets.pairs_in(bitmap_bc.value, batches),
        "a bigint, b bigint, n bigint",
    )
