"""Parallelism helpers for sizing partitions to the data and running independent jobs concurrently."""

import math
import threading
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cache, partial
from itertools import islice
from typing import TypeVar
from urllib.parse import unquote

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from goldpan.plans.limits import MAX_TASK_ROWS
from goldpan.sources.filesystem import Location

Input = TypeVar("Input")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

# Below this row count, task startup overhead exceeds the processing time.
MIN_TASK_ROWS = 75_000

# Typical size of a Parquet row group, the smallest file split that a task can read.
ROW_GROUP_BYTES = 128 << 20


def estimate_partitions(spark: SparkSession, n_rows: float) -> int:
    """Choose a partition count for ``n_rows`` that respects the per-task limit and uses more cores when worthwhile.

    Returns at least two, because Spark runs a union of single-partition inputs as one task.
    """
    target_parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / MIN_TASK_ROWS)
    )
    return max(2, target_parallelism, math.ceil(n_rows / MAX_TASK_ROWS.of(spark)))


def cap_partitions(spark: SparkSession, num_partitions: int) -> int:
    """Cap ``num_partitions`` based on the cluster's parallelism settings, for tasks that process data incrementally."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(
        num_partitions,
        max(8 * spark.sparkContext.defaultParallelism, shuffle_partitions),
    )


def in_tiles(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    tiles: int,
    kernel: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Cogroup ``left`` and ``right`` by ``keys`` and apply ``kernel`` to each group (tile).

    ``tiles`` is the approximate tile count, and the caller must bound the tile size. Tiles are compute-heavy for their
    size in bytes, so adaptive query execution must not size the tasks. A single key is treated as the tile index, and
    tiles are then assigned to partitions round-robin.
    """
    num_partitions = cap_partitions(left.sparkSession, tiles)

    def group_by_tile(df: DataFrame) -> GroupedData:
        df = df.toDF(*df.columns)
        return (df.repartitionById if len(keys) == 1 else df.repartition)(
            num_partitions, *keys
        ).groupBy(*keys)

    return (
        group_by_tile(left)
        .cogroup(group_by_tile(right))
        .applyInArrow(lambda lhs, rhs: kernel(lhs, rhs), schema)
    )


def in_streamed_tiles(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    tiles: int,
    kernel: Callable[[pa.Table, pa.Table], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Like ``in_tiles``, but ``kernel`` yields record batches because its output may be far larger than the tile."""

    def process_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        yield from kernel(
            table.filter(table["_is_left"].is_valid()),
            table.filter(table["_is_left"].is_null()),
        )

    combined = left.withColumn("_is_left", lit(True)).unionByName(
        right, allowMissingColumns=True
    )
    combined = combined.repartition(cap_partitions(left.sparkSession, tiles), *keys)
    return combined.groupBy(*keys).applyInArrow(process_tile, schema)


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a file scan that is too small to use every core. Larger inputs are not shuffled."""
    spark, files = df.sparkSession, df.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    if (
        0 < len(files) < cores
        and sum(Location(spark, unquote(uri)).size() for uri in files)
        < cores * ROW_GROUP_BYTES
    ):
        return df.repartition(cores, *keys)
    return df


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently in the caller's job group and return their results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, job: Callable[[Input], Result], inputs: Iterable[Input]
) -> list[Result]:
    """Apply ``job`` to each of ``inputs`` concurrently."""
    return run_concurrently(spark, [partial(job, value) for value in inputs])


def memoize(job: Callable[[], Result]) -> Callable[[], Result]:
    """Wrap ``job`` to run on first call and cache its result. Concurrent callers block until that run completes."""
    lock, cached_job = threading.Lock(), cache(job)

    def get_result() -> Result:
        with lock:
            return cached_job()

    return get_result


def prefetch(spark: SparkSession, iterator: Iterator[Result]) -> Iterator[Result]:
    """Yield from ``iterator``, computing the next item in the background while the caller processes the current one."""
    fetch_next = inheritable_thread_target(spark)(lambda: list(islice(iterator, 1)))
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(fetch_next)
        while fetched := future.result():
            future = pool.submit(fetch_next)
            yield from fetched
