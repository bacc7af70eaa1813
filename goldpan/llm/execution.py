"""Shared helpers for corpus operators: Arrow UDF wrappers, row keys, joins, and intermediate tables."""

import math
import pickle
import re
import uuid
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    length,
    lit,
    make_valid_utf8,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from goldpan.llm.kernels.words import SLICE_BYTES, slices
from goldpan.plans.lookup import Lookup
from goldpan.plans.workspace import SHUFFLE_CLEANUP_KEY as _SHUFFLE_CLEANUP
from goldpan.plans.workspace import new_scratch_path
from goldpan.plans.workspace import shuffle_cleanup as _shuffle_cleanup

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

# Recommended session config for corpus jobs. Operators never override a value that is already set on the session.
SESSION_SETTINGS = {_BATCH_BYTES: str(SLICE_BYTES * 7 // 8), _SHUFFLE_CLEANUP: "true"}

# Approximate maximum build-side size per task in a hash join, since the hash table cannot spill to disk.
HASHED_BYTES = 64 << 20

# Parquet options for rows of up to several megabytes: the writer checks its size after each row and flushes early.
_WIDE_ROWS = {
    "compression": "zstd",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


def sanitize_text(column: str = "text") -> Column:
    """Return the column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def row_key(text: str = "text") -> Column:
    """Build a document key that tolerates null or duplicate ids. Keys sort by id; identical rows share a key."""
    return struct(col("doc_id"), xxhash64(sanitize_text(text)).alias("content"))


def temp_column_name(prefix: str) -> str:
    """Generate a unique column name that will not collide with input columns."""
    return f"_{prefix}_{uuid.uuid4().hex[:12]}"


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    ``func`` must not reference its argument inside another lambda: Spark 4.1 cannot pass such an expression to a
    Python UDF.
    """
    return transform(array(value), lambda x: func(x))[0]


def replace_text(docs: DataFrame, condition: Column, text: Column) -> DataFrame:
    """Replace the text of rows matching ``condition``, and update their ``n_chars`` if that column exists."""
    docs = docs.withColumn("text", when(condition, text).otherwise(col("text")))
    if dict(docs.dtypes).get("n_chars") in ("int", "bigint"):
        docs = docs.withColumn(
            "n_chars", when(condition, length("text")).otherwise(col("n_chars"))
        )
    return docs


def make_corpus_lookup(frame: DataFrame, matches: str | None = None) -> Lookup:
    """Create a lookup for a table that grows with the corpus, using the session's broadcast join threshold."""
    threshold = frame.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.match(r"\s*(-?\d+)([kmgtp]?)", threshold.lower()).groups()
    return Lookup.of(
        frame,
        matches=matches,
        most_bytes=int(number) * 1024 ** " kmgtp".index(unit or " "),
    )


def join_to_documents(
    docs: DataFrame,
    metadata_df: DataFrame,
    name: str,
    how: str = "left",
    text: str = "text",
) -> DataFrame:
    """Join the narrow ``metadata_df`` to the documents as the struct column ``name``.

    ``metadata_df`` must have at most one row per ``key`` (see ``row_key``). If it is small it is broadcast, so the
    documents are not shuffled. Otherwise a shuffle hash join shuffles them once, without sorting.
    """
    lookup = make_corpus_lookup(
        metadata_df.select(struct(*metadata_df.columns).alias(name))
    )
    join_key = col(name)["key"]
    num_partitions = math.ceil(lookup.n_bytes / HASHED_BYTES)
    build_df = lookup.frame
    if not lookup.is_small and num_partitions > int(
        docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ):
        build_df = build_df.repartition(num_partitions, join_key)
    return docs.join(
        build_df.hint("broadcast" if lookup.is_small else "shuffle_hash"),
        row_key(text) == join_key,
        how,
    )


def broadcast_per_worker(
    spark: SparkSession, factory: Callable, *arguments: Any
) -> Broadcast:
    """Return a broadcast variable that evaluates ``factory(*arguments)`` once per Python worker.

    The resulting object, including its caches, is reused across tasks. The arguments are broadcast, so the caller
    must limit their size.
    """
    return spark.sparkContext.broadcast(
        _DeferredCall(
            pickle.loads, cloudpickle.dumps(_DeferredCall(factory, *arguments))
        )
    )


def make_batch_udf(
    spark: SparkSession,
    result: str,
    factory: Callable,
    *arguments: Any,
    brief: bool = False,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF with return type ``result`` that runs a kernel on size-limited slices of its input.

    The kernel is built by ``broadcast_per_worker``. Results are streamed slice by slice. Set ``brief`` for small
    results to return them per batch instead, which lets multiple UDF calls share one Python worker.
    """
    _limit_arrow_batch_size(spark)
    kernel = broadcast_per_worker(spark, factory, *arguments)

    def process_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            kernel.value(values[chunk])
            for values in batches
            for chunk in slices(values)
        )

    def process_batch(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(process_slices([values]))

    # Kernels are deterministic, but marking the UDF nondeterministic stops the optimizer re-evaluating it for a filter.
    return arrow_udf(
        process_batch if brief else process_slices, result
    ).asNondeterministic()


def map_batches(
    frame: DataFrame, func: Callable, schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` with a limit on the Arrow batch size."""
    _limit_arrow_batch_size(frame.sparkSession)
    return frame.mapInArrow(func, schema)


def stored(frame: DataFrame, label: str, path: str | None = None) -> DataFrame:
    """Materialize ``frame`` as compressed Parquet, at ``path`` or in the shared scratch directory, and read it back.

    Use this for data that is too large to checkpoint. Spark removes the upstream shuffle files as soon as the write
    finishes instead of waiting for garbage collection.
    """
    spark = frame.sparkSession
    path = path or new_scratch_path(spark, label)
    with _shuffle_cleanup(spark):
        frame.write.options(**_WIDE_ROWS).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to one slice unless already configured, since each batch is buffered repeatedly off-heap."""
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, SESSION_SETTINGS[_BATCH_BYTES])


class _DeferredCall:
    """A function call that is evaluated on unpickling, so the object deserializes to the call's result."""

    def __init__(self, func: Callable, *arguments: Any):
        self._call = func, arguments

    def __reduce__(self) -> tuple[Callable, tuple]:
        return self._call
