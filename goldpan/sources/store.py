"""Partitioned Parquet tables that incremental jobs write in numbered batches.

A batch writes only its own changes, to the partition ``batch=<number>/attempt=<id>`` of each table, and becomes visible
once its commit marker exists. An interrupted batch can therefore be retried, and a committed one is skipped. Batches
are merged on read with an aggregation. Tables that are looked up by key are also partitioned by a hash bucket of it.
"""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, max_by, pmod, struct
from pyspark.sql.types import StructField, StructType

from goldpan.plans.lookup import Lookup
from goldpan.plans.parallelism import map_concurrently
from goldpan.sources.filesystem import Location

NUM_KEY_BUCKETS = 16


@dataclass(frozen=True)
class AppendTable:
    """An append-only table. ``keys`` are its lookup columns, if any."""

    schema: str
    keys: Sequence[str] = ()


@dataclass(frozen=True)
class OverwriteTable:
    """A table for which every batch writes a full snapshot."""

    schema: str


@dataclass(frozen=True)
class UpsertTable:
    """A table in which a key's row from the latest batch replaces its earlier ones."""

    schema: str
    keys: Sequence[str]

    def fold(self, changes: DataFrame) -> DataFrame:
        value_cols = changes.drop("batch", *self.keys).columns
        latest = changes.groupBy(*self.keys).agg(
            max_by(struct(*value_cols), "batch").alias("row")
        )
        return latest.select(*self.keys, "row.*")


@dataclass(frozen=True)
class CounterTable:
    """A table of counters. Each batch stores increments, which are summed by key on read."""

    schema: str
    keys: Sequence[str] = ()

    def fold(self, changes: DataFrame) -> DataFrame:
        value_cols = changes.drop("batch", *self.keys).columns
        return changes.groupBy(*self.keys).agg(
            *(F.sum(name).alias(name) for name in value_cols)
        )


KeyedTable = UpsertTable | CounterTable
Table = AppendTable | OverwriteTable | KeyedTable


@dataclass(frozen=True)
class StagedWrite:
    """One table's ``rows`` for a batch, written to storage but not visible to readers until the batch is committed."""

    batch: int
    attempt: str
    rows: DataFrame


class TableStore:
    """A directory of tables that supports one writer at a time. Files are never overwritten or deleted."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        tables: Mapping[str, Table],
        **options: str,
    ):
        """``options`` are passed to the Parquet writer."""
        self.spark = spark
        self.path = path
        self.tables = tables
        self._options = options
        if Location(spark, f"{path}/_commits").exists():
            raise ValueError(
                f"{path} was written before batches were partitions, and must be rebuilt at a new path"
            )

    def batches(self) -> list[int]:
        """Return the committed batch numbers in ascending order."""
        return list(self._attempts())

    def next_batch(self) -> int:
        return max(self.batches(), default=-1) + 1

    def stage(self, batch: int, name: str, changes: DataFrame) -> StagedWrite:
        """Write one table's changes before ``commit``, so that other tables' changes can be derived from them."""
        attempt = uuid.uuid4().hex[:8]
        schema = StructType.fromDDL(self.tables[name].schema)
        path = self._write(name, changes, batch, attempt)
        return StagedWrite(
            batch,
            attempt,
            self.spark.read.schema(schema).parquet(path).select(*schema.names),
        )

    def commit(self, batch: int, **changes: DataFrame | StagedWrite) -> None:
        """Write and commit one batch of changes to every table. This is a no-op if the batch is already committed."""
        if set(changes) != set(self.tables):
            raise ValueError(
                f"A batch must have changes for exactly these tables: {sorted(self.tables)}"
            )
        committed = self.batches()
        if batch in committed:
            return
        if committed and batch < committed[-1]:
            raise ValueError(
                f"Batch {batch} comes before the committed batch {committed[-1]}"
            )
        staged = [
            change for change in changes.values() if isinstance(change, StagedWrite)
        ]
        if [write.batch for write in staged] not in ([], [batch]):
            raise ValueError(
                f"At most one table can be staged, and only for batch {batch} itself"
            )
        attempt = staged[0].attempt if staged else uuid.uuid4().hex[:8]
        unstaged_tables = [
            name
            for name, change in changes.items()
            if not isinstance(change, StagedWrite)
        ]
        map_concurrently(
            self.spark,
            lambda name: self._write(name, changes[name], batch, attempt),
            unstaged_tables,
        )
        Location(self.spark, f"{self.path}/_batches/{batch}-{attempt}").create()

    def read(
        self,
        name: str,
        as_of: int | None = None,
        matching: Lookup | None = None,
        pending: DataFrame | None = None,
        merge_batches: bool = True,
    ) -> DataFrame:
        """Read a table as of batch ``as_of`` (the latest by default), with any ``pending`` changes applied.

        ``matching`` holds the key values to keep. Other rows are filtered out at the scan, before batches are merged.
        """
        table = self.tables[name]
        table_dir = f"{self.path}/{name}"
        attempts = [
            (batch, attempt)
            for batch, attempt in self._attempts().items()
            if as_of is None or batch <= as_of
        ]
        paths = [
            f"{table_dir}/batch={batch}/attempt={attempt}"
            for batch, attempt in attempts
        ]
        reader = self.spark.read.schema(
            f"{table.schema}, batch bigint, attempt string, bucket int"
        )
        reader = reader.option("basePath", table_dir) if paths else reader
        schema = StructType.fromDDL(table.schema)
        df = reader.parquet(
            *(paths[-1:] if isinstance(table, OverwriteTable) else paths)
        )
        df = _filter_by_keys(df, matching, _bucket_key(table)).select(
            *schema.names, "batch"
        )
        if pending is not None:
            pending = pending.to(schema).withColumn("batch", lit(self.next_batch()))
            df = df.unionByName(_filter_by_keys(pending, matching))
        if (
            merge_batches
            and isinstance(table, KeyedTable)
            and (len(paths) > 1 or pending is not None)
        ):
            df = table.fold(df)
        return df.select(*schema.names)

    def _write(self, name: str, changes: DataFrame, batch: int, attempt: str) -> str:
        df = changes.to(StructType.fromDDL(self.tables[name].schema))
        key = _bucket_key(self.tables[name])
        writer = df.write
        if key:
            writer = (
                df.withColumn("bucket", _bucket_id(key))
                .hint("rebalance", "bucket")
                .write.partitionBy("bucket")
            )
        writer.options(**self._options).parquet(
            path := f"{self.path}/{name}/batch={batch}/attempt={attempt}"
        )
        return path

    def _attempts(self) -> dict[int, str]:
        """Return the committed attempt id for each batch, in batch order."""
        markers = (
            name.split("-")
            for name in Location(self.spark, f"{self.path}/_batches").names()
        )
        return dict(sorted((int(batch), attempt) for batch, attempt in markers))


def _bucket_key(table: Table) -> StructField | None:
    keys = table.keys if isinstance(table, AppendTable | UpsertTable) else ()
    return StructType.fromDDL(table.schema)[keys[0]] if keys else None


def _bucket_id(key: StructField) -> Column:
    """Return the key's hash bucket. The key is cast to its stored type first because the hash depends on the type."""
    return pmod(F.hash(col(key.name).cast(key.dataType)), lit(NUM_KEY_BUCKETS))


def _filter_by_keys(
    df: DataFrame, matching: Lookup | None, bucket_key: StructField | None = None
) -> DataFrame:
    if matching is None:
        return df
    join_keys = matching.frame.columns
    if bucket_key is None or bucket_key.name not in join_keys or not matching.is_small:
        return matching.attach_to(df, join_keys, "semi")
    # Spark applies dynamic partition pruning only if the broadcast side has a filter.
    keys_df = matching.frame.withColumn("bucket", _bucket_id(bucket_key)).filter(
        "bucket >= 0"
    )
    return df.join(broadcast(keys_df), ["bucket", *join_keys], "semi")
