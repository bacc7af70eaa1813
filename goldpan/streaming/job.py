"""Base class and shared settings for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from goldpan.plans.workspace import materialize
from goldpan.sources.store import TableStore, Table

# Default to the RocksDB state store with changelog checkpointing. Session settings take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


class StreamJob(ABC):
    """Commits each micro-batch to a ``TableStore`` under a batch number derived from its id.

    Spark replays an interrupted batch, and the store skips it if it was already committed, so every row is applied
    exactly once. Batch 0 is reserved for the initial state. Jobs that deduplicate events by id keep every id in Spark's
    state store, because a duplicate may arrive at any time. State is therefore kept on disk: see ``STATE_SETTINGS``.
    """

    tables: ClassVar[Mapping[str, Table]]
    output_mode: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.store = TableStore(spark, path, self.tables)

    def start(self, stream: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start the query or resume it from its checkpoint. By default it processes the available data and stops."""
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.store.path}/_progress")
            .foreachBatch(self._on_micro_batch)
            .trigger(**(trigger or {"availableNow": True}))
        )
        # A query copies the session config when it starts, so the defaults only need to be set temporarily.
        conf = stream.sparkSession.conf
        unset_keys = [key for key in STATE_SETTINGS if conf.get(key, None) is None]
        for key in unset_keys:
            conf.set(key, STATE_SETTINGS[key])
        try:
            return writer.start()
        finally:
            for key in unset_keys:
                conf.unset(key)

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        """Apply one batch of prepared rows, unless that batch is already committed."""
        if batch not in self.store.batches():
            self.store.commit(batch, **self.changes(batch_df))

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that Spark runs incrementally: validation, deduplication, running aggregates."""
        return stream

    def changes(self, batch_df: DataFrame) -> dict[str, DataFrame]:
        """Return each table's changes for one batch of prepared rows. By default the rows are stored unchanged."""
        return dict.fromkeys(self.tables, batch_df)

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result over all committed batches."""

    def _on_micro_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # A stateful plan must run exactly once, even for a skipped batch. The micro-batch session has adaptive query
        # execution disabled, so the union rebinds the DataFrame to the job's own session.
        batch_df = (
            self.spark.range(0)
            .select()
            .unionByName(materialize(batch_df), allowMissingColumns=True)
        )
        self.apply(batch_df, batch_id + 1)
