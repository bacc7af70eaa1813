"""Materialized feature vectors for the repeated scans of an iterative fit."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from goldpan.plans.parallelism import estimate_partitions
from goldpan.plans.workspace import materialize_with_metrics


@dataclass(frozen=True)
class Vectors:
    """Materialized vectors in at most ``partitions`` partitions."""

    frame: DataFrame
    dimension: int
    rows: int
    partitions: int

    @classmethod
    def of(cls, frame: DataFrame, dimension: int, entries: int = 0) -> Self:
        """Repartition by ``doc_id`` and materialize, which balances the vectors regardless of input partitioning.

        ``entries`` is the approximate total number of weights, used to choose the partition count.
        """
        partitions = estimate_partitions(frame.sparkSession, entries)
        frame, metrics = materialize_with_metrics(
            _partition_by_document(frame, partitions), n=count("*")
        )
        return cls(frame, dimension, metrics["n"], partitions)

    @contextmanager
    def cached(self, for_joins: bool = False) -> Iterator[Self]:
        """Cache the vectors for the duration of the context. Lost blocks are reloaded from the checkpoint.

        A checkpoint does not preserve partitioning metadata. ``for_joins`` repartitions the vectors once more, so
        that subsequent joins on ``doc_id`` do not shuffle them.
        """
        frame = (
            _partition_by_document(self.frame, self.partitions)
            if for_joins
            else self.frame
        )
        if frame.storageLevel.useMemory:
            yield replace(self, frame=frame)
            return
        try:
            yield replace(self, frame=frame.persist())
        finally:
            frame.unpersist()


def _partition_by_document(frame: DataFrame, partitions: int) -> DataFrame:
    return frame.repartition(partitions, "doc_id").sortWithinPartitions("doc_id")
