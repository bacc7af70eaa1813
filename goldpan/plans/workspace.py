"""Checkpointing of intermediate results to shared storage, so that they survive executor loss."""

import atexit
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

_SETUP_LOCK = threading.Lock()
_RUN_FOLDER_KEY = "spark.goldpan.runFolder"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Per-session reference count of running jobs that enabled shuffle file cleanup.
_cleanup_ref_counts: Counter[SparkSession] = Counter()
_CLEANUP_LOCK = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Where nothing names one, a single-machine session gets a temporary folder that lasts as long as the process.
    """
    sc = spark.sparkContext
    with _SETUP_LOCK:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that every executor can reach"
                )
            temp_dir = tempfile.TemporaryDirectory(
                prefix="goldpan-", ignore_cleanup_errors=True
            )
            atexit.register(temp_dir.cleanup)
            checkpoint_dir = temp_dir.name
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the active ``run_folder``, or under the checkpoint directory if there is none."""
    parent_dir = spark.sparkContext.getLocalProperty(
        _RUN_FOLDER_KEY
    ) or get_checkpoint_dir(spark)
    return f"{parent_dir}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def run_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a scratch directory for the intermediate tables of this thread and any jobs it starts.

    The directory is not deleted on exit because results read from it lazily. It is safe to delete once they are written.
    """
    sc = spark.sparkContext
    run_dir = new_scratch_path(spark, label)
    previous_dir = sc.getLocalProperty(_RUN_FOLDER_KEY)
    sc.setLocalProperty(_RUN_FOLDER_KEY, run_dir)
    try:
        yield run_dir
    finally:
        sc.setLocalProperty(_RUN_FOLDER_KEY, previous_dir)


@contextmanager
def shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete a query's shuffle files as soon as it finishes instead of waiting for garbage collection.

    An explicit session setting takes precedence. Otherwise, cleanup is enabled until all overlapping contexts exit.
    """
    with _CLEANUP_LOCK:
        if (
            is_managed := spark in _cleanup_ref_counts
            or spark.conf.get(SHUFFLE_CLEANUP_KEY, None) is None
        ):
            _cleanup_ref_counts[spark] += 1
            spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _CLEANUP_LOCK:
            if is_managed:
                _cleanup_ref_counts[spark] -= 1
                if not _cleanup_ref_counts[spark]:
                    del _cleanup_ref_counts[spark]
                    spark.conf.unset(SHUFFLE_CLEANUP_KEY)


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly write ``frame`` to a reliable checkpoint, truncating its lineage."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize_with_metrics(
    frame: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``frame`` and compute global aggregates in the same pass."""
    observation = Observation()
    metric_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return materialize(frame.observe(observation, *metric_exprs)), observation.get
