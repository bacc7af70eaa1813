"""Helpers for building test data and comparing results."""

import math
import random
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from goldpan.plans.limits import IntSetting
from goldpan.sources.schemas import TABLE_SCHEMAS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def clustered_ratings(
    spark: SparkSession, towns: int, users: int, items: int
) -> DataFrame:
    """Generate ``towns`` clusters of ratings. Within a cluster, every user rates every item.

    The first user of each cluster also rates the first item of the next cluster.
    """
    pairs = [
        (cluster, user, cluster, item)
        for cluster in range(towns)
        for user in range(users)
        for item in range(items)
    ]
    pairs += [(cluster, 0, (cluster + 1) % towns, 0) for cluster in range(towns)]
    rng = random.Random(towns)
    rows = [
        (f"u{user_cluster}:{user}", f"i{item_cluster}:{item}", rng.randint(2, 10) / 2)
        for user_cluster, user, item_cluster, item in pairs
    ]
    return table(spark, rows, "user_id string, item_id string, rating double")


def write_parquet_tables(output_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write the rows of each named table as a Parquet file and return the output directory."""
    for name, rows in tables.items():
        pq.write_table(
            arrow_table(rows, TABLE_SCHEMAS[name]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def assert_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, comparing doubles to nine significant digits."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_order,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert [_column_name_and_type(field) for field in actual.schema] == [
        _column_name_and_type(field) for field in expected.schema
    ]
    assert_rows(*(zip(*rows.to_pydict().values()) for rows in (actual, expected)))


def read_output_text(output_dir: Path | str) -> str:
    """Return the concatenated text of the part files in ``output_dir``, in filename order."""
    return "".join(
        part.read_bytes().decode() for part in sorted(Path(output_dir).glob("part-*"))
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def shuffled(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter, populated on exit, of the shuffle ``rows`` and ``bytes`` written by all jobs in the block."""
    sc, totals = spark.sparkContext, Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group_id := uuid.uuid4().hex)
    try:
        yield totals
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo,
        sc.statusTracker().getJobIdsForGroup(job_group_id),
    )
    for stage_id in {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if sc.statusTracker().getStageInfo(stage_id)
    }:
        metrics = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        totals.update(
            rows=metrics.shuffleWriteRecords(), bytes=metrics.shuffleWriteBytes()
        )


@contextmanager
def settings(
    spark: SparkSession, values: dict[IntSetting | str, Any]
) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring the previous values on exit."""
    names = [key.setting if isinstance(key, IntSetting) else key for key in values]
    previous_values = {name: spark.conf.get(name, None) for name in names}
    for name, value in zip(names, values.values()):
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _column_name_and_type(field: pa.Field) -> tuple[str, str]:
    return field.name, (
        f"list<{field.type.value_type}>"
        if pa.types.is_list(field.type)
        else str(field.type)
    )


def _order(row: tuple) -> tuple:
    non_float_key = repr([value for value in row if not isinstance(value, float)])
    return non_float_key, [value for value in row if isinstance(value, float)]


def _is_close(value: Any, wanted: Any) -> bool:
    if isinstance(value, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(value) == len(wanted) and all(map(_is_close, value, wanted))
    if isinstance(value, float) and isinstance(wanted, float):
        return math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-10)
    return value == wanted
