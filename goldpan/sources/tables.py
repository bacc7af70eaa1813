"""Helpers for reading and writing Parquet tables."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from goldpan.plans.parallelism import map_concurrently
from goldpan.sources.schemas import TABLE_SCHEMAS

# Pair tables repeat the same ids heavily, so use a Parquet dictionary page large enough to hold all of them.
PAIR_TABLE_OPTIONS = {
    "compression": "zstd",
    "parquet.dictionary.page.size": str(4 << 20),
}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def single_row_df(spark: SparkSession, **values: Any) -> DataFrame:
    """Create a single-row DataFrame of literals, such as a model's settings."""
    return spark.range(1, numPartitions=1).select(
        *(lit(value).alias(name) for name, value in values.items())
    )


def save_table(frame: DataFrame, path: str, **options: str) -> DataFrame:
    """Write ``frame`` to a new path and return the written table."""
    frame.write.options(**options).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def save_tables(output_dir: str, **tables: DataFrame) -> list[DataFrame]:
    """Write each table to ``<output_dir>/<name>`` and return the written tables in the same order."""
    spark = next(iter(tables.values())).sparkSession
    return map_concurrently(
        spark, lambda name: save_table(tables[name], f"{output_dir}/{name}"), tables
    )
