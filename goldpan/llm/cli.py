"""Run a corpus query over a folder of Parquet tables and write its result as a new table."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from goldpan.llm import queries
from goldpan.llm.execution import SESSION_SETTINGS
from goldpan.plans.workspace import run_folder
from goldpan.session import get_session

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
}


def main(
    query_registry: Mapping[str, Query] = QUERIES, argv: Sequence[str] | None = None
) -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("query", choices=list(query_registry))
    parser.add_argument(
        "data_dir",
        help="the folder with documents.parquet, pages.parquet and benchmark.parquet",
    )
    parser.add_argument("output_path", help="a path that does not exist yet")
    args = parser.parse_args(argv)
    spark = get_session()
    for name, value in SESSION_SETTINGS.items():
        spark.conf.set(name, spark.conf.get(name, value))
    with run_folder(spark, args.query) as run_dir:
        query_registry[args.query](spark, args.data_dir).write.parquet(args.output_path)
    print(
        f"Wrote {args.output_path}. Any intermediate tables are in {run_dir}, which is no longer needed."
    )
