"""Registry for running the predefined analyses by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from goldpan.queries import clustering, factors, intake, itemsets, ratings, survey, text
from goldpan.sources.tables import save_table

ANALYSES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (survey, intake, ratings, factors, itemsets, text, clustering)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def run_analysis(
    spark: SparkSession, analysis: str, data_dir: str, output_path: str
) -> DataFrame:
    """Run a predefined analysis over a directory of Parquet tables and write its result as a new table."""
    return save_table(ANALYSES[analysis](spark, data_dir), output_path)
