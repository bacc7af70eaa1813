"""Input loaders shared by the query modules."""

from pyspark.sql import DataFrame, SparkSession

from goldpan.operators.ratings import PAIR_KEY
from goldpan.operators.ratings.validation import filter_valid_ratings
from goldpan.plans.parallelism import map_concurrently, repartition_if_small
from goldpan.plans.workspace import new_scratch_path
from goldpan.sources.tables import load_table
from goldpan.sources.writers import write_csv


def load_training_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_ratings(load_table(spark, data_dir, "ratings_train"))


def load_test_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_ratings(load_table(spark, data_dir, "ratings_test"))


def load_feed_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_ratings(load_table(spark, data_dir, "rating_feed"))


def export_rating_files(spark: SparkSession, data_dir: str) -> list[str]:
    """Export the raw training and test tables as CSV and return their paths."""

    def export_table(table: str) -> str:
        path = new_scratch_path(spark, table)
        write_csv(
            repartition_if_small(load_table(spark, data_dir, table), *PAIR_KEY),
            path,
            header=True,
        )
        return path

    return map_concurrently(spark, export_table, ["ratings_train", "ratings_test"])


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(load_table(spark, data_dir, "review_texts"), "doc_id")
