"""File ingestion queries and pre-run data quality checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from goldpan.jobs.ingest import LOADERS, Loader
from goldpan.operators.profiling import profile_key_skew
from goldpan.operators.ratings.validation import audit_split
from goldpan.plans.workspace import new_scratch_path
from goldpan.sources.tables import load_table

# Maps each grouping or join key used by the jobs to its source table.
GROUPING_KEYS = {
    "country": "survey_responses",
    "user_id": "ratings_train",
    "item_id": "ratings_train",
    "basket_id": "basket_pairs",
    "item": "basket_pairs",
}


def survey_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingestion status of each uploaded survey line after validating its structure and file header."""
    loader = _ingest_uploads(spark, data_dir, "survey")
    return loader.outcomes(
        "respondent", "country", "salary", "salary_type", "n_answered"
    )


def rating_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingestion status of each uploaded rating line: parsed rating, header or rejected."""
    return _ingest_uploads(spark, data_dir, "ratings").outcomes(
        "user_id", "item_id", "rating"
    )


def basket_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingestion status of each uploaded basket line: new pair, duplicate or rejected."""
    return _ingest_uploads(spark, data_dir, "baskets").outcomes("basket_id", "item")


def corpus_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the uploaded reviews as a corpus, assigning document IDs in file and line order."""
    records = _ingest_uploads(spark, data_dir, "reviews").records()
    return records.select("doc_id", "file_name", "line_no", "text", "n_tokens")


def rating_split_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the ratings for rejected rows, duplicate and conflicting pairs, and train/test leakage."""
    return audit_split(
        load_table(spark, data_dir, "ratings_train"),
        load_table(spark, data_dir, "ratings_test"),
    )


def key_skew_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the skew of every grouping and join key, to size a run before starting it."""
    return profile_key_skew(
        {
            key: load_table(spark, data_dir, table)
            for key, table in GROUPING_KEYS.items()
        }
    )


def _ingest_uploads(spark: SparkSession, data_dir: str, dataset: str) -> Loader:
    loader = LOADERS[dataset](spark, new_scratch_path(spark, dataset))
    loader.load(
        load_table(spark, data_dir, "upload_lines").filter(col("dataset") == dataset)
    )
    return loader
