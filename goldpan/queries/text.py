"""Text queries: term statistics, TF-IDF and keywords."""

from pyspark.sql import DataFrame, SparkSession

from goldpan.operators import text
from goldpan.plans.parallelism import repartition_if_small
from goldpan.plans.workspace import new_scratch_path
from goldpan.queries.inputs import reviews
from goldpan.sources.tables import load_table, save_tables
from goldpan.streaming.replay import replay
from goldpan.streaming.reviews import DailyTopTerms, VocabularyUpsert


def corpus_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the review vocabulary with each term's dense index, count, document frequency and IDF."""
    return text.vocabulary(reviews(spark, data_dir))


def document_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each review's term counts and relative term frequencies."""
    return text.count_terms(reviews(spark, data_dir))


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the reviews' sparse TF-IDF features, also saving the IDF table for scoring new documents."""
    documents = reviews(spark, data_dir)
    idf = text.build_idf_lookup(documents)
    weights, _ = save_tables(
        new_scratch_path(spark, "tfidf"),
        weights=text.tfidf(documents, idf),
        idf=idf.frame,
    )
    return weights


def document_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten terms by TF-IDF for each long document."""
    return text.extract_keywords(_load_documents(spark, data_dir), n=10)


def approx_heavy_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate counts of heavy hitters: terms making up at least 0.1% of the long documents' tokens."""
    return text.find_heavy_hitter_terms(
        _load_documents(spark, data_dir), min_share=0.001, error=0.0001
    )


def vocabulary_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's new and edited reviews into the corpus and return the stored term statistics."""
    job = VocabularyUpsert(spark, new_scratch_path(spark, "corpus"))
    job.initialize(reviews(spark, data_dir))
    return replay(load_table(spark, data_dir, "review_feed"), job, clock="logged_at")


def stream_daily_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent terms per day in the review stream, excluding late events."""
    job = DailyTopTerms(spark, new_scratch_path(spark, "daily-terms"))
    return replay(load_table(spark, data_dir, "review_feed"), job, clock="logged_at")


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(load_table(spark, data_dir, "documents"), "doc_id")
