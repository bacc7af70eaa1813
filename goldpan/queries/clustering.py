"""Clustering queries over the review corpus."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from goldpan.jobs.clustering import (
    ResumableKMeans,
    ClusteringStore,
    run_fitted_report,
    run_kmeans_report,
    write_silhouettes,
    write_topic_tree,
)
from goldpan.operators.clustering.centroids import lookup_by_cluster
from goldpan.operators.clustering.documents import ClusterModel, vectorize_documents
from goldpan.operators.clustering.kmeans import (
    init_centroids,
    kmeans_lloyd,
    select_seed_documents,
)
from goldpan.operators.clustering.summaries import (
    cluster_balance,
    distinctive_terms,
    exemplars,
)
from goldpan.operators.clustering.vectors import Vectors
from goldpan.operators.tabular import count_by_key, union_with_label
from goldpan.operators.text import TFIDF, WORD_COUNTS, Vectorizer
from goldpan.plans.parallelism import map_concurrently
from goldpan.plans.workspace import new_scratch_path
from goldpan.queries.inputs import reviews
from goldpan.sources.tables import load_table
from goldpan.sources.writers import write_corpus
from goldpan.streaming.replay import replay
from goldpan.streaming.reviews import OnlineKMeans, ReviewClusters

SEEDED_CLUSTERS = 5
FITTED_CLUSTERS = 8
ITERATIONS = 20
SWEPT_CLUSTER_COUNTS = (2, 5, 8, 12)


def word_count_cluster_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, squared error and top terms of five word-count clusters."""
    corpus_path = _export_corpus_file(spark, data_dir)
    report_path = new_scratch_path(spark, "clusters")
    return run_kmeans_report(
        spark,
        corpus_path,
        WORD_COUNTS,
        SEEDED_CLUSTERS,
        ITERATIONS,
        report_path,
        numbered=True,
    ).clusters


def tfidf_cluster_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, squared error and top terms of five TF-IDF clusters."""
    corpus_path = _export_corpus_file(spark, data_dir)
    report_path = new_scratch_path(spark, "clusters")
    return run_kmeans_report(
        spark,
        corpus_path,
        TFIDF,
        SEEDED_CLUSTERS,
        ITERATIONS,
        report_path,
        numbered=True,
    ).clusters


def fitted_kmeans_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each review to the nearest of eight TF-IDF centroids, fitted by k-means from well-separated seeds."""
    corpus_path = _export_corpus_file(spark, data_dir)
    report_path = new_scratch_path(spark, "clusters")
    return run_fitted_report(
        spark, corpus_path, "K", FITTED_CLUSTERS, ITERATIONS, report_path, numbered=True
    ).assignments


def bisecting_kmeans_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each review to the nearest of eight TF-IDF centroids, fitted by bisecting k-means."""
    corpus_path = _export_corpus_file(spark, data_dir)
    report_path = new_scratch_path(spark, "clusters")
    return run_fitted_report(
        spark, corpus_path, "B", FITTED_CLUSTERS, ITERATIONS, report_path, numbered=True
    ).assignments


def bisecting_cluster_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, squared error and top terms of every node in an eight-leaf topic hierarchy."""
    return write_topic_tree(
        reviews(spark, data_dir),
        FITTED_CLUSTERS,
        ITERATIONS,
        new_scratch_path(spark, "leaves"),
    )


def nearest_centroid_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the initial k-means assignment of each review to the nearest of five TF-IDF seed documents."""
    vectors = _build_vectors(spark, data_dir, TFIDF)
    seeds = select_seed_documents(vectors.frame, SEEDED_CLUSTERS)
    assignments = init_centroids(vectors, seeds).assign(vectors.frame)
    return assignments.select(
        "doc_id",
        "cluster_id",
        lookup_by_cluster(seeds).alias("center_doc_id"),
        "sq_dist",
    )


def kmeans_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the term weights of the stored model's five TF-IDF centroids."""
    return _load_stored_model(spark, data_dir).centres()


def kmeans_round_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-iteration convergence metrics for resumable k-means on word counts."""
    job = ResumableKMeans(spark, new_scratch_path(spark, "kmeans"))
    job.run(_build_vectors(spark, data_dir, WORD_COUNTS), SEEDED_CLUSTERS, ITERATIONS)
    return job.trace()


def cluster_exemplars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five reviews nearest to the centroid and the five farthest from it in each TF-IDF cluster."""
    return exemplars(
        _fit_and_assign_clusters(
            _build_vectors(spark, data_dir, TFIDF), SEEDED_CLUSTERS
        ),
        n=5,
    )


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's silhouette score in the TF-IDF clustering. The mean scores are also saved."""
    vectors = _build_vectors(spark, data_dir, TFIDF)
    return write_silhouettes(
        _fit_and_assign_clusters(vectors, SEEDED_CLUSTERS),
        vectors.dimension,
        new_scratch_path(spark, "silhouettes"),
    )


def cluster_distinctive_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each TF-IDF cluster with ten distinctive terms, since its most frequent ones are mostly common to all."""
    documents = reviews(spark, data_dir)
    vectorizer = Vectorizer.fit(documents)
    return distinctive_terms(
        _fit_and_assign_clusters(
            vectorize_documents(documents, vectorizer, TFIDF), SEEDED_CLUSTERS
        ),
        vectorizer,
    )


def cluster_feature_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate word-count and TF-IDF cluster assignments to show the effect of the feature choice."""
    documents = reviews(spark, data_dir)
    vectorizer = Vectorizer.fit(documents)
    column_by_feature = {WORD_COUNTS: "count_cluster", TFIDF: "tfidf_cluster"}

    def assign_clusters(feature: str) -> DataFrame:
        assignments = _fit_and_assign_clusters(
            vectorize_documents(documents, vectorizer, feature), SEEDED_CLUSTERS
        )
        return assignments.selectExpr(
            "doc_id", f"cluster_id AS {column_by_feature[feature]}"
        )

    count_assignments, tfidf_assignments = map_concurrently(
        spark, assign_clusters, column_by_feature
    )
    return count_by_key(
        count_assignments.join(tfidf_assignments, "doc_id"), *column_by_feature.values()
    )


def cluster_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the WSSE and cluster balance of the TF-IDF clustering for several values of k, to help tune it."""
    vectors = _build_vectors(spark, data_dir, TFIDF)
    with vectors.cached():
        assignments_per_k = map_concurrently(
            spark, partial(_fit_and_assign_clusters, vectors), SWEPT_CLUSTER_COUNTS
        )
    return union_with_label(
        "k", dict(zip(SWEPT_CLUSTER_COUNTS, map(cluster_balance, assignments_per_k)))
    )


def cluster_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare assignments before and after refreshing the stored TF-IDF clustering with new and edited reviews."""
    store = ClusteringStore(
        spark, new_scratch_path(spark, "clustering"), SEEDED_CLUSTERS, ITERATIONS
    )
    store.initialize(reviews(spark, data_dir))
    store.refresh(load_table(spark, data_dir, "review_feed"))
    store.write_report(new_scratch_path(spark, "clusters"))
    return store.compared_with(0)


def stream_review_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each streamed review to its nearest cluster in the stored TF-IDF model."""
    job = ReviewClusters(
        spark, new_scratch_path(spark, "routed"), _load_stored_model(spark, data_dir)
    )
    return replay(load_table(spark, data_dir, "review_feed"), job, clock="logged_at")


def stream_online_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each streamed review to a cluster, updating the word-count centroids with each daily batch."""
    job = OnlineKMeans(spark, new_scratch_path(spark, "online-kmeans"))
    job.initialize(load_table(spark, data_dir, "review_texts"), SEEDED_CLUSTERS)
    return replay(load_table(spark, data_dir, "review_feed"), job, clock="logged_at")


def _export_corpus_file(spark: SparkSession, data_dir: str) -> str:
    path = new_scratch_path(spark, "corpus-file")
    write_corpus(reviews(spark, data_dir), path)
    return path


def _build_vectors(spark: SparkSession, data_dir: str, feature: str) -> Vectors:
    documents = reviews(spark, data_dir)
    return vectorize_documents(documents, Vectorizer.fit(documents), feature)


def _fit_and_assign_clusters(vectors: Vectors, k: int) -> DataFrame:
    return kmeans_lloyd(vectors, k, ITERATIONS).assign(vectors.frame)


def _load_stored_model(spark: SparkSession, data_dir: str) -> ClusterModel:
    path = new_scratch_path(spark, "cluster-model")
    ClusterModel.fit(reviews(spark, data_dir), TFIDF, SEEDED_CLUSTERS, ITERATIONS).save(
        path
    )
    return ClusterModel.load(spark, path)
