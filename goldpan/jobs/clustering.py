"""Clustering jobs: JSON reports from text files, topic trees, resumable k-means and incremental model refresh."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit, size

from goldpan.jobs.parameters import pin_parameters
from goldpan.operators.clustering.centroids import Centroids, lookup_by_cluster
from goldpan.operators.clustering.documents import ClusterModel, vectorize_documents
from goldpan.operators.clustering.kmeans import (
    bisect,
    validate_kmeans_params,
    init_centroids,
    kmeans_bisecting,
    kmeans_lloyd,
    kmeans_parallel,
    refine_centroids,
    select_seed_documents,
    iterate_lloyd_steps,
)
from goldpan.operators.clustering.summaries import (
    cluster_report,
    mean_silhouettes,
    silhouettes,
    tree_report,
)
from goldpan.operators.clustering.vectors import Vectors
from goldpan.operators.events import superseding_events
from goldpan.operators.text import (
    TFIDF,
    Vectorizer,
    validate_feature,
    document_frequency,
)
from goldpan.plans.parallelism import prefetch, repartition_if_small
from goldpan.plans.ranking import number_rows
from goldpan.plans.workspace import materialize
from goldpan.sources.readers import read_corpus
from goldpan.sources.schemas import CORPUS_SCHEMA
from goldpan.sources.store import AppendTable, OverwriteTable, TableStore, UpsertTable
from goldpan.sources.tables import single_row_df, save_table, save_tables
from goldpan.sources.writers import validate_report_path, write_cluster_report

# Maps each algorithm code to its display name in the report and its fit function.
ALGORITHMS = {
    "K": ("K-Means", kmeans_parallel),
    "B": ("Bisecting K-Means", kmeans_bisecting),
}


@dataclass(frozen=True)
class ClusteringRun:
    """Result of a clustering job: document assignments (``doc_id, cluster_id, sq_dist``) and cluster summaries."""

    assignments: DataFrame
    clusters: DataFrame


def run_kmeans_report(
    spark: SparkSession,
    input_path: str,
    feature: str,
    k: int,
    iterations: int,
    output_path: str,
    numbered: bool = False,
) -> ClusteringRun:
    """Run Lloyd's algorithm from seed documents on word counts (W) or TF-IDF (T), and write the report."""
    validate_feature(feature)
    documents = read_corpus(spark, input_path, numbered)
    return _run_clustering(
        documents, feature, kmeans_lloyd, k, iterations, "K-Means", output_path
    )


def run_fitted_report(
    spark: SparkSession,
    input_path: str,
    algorithm: str,
    k: int,
    iterations: int,
    output_path: str,
    numbered: bool = False,
) -> ClusteringRun:
    """Run k-means with well-separated seeds (K) or bisecting k-means (B) on TF-IDF, and write the report."""
    if algorithm not in ALGORITHMS:
        raise ValueError(
            f"Unknown algorithm {algorithm!r}; expected K (k-means) or B (bisecting k-means)"
        )
    algorithm_name, fit_fn = ALGORITHMS[algorithm]
    documents = read_corpus(spark, input_path, numbered)
    return _run_clustering(
        documents, TFIDF, fit_fn, k, iterations, algorithm_name, output_path
    )


def write_topic_tree(
    documents: DataFrame, leaves: int, iterations: int, output_path: str
) -> DataFrame:
    """Run bisecting k-means on TF-IDF and write each document's leaf ``path``.

    Returns the size, error and top terms of every tree node.
    """
    vectorizer = Vectorizer.fit(documents)
    assignments = bisect(
        vectorize_documents(documents, vectorizer, TFIDF), leaves, iterations
    )
    save_table(assignments.select("doc_id", "path"), output_path)
    return tree_report(assignments, vectorizer)


def write_silhouettes(
    assignments: DataFrame, dimension: int, output_path: str
) -> DataFrame:
    """Write silhouette scores to the ``documents`` table and their averages to ``means``, and return the former."""
    scores_df = silhouettes(assignments, dimension)
    return save_tables(
        output_path, documents=scores_df, means=mean_silhouettes(scores_df)
    )[0]


class ResumableKMeans:
    """Lloyd's algorithm that checkpoints the centroids after each iteration and resumes from the latest checkpoint.

    Each path holds a single run. Resuming with a different ``k``, vector count or dimension raises an error.
    """

    def __init__(self, spark: SparkSession, path: str):
        trace_table = AppendTable(
            "round_no int, wsse double, n_moved bigint, sizes array<bigint>, origins array<int>"
        )
        centroids_table = OverwriteTable("cluster_id int, dim bigint, weight double")
        self.store = TableStore(
            spark, path, {"centres": centroids_table, "trace": trace_table}
        )

    def run(self, vectors: Vectors, k: int, iterations: int) -> Centroids:
        """Run the remaining iterations and return the final centroids."""
        pin_parameters(
            self.store, k=k, vectors=vectors.rows, dimension=vectors.dimension
        )
        spark = self.store.spark
        n_completed = max(self.store.batches(), default=0)
        centroids = self._centroids_after(n_completed, vectors, k)
        previous_centroids = (
            self._centroids_after(n_completed - 1, vectors, k) if n_completed else None
        )
        with vectors.cached(centroids.joins_vectors) as cached_vectors:
            remaining_steps = islice(
                iterate_lloyd_steps(cached_vectors, centroids, previous_centroids),
                max(0, iterations - n_completed),
            )
            for iteration, step in enumerate(
                prefetch(spark, remaining_steps), n_completed + 1
            ):
                centroids = step.centroids
                metadata = {"sizes": centroids.sizes, "origins": centroids.origins}
                trace_df = single_row_df(
                    spark,
                    round_no=iteration,
                    wsse=step.wsse,
                    n_moved=step.n_moved,
                    **metadata,
                )
                self.store.commit(iteration, centres=centroids.table(), trace=trace_df)
        return centroids

    def trace(self) -> DataFrame:
        """Return ``round_no, n_clusters, wsse, n_moved`` per iteration, measured before the centroid update."""
        return self.store.read("trace").select(
            "round_no", size("sizes").alias("n_clusters"), "wsse", "n_moved"
        )

    def _centroids_after(self, iteration: int, vectors: Vectors, k: int) -> Centroids:
        if iteration == 0:
            return init_centroids(vectors, select_seed_documents(vectors.frame, k))
        trace_row = (
            self.store.read("trace").filter(col("round_no") == iteration).first()
        )
        return Centroids.from_table(
            self.store.read("centres", iteration),
            vectors.dimension,
            trace_row.sizes,
            trace_row.origins,
        )


class ClusteringStore:
    """Stores a corpus with its TF-IDF k-means model and assignments, and updates them as documents change.

    Centroids are keyed by term because the vocabulary changes between batches. Cluster ids are stable, so a cluster
    that becomes empty leaves a gap in the ids. Batch 0 is the initial fit, and each refresh with changes adds a batch.
    """

    def __init__(self, spark: SparkSession, path: str, k: int, iterations: int):
        validate_kmeans_params(k, iterations)
        tables = {
            "documents": UpsertTable(
                f"{CORPUS_SCHEMA}, event_id bigint, posted_at timestamp_ntz", ["doc_id"]
            ),
            "terms": OverwriteTable("term string, df bigint, idf double"),
            "centres": OverwriteTable("cluster_id int, term string, weight double"),
            "numbers": OverwriteTable("cluster_ids array<int>, sizes array<bigint>"),
            "assignments": OverwriteTable(
                "doc_id bigint, cluster_id int, sq_dist double"
            ),
            "clusters": OverwriteTable(
                "cluster_id int, size bigint, error double, terms array<string>"
            ),
        }
        self.store = TableStore(spark, path, tables)
        self.k = k
        self.iterations = iterations
        pin_parameters(self.store, k=k)

    def initialize(self, documents: DataFrame) -> None:
        """Fit and store the initial model using Lloyd's algorithm from seed documents. No-op if a model exists."""
        if not self.store.batches():
            vectorizer = Vectorizer.fit(documents)
            vectors = vectorize_documents(documents, vectorizer, TFIDF)
            upserts_df = documents.selectExpr(
                "doc_id", "text", "NULL AS event_id", "NULL AS posted_at"
            )
            self._commit(
                upserts_df,
                vectorizer,
                vectors,
                kmeans_lloyd(vectors, self.k, self.iterations),
            )

    def refresh(self, events: DataFrame) -> None:
        """Upsert each document's latest event, recompute TF-IDF, and warm-start k-means from the stored centroids.

        Events already applied or superseded by an earlier refresh are ignored. No-op if the model has no centroids.
        """
        store = self.store
        upserts_df = superseding_events(events, store, "documents", "posted_at")
        metadata = store.read("numbers").first()
        if (
            not metadata
            or not metadata.cluster_ids
            or store.next_batch() > 1
            and upserts_df.isEmpty()
        ):
            return
        documents = materialize(
            store.read("documents", pending=upserts_df).select("doc_id", "text")
        )
        centroids_df = store.read("centres")
        # Keep terms that are no longer in the corpus: they still add to distances until the first centroid update.
        terms_df = (
            document_frequency(documents)
            .join(centroids_df.select("term").distinct(), "term", "full")
            .fillna(0)
        )
        vectorizer = Vectorizer.of(number_rows(terms_df, ["term"], "term_id"))
        cluster_position = array_position(
            lit(metadata.cluster_ids), col("cluster_id")
        ).cast("int")
        centroids_df = centroids_df.withColumn("cluster_id", cluster_position)
        centroids_df = vectorizer.terms.select("term", dim="term_id").attach_to(
            centroids_df, "term"
        )
        initial_centroids = Centroids.from_table(
            centroids_df, vectorizer.dimension, metadata.sizes, metadata.cluster_ids
        )
        vectors = vectorize_documents(documents, vectorizer, TFIDF)
        self._commit(
            upserts_df,
            vectorizer,
            vectors,
            refine_centroids(vectors, initial_centroids, self.iterations),
        )

    def compared_with(self, batch: int) -> DataFrame:
        """Compare the current assignments with those as of ``batch``.

        Returns ``doc_id, cluster_before, cluster_id, sq_dist``. ``cluster_before`` is null for documents added later.
        """
        previous_df = self.store.read("assignments", batch).selectExpr(
            "doc_id", "cluster_id AS cluster_before"
        )
        joined_df = self.store.read("assignments").join(previous_df, "doc_id", "left")
        return joined_df.select("doc_id", "cluster_before", "cluster_id", "sq_dist")

    def write_report(self, output_path: str) -> None:
        write_cluster_report(self.store.read("clusters"), "K-Means", output_path)

    def _commit(
        self,
        upserts_df: DataFrame,
        vectorizer: Vectorizer,
        vectors: Vectors,
        centroids: Centroids,
    ) -> None:
        stable_id = lookup_by_cluster(centroids.origins, "int")
        assignments = materialize(
            centroids.assign(vectors.frame)
            .drop("weights")
            .withColumn("cluster_id", stable_id)
        )
        self.store.commit(
            self.store.next_batch(),
            documents=upserts_df,
            terms=vectorizer.terms.frame.filter("df > 0"),
            centres=ClusterModel(vectorizer, TFIDF, centroids)
            .centres()
            .withColumn("cluster_id", stable_id),
            numbers=single_row_df(
                self.store.spark, cluster_ids=centroids.origins, sizes=centroids.sizes
            ),
            assignments=assignments,
            clusters=cluster_report(assignments, vectorizer),
        )


def _run_clustering(
    documents: DataFrame,
    feature: str,
    fit_fn: Callable[[Vectors, int, int], Centroids],
    k: int,
    iterations: int,
    algorithm: str,
    output_path: str,
) -> ClusteringRun:
    validate_kmeans_params(k, iterations)
    validate_report_path(documents.sparkSession, output_path)
    documents = repartition_if_small(documents)
    vectorizer = Vectorizer.fit(documents)
    vectors = vectorize_documents(documents, vectorizer, feature)
    assignments = materialize(
        fit_fn(vectors, k, iterations).assign(vectors.frame).drop("weights")
    )
    clusters = cluster_report(assignments, vectorizer)
    write_cluster_report(clusters, algorithm, output_path)
    return ClusteringRun(
        assignments.select("doc_id", "cluster_id", "sq_dist"), clusters
    )
