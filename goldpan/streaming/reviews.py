"""Streaming jobs over the review feed: ``event_id, doc_id, text, posted_at, logged_at``."""

from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, greatest, lit, rint, unix_date

from goldpan.operators.clustering.centroids import Centroids, lookup_by_cluster
from goldpan.operators.clustering.documents import ClusterModel
from goldpan.operators.clustering.kmeans import (
    select_seed_documents,
    with_seed_cluster_ids,
)
from goldpan.operators.clustering.vectors import Vectors
from goldpan.operators.events import split_late, superseding_events
from goldpan.operators.tabular import count_by_key
from goldpan.operators.text import (
    WORD_COUNTS,
    Vectorizer,
    explode_distinct_terms,
    inverse_document_frequency,
    count_terms,
)
from goldpan.plans.parallelism import estimate_partitions, prefetch
from goldpan.plans.ranking import number_rows, top_k
from goldpan.plans.workspace import new_scratch_path
from goldpan.sources.schemas import CORPUS_SCHEMA, TABLE_SCHEMAS
from goldpan.sources.store import AppendTable, CounterTable, UpsertTable
from goldpan.streaming.job import StreamJob


class VocabularyUpsert(StreamJob):
    """Upserts documents and maintains term statistics. An edit subtracts the old text's terms, avoiding a recount."""

    tables = {
        "documents": UpsertTable(
            f"{CORPUS_SCHEMA}, event_id bigint, posted_at timestamp_ntz", ["doc_id"]
        ),
        "terms": CounterTable("term string, df bigint, n bigint", ["term"]),
        "totals": CounterTable("n_documents bigint"),
    }

    def initialize(self, documents: DataFrame) -> None:
        """Store the initial corpus, unless it is already stored."""
        self.store.commit(
            0,
            documents=documents.selectExpr(
                "doc_id", "text", "NULL AS event_id", "NULL AS posted_at"
            ),
            terms=_term_stat_deltas(documents.selectExpr("text", "1 AS sign")),
            totals=documents.agg(count("*").alias("n_documents")),
        )

    def changes(self, batch_df: DataFrame) -> dict[str, DataFrame]:
        upserts = superseding_events(batch_df, self.store, "documents", "posted_at")
        return {
            "documents": upserts,
            "terms": _term_stat_deltas(
                upserts.selectExpr("stack(2, text, 1, old.text, -1) AS (text, sign)")
            ),
            "totals": upserts.agg(expr("count_if(old IS NULL) AS n_documents")),
        }

    def result(self) -> DataFrame:
        """Return ``term, df_before, df, n, idf`` for each term in the initial or current corpus."""
        n_documents = (
            self.store.read("totals").agg(F.sum("n_documents")).first()[0] or 0
        )
        initial_terms = self.store.read("terms", as_of=0).selectExpr(
            "term", "df AS df_before"
        )
        terms = (
            self.store.read("terms")
            .join(initial_terms, "term", "left")
            .fillna(0)
            .filter("df > 0 OR df_before > 0")
        )
        return terms.select(
            "term", "df_before", "df", "n", inverse_document_frequency(n_documents)
        )


class DailyTopTerms(StreamJob):
    """Counts terms per ``posted_at`` day. Late and undated events are quarantined in the ``set_aside`` table."""

    tables = {
        "counts": CounterTable(
            "day date, term string, n bigint, n_events bigint", ["day", "term"]
        ),
        "set_aside": AppendTable(f"{TABLE_SCHEMAS['review_feed']}, reason string"),
    }

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.dropDuplicates(["event_id"])

    def changes(self, batch_df: DataFrame) -> dict[str, DataFrame]:
        on_time, quarantined = split_late(batch_df, "posted_at")
        counts = count_terms(on_time.select("day", "text")).groupBy("day", "term")
        return {
            "counts": counts.agg(F.sum("n").alias("n"), count("*").alias("n_events")),
            "set_aside": quarantined,
        }

    def result(self, n: int = 10) -> DataFrame:
        """Return ``day, rank, term, n, n_events`` for each day's ``n`` most frequent terms."""
        top_terms = top_k(self.store.read("counts"), ["day"], [desc("n"), "term"], n)
        return top_terms.select("day", "rank", "term", "n", "n_events")


class ReviewClusters(StreamJob):
    """Deduplicates events and assigns each to the nearest cluster of a fixed model."""

    tables = {
        "clusters": AppendTable(
            "event_id bigint, doc_id bigint, cluster_id int, sq_dist double"
        )
    }

    def __init__(self, spark: SparkSession, path: str, model: ClusterModel):
        super().__init__(spark, path)
        self.model = model

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("event_id", "doc_id", "text").dropDuplicates(["event_id"])

    def changes(self, batch_df: DataFrame) -> dict[str, DataFrame]:
        return {"clusters": self.model.assign(batch_df, key="event_id")}

    def result(self) -> DataFrame:
        return self.store.read("clusters")


class OnlineKMeans(StreamJob):
    """Online k-means over word-count vectors. Events must arrive in ``logged_at`` order.

    Each day's events are assigned to the nearest centroid as of the previous day. Each centroid is then updated to the
    mean of its seed and all its events so far. Centroids are stored as integer term totals, with the cluster size under
    a null term, so a day split across micro-batches yields the same centroids. Each day is committed separately.
    """

    tables = {
        "assignments": AppendTable(
            "event_id bigint, day date, cluster_id int, sq_dist double"
        ),
        "centres": CounterTable(
            "cluster_id int, term string, total bigint", ["cluster_id", "term"]
        ),
    }

    # Store batch number = micro-batch number * _DAYS + day ordinal.
    _DAYS = 10**7

    def initialize(self, documents: DataFrame, k: int) -> None:
        """Store ``k`` seed documents as the initial centroids, unless centroids already exist."""
        seeds = with_seed_cluster_ids(documents, select_seed_documents(documents, k))
        centroids = count_terms(seeds).selectExpr("cluster_id", "term", "n AS total")
        centroids = centroids.union(seeds.selectExpr("cluster_id", "NULL", "1"))
        self.store.commit(
            0, assignments=self.store.read("assignments"), centres=centroids
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.selectExpr(
            "event_id", "CAST(logged_at AS date) AS day", "text"
        ).dropDuplicates(["event_id"])

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        committed = self.store.batches()
        if not committed:
            raise RuntimeError("There are no centres yet: call initialize first")
        # Out-of-order events count toward the most recently committed day.
        ordinal = greatest(
            unix_date("day") + date(1970, 1, 1).toordinal(),
            lit(committed[-1] % self._DAYS),
        )
        batch_df = batch_df.withColumn(
            "number", ordinal.cast("bigint") + batch * self._DAYS
        )
        daily_changes = self._assigned_days(
            batch_df.filter(col("number") > committed[-1]), committed
        )
        for store_batch, changes in prefetch(self.spark, daily_changes):
            self.store.commit(store_batch, **changes)

    def result(self) -> DataFrame:
        return self.store.read("assignments")

    def _assigned_days(
        self, events: DataFrame, committed: list[int]
    ) -> Iterator[tuple[int, dict[str, DataFrame]]]:
        """Yield each day's store batch number and table changes, in order."""
        event_counts = dict(count_by_key(events, "number").collect())
        if not event_counts:
            return
        vectorizer = self._vectorizer(events)
        vectors_path = new_scratch_path(self.spark, "days")
        vectors = (
            vectorizer.transform(events, WORD_COUNTS)
            .withColumnRenamed("event_id", "doc_id")
            .drop("counts")
        )
        vectors.write.partitionBy("number").parquet(vectors_path)

        running_centroids = prev_day_centroids = self._centroids(
            vectorizer, committed[-1]
        )
        prior_day_batches = [
            batch
            for batch in committed
            if batch % self._DAYS < min(event_counts) % self._DAYS
        ]
        if prior_day_batches != committed:
            prev_day_centroids = self._centroids(vectorizer, prior_day_batches[-1])
        reader = self.spark.read.schema(vectors.drop("number").schema)
        for batch, n_events in sorted(event_counts.items()):
            n_partitions = estimate_partitions(
                self.spark, vectorizer.entries * n_events / sum(event_counts.values())
            )
            day_df = reader.parquet(f"{vectors_path}/number={batch}").coalesce(
                n_partitions
            )
            day_means = prev_day_centroids.step(
                Vectors(day_df, vectorizer.dimension, n_events, n_partitions)
            ).centroids
            assignments = prev_day_centroids.assign(day_df).withColumnRenamed(
                "doc_id", "event_id"
            )
            yield batch, {
                "assignments": assignments,
                "centres": self._totals(vectorizer, day_means),
            }
            running_centroids = prev_day_centroids = running_centroids.pooled_with(
                day_means
            )

    def _vectorizer(self, events: DataFrame) -> Vectorizer:
        """Build a vectorizer whose vocabulary covers the stored centroids and this batch."""
        terms = explode_distinct_terms(events).union(
            self.store.read("centres").select("term")
        )
        terms = terms.dropna().groupBy("term").agg(count("*").alias("df"))
        return Vectorizer.of(number_rows(terms, ["term"], "term_id"))

    def _centroids(self, vectorizer: Vectorizer, as_of: int) -> Centroids:
        totals = self.store.read("centres", as_of)
        sizes = [row.total for row in sorted(totals.filter("term IS NULL").collect())]
        entries = vectorizer.terms.select("term", dim="term_id").attach_to(
            totals, "term"
        )
        entries = entries.withColumn("weight", col("total") / lookup_by_cluster(sizes))
        return Centroids.from_table(entries, vectorizer.dimension, sizes)

    def _totals(self, vectorizer: Vectorizer, centroids: Centroids) -> DataFrame:
        """Convert ``centroids`` to their stored form, term totals and cluster sizes. The inverse of ``_centroids``."""
        means = vectorizer.terms.select("term", dim="term_id").attach_to(
            centroids.table(), "dim"
        )
        size_rows = self.spark.range(1, centroids.k + 1, numPartitions=1).selectExpr(
            "CAST(id AS int)", "NULL", "1D"
        )
        entries = means.select("cluster_id", "term", "weight").union(size_rows)
        total = rint(col("weight") * lookup_by_cluster(centroids.sizes)).cast("bigint")
        return entries.select(
            lookup_by_cluster(centroids.origins, "int").alias("cluster_id"),
            "term",
            total.alias("total"),
        )


def _term_stat_deltas(texts: DataFrame) -> DataFrame:
    """Return the changes in term statistics from adding (``sign`` 1) or removing (``sign`` -1) each ``text``."""
    return (
        count_terms(texts)
        .groupBy("term")
        .agg(F.sum("sign").alias("df"), expr("sum(sign * n) AS n"))
    )
