"""Document clustering, with a persistable model that assigns new documents to the fitted clusters."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from goldpan.operators.clustering.centroids import Centroids, lookup_by_cluster
from goldpan.operators.clustering.kmeans import DEFAULT_SEED, kmeans_lloyd
from goldpan.operators.clustering.vectors import Vectors
from goldpan.operators.text import Vectorizer
from goldpan.plans.workspace import materialize
from goldpan.sources.tables import single_row_df, save_tables


def vectorize_documents(
    documents: DataFrame, vectorizer: Vectorizer, feature: str
) -> Vectors:
    """Vectorize the documents that ``vectorizer`` was fitted on."""
    return Vectors.of(
        vectorizer.transform(documents, feature),
        vectorizer.dimension,
        vectorizer.entries,
    )


@dataclass(frozen=True)
class ClusterModel:
    """A fitted clustering model: the vocabulary with its IDF weights, the feature type and the centroids."""

    vectorizer: Vectorizer
    feature: str
    centroids: Centroids

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        feature: str,
        k: int,
        iterations: int,
        seed: int = DEFAULT_SEED,
    ) -> Self:
        vectorizer = Vectorizer.fit(documents)
        vectors = vectorize_documents(documents, vectorizer, feature)
        return cls(vectorizer, feature, kmeans_lloyd(vectors, k, iterations, seed))

    def assign(self, documents: DataFrame, key: str = "doc_id") -> DataFrame:
        """Replace ``text`` with the nearest ``cluster_id`` and its squared distance ``sq_dist``."""
        vectors = materialize(
            self.vectorizer.transform(documents, self.feature).drop("counts")
        )
        return self.centroids.assign(vectors, key).drop("dims", "weights")

    def centres(self) -> DataFrame:
        """Return the non-zero centroid weights as ``cluster_id, term, weight, size`` rows."""
        weights_df = self.vectorizer.terms.select("term", dim="term_id").attach_to(
            self.centroids.table(), "dim"
        )
        return weights_df.select(
            "cluster_id",
            "term",
            "weight",
            lookup_by_cluster(self.centroids.sizes).alias("size"),
        )

    def save(self, path: str) -> None:
        terms = self.vectorizer.terms.frame
        sizes = lit(self.centroids.sizes).cast("array<bigint>")
        summary = single_row_df(terms.sparkSession, feature=self.feature, sizes=sizes)
        save_tables(path, terms=terms, centres=self.centroids.table(), summary=summary)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        def read_table(name: str, schema: str) -> DataFrame:
            return spark.read.schema(schema).parquet(f"{path}/{name}")

        feature, sizes = read_table(
            "summary", "feature string, sizes array<bigint>"
        ).first()
        vectorizer = Vectorizer.of(
            read_table("terms", "term string, term_id bigint, df bigint, idf double")
        )
        centroids_df = read_table(
            "centres", "cluster_id int, dim bigint, weight double"
        )
        return cls(
            vectorizer,
            feature,
            Centroids.from_table(centroids_df, vectorizer.dimension, sizes),
        )
