"""Text feature extraction. Documents are rows with a unique key and a ``text`` column; other columns pass through.

A term's TF-IDF weight is its relative frequency in the document times ``ln(N / df)``, with no smoothing or
normalization, which is why Spark's built-in ``IDF`` is not used.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    expr,
    inline,
    inline_outer,
    lit,
    log,
    size,
    try_divide,
)

from goldpan.functions.numeric import round_for_ranking
from goldpan.functions.text import to_bag_of_words, tokens
from goldpan.kernels.terms import count_frequent_terms
from goldpan.plans.lookup import Lookup
from goldpan.plans.ranking import number_rows, top_k
from goldpan.plans.workspace import materialize_with_metrics

# Feature type codes for document vectors.
WORD_COUNTS, TFIDF = "W", "T"


def tokenize(documents: DataFrame) -> DataFrame:
    """Replace ``text`` with a ``tokens`` array."""
    return documents.withColumn("tokens", tokens(col("text"))).drop("text")


def count_terms(documents: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode ``text`` into one row per distinct ``term``, with its count ``n`` and relative frequency ``tf``.

    Documents without tokens are dropped, unless ``keep_empty`` is set, which emits one row with a null term for each.
    """
    passthrough_cols = documents.drop("text").columns
    entries = (inline_outer if keep_empty else inline)(to_bag_of_words("tokens"))
    counts = tokenize(documents).select(
        *passthrough_cols, size("tokens").alias("n_tokens"), entries
    )
    return counts.select(*passthrough_cols, "term", "n", expr("n / n_tokens AS tf"))


def explode_distinct_terms(documents: DataFrame) -> DataFrame:
    """Return one ``term`` row per distinct term in each document."""
    return tokenize(documents).select(explode(array_distinct("tokens")).alias("term"))


def inverse_document_frequency(n_documents: int) -> Column:
    """Compute ``idf`` from the ``df`` column, returning null when the document frequency is zero."""
    return log(try_divide(lit(n_documents), "df")).alias("idf")


def term_statistics(documents: DataFrame) -> DataFrame:
    """Return ``term, n, df, idf``: each term's total count, document frequency and inverse document frequency."""
    terms = (
        count_terms(documents.select("text"))
        .groupBy("term")
        .agg(F.sum("n").alias("n"), count("*").alias("df"))
    )
    return terms.select("*", inverse_document_frequency(documents.count()))


def vocabulary(documents: DataFrame) -> DataFrame:
    """Return the term statistics with a zero-based ``term_id`` assigned in code point order."""
    return number_rows(term_statistics(documents), ["term"], "term_id").select(
        "term", "term_id", "n", "df", "idf"
    )


def document_frequency(documents: DataFrame) -> DataFrame:
    """Count the documents containing each term, returning ``term, df, idf``. Cheaper than ``term_statistics``."""
    doc_counts = (
        explode_distinct_terms(documents).groupBy("term").agg(count("*").alias("df"))
    )
    return doc_counts.select("*", inverse_document_frequency(documents.count()))


def build_idf_lookup(documents: DataFrame) -> Lookup:
    """Build a lookup table of document frequencies and IDF weights, keyed by ``term``."""
    return Lookup.of(document_frequency(documents), matches="df")


def tfidf(documents: DataFrame, idf_lookup: Lookup) -> DataFrame:
    """Explode ``text`` into one row per distinct ``term`` found in ``idf_lookup``, with its TF-IDF ``weight``."""
    terms_with_idf = idf_lookup.select("term", "idf").attach_to(
        count_terms(documents), "term"
    )
    return terms_with_idf.select(
        *documents.drop("text").columns, "term", expr("tf * idf AS weight")
    )


def extract_keywords(documents: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` terms per document by TF-IDF weight as ``doc_id, rank, term, weight``."""
    weights = tfidf(documents, build_idf_lookup(documents))
    top_terms = top_k(
        weights, ["doc_id"], [round_for_ranking(col("weight")).desc(), "term"], n
    )
    return top_terms.select("doc_id", "rank", "term", "weight")


def find_heavy_hitter_terms(
    documents: DataFrame, min_share: float = 0.001, error: float = 0.0001
) -> DataFrame:
    """Return ``term, n_estimate, total_tokens`` for every term that makes up at least ``min_share`` of all tokens.

    Each batch emits only terms whose relative frequency exceeds ``error``, so the long tail is never shuffled.
    Estimates undercount by at most ``error * total_tokens``, and no term below ``min_share - error`` is reported.
    """
    partial_counts = documents.select("text").mapInArrow(
        lambda batches: count_frequent_terms(batches, error), "term string, n bigint"
    )
    counts = partial_counts.groupBy("term").agg(F.sum("n").alias("n_estimate"))
    counts, metrics = materialize_with_metrics(
        counts, tokens=expr("sum(if(term IS NULL, n_estimate, 0))")
    )
    total_tokens = metrics["tokens"] or 0
    heavy_hitters = counts.filter(
        col("term").isNotNull()
        & (col("n_estimate") >= (min_share - error) * total_tokens)
    )
    return heavy_hitters.withColumn("total_tokens", lit(total_tokens).cast("bigint"))


def validate_feature(feature: str) -> None:
    if feature not in (WORD_COUNTS, TFIDF):
        raise ValueError(
            f"Unknown feature {feature!r}; expected {WORD_COUNTS} (word counts) or {TFIDF} (TF-IDF)"
        )


@dataclass(frozen=True)
class Vectorizer:
    """Converts documents to sparse vectors with one dimension per vocabulary term."""

    terms: Lookup

    @classmethod
    def fit(cls, documents: DataFrame) -> Self:
        return cls.of(number_rows(document_frequency(documents), ["term"], "term_id"))

    @classmethod
    def of(cls, terms: DataFrame) -> Self:
        """Build a vectorizer from ``term, term_id, df`` rows. TF-IDF features also require an ``idf`` column."""
        return cls(Lookup.of(terms, matches="df", entries=F.sum("df")))

    @property
    def dimension(self) -> int:
        return self.terms.rows

    @property
    def entries(self) -> int:
        """The total number of sparse vector entries in the corpus that the vocabulary was built from."""
        return self.terms.totals["entries"] or 0

    def transform(self, documents: DataFrame, feature: str) -> DataFrame:
        """Replace ``text`` with a sparse vector: ascending ``dims`` with their raw ``counts`` and ``weights``.

        Out-of-vocabulary terms get no weight but count toward the token total. A document with no vocabulary terms
        maps to the zero vector.
        """
        validate_feature(feature)
        entries = self.terms.attach_to(
            count_terms(documents, keep_empty=True), "term", "left"
        )
        weight_sql = "tf * idf" if feature == TFIDF else "CAST(n AS double)"
        vector = expr(
            f"sort_array(collect_list(if(term_id IS NULL, NULL, struct(term_id, n, {weight_sql} AS weight))))"
        )
        passthrough_cols = documents.drop("text").columns
        return (
            entries.groupBy(*passthrough_cols)
            .agg(vector.alias("vector"))
            .selectExpr(
                *passthrough_cols,
                "vector.term_id AS dims",
                "vector.n AS counts",
                "vector.weight AS weights",
            )
        )
