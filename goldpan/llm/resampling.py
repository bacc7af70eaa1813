"""Sample documents similar to a target dataset by importance resampling on hashed n-grams (Xie et al., 2023).

The corpus and the target each define a distribution over hash buckets. A bucket's gain is its target-to-corpus log
ratio in thousandths, and a document's weight is the mean gain of its features, summed exactly using bit planes. Adding
Gumbel noise makes the top scores a sample without replacement. The text is scanned twice and never shuffled.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    count,
    count_if,
    desc,
    expr,
    floor,
    lit,
    log,
    monotonically_increasing_id,
    sha2,
    struct,
    substring,
    when,
)

from goldpan.llm.execution import (
    join_to_documents,
    make_batch_udf,
    map_batches,
    row_key,
    temp_column_name,
    sanitize_text,
)
from goldpan.llm.kernels.bitplanes import HashedNgramFeatures, ImportanceScorer
from goldpan.plans.parallelism import map_concurrently
from goldpan.plans.ranking import number_rows
from goldpan.plans.workspace import materialize, materialize_with_metrics

# Fixed-point scale: gains, weights and scores are integers in units of 1 / SCALE nats.
SCALE = 1000

# Caps the size of the collected counts and the broadcast gains.
MAX_BUCKETS = 1 << 20


@dataclass(frozen=True)
class SamplingConfig:
    """Settings for sampling ``percent`` of the documents with at least ``min_words`` words, rounded down."""

    percent: int = 25
    min_words: int = 20
    seed: int = 7

    def __post_init__(self) -> None:
        if not 0 <= self.percent <= 100:
            raise ValueError(
                f"The percentage must be from 0 to 100, got {self.percent}"
            )

    def noise(self) -> Column:
        """Return Gumbel noise derived from the SHA-256 of ``<seed>:<doc_id>``, so it is reproducible on any system."""
        hash_input = concat(lit(f"{self.seed}:"), sanitize_text("doc_id"))
        uniform = (
            conv(substring(sha2(hash_input, 256), 1, 8), 16, 10).cast("double") + 0.5
        ) / 2.0**32
        return floor(-SCALE * log(-log(uniform)))


@dataclass(frozen=True)
class ImportanceResampler:
    """Scores and samples documents using per-bucket ``gains`` for hashed n-grams of 1 to ``order`` words.

    Words are runs of ASCII letters (lowercased), digits and non-ASCII characters. A null or empty text has no features
    and a weight of 0. Texts are scored without truncation, using about 40 bytes of memory per input byte. Duplicate
    rows are all counted, a null id gets the same noise as an empty one, and other columns are ignored. Empty input
    returns no rows; an empty target or corpus is treated as a uniform distribution.
    """

    gains: np.ndarray
    order: int = 2

    @classmethod
    def fit(
        cls, docs: DataFrame, target: DataFrame, buckets: int = 10_000, order: int = 2
    ) -> Self:
        """Fit the gains from the ``text`` feature counts of both tables, with add-one smoothing."""
        if not 1 <= buckets <= MAX_BUCKETS or order < 1:
            raise ValueError(
                f"There must be 1 to {MAX_BUCKETS} buckets and an order of at least 1"
            )
        features = HashedNgramFeatures(buckets, order)
        corpus_counts, target_counts = map_concurrently(
            docs.sparkSession,
            lambda df: _compute_smoothed_counts(df, features),
            [docs, target],
        )
        ratios = (
            target_counts
            * float(corpus_counts.sum())
            / (corpus_counts * float(target_counts.sum()))
        )
        return cls(
            np.array(
                [math.floor(SCALE * math.log(ratio)) for ratio in ratios], np.int64
            ),
            order,
        )

    def scores(
        self, docs: DataFrame, config: SamplingConfig = SamplingConfig()
    ) -> DataFrame:
        """Return ``doc_id, n_words, n_features, weight, score`` for all rows, and a 1-based ``rank`` for sampled rows.

        Ties are broken by ascending id, nulls first, and then by text hash.
        """
        return self._ranked(docs, config).drop("key")

    def resample(
        self, docs: DataFrame, config: SamplingConfig = SamplingConfig()
    ) -> DataFrame:
        """Return the sampled rows with all their columns. The row count equals the number ranked by ``scores``.

        Rows with the same id and text have adjacent ranks. If the cutoff falls among them, an arbitrary subset is kept.
        """
        keys = (
            self._ranked(docs, config)
            .groupBy("key")
            .agg(count("rank").alias("drawn"), count("*").alias("copies"))
        )
        keys, cutoff_metrics = materialize_with_metrics(
            keys.filter("drawn > 0"), drawn=expr("max(if(drawn < copies, drawn, 0))")
        )
        fully_sampled_df = join_to_documents(
            docs,
            keys.filter("drawn = copies").select("key"),
            temp_column_name("drawn"),
            "semi",
        )
        if not cutoff_metrics["drawn"]:
            return fully_sampled_df
        tied_df = join_to_documents(
            docs,
            keys.filter("drawn < copies").select("key"),
            temp_column_name("tied"),
            "semi",
        )
        return fully_sampled_df.union(
            _distributed_limit(tied_df, cutoff_metrics["drawn"])
        )

    def _ranked(self, docs: DataFrame, config: SamplingConfig) -> DataFrame:
        return_type = "struct<n_words: long, n_features: long, weight: long>"
        weight_udf = make_batch_udf(
            docs.sparkSession, return_type, ImportanceScorer, self.gains, self.order
        )
        weighted_df = docs.select(
            "doc_id",
            row_key().alias("key"),
            weight_udf(sanitize_text()).alias("weighed"),
        )
        scored_df = weighted_df.select("doc_id", "key", "weighed.*").withColumn(
            "score", col("weight") + config.noise()
        )
        is_eligible = col("n_words") >= config.min_words
        scored_df, metrics = materialize_with_metrics(
            scored_df, eligible=count_if(is_eligible)
        )
        ranked_df = number_rows(
            scored_df.filter(is_eligible), [desc("score"), "key"], "rank", start=1
        )
        is_sampled = col("rank") <= config.percent * metrics["eligible"] // 100
        ranked_df = ranked_df.withColumn("rank", when(is_sampled, col("rank")))
        return ranked_df.unionByName(
            scored_df.filter(~is_eligible), allowMissingColumns=True
        )


def _distributed_limit(df: DataFrame, n_rows: int) -> DataFrame:
    """Return up to ``n_rows`` rows. A plain ``limit`` would send them all through a single task."""
    indexed_df = materialize(
        df.select(
            struct("*").alias("row"), monotonically_increasing_id().alias("place")
        )
    )
    return (
        number_rows(indexed_df, ["place"], "number")
        .filter(col("number") < n_rows)
        .select("row.*")
    )


def _compute_smoothed_counts(
    df: DataFrame, features: HashedNgramFeatures
) -> np.ndarray:
    """Count features per bucket with add-one smoothing. Each task pre-aggregates, emitting each bucket only once."""
    partial_counts = map_batches(
        df.select(sanitize_text().alias("text")), features.totals, "bucket long, n long"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.ones(features.buckets, np.int64)
    counts[totals["bucket"].to_numpy()] += totals["n"].to_numpy()
    return counts
