"""Language identification using unigram models over a shared public vocabulary, marginalized over all segmentations."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    get,
    lit,
    pmod,
    xxhash64,
)

from goldpan.llm.execution import (
    make_batch_udf,
    map_batches,
    broadcast_per_worker,
    temp_column_name,
    sanitize_text,
)
from goldpan.llm.kernels.lattice import (
    LanguageClassifier,
    PieceTrie,
    count_pieces,
    count_words,
)
from goldpan.llm.sentence_pieces import read_vocabulary
from goldpan.plans.workspace import materialize

UNDETERMINED = "und"

# Caps the size of the model, which is collected and broadcast: 64 MB for a 32,000-piece vocabulary.
MAX_LANGUAGES = 250

# Additive smoothing for the expected counts, so every piece has a nonzero probability in every language.
SMOOTHING = 0.01


@dataclass(frozen=True)
class LanguageIdentifier:
    """Unigram language identification model.

    ``log_probabilities`` has one column per language, one row per piece, and a final row for unknown characters.
    """

    pieces: Sequence[str]
    languages: Sequence[str]
    log_probabilities: np.ndarray

    @classmethod
    def fit(
        cls,
        labeled_df: DataFrame,
        model_path: str,
        sample_size: int = 10_000,
        iterations: int = 3,
    ) -> Self:
        """Fit a distribution over a SentencePiece vocabulary for each language, using ``text`` and ``lang``.

        Expectation-maximization starts from a uniform distribution and runs on each language's distinct words.
        Languages with more than ``sample_size`` rows are downsampled to about that size by a hash of id and text.
        Rows with a null language or no letters are ignored; if no rows remain, the model has no languages.
        Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` distinct labels.
        """
        spark = labeled_df.sparkSession
        pieces = list(read_vocabulary(model_path).ids)
        labeled_df = labeled_df.select(
            "doc_id", col("lang").cast("string"), sanitize_text().alias("text")
        )
        labeled_df = labeled_df.filter(col("lang").isNotNull() & _has_letter())
        lang_counts = (
            labeled_df.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
        )
        if len(lang_counts) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
        languages = [language for language, _ in lang_counts]
        model = _to_log_probabilities(np.zeros((len(pieces) + 1, len(languages))))
        if not languages:
            return cls(pieces, languages, model)

        lang_index = (array_position(lit(languages), col("lang")) - 1).cast("int")
        hash_bucket = pmod(
            xxhash64("doc_id", "text"),
            get(lit([size for _, size in lang_counts]), lang_index),
        )
        sample_df = labeled_df.filter(hash_bucket < sample_size).select(
            lang_index.alias("language"), "text"
        )
        word_counts = map_batches(
            sample_df, count_words, "language int, word string, n long"
        )
        word_counts = word_counts.repartition(
            spark.sparkContext.defaultParallelism, "language", "word"
        )
        word_counts = materialize(
            word_counts.groupBy("language", "word").agg(F.sum("n").alias("n"))
        )
        trie = broadcast_per_worker(spark, PieceTrie, pieces)
        for _ in range(iterations):
            model = _run_em_step(word_counts, trie, model)
        return cls(pieces, languages, model)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and its probability ``score`` for each row, based only on its full text.

        Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model has no languages.
        Ties go to the language that sorts first. Null and duplicate ids are allowed, and other columns are ignored.
        Empty input returns no rows. Texts of any length are scored exactly, in linear time and memory.
        """
        return docs.select("doc_id", self._prediction(docs).alias("prediction")).select(
            "doc_id", "prediction.*"
        )

    def keep_identified(
        self,
        docs: DataFrame,
        min_score: float = 0.5,
        only: Sequence[str] | None = None,
        fill_in: str | None = None,
    ) -> DataFrame:
        """Filter to rows predicted as a known language (or one of ``only``) with a score of at least ``min_score``.

        Rows are unchanged, except that nulls in the ``fill_in`` column are replaced with the predicted language.
        If the model has no languages, only texts without letters are dropped.
        """
        if not self.languages:
            return docs.filter(_has_letter())
        prediction_col = temp_column_name("prediction")
        allowed_languages = set(self.languages if only is None else only) - {
            UNDETERMINED
        }
        is_allowed = col(prediction_col)["lang_pred"].isin(sorted(allowed_languages))
        predictions = docs.withColumn(prediction_col, self._prediction(docs))
        if fill_in:
            predictions = predictions.withColumn(
                fill_in, coalesce(fill_in, col(prediction_col)["lang_pred"])
            )
        return predictions.filter(
            is_allowed & (col(prediction_col)["score"] >= min_score)
        ).drop(prediction_col)

    def _prediction(self, docs: DataFrame) -> Column:
        model_args = self.pieces, self.languages, self.log_probabilities, UNDETERMINED
        return make_batch_udf(
            docs.sparkSession,
            "lang_pred string, score double",
            LanguageClassifier,
            *model_args,
        )(sanitize_text())


def _run_em_step(
    word_counts: DataFrame, trie: Broadcast, model: np.ndarray
) -> np.ndarray:
    broadcast_model = word_counts.sparkSession.sparkContext.broadcast(model)
    expected_counts = word_counts.mapInArrow(
        lambda batches: count_pieces(trie.value, broadcast_model.value, batches),
        "language int, piece long, n double",
    )
    piece, language, n = (
        column.to_numpy()
        for column in expected_counts.groupBy("piece", "language").sum("n").toArrow()
    )
    counts = np.zeros_like(model)
    counts[piece, language] = n
    return _to_log_probabilities(counts)


def _to_log_probabilities(counts: np.ndarray) -> np.ndarray:
    return np.log(counts + SMOOTHING) - np.log((counts + SMOOTHING).sum(axis=0))


def _has_letter() -> Column:
    return sanitize_text().rlike(r"\p{L}")
