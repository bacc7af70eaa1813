import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from goldpan.llm.kernels.ngrams import CLASS_BITS, ButterflyNetwork
from goldpan.llm.lm_scoring import InterpolatedModel
from goldpan.plans.limits import MAX_TASK_ROWS
from tests.llm.support import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.support import assert_rows, get_executed_plan, settings, shuffled


def extract_ngrams(text, order):
    tokens = [None] * (order - 1) + (text or "").encode().lower().split() + [b""]
    return [
        tuple(tokens[start : start + order]) for start in range(len(tokens) - order + 1)
    ]


class NgramCounts:
    def __init__(self, texts, order):
        ngrams = [
            ngram[start:]
            for text in texts
            for ngram in extract_ngrams(text, order)
            for start in range(order)
        ]
        self.grams = Counter(ngrams)
        self.contexts = Counter(ngram[:-1] for ngram in ngrams)
        self.vocabulary = sum(len(ngram) == 1 for ngram in self.grams)

    def estimates(self, ngram, excluded_counts):
        suffixes = [ngram[-length:] for length in range(1, len(ngram) + 1)]
        context_counts = [
            self.contexts[suffix[:-1]] - excluded_counts.contexts[suffix[:-1]]
            for suffix in suffixes
        ]
        bucket = sum(
            count.bit_length() << CLASS_BITS * i
            for i, count in enumerate(context_counts[1:])
        )
        probabilities = [
            (self.grams[suffix] - excluded_counts.grams[suffix]) / max(1, count)
            for suffix, count in zip(suffixes, context_counts)
        ]
        return (
            bucket,
            [1 / (self.vocabulary + 1), *probabilities],
            [1, *(count > 0 for count in context_counts)],
        )


def markov_chain_rows(num_docs):
    """Generate (doc_id, text) rows from a noisy second-order Markov chain."""
    rng = random.Random(15)
    for doc_id in range(100, 100 + num_docs):
        words = [rng.randrange(8), rng.randrange(8)]
        for _ in range(40):
            words.append(
                (words[-1] + 3 * words[-2]) % 8
                if rng.random() < 0.8
                else rng.randrange(40)
            )
        yield doc_id, " ".join(f"T{word}" for word in words)


def reference_score(model, counts, excluded_counts, ngrams):
    score = 0.0
    for bucket, estimates, valid_mask in (
        counts.estimates(ngram, excluded_counts) for ngram in ngrams
    ):
        weights = model.weights.get(bucket) or [
            is_valid / sum(valid_mask) for is_valid in valid_mask
        ]
        assert math.isclose(
            sum(weight * is_valid for weight, is_valid in zip(weights, valid_mask)), 1
        )
        score += math.log10(
            sum(weight * estimate for weight, estimate in zip(weights, estimates))
        )
    return score


@pytest.mark.parametrize("order, fan_out, hops", [(1, 512, 1), (3, 512, 1), (2, 2, 3)])
def test_scores_match_reference_implementation(spark, order, fan_out, hops):
    rows = [*EDGE_CASE_ROWS, *markov_chain_rows(60)]
    held_out = {doc_id for doc_id, _ in rows if doc_id is not None and doc_id % 3 == 0}
    with settings(spark, {"spark.sql.shuffle.partitions": 5}):
        model = InterpolatedModel(
            with_conflicting_columns(documents(spark, rows)),
            expr("doc_id % 3 = 0"),
            order,
            2000,
            fan_out,
        )
    assert model.network.hops == hops
    counts = NgramCounts(
        [text for doc_id, text in rows if doc_id not in held_out], order
    )
    empty_counts = NgramCounts([], order)
    total_tokens, expected = counts.contexts[()], []
    for doc_id, text in rows:
        unigram_counts = [counts.grams[ngram] for ngram in extract_ngrams(text, 1)]
        doc_counts = empty_counts if doc_id in held_out else NgramCounts([text], order)
        scores = [
            reference_score(model, counts, excluded, extract_ngrams(text, order))
            for excluded in (empty_counts, doc_counts)
        ]
        base_score = sum(
            math.log10((count + 1) / (total_tokens + counts.vocabulary + 1))
            for count in unigram_counts
        )
        expected.append(
            (
                doc_id,
                doc_id in held_out,
                len(unigram_counts),
                sum(map(bool, unigram_counts)),
                total_tokens,
                base_score,
                *scores,
            )
        )
    assert_rows(model.scores(), expected)
    assert get_executed_plan(model.scores()).count(
        "Exchange"
    ) == 2 and "hashpartitioning" not in get_executed_plan(model.scores())


def test_weights_match_exact_em_and_outperform_unigram_baseline(spark):
    rows = list(markov_chain_rows(200))
    model = InterpolatedModel(documents(spark, rows), col("doc_id") >= 270)
    train_texts = [text for _, text in rows[:170]]
    counts = NgramCounts(train_texts, 3)
    estimates_by_bucket = defaultdict(list)
    for text in train_texts:
        doc_counts = NgramCounts([text], 3)
        for bucket, estimates, valid_mask in (
            counts.estimates(ngram, doc_counts) for ngram in extract_ngrams(text, 3)
        ):
            estimates_by_bucket[bucket, tuple(valid_mask)].append(estimates)
    assert len(estimates_by_bucket) == len(model.weights)
    for (bucket, valid_mask), estimates in estimates_by_bucket.items():
        weights = np.array(valid_mask, float)
        estimates = np.array(estimates)
        for _ in range(200):
            weights = (estimates * weights / (estimates @ weights)[:, None]).sum(
                axis=0
            ) + valid_mask
        np.testing.assert_allclose(
            model.weights[bucket], weights / weights.sum(), atol=0.02
        )
    base_score, score = (
        model.scores()
        .filter("held_out")
        .agg(F.sum("base_score"), F.sum("score"))
        .first()
    )
    assert score > 0.7 * base_score
    train_means, held_out_means = sorted(
        model.scores().groupBy("held_out").avg("score", "deleted_score").collect()
    )
    assert (
        abs(train_means[2] - held_out_means[2])
        < abs(train_means[1] - held_out_means[1]) / 3
    )


def test_shuffled_rows_scale_linearly_with_corpus_size(spark):
    shuffled_rows_per_doc = []
    for num_docs in (25, 50, 100):
        docs = documents(spark, list(markov_chain_rows(num_docs)))
        # Force one block and at least one shard per document.
        with settings(spark, {MAX_TASK_ROWS: 86}), shuffled(spark) as shuffle_metrics:
            network = InterpolatedModel(
                docs, order=1, block_bytes=1, fan_out=10
            ).network
        assert network.shards >= num_docs and network.hops == 2
        shuffled_rows_per_doc.append(shuffle_metrics["rows"] / num_docs)
    # Each hop shuffles a request and a reply. With all-to-all routing, each block would send num_docs messages.
    assert (
        max(shuffled_rows_per_doc) <= 2 * 2 * 10 and shuffled_rows_per_doc[-1] < 100 / 3
    )


@pytest.mark.parametrize(
    "shards, network",
    [(1, (1, 1)), (512, (512, 1)), (513, (23, 2)), (26_000_000, (297, 3))],
)
def test_network_minimizes_hops_within_fan_out_limit(shards, network):
    assert ButterflyNetwork.of(shards, 512) == network


def test_empty_training_set_and_empty_corpus(spark):
    untrained = InterpolatedModel(
        documents(spark, [(1, "a b")]), held_out=True, order=2
    )
    assert_rows(untrained.scores(), [(1, True, 3, 0, 0, 0.0, 0.0, 0.0)])
    assert_rows(InterpolatedModel(documents(spark, []), order=2).scores(), [])
