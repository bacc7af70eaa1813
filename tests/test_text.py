"""Tests for tokenization, term weighting and approximate word counts."""

import random
from collections import Counter

import numpy as np
import pytest

from goldpan.operators import text
from goldpan.sources.schemas import CORPUS_SCHEMA
from tests.brute_force import bag, dense_vectors, topical_texts
from tests.support import assert_rows, get_executed_plan, table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t",
    " a\x0bb\x0cc\r\na ",
    "A a\xa0b a\x1cb\x85  ",
    "\U0001f600 ￮ \0",
]


def test_tokenizer_splits_only_on_ascii_whitespace(spark):
    counts = text.count_terms(table(spark, enumerate(EDGE_CASE_TEXTS), CORPUS_SCHEMA))
    bags = list(enumerate(map(bag, EDGE_CASE_TEXTS)))
    assert_rows(
        counts,
        [
            (doc, term, n, n / words.total())
            for doc, words in bags
            for term, n in words.items()
        ],
    )


def test_counts_all_terms_in_long_document_without_shuffle(spark):
    words = [f"w{n % 100_000}" for n in range(300_001)]
    counts = text.count_terms(table(spark, [(1, " ".join(words))], CORPUS_SCHEMA))
    assert "Exchange" not in get_executed_plan(counts)
    assert_rows(counts.groupBy("n").count(), [(3, 99_999), (4, 1)])


@pytest.mark.parametrize("feature", [text.WORD_COUNTS, text.TFIDF])
def test_vectorizer_matches_brute_force(spark, any_limits, feature):
    rows = topical_texts(1)
    documents = table(spark, rows, CORPUS_SCHEMA)
    vectorizer = text.Vectorizer.fit(documents)
    dense = np.zeros((len(rows), vectorizer.dimension))
    for dense_row, vector in zip(
        dense, sorted(vectorizer.transform(documents, feature).collect()), strict=True
    ):
        dense_row[vector.dims] = vector.weights
    np.testing.assert_allclose(dense, dense_vectors([row[1] for row in rows], feature))


def test_heavy_hitter_estimates_are_within_error_bound(spark):
    rng = random.Random(2)
    texts = [
        " ".join(str(int(50_000 ** rng.random())) for _ in range(300))
        for _ in range(600)
    ] + EDGE_CASE_TEXTS * 200
    exact = Counter(word for document in texts for word in bag(document).elements())
    total = exact.total()
    heavy_hitters = text.find_heavy_hitter_terms(
        table(spark, enumerate(texts), CORPUS_SCHEMA).repartition(5)
    ).collect()
    assert {row.term for row in heavy_hitters} >= {
        term for term, n in exact.items() if n >= 0.001 * total
    }
    for term, estimate, total_tokens in heavy_hitters:
        assert (
            total_tokens == total
            and exact[term] >= 0.0009 * total
            and 0 <= exact[term] - estimate <= 0.0001 * total
        )


def test_corpus_without_tokens_has_no_heavy_hitters(spark):
    assert text.find_heavy_hitter_terms(
        table(spark, enumerate(EDGE_CASE_TEXTS[:3]), CORPUS_SCHEMA)
    ).isEmpty()
