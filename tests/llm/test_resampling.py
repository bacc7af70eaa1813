"""Tests for importance resampling against a pure Python reference implementation."""

import hashlib
import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from goldpan.llm.kernels.bitplanes import HashedNgramFeatures, SignedBitPlanes
from goldpan.llm.resampling import SamplingConfig, ImportanceResampler
from tests.llm.support import (
    HUGE_TEXT,
    EDGE_CASE_ROWS,
    documents,
    random_text,
    terms,
    with_conflicting_columns,
)
from tests.support import assert_rows


def features(text, buckets=10_000, order=2):
    words = terms(text)
    ngrams = (
        words[start : start + n]
        for n in range(1, order + 1)
        for start in range(len(words) - n + 1)
    )
    return [zlib.crc32(b" ".join(ngram)) % buckets for ngram in ngrams]


def brute_force(rows, targets, config=SamplingConfig()):
    """Return the expected ``doc_id, n_words, n_features, weight, score, rank`` for each row."""
    doc_features = [features(text) for _, text in rows]
    raw_counts, target_counts = (
        Counter(bucket for buckets in corpus for bucket in buckets)
        for corpus in (doc_features, map(features, targets))
    )
    raw_total = raw_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    log_ratios = {
        b: math.floor(
            1000
            * math.log((target_counts[b] + 1) * raw_total / ((n + 1) * target_total))
        )
        for b, n in raw_counts.items()
    }
    scored = []
    for (doc_id, text), buckets in zip(rows, doc_features):
        weight = sum(map(log_ratios.get, buckets)) // max(1, len(buckets))
        id_hash = int(
            hashlib.sha256(
                f"{config.seed}:{'' if doc_id is None else doc_id}".encode()
            ).hexdigest()[:8],
            16,
        )
        gumbel_noise = math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))
        scored.append(
            [
                doc_id,
                len(terms(text)),
                len(buckets),
                weight,
                weight + gumbel_noise,
                None,
            ]
        )
    eligible = [row for row in scored if row[1] >= config.min_words]
    eligible.sort(key=lambda row: (-row[4], row[0] is not None, row[0] or 0))
    for rank, row in enumerate(eligible[: config.percent * len(eligible) // 100], 1):
        row[5] = rank
    return scored


@pytest.mark.parametrize("order", [1, 2, 4])
def test_combined_checksums_match_crc32_of_joined_ngrams(order):
    texts = [text or "" for _, text in EDGE_CASE_ROWS] + [f"x {'é' * 40_000} y"]
    _, text_indices, buckets = HashedNgramFeatures(2**31 - 1, order)(pa.array(texts))
    expected = [
        (index, bucket)
        for index, text in enumerate(texts)
        for bucket in features(text, 2**31 - 1, order)
    ]
    assert sorted(zip(text_indices.tolist(), buckets.tolist())) == sorted(expected)


@pytest.mark.parametrize(
    ("places", "largest"), [(1, 0), (63, 1), (64, 4096), (10_000, 20_000)]
)
def test_bit_sliced_sums_are_exact(places, largest):
    rng = np.random.default_rng(places)
    values = np.append(rng.integers(-largest, largest + 1, places - 1), -largest)
    row_indices = (rng.zipf(1.3, 50_000) - 1) % 700
    value_indices = (rng.zipf(1.3, 50_000) - 2) % places
    expected = np.zeros(701, np.int64)
    np.add.at(expected, row_indices, values[value_indices])
    assert np.array_equal(
        SignedBitPlanes(values).sums(701, row_indices, value_indices), expected
    )


@pytest.mark.parametrize(
    "draw",
    [
        SamplingConfig(),
        SamplingConfig(percent=100, min_words=0, seed=3),
        SamplingConfig(percent=0),
    ],
)
def test_scores_and_ranks_match_reference_with_edge_cases_and_ties(spark, draw):
    rng = random.Random(3)
    rows = [
        *EDGE_CASE_ROWS,
        *((100 + n, random_text(rng, rng.randrange(60))) for n in range(900)),
        *[(50, random_text(rng, 30))] * 3,
    ]
    targets = [None, "", *(random_text(rng, 40, vocabulary=50) for _ in range(20))]
    docs_df = with_conflicting_columns(documents(spark, rows))
    target_df = with_conflicting_columns(documents(spark, list(enumerate(targets))))
    expected = brute_force(rows, targets, draw)
    assert len({row[4] for row in expected}) < len({row[0] for row in expected})
    assert_rows(
        ImportanceResampler.fit(docs_df, target_df).scores(
            docs_df.repartition(3), draw
        ),
        expected,
    )


def test_resample_preserves_columns_and_favors_rows_similar_to_target(spark):
    rng = random.Random(4)
    texts = [
        " ".join(f"{'ab'[n % 4 == 0]}{rng.randrange(30)}" for _ in range(40))
        for n in range(400)
    ]
    docs_df = with_conflicting_columns(documents(spark, list(enumerate(texts))))
    sampled_df = ImportanceResampler.fit(
        docs_df, documents(spark, list(enumerate(texts[::4] * 5)))
    ).resample(docs_df)
    assert sampled_df.columns == docs_df.columns and sampled_df.count() == 100
    assert sampled_df.filter("doc_id % 4 = 0 AND rank = 'mine'").count() > 80


def test_sample_size_is_exact_when_cutoff_falls_within_duplicates(spark):
    rng = random.Random(5)
    rows = [(n, random_text(rng, 30)) for n in range(40)]
    third_ranked_id = next(
        row[0] for row in brute_force(rows, [text for _, text in rows]) if row[5] == 3
    )
    docs_df = with_conflicting_columns(
        documents(spark, rows + [rows[third_ranked_id]] * 20)
    )
    # With the corpus as its own target, all log ratios are zero, so the duplicates do not change the order.
    sampled_df = ImportanceResampler.fit(docs_df, docs_df).resample(docs_df)
    id_counts = Counter(row.doc_id for row in sampled_df.collect())
    assert (
        sampled_df.columns == docs_df.columns
        and id_counts.total() == 15
        and id_counts[third_ranked_id] == 13
    )


def test_scores_text_longer_than_slice_with_empty_target(spark):
    rows = [(1, HUGE_TEXT), (2, "w1 w2")]
    docs_df = documents(spark, rows)
    assert_rows(
        ImportanceResampler.fit(docs_df, documents(spark, [])).scores(docs_df),
        brute_force(rows, []),
    )


def test_handles_empty_input_and_rejects_invalid_config(spark):
    docs_df = documents(spark, [])
    resampler = ImportanceResampler.fit(docs_df, documents(spark, [(1, "some words")]))
    assert resampler.scores(docs_df).isEmpty() and resampler.resample(docs_df).isEmpty()
    with pytest.raises(ValueError):
        ImportanceResampler.fit(docs_df, docs_df, buckets=0)
    with pytest.raises(ValueError):
        SamplingConfig(percent=101)
