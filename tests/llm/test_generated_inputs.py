"""Property-based tests of the packing, resampling and search kernels against pure Python references."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from goldpan.llm.kernels.bins import pack_documents
from goldpan.llm.kernels.bitplanes import ImportanceScorer
from goldpan.llm.kernels.masks import Bm25, QueryBatch, Searcher, index_blocks
from goldpan.llm.kernels.words import sizes_to_offsets
from tests.llm.support import terms
from tests.llm.test_resampling import features
from tests.llm.test_search import brute_force

deterministic_settings = settings(derandomize=True, database=None, deadline=None)

FRAGMENTS = st.sampled_from(
    [
        "a",
        "B",
        "b",
        "cd",
        "7",
        "É",
        "語",
        "x" * 63,
        " ",
        " ",
        " ",
        "_",
        "\x00",
        "\n",
        "." * 70,
    ]
)
TEXTS = st.lists(
    st.lists(FRAGMENTS | st.text(max_size=2), max_size=25).map("".join),
    min_size=1,
    max_size=12,
)


@deterministic_settings
@given(
    st.lists(st.integers(1, 50), min_size=1, max_size=40),
    st.integers(1, 17),
    st.sampled_from([0, 0.005, 0.3]),
)
def test_packs_each_token_once_within_padding_limit(lengths, capacity, max_padding):
    doc_offsets = sizes_to_offsets(np.array(lengths))
    bounds, sequence_ids, offsets = pack_documents(doc_offsets, capacity, max_padding)
    sizes = np.diff(bounds)
    num_sequences = len(set(sequence_ids))
    assert (
        set(doc_offsets) <= set(bounds)
        and bounds[-1] == sum(lengths)
        and sizes.min() > 0
    )
    for sequence_id in set(sequence_ids):
        pieces = zip(
            offsets[sequence_ids == sequence_id], sizes[sequence_ids == sequence_id]
        )
        positions = sorted(
            position
            for start, size in pieces
            for position in range(start, start + size)
        )
        assert positions == list(range(len(positions))) and len(positions) <= capacity
    assert (
        num_sequences == math.ceil(sum(lengths) / capacity)
        or 1 - sum(lengths) / (num_sequences * capacity) <= max_padding + 1e-12
    )


@deterministic_settings
@given(
    TEXTS,
    st.lists(st.integers(-(2**15), 2**15), min_size=1, max_size=130),
    st.integers(1, 3),
)
def test_importance_weight_is_floored_mean_of_bucket_weights(
    texts, bucket_weights, order
):
    hashed_features = [features(text, len(bucket_weights), order) for text in texts]
    expected_weights = [
        sum(bucket_weights[bucket] for bucket in buckets) // max(1, len(buckets))
        for buckets in hashed_features
    ]
    scored = ImportanceScorer(np.array(bucket_weights), order)(pa.array(texts))
    assert scored.field("n_features").to_pylist() == list(map(len, hashed_features))
    assert scored.field("weight").to_pylist() == expected_weights


@deterministic_settings
@given(TEXTS, TEXTS, st.integers(1, 4), st.integers(0, 4))
def test_search_returns_top_k_documents_meeting_min_score(
    texts, query_texts, k, threshold_rank
):
    rows = [(-i, text) for i, text in enumerate(texts * 2)]
    queries = QueryBatch(pa.array(query_texts))
    tokenized_docs = list(filter(None, (terms(text) for _, text in rows)))
    doc_freqs = Counter(
        term.decode() for doc_terms in tokenized_docs for term in set(doc_terms)
    )
    idf_ratios = [
        (2 * len(tokenized_docs) + 2) / (2 * doc_freqs[term] + 1)
        for term in queries.vocabulary.to_pylist()
    ]
    weights = np.array(
        [math.floor(1000 * math.log(ratio)) for ratio in idf_ratios], np.int64
    )
    rankings = list(brute_force(rows, list(enumerate(query_texts)), k))
    min_scores = np.ones(len(query_texts), np.int64)
    for query_id, rank, _, score in rankings:
        if rank == threshold_rank:
            min_scores[query_id] = score

    batch = pa.record_batch(list(map(list, zip(*rows))), ["doc_id", "text"])
    blocks = index_blocks(batch[start : start + 5] for start in range(0, len(rows), 5))
    actual = next(
        Searcher(
            queries,
            weights,
            len(tokenized_docs),
            sum(map(len, tokenized_docs)),
            Bm25(),
            k,
        )(blocks, min_scores)
    )
    expected = [
        (query_id, doc_id, score)
        for query_id, _, doc_id, score in rankings
        if score >= min_scores[query_id]
    ]
    assert sorted(zip(*actual.to_pydict().values())) == sorted(expected)
