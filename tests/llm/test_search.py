"""Tests for BM25 top-k search against a brute-force reference that scores every document."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from goldpan.llm import search
from goldpan.llm.kernels.masks import Block, Bm25, QueryBatch, Searcher, index_blocks
from goldpan.llm.search import LexicalIndex
from tests.llm.support import (
    HUGE_TEXT,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    random_text,
    terms,
    with_conflicting_columns,
)
from tests.support import assert_rows, settings, shuffled, table

RNG = random.Random(5)
ROWS = [
    *EDGE_CASE_ROWS,
    *((2000 - n, random_text(RNG, RNG.randrange(80))) for n in range(1500)),
]
ITEMS = [
    *((n, random_text(RNG, 1 + 9 * n)) for n in range(12)),
    *[
        (20, None),
        (21, "?!"),
        (22, "unheard"),
        (None, "THE same École 語"),
        (23, LONG_TEXT),
    ],
    *[(24, "word"), (24, "word"), (24, "w7 w7")],
]


def brute_force(rows, items, k=50, k1=20, b=50):
    docs = [
        (doc_id, term_freq, term_freq.total())
        for doc_id, text in rows
        if (term_freq := Counter(terms(text)))
    ]
    total_length = sum(doc_length for _, _, doc_length in docs)
    doc_freq = Counter(term for _, term_freq, _ in docs for term in term_freq)
    idf = {
        term: math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * n + 1)))
        for term, n in doc_freq.items()
    }
    for item_id, text in set(items):
        query_terms, scored = set(terms(text)), []
        for doc_id, term_freq, doc_length in docs:
            length_norm = 100 - b + b * doc_length * len(docs) // total_length
            score = sum(
                idf[term]
                * (
                    10**9
                    * term_freq[term]
                    // (1000 * term_freq[term] + k1 * length_norm)
                )
                for term in query_terms & set(term_freq)
            )
            scored += [(doc_id, score)] * (score > 0)
        scored.sort(key=lambda entry: (-entry[1], entry[0] is not None, entry[0] or 0))
        yield from ((item_id, rank, *entry) for rank, entry in enumerate(scored[:k], 1))


def items_table(spark, items):
    return table(spark, items, "item_id long, text string")


@pytest.mark.parametrize(
    ("k", "bm25"),
    [(1, Bm25()), (7, Bm25(k1=0, b=100)), (50, Bm25()), (5000, Bm25(12, 75))],
)
def test_search_matches_reference_with_edge_cases_across_blocks(spark, k, bm25):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 150}):
        index = LexicalIndex.build(
            with_conflicting_columns(documents(spark, ROWS)).repartition(2)
        )
    assert_rows(
        index.search(with_conflicting_columns(items_table(spark, ITEMS)), k, bm25),
        brute_force(ROWS, ITEMS, k, *bm25),
    )


def test_ties_across_blocks_are_broken_by_lowest_doc_id(spark):
    rows = [
        (12_000 - n, "the same copy" if n % 3 else f"other {n}") for n in range(12_000)
    ]
    result_df = LexicalIndex.build(documents(spark, rows).coalesce(1)).search(
        items_table(spark, [(1, "a copy")]), k=5
    )
    assert [row.doc_id for row in result_df.orderBy("rank").collect()] == [
        1,
        2,
        4,
        5,
        7,
    ]


def test_saved_index_segments_and_sharded_queries_match_reference(spark, tmp_path):
    paths = [str(tmp_path / name) for name in ("old", "new")]
    for path, rows in zip(paths, (ROWS[:900], ROWS[900:])):
        LexicalIndex.build(documents(spark, rows), path)
    result_df = LexicalIndex.load(spark, *paths).search(
        items_table(spark, ITEMS[:12]), k=3, shard_bytes=1200
    )
    assert_rows(result_df, brute_force(ROWS, ITEMS[:12], k=3))


def test_masks_group_documents_by_matched_terms_and_prune_most_candidates(monkeypatch):
    rows = ROWS[len(EDGE_CASE_ROWS) :]
    query = ITEMS[8][1]
    blocks = list(
        index_blocks([pa.record_batch(list(map(list, zip(*rows))), ["doc_id", "text"])])
    )
    queries = QueryBatch(pa.array([query]))
    matched_terms = [frozenset(terms(text)) & set(terms(query)) for _, text in rows]
    doc_freq = Counter(term.decode() for mask in matched_terms for term in mask)
    weights = np.array(
        [
            1000 * math.log(1501 / (doc_freq[term] + 0.5))
            for term in queries.vocabulary.to_pylist()
        ],
        int,
    )
    searcher = Searcher(queries, weights, len(rows), 40 * len(rows), Bm25(), k=5)
    block = Block(blocks[0].to_struct_array()[0], searcher)
    query_terms = block.terms_of(queries.terms[0])
    upper_bounds, offsets, docs = block.masks(query_terms, bar=1)
    groups = np.split(docs, offsets[1:-1])
    assert len(query_terms) > 32 and sorted(docs) == [
        doc for doc, mask in enumerate(matched_terms) if mask
    ]
    assert len(groups) == len(set(filter(None, matched_terms))) and all(
        len({matched_terms[doc] for doc in group}) == 1 for group in groups
    )
    assert all(np.diff(upper_bounds) <= 0) and all(
        block.scores(query_terms, group).max() <= bound
        for group, bound in zip(groups, upper_bounds)
    )

    scored_docs, original_scores = [], Block.scores
    monkeypatch.setattr(
        Block,
        "scores",
        lambda self, terms, docs: scored_docs.extend(docs)
        or original_scores(self, terms, docs),
    )
    assert len(next(searcher(blocks))) == 5 and len(scored_docs) < len(docs) / 3


def test_waves_read_each_file_once_and_score_thresholds_reduce_shuffle_without_dropping_ties(
    spark, monkeypatch
):
    rows = [*ROWS, *((5000 + n, "the same copy") for n in range(400))]
    items = [*ITEMS, (30, "a copy")]
    shuffle_row_counts = []
    index = LexicalIndex.build(documents(spark, rows).repartition(32))
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 1 << 20,
            "spark.sql.adaptive.enabled": False,
        },
    ):
        for growth_factor in (100, 4):
            monkeypatch.setattr(search, "WAVE_GROWTH", growth_factor)
            with shuffled(spark) as shuffle_metrics:
                assert_rows(
                    index.search(items_table(spark, items), k=10),
                    brute_force(rows, items, k=10),
                )
            shuffle_row_counts.append(shuffle_metrics["rows"])
        files_opened = [
            wave._jdf.queryExecution().toRdd().getNumPartitions()
            for wave in index._waves()
        ]
    assert len(files_opened) == 3 and sum(files_opened) == 32
    assert shuffle_row_counts[1] < shuffle_row_counts[0], shuffle_row_counts


def test_searches_text_longer_than_block(spark):
    rows = [(1, HUGE_TEXT + " last"), (2, "w5 last"), (3, "none")]
    items = [(1, "w5 w976"), (2, "last")]
    assert_rows(
        LexicalIndex.build(documents(spark, rows)).search(items_table(spark, items)),
        brute_force(rows, items),
    )


def test_handles_empty_inputs_and_rejects_invalid_k(spark):
    for rows, items in [
        ([], ITEMS),
        ([(1, None), (2, "!")], ITEMS),
        (EDGE_CASE_ROWS, []),
        (EDGE_CASE_ROWS, [(1, None)]),
    ]:
        result_df = LexicalIndex.build(documents(spark, rows)).search(
            items_table(spark, items)
        )
        assert result_df.dtypes == [
            ("item_id", "bigint"),
            ("rank", "int"),
            ("doc_id", "bigint"),
            ("score", "bigint"),
        ]
        assert result_df.isEmpty()
    with pytest.raises(ValueError):
        LexicalIndex.build(documents(spark, [])).search(items_table(spark, ITEMS), k=0)
