"""Test the catalog analyses against hand-computed results on small datasets."""

import hashlib
from collections import Counter
from datetime import datetime
from itertools import count, islice
from math import log

import pytest

from goldpan.operators import profiling
from goldpan.queries.catalog import ANALYSES
from goldpan.sources.schemas import SURVEY_FIELDS
from tests.brute_force import bag
from tests.support import assert_rows, connect_duckdb, table, write_parquet_tables

# Support counts over 90 baskets: a 70, b 50, c 45, d 20, ab 50, ac 40, bc 20, abc 20, cd 5. Minimum support is 20.
BASKETS = ["abc"] * 20 + ["ab"] * 30 + ["ac"] * 20 + ["cd"] * 5 + ["d"] * 15

HEADER = ("user_id", "item_id", "rating")

# Item means: p 3, q 3, r 4. Mean-centred ratings: p (u 2, v -2, w 0), q (u 1, v -1), r (u -1, x 1).
# Only p and q have positive similarity.
TRAIN = [
    ("u", "p", "5"),
    ("v", "p", "1"),
    ("w", "p", "2"),
    ("w", "p", "4"),
    ("u", "q", "4"),
    ("v", "q", "2"),
]
TRAIN += [("u", "r", "3"), ("x", "r", "5"), HEADER, (None, "p", "3"), ("u", "s", "6")]
TEST = [
    ("u", "p", "4"),
    ("u", "p", "4.0"),
    ("w", "q", "5"),
    ("new", "r", "1"),
    ("x", "new", "2"),
    ("x", "q", None),
]

# Ten responses are from Chile and two have a null country. Respondents 1 to 3 rank the job aspects, and
# respondent 3 seeds the first centroid.
RESPONSES = [
    {"respondent": n, "country": "Chile", "language_worked_with": "Go; C;;Go"}
    for n in range(10)
]
RESPONSES += [
    {"respondent": 10, "language_worked_with": "Go"},
    {"respondent": 11, "hobby": "NA"},
]
RESPONSES[0] |= {
    "language_worked_with": "C;Go;Rust",
    "assess_job1": "1",
    "hobby": "Yes",
}
RESPONSES[4] |= {"hobby": "No"}
RANKS = {1: "2", 2: "2", 3: "10"}

EXPECTED_RESULTS = {
    "survey_language_itemsets": [
        ("Chile", itemset, len(itemset), 10, 10)
        for itemset in (["C"], ["Go"], ["C", "Go"])
    ],
    "survey_priority_clusters": [(1, 2, 0.0), (2, 2, 0.0), (3, 1, 0.0)],
    "key_skew_profile": [
        ("country", 2, 10, 1, "Chile", 10, 10, 45),
        ("user_id", 1, 10, 5, "u", 4, 2, 6 + 1 + 1),
        ("item_id", 0, 11, 5, "p", 5, 2, 10 + 1 + 1),
        ("basket_id", 0, 187, 91, "0", 4, 2, 6 + 19 * 3 + 55),
        ("item", 1, 186, 4, "a", 71, 45, 2485 + 1225 + 990 + 190),
    ],
    # Neighbour-based predictions: 4.5 (actual 4) twice and 3 (actual 5).
    # Mean-based fallback predictions: 3.625 (actual 1) and 4.125 (actual 2).
    "cf_error_histogram": [
        *((True, bucket, n) for bucket, n in enumerate([2, 0, 1, 0, 0])),
        *((False, bucket, n) for bucket, n in enumerate([0, 0, 2, 0, 0])),
    ],
    "cluster_count_sweep": [(k, 2, 1, 2, 0.0) for k in (2, 5, 8, 12)],
    "cluster_feature_agreement": [(1, 1, 1), (2, 2, 2)],
    "association_rules": [
        (["a"], "b", 50, 5 / 7, 9 / 7),
        (["a"], "c", 40, 4 / 7, 8 / 7),
        (["b"], "a", 50, 1.0, 9 / 7),
        (["c"], "a", 40, 8 / 9, 8 / 7),
        (["a", "c"], "b", 20, 0.5, 0.9),
        (["b", "c"], "a", 20, 1.0, 9 / 7),
    ],
    "basket_suggestions": [
        *((str(n), "c", 1, 4 / 7, 1) for n in range(20, 50)),
        *((str(n), "b", 1, 5 / 7, 2) for n in range(50, 70)),
        *((str(n), "a", 1, 8 / 9, 1) for n in range(70, 75)),
    ],
    "closed_itemsets": [
        (["a"], 1, 70, False),
        (["c"], 1, 45, False),
        (["d"], 1, 20, True),
        (["a", "b"], 2, 50, False),
        (["a", "c"], 2, 40, False),
        (["a", "b", "c"], 3, 20, True),
    ],
    "itemset_candidates": [(["a", "b", "c"], 3, 20, True)],
    "itemset_support_sweep": [
        (per_mille, size, 20, itemset_count, item_count)
        for per_mille in (2, 5, 10, 20, 50)
        for size, itemset_count, item_count in [(1, 4, 4), (2, 3, 3), (3, 1, 3)]
    ],
    "basket_sets": [
        (str(n), list(items), len(items), len(items) + (n == 0))
        for n, items in enumerate(BASKETS)
    ],
    "rating_split_audit": [
        ("train", 11, 1, 1, 1, 8, 4, 3, 7, 1, 1),
        ("test", 6, 0, 0, 1, 5, 4, 4, 4, 0, 1),
    ],
    "cold_start_classes": [
        ("u", "p", True, True, True, 3, 3),
        ("w", "q", True, True, False, 1, 2),
        ("new", "r", False, True, False, 0, 2),
        ("x", "new", True, False, False, 1, 0),
    ],
    "rating_vectors": [
        ("item", "p", 3, ["u", "v", "w"], [5.0, 1.0, 3.0]),
        ("item", "q", 2, ["u", "v"], [4.0, 2.0]),
        ("item", "r", 2, ["u", "x"], [3.0, 5.0]),
        ("user", "u", 3, ["p", "q", "r"], [5.0, 4.0, 3.0]),
        ("user", "v", 2, ["p", "q"], [1.0, 2.0]),
        ("user", "w", 1, ["p"], [3.0]),
        ("user", "x", 1, ["r"], [5.0]),
    ],
    "item_cf_recommendations": [("w", 1, "q", 3.0, 1)],
    "document_keywords": [
        (1, 1, "tea", 2 / 3 * log(3 / 2)),
        (1, 2, "the", 0.0),
        (2, 1, "tea", 2 / 3 * log(3 / 2)),
        (2, 2, "the", 0.0),
        (3, 1, "fish", log(3) / 3),
        (3, 2, "rice", log(3) / 3),
        (3, 3, "the", 0.0),
    ],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    pairs = [(str(n), item) for n, items in enumerate(BASKETS) for item in items] + [
        ("0", "a"),
        ("x", None),
    ]
    texts = [(1, "the tea tea"), (2, "tea the tea"), (3, "the fish rice")]
    tables = {
        "basket_pairs": pairs,
        "ratings_train": TRAIN,
        "ratings_test": TEST,
        "review_texts": texts,
    }
    aspect_columns = [f"assess_job{aspect}" for aspect in range(1, 11)]
    responses = [
        dict.fromkeys(aspect_columns, RANKS.get(response["respondent"])) | response
        for response in RESPONSES
    ]
    tables["survey_responses"] = [
        tuple(map(response.get, SURVEY_FIELDS)) for response in responses
    ]
    tables["survey_questions"] = [("country", 3, "Where?")]
    return write_parquet_tables(
        tmp_path_factory.mktemp("worked"), documents=texts, **tables
    )


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_analysis_matches_expected_results(spark, folder, name):
    assert_rows(ANALYSES[name](spark, folder), EXPECTED_RESULTS[name])


def test_question_profile_handles_majority_tied_and_missing_answers(spark, folder):
    profile = ANALYSES["survey_question_profile"](spark, folder).filter(
        "column_name IN ('country', 'hobby', 'age')"
    )
    expected = [
        ("country", "Where?", 2, 10, 1, "Chile", 10),
        ("hobby", None, 10, 2, 2, "No", 1),
    ]
    assert_rows(profile, [*expected, ("age", None, 12, 0, 0, None, 0)])


def test_clustering_groups_documents_with_identical_term_counts(spark, folder):
    ranks = [
        (kind, rank, doc_id, 0.0)
        for kind in ("nearest", "farthest")
        for rank, doc_id in [(1, 1), (2, 2), (1, 3)]
    ]
    assert_rows(ANALYSES["cluster_exemplars"](spark, folder).drop("cluster_id"), ranks)
    terms = [
        (1, "tea", 4, 1.5, 2 / 3 * log(1.5)),
        (1, "fish", 1, 3.0, log(3) / 3),
        (2, "rice", 1, 3.0, log(3) / 3),
    ]
    assert_rows(
        ANALYSES["cluster_distinctive_terms"](spark, folder).drop("cluster_id"), terms
    )


def test_candidate_itemset_requires_five_baskets_in_one_chunk(spark, tmp_path):
    def make_pairs(chunk, num_baskets, items):
        ids = (str(number) for number in count())
        chunk_baskets = (
            basket
            for basket in ids
            if int(hashlib.md5(basket.encode()).hexdigest()[0], 16) % 4 == chunk
        )
        return [
            (basket, item)
            for basket in islice(chunk_baskets, num_baskets)
            for item in items
        ]

    rows = (
        make_pairs(0, 5, "ab")
        + make_pairs(1, 12, "a")
        + make_pairs(2, 4, "ac")
        + make_pairs(3, 4, "bc")
    )
    expected = [(["a"], 2, 21, True), (["b"], 1, 9, False), (["a", "b"], 1, 5, False)]
    assert_rows(
        ANALYSES["chunk_candidates"](
            spark, write_parquet_tables(tmp_path, basket_pairs=rows)
        ),
        expected,
    )


def test_online_kmeans_updates_centroids_only_between_days(spark, tmp_path):
    days = [datetime(2025, 3, day, 12) for day in (1, 1, 2)]
    feed = [
        (n, n, text, None, day)
        for n, (text, day) in enumerate(zip(["a a a", "a a", "a a b"], days))
    ]
    input_dir = write_parquet_tables(
        tmp_path, review_texts=[(1, "a")], review_feed=feed
    )
    expected = [
        (n, day.date(), 1, distance)
        for n, (day, distance) in enumerate(zip(days, [4.0, 1.0, 1.0]))
    ]
    assert_rows(ANALYSES["stream_online_kmeans"](spark, input_dir), expected)


def test_approx_heavy_terms_within_error_bounds_on_sample_data(spark, data_dir):
    counts = sum(
        (
            bag(text)
            for (text,) in connect_duckdb(data_dir)
            .sql("SELECT text FROM documents")
            .fetchall()
        ),
        Counter(),
    )
    total = counts.total()
    heavy_hitters = ANALYSES["approx_heavy_terms"](spark, data_dir).collect()
    assert {row.term for row in heavy_hitters} >= {
        term for term, n in counts.items() if n >= total / 1000
    }
    for term, estimate, total_tokens in heavy_hitters:
        assert (
            total_tokens == total
            and counts[term] >= total / 2000
            and abs(estimate - counts[term]) <= total / 5000
        )


def test_skew_row_pairs_are_exact_within_bigint_and_null_on_overflow(spark):
    counts = [("fits", True, 2**32, 1, "k"), ("overflows", True, 2**32 + 1, 1, "k")]
    histogram = table(
        spark,
        counts,
        "key_name string, present boolean, n bigint, keys bigint, lowest_key string",
    )
    profile = profiling._skew_from_histogram(histogram, ["fits", "overflows"]).select(
        "key_name", "top_rows", "row_pairs"
    )
    assert_rows(
        profile, [("fits", 2**32, 2**31 * (2**32 - 1)), ("overflows", 2**32 + 1, None)]
    )
