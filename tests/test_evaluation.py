"""Tests for recommendation ranking metrics against hand-computed values."""

import math
from statistics import fmean

from goldpan.operators.ratings.evaluation import (
    select_relevant_pairs,
    compute_ranking_metrics,
)
from goldpan.queries.ratings import item_cf_recommendations
from tests.brute_force import RATINGS_SCHEMA, group_by_key
from tests.support import assert_rows, table

RECOMMENDATIONS_SCHEMA = "user_id string, rank int, item_id string"


def reference_ranking_metrics(recommendations, relevant_pairs, n):
    rank_by_pair = {
        (row.user_id, row.item_id): row.rank for row in recommendations.collect()
    }
    user_metrics = []
    for user, items in group_by_key(relevant_pairs).items():
        ranks = [
            rank_by_pair[user, item] for item in items if (user, item) in rank_by_pair
        ]
        dcg = sum(1 / math.log2(rank + 1) for rank in ranks)
        ideal_dcg = sum(1 / math.log2(i + 2) for i in range(min(n, len(items))))
        user_metrics.append(
            (
                len(ranks),
                float(bool(ranks)),
                len(ranks) / n,
                len(ranks) / len(items),
                dcg / ideal_dcg,
            )
        )
    hits, *metrics = zip(*user_metrics)
    return (len(user_metrics), sum(hits), *map(fmean, metrics))


def test_ranking_metrics_count_only_unseen_relevant_items_for_known_users(spark):
    train = table(
        spark, [("u", "a", 1.0), ("", "a", 2.0), ("quiet", "a", 3.0)], RATINGS_SCHEMA
    )
    test_rows = [
        ("u", "a", 5.0),
        ("u", "b", 4.0),
        ("u", "b", 5.0),
        ("u", "c", 3.5),
        ("u", "d", 5.0),
        ("", "b", 4.0),
    ]
    relevant_pairs = select_relevant_pairs(
        table(spark, [*test_rows, ("new", "a", 5.0)], RATINGS_SCHEMA),
        train,
        min_rating=4,
    )
    assert_rows(relevant_pairs, [("u", "b"), ("u", "d"), ("", "b")])

    recommendations = table(
        spark,
        [("u", 1, "c"), ("u", 2, "x"), ("u", 3, "b"), ("u", 4, "d"), ("quiet", 1, "b")],
        RECOMMENDATIONS_SCHEMA,
    )
    ndcg = 0.5 / (1 + 1 / math.log2(3))
    assert_rows(
        compute_ranking_metrics(recommendations, relevant_pairs, n=3),
        [(2, 1, 0.5, 1 / 6, 0.25, ndcg / 2)],
    )
    assert_rows(
        compute_ranking_metrics(recommendations, relevant_pairs.limit(0), n=3),
        [(0, 0, None, None, None, None)],
    )
