"""Tests for the shuffle cost of rating matrix construction and prediction, with results checked against brute force."""

import pytest
from goldpan.operators.locality import detect_communities
from goldpan.operators.ratings import ITEM, USER
from goldpan.operators.ratings.matrix import RatingMatrix
from tests.brute_force import RATINGS_SCHEMA, ItemModel
from tests.support import assert_rows, settings, shuffled, table, clustered_ratings
from tests.test_data_movement import sparse_ratings


def co_rated_pairs(ratings):
    return [pair for pair in ItemModel(ratings).pairs() if pair[2]]


def ratings_with_hot_item():
    """Generate 1,100 ratings from 100 users who share a hot item, plus 6,000 unrelated ratings."""
    hot_item_user_ratings = sparse_ratings(users=100, items=200, each=10) + [
        (f"u{n}", "famous", 1.0 + n % 5) for n in range(100)
    ]
    return hot_item_user_ratings + [
        (f"loner{n}", f"other{n % 50}", 1.0 + n % 3) for n in range(6000)
    ]


def test_rating_with_null_id_counts_toward_mean_but_is_excluded_from_cells(spark):
    matrix = RatingMatrix(
        table(
            spark, [("u", "i", 5.0), (None, "i", 1.0), ("u", None, 2.0)], RATINGS_SCHEMA
        )
    )
    assert_rows(matrix.centered(ITEM).cells.select("rating", "centre"), [(5.0, 3.0)])
    assert_rows(matrix.centered(USER).cells.select("rating", "centre"), [(5.0, 3.5)])


def expected_k_sweep(ratings, test_ratings, k_values):
    model = ItemModel(ratings)
    return [
        (u, i, k, len(model.neighbors(u, i)) > k, model.predict(u, i, k))
        for u, i, _ in test_ratings
        for k in k_values
    ]


def test_item_communities_match_two_sided_detection_with_less_shuffle(spark):
    matrix = RatingMatrix(clustered_ratings(spark, towns=6, users=20, items=5))
    cells = matrix.centered(USER).cells
    with shuffled(spark) as two_sided_shuffle:
        expected = detect_communities(cells, "member", "group")
    with shuffled(spark) as item_only_shuffle:
        labels = matrix.labels(ITEM)
    assert_rows(labels.frame, expected["group"].frame)
    assert_rows(matrix.labels(USER).frame, expected["member"].frame)
    assert item_only_shuffle["rows"] <= two_sided_shuffle["rows"] - 2 * 6 * 20
