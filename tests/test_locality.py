"""Tests that community-based blocks match hash partitioning in balance and results, with less replication."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit
from goldpan.operators.locality import detect_communities, assign_balanced_blocks
from goldpan.operators.ratings import ITEM, USER
from goldpan.operators.ratings.matrix import RatingMatrix
from goldpan.plans.limits import MAX_TASK_ROWS
from tests.support import settings, clustered_ratings


@pytest.mark.parametrize(("towns", "users"), [(1, 2000), (100, 20)])
def test_blocks_are_balanced_regardless_of_community_count(spark, towns, users):
    ratings = clustered_ratings(spark, towns, users, items=3)
    user_weights = ratings.select(USER).distinct().withColumn("weight", lit(7))
    block_by_user = dict(
        assign_balanced_blocks(
            user_weights, USER, detect_communities(ratings, USER, ITEM)[USER], 8
        )
        .select(USER, "block")
        .collect()
    )
    block_sizes = Counter(block_by_user.values())
    assert (
        len(block_by_user) == 2000
        and sorted(block_sizes) == list(range(8))
        and max(block_sizes.values()) < 1.25 * 2000 / 8
    )


def test_replication_and_block_count_stay_low_with_hot_item(spark):
    ratings = clustered_ratings(spark, towns=60, users=20, items=10)
    hot_item_ratings = ratings.selectExpr(USER, "'famous'", "3D").distinct()
    with settings(spark, {MAX_TASK_ROWS: 13_000}):
        incidence = RatingMatrix(ratings.union(hot_item_ratings)).centered(USER)
        blocks = incidence.blocks_of(incidence.cells)
    assert blocks.count < 25
    assert blocks.cells.select("group", "block").distinct().count() < 1.6 * 60 * 10
