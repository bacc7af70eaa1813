"""Tests for shuffle volume and memory use in the rating and basket jobs, with results checked against brute force."""

import random
import re
import tracemalloc
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import expr
from goldpan.kernels.tries import stream_holders
from goldpan.operators.blocks import MemberBlocks
from goldpan.operators.itemsets.mining import ItemsetMiner
from goldpan.operators.ratings import ITEM, USER
from goldpan.operators.ratings.evaluation import rmse
from goldpan.operators.ratings.matrix import RatingMatrix
from goldpan.plans.limits import MAX_BROADCAST_BYTES, MAX_GROUP_MEMBERS, MAX_TASK_ROWS
from goldpan.queries.ratings import (
    cf_error_histogram,
    item_cf_predictions,
    neighborhood_size_sweep,
)
from goldpan.queries.ratings_sql import (
    CF_ERROR_HISTOGRAM,
    ITEM_CF_PREDICTIONS,
    NEIGHBORHOOD_SIZE_SWEEP,
)
from tests.brute_force import ItemModel, group_by_key, means
from tests.support import (
    assert_rows,
    connect_duckdb,
    get_executed_plan,
    settings,
    shuffled,
    table,
    clustered_ratings,
    write_parquet_tables,
)


def disable_broadcasts(spark, overrides=None):
    return settings(
        spark,
        {
            MAX_BROADCAST_BYTES: 0,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            **(overrides or {}),
        },
    )


def test_user_and_item_matrices_share_community_labels(spark):
    matrix = RatingMatrix(clustered_ratings(spark, towns=6, users=8, items=5))
    by_user = matrix.centered(USER)
    by_item = matrix.centered(ITEM)
    assert by_user.labels.rows == 6 * 8
    with shuffled(spark) as shuffle_metrics:
        assert by_item.labels.rows == 6 * 5
    assert not shuffle_metrics["rows"]
    assert_rows(
        by_item.labels.frame.groupBy("label").count().select("count"), [(5,)] * 6
    )


def test_large_group_is_sent_once_per_block_with_extra_columns_only_on_request(spark):
    cells = spark.range(2000).selectExpr(
        "0L AS group", "2000L AS size", "id AS member", "1D AS value", "2D AS centre"
    )
    requests = cells.withColumns(
        {"value": expr("if(member = 0, NULL, value)"), "block": expr("int(member % 2)")}
    )

    def count_list_elements(rows):
        counts = {
            name: [len(pc.list_flatten(rows[name]))] for name in ("members", "centres")
        }
        yield pa.record_batch({"block": rows["block"][:1].combine_chunks(), **counts})

    with settings(spark, {MAX_GROUP_MEMBERS: 20}), shuffled(spark) as shuffle_metrics:
        schema = "block int, members bigint, centres bigint"
        received = MemberBlocks(requests, 2).apply(
            count_list_elements, schema, cells, on_request=["centre"]
        )
        assert_rows(received, [(0, 2000, 2000), (1, 2000, 0)])
    assert shuffle_metrics["rows"] < 3 * 2000


def test_blocks_are_sized_by_input_rows_not_pair_count(spark):
    with settings(spark, {MAX_TASK_ROWS: 12_000}):
        incidence = RatingMatrix(
            clustered_ratings(spark, towns=40, users=60, items=5)
        ).centered(USER)
        blocks = incidence.blocks_of(incidence.cells)
    block_groups = blocks.cells.select("block", "group", "size").distinct()
    rows_by_block = dict(block_groups.groupBy("block").sum("size").collect())
    assert blocks.count < incidence.pairings / 12_000 / 3 and set(rows_by_block) <= set(
        range(blocks.count)
    )
    assert (
        max(rows_by_block.values()) <= 12_000 // 2
        and sum(rows_by_block.values()) < 1.7 * incidence.rows
    )
    assert_rows(
        blocks.addressed(incidence.cells).select("member", "block"),
        blocks.cells.select("member", "block"),
    )


def reference_recommendations(ratings, n, num_neighbors):
    model = ItemModel(ratings)
    item_means = means((item, rating) for _, item, rating in ratings)
    neighbors = {item: model.most_similar(item, num_neighbors) for item in item_means}
    for user, user_ratings in group_by_key(
        (user, (item, rating)) for user, item, rating in ratings
    ).items():
        deviations = {item: rating - item_means[item] for item, rating in user_ratings}
        contributions = group_by_key(
            (other, (sim, deviations[item]))
            for item in deviations
            for other, sim in neighbors[item]
        )
        scores = {
            item: item_means[item]
            + sum(sim * deviation for sim, deviation in terms)
            / sum(sim for sim, _ in terms)
            for item, terms in contributions.items()
            if item not in deviations
        }
        for rank, item in enumerate(
            sorted(scores, key=lambda item: (-round(scores[item], 9), item))[:n], 1
        ):
            yield user, rank, item, scores[item], len(contributions[item])


def sparse_ratings(users, items, each):
    rng = random.Random(users)
    pairs = [
        (user, item) for user in range(users) for item in rng.sample(range(items), each)
    ]
    return [(f"u{user}", f"i{item}", rng.randint(2, 10) / 2) for user, item in pairs]


def test_ascending_blocks_exclude_partners_below_their_min_member(spark):
    cells = spark.range(40).selectExpr(
        "0L AS group", "40L AS size", "id AS member", "1D AS value"
    )
    blocks = MemberBlocks(
        cells.withColumn("block", expr("int(member div 10)")), 4, ascending=True
    )

    def summarize_partners(rows):
        partner_ids = pc.list_flatten(rows["members"])
        yield pa.record_batch(
            {"lowest": [pc.min(partner_ids).as_py()], "n": [len(partner_ids)]}
        )

    assert_rows(
        blocks.apply(summarize_partners, "lowest bigint, n bigint", cells),
        [(0, 40), (10, 30), (20, 20), (30, 10)],
    )


def test_rule_matching_streams_matches_with_low_peak_memory():
    itemsets = [
        list(codes) for size in (1, 2, 3) for codes in combinations(range(8), size)
    ]
    candidates = pa.table({"candidate": range(len(itemsets)), "codes": itemsets})
    baskets = pa.table(
        {"basket_id": range(100_000), "codes": [list(range(8))] * 100_000}
    )
    tracemalloc.start()
    try:
        match_count = sum(map(len, stream_holders(candidates, baskets)))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert match_count == len(itemsets) * 100_000 and peak_bytes < 2 * match_count


def measure_peak_memory(func):
    """Return the result of ``func`` and its memory use: the Python/NumPy peak plus Arrow's net allocation, in bytes."""
    initial_arrow_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        return (
            func(),
            tracemalloc.get_traced_memory()[1]
            + pa.total_allocated_bytes()
            - initial_arrow_bytes,
        )
    finally:
        tracemalloc.stop()


def check_query_with_heavy_user(spark, directory, query, sql):
    """Check the query's results against DuckDB and bound its shuffle volume on skewed ratings.

    One user rates all 400 items and needs a prediction for each. Their item list spans 100 slices.
    """
    ratings = sparse_ratings(users=200, items=400, each=3)
    ratings += [("eager", f"i{n}", 1.0 + n % 5) for n in range(400)]
    rows = [(user, item, str(rating)) for user, item, rating in ratings]
    data_dir = write_parquet_tables(
        directory, ratings_train=rows, ratings_test=rows[-400:]
    )
    with settings(spark, {MAX_GROUP_MEMBERS: 4}), shuffled(spark) as shuffle_metrics:
        assert_rows(
            query(spark, data_dir), connect_duckdb(data_dir).sql(sql).fetchall()
        )
    assert shuffle_metrics["rows"] < 20 * len(rows)


def test_neighborhood_size_sweep_shuffle_is_linear_with_heavy_user(spark, tmp_path):
    check_query_with_heavy_user(
        spark, tmp_path, neighborhood_size_sweep, NEIGHBORHOOD_SIZE_SWEEP
    )


def test_error_histogram_shuffle_is_linear_with_heavy_user(spark, tmp_path):
    check_query_with_heavy_user(spark, tmp_path, cf_error_histogram, CF_ERROR_HISTOGRAM)


def test_mining_with_oversized_basket_joins_basket_sizes_once(spark, monkeypatch):
    pairs = [row[:2] for row in sparse_ratings(users=60, items=12, each=3)] + [
        ("all", f"i{n}") for n in range(12)
    ]
    baskets_df = table(spark, pairs, "basket_id string, item string")
    plans = []
    checkpoint = type(baskets_df).checkpoint
    monkeypatch.setattr(
        type(baskets_df),
        "checkpoint",
        lambda df: plans.append(get_executed_plan(df)) or checkpoint(df),
    )
    with settings(spark, {MAX_GROUP_MEMBERS: 8}):
        actual = (
            ItemsetMiner(baskets_df, 5)
            .pairs()
            .select("item_a", "item_b", "support")
            .collect()
        )
    supports = Counter(
        pair
        for items in group_by_key(pairs).values()
        for pair in combinations(sorted(items), 2)
    )
    assert_rows(actual, [(*pair, n) for pair, n in supports.items() if n >= 5])
    assert (
        actual and sum(bool(re.search(r"n#\d+L AS size#", plan)) for plan in plans) == 1
    )


def test_item_predictions_shuffle_is_linear_with_heavy_user(spark, tmp_path):
    check_query_with_heavy_user(
        spark, tmp_path, item_cf_predictions, ITEM_CF_PREDICTIONS
    )
