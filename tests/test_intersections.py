"""Tests for tiled set intersections over explicit member pairs."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from goldpan.operators.intersections import compute_intersections, compute_tile_sums
from goldpan.plans.limits import MAX_BROADCAST_BYTES, MAX_GROUP_MEMBERS, MAX_TASK_ROWS
from goldpan.plans.workspace import materialize
from tests.brute_force import group_by_key
from tests.support import assert_rows, settings, shuffled, table

NO_BROADCAST_OR_AQE = {
    MAX_BROADCAST_BYTES: 0,
    "spark.sql.adaptive.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.mark.parametrize("slice_length", [2, 1024])
def test_handles_reversed_pairs_duplicates_and_unknown_members(spark, slice_length):
    rng = random.Random(3)
    cells = [
        (f"é{g}", f"m{m}", rng.random())
        for m in range(30)
        for g in range(80)
        if rng.random() < 1 / (m + 1)
    ]
    pairs = [
        (f"m{rng.randrange(33)}", f"m{rng.randrange(33) // rng.choice([1, 9])}")
        for _ in range(400)
    ]
    vectors = {
        member: dict(entries)
        for member, entries in group_by_key(
            (m, (g, value)) for g, m, value in cells
        ).items()
    }
    common = {
        (a, b): vectors.get(a, {}).keys() & vectors.get(b, {}).keys() for a, b in pairs
    }
    expected = [
        (a, b, len(groups), sum(vectors[a][g] * vectors[b][g] for g in groups))
        for (a, b), groups in common.items()
    ]
    cells = table(spark, cells, "group string, member string, value double")
    pairs = table(spark, pairs, "a string, b string")
    with settings(spark, {MAX_GROUP_MEMBERS: slice_length}):
        assert_rows(
            compute_intersections(pairs, cells), [row for row in expected if row[2]]
        )
        assert compute_intersections(pairs.limit(0), cells).isEmpty()


def test_hot_key_pairs_are_spread_across_partitions_without_broadcast_or_aqe(spark):
    """Member 0 is a hot key: it has a third of the cells and appears in every pair."""
    cells = spark.range(30_000).selectExpr(
        "id div 3 AS group", "if(id % 3 = 0, 0L, 1 + id div 4) AS member"
    )
    cells = materialize(cells.distinct().withColumn("value", lit(2.0)))
    pairs = spark.range(7501).selectExpr("0L AS a", "id AS b")
    with settings(spark, {**NO_BROADCAST_OR_AQE, MAX_TASK_ROWS: 4000}):
        tile_sums = (
            compute_tile_sums(pairs, cells)
            .select("b", "n_common", spark_partition_id())
            .collect()
        )
    common_counts = Counter()
    for member, n_common, _ in tile_sums:
        common_counts[member] += n_common
    assert common_counts == dict(cells.groupBy("member").count().collect())
    assert (
        max(Counter(partition_id for _, _, partition_id in tile_sums).values())
        < len(tile_sums) / 4
    )


def test_avoids_shuffling_one_row_per_pair_and_group(spark):
    cells = spark.range(100 * 200).selectExpr(
        "id % 200 AS group", "id div 200 AS member", "1D AS value"
    )
    pairs = spark.range(100 * 100).selectExpr("id div 100 AS a", "id % 100 AS b")
    with settings(spark, NO_BROADCAST_OR_AQE), shuffled(spark) as shuffle_metrics:
        assert_rows(
            compute_intersections(pairs, cells).groupBy("n_common", "dot").count(),
            [(200, 200.0, 10_000)],
        )
    assert shuffle_metrics["rows"] < 10_000 * 200 / 10
