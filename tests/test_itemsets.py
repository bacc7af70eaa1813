"""Tests comparing each itemset mining method and strategy with a brute-force reference."""

import random
from fractions import Fraction

import pytest

from goldpan.jobs.itemsets import BasketStore, ResumableItemsetMiner
from goldpan.operators.itemsets import mining
from goldpan.operators.itemsets.baskets import (
    MinSupport,
    estimate_item_support,
    count_itemset_support,
)
from goldpan.operators.itemsets.mining import (
    METHODS,
    ItemsetMiner,
    estimate_frequent_itemsets,
    mine_frequent_itemsets,
)
from goldpan.queries.itemsets import approx_frequent_itemsets, approx_item_support
from goldpan.queries.itemsets_sql import FREQUENT_ITEMSETS
from goldpan.sources.schemas import BASKET_SCHEMA
from tests import brute_force
from tests.support import assert_rows, connect_duckdb, table


def random_pairs():
    rng = random.Random(11)
    items = [
        "",
        " ",
        "10",
        "2",
        "a",
        "A",
        "a,b",
        "￮",
        "\U0001f600",
        *(f"w{n}" for n in range(15)),
    ]
    weights = [1 / rank for rank in range(1, len(items) + 1)]
    pairs = [
        (f"b{n}", item)
        for n in range(500)
        for item in rng.choices(items, weights, k=rng.randint(1, 12))
    ]
    pairs += [(basket, item) for basket in ("long", "") for item in items] + [
        (None, "a"),
        ("bare", None),
    ]
    rng.shuffle(pairs)
    return pairs


PAIRS = random_pairs()
BASKETS = brute_force.build_baskets(PAIRS)


@pytest.fixture
def pairs(spark):
    return table(spark, PAIRS, BASKET_SCHEMA)


@pytest.mark.parametrize("method", METHODS)
def test_methods_match_brute_force(pairs, any_limits, method):
    expected = brute_force.frequent_itemsets(BASKETS, 40)
    assert max(size for _, size, _ in expected) >= 4
    assert_rows(mine_frequent_itemsets(pairs, 40, method), expected)


@pytest.mark.parametrize("method", METHODS)
def test_min_support_is_inclusive_and_exact(spark, method):
    pairs = table(
        spark, [(str(n), "a" if n < 7 else "b") for n in range(100)], BASKET_SCHEMA
    )
    assert_rows(
        mine_frequent_itemsets(pairs, MinSupport(share=Fraction(7, 100)), method),
        [(["a"], 1, 7), (["b"], 1, 93)],
    )
    assert mine_frequent_itemsets(pairs, 101, method).isEmpty()


def test_rejects_invalid_parameters(pairs):
    with pytest.raises(ValueError):
        mine_frequent_itemsets(pairs, 0)
    with pytest.raises(ValueError):
        mine_frequent_itemsets(pairs, 5, "guess")


def test_fallback_on_too_many_local_candidates_finds_all_itemsets(pairs, monkeypatch):
    monkeypatch.setattr(mining, "MOST_BITMAP_CANDIDATES", 5)
    assert_rows(
        mine_frequent_itemsets(pairs, 80), brute_force.frequent_itemsets(BASKETS, 80)
    )


@pytest.mark.parametrize("method", METHODS)
def test_min_support_is_computed_per_group(spark, any_limits, method):
    rows = [
        ("small" if str(basket).endswith("7") else "large", basket, item)
        for basket, item in PAIRS
    ]
    rows += [
        ("same ids", f"b{n}", item)
        for n in range(20)
        for item in ("a", "b", str(n % 2))
    ]
    threshold = MinSupport(5, Fraction(1, 5))
    expected = []
    for group, group_pairs in brute_force.group_by_key(
        (row[0], row[1:]) for row in rows
    ).items():
        baskets = brute_force.build_baskets(group_pairs)
        itemsets = brute_force.frequent_itemsets(baskets, threshold.of(len(baskets)))
        expected += [(group, *row, len(baskets)) for row in itemsets]
    miner = ItemsetMiner(
        table(spark, rows, f"shop string, {BASKET_SCHEMA}"), threshold, by=["shop"]
    )
    assert_rows(miner.itemsets(method), expected)


def test_oversized_basket_does_not_cause_pair_explosion(spark):
    """One basket has a third of the rows: 60,000 frequent items, which would expand to 1.8 billion pairs."""
    items = spark.range(60_000).selectExpr("id", "CAST(id AS string) AS item")
    pairs = items.selectExpr(
        "explode(array('hot', concat('x', id div 2), concat('y', id div 2))) AS basket_id",
        "item",
    )
    assert_rows(
        mine_frequent_itemsets(pairs, 3).groupBy("size", "support").count(),
        [(1, 3, 60_000), (2, 3, 30_000)],
    )


def test_counts_support_for_given_itemsets(spark, pairs, any_limits):
    itemsets = [
        [],
        ["a"],
        ["a"],
        ["", " "],
        ["a", "unknown"],
        ["unknown"],
        sorted(set().union(*BASKETS)),
    ]
    support_df = count_itemset_support(
        pairs, table(spark, enumerate(itemsets), "id int, itemset array<string>")
    )
    assert_rows(
        support_df,
        [
            (n, itemset, brute_force.support(BASKETS, itemset))
            for n, itemset in enumerate(itemsets)
        ],
    )


def test_miner_resumes_without_recomputing_completed_levels(spark, pairs, tmp_path):
    ResumableItemsetMiner(spark, str(tmp_path)).run(pairs, 40, max_size=2)
    resumed_miner = ResumableItemsetMiner(spark, str(tmp_path))
    committed_files = set(resumed_miner.itemsets().inputFiles())
    assert resumed_miner.store.batches() == [1, 2]
    for _ in range(2):
        resumed_miner.run(pairs, 40)
        assert_rows(
            resumed_miner.itemsets(), brute_force.frequent_itemsets(BASKETS, 40)
        )
    assert committed_files < set(resumed_miner.itemsets().inputFiles())
    with pytest.raises(ValueError, match="count=40.*count=41"):
        resumed_miner.run(pairs, 41)


def test_merge_is_idempotent(spark, tmp_path):
    def basket_items_table(**baskets):
        return table(
            spark,
            [(basket, item) for basket, items in baskets.items() for item in items],
            BASKET_SCHEMA,
        )

    store = BasketStore(spark, str(tmp_path), MinSupport(share=Fraction(1, 2)))
    initial_version = store.merge(basket_items_table(p="ab", q="ab", r="a", s="c"))
    upload_df = basket_items_table(p="a", r="c", t="c", u="d")
    assert store.merge(upload_df) == store.merge(upload_df) == initial_version + 1
    expected_changes = [
        (["a"], 3, 3, "stayed"),
        (["b"], 2, 2, "left"),
        (["a", "b"], 2, 2, "left"),
        (["c"], 1, 3, "entered"),
    ]
    assert_rows(store.changes_since(initial_version), expected_changes)


@pytest.fixture(scope="module")
def many_pairs(spark):
    """Return 100,000 baskets, each with six draws from a skewed item distribution, including duplicates and nulls."""
    item_expr = "CAST(CAST(exp(pmod(xxhash64(id), 8000) / 1000) AS int) AS string)"
    return spark.range(600_000).selectExpr(
        "CAST(id div 6 AS string) AS basket_id", f"nullif({item_expr}, '9') AS item"
    )


def test_sampled_itemset_supports_are_within_tolerance(many_pairs):
    threshold = 3000
    exact = {
        tuple(row.itemset): row.support
        for row in mine_frequent_itemsets(many_pairs, threshold * 3 // 4).collect()
    }
    estimates = {
        tuple(row[0]): row[2]
        for row in estimate_frequent_itemsets(
            many_pairs, MinSupport(threshold)
        ).collect()
    }
    assert (
        {itemset for itemset, n in exact.items() if n >= 1.25 * threshold}
        <= estimates.keys()
        <= exact.keys()
    )
    errors = sorted(
        abs(estimate / exact[itemset] - 1) for itemset, estimate in estimates.items()
    )
    assert 0 < errors[-1] <= 0.25 and errors[len(errors) * 9 // 10] <= 0.1


def test_approx_queries_sample_and_sketch_large_table(spark, tmp_path):
    item_expr = (
        "CAST(CAST(exp(pmod(xxhash64(id), 5000) / 1000) AS int) AS string) AS item"
    )
    pairs = spark.range(800_000).selectExpr(
        "CAST(id div 2 AS string) AS basket_id", item_expr
    )
    pairs.write.parquet(str(tmp_path / "basket_pairs.parquet"))
    exact = {
        tuple(row.itemset): row.support
        for row in mine_frequent_itemsets(pairs, 1500).collect()
    }
    sample_estimates = {
        tuple(row[0]): row[2]
        for row in approx_frequent_itemsets(spark, str(tmp_path)).collect()
    }
    assert (
        {itemset for itemset, n in exact.items() if n >= 2500}
        <= sample_estimates.keys()
        <= exact.keys()
    )
    errors = sorted(
        abs(estimate / exact[itemset] - 1)
        for itemset, estimate in sample_estimates.items()
    )
    assert 0 < errors[-1] <= 0.25 and errors[len(errors) * 9 // 10] <= 0.1
    sketch_estimates = {
        (row.item,): row.support_estimate
        for row in approx_item_support(spark, str(tmp_path)).collect()
    }
    assert all(
        sketch_estimates[itemset] == pytest.approx(n, rel=0.05)
        for itemset, n in exact.items()
        if len(itemset) == 1
    )


def test_small_table_is_not_sampled(spark, data_dir):
    assert_rows(
        approx_frequent_itemsets(spark, data_dir),
        connect_duckdb(data_dir).sql(FREQUENT_ITEMSETS).fetchall(),
    )


def test_sketched_item_supports_are_within_tolerance(many_pairs):
    exact = (
        many_pairs.dropna()
        .toPandas()
        .groupby("item")
        .basket_id.agg(["size", "nunique"])
    )
    estimates = (
        estimate_item_support(many_pairs).toPandas().set_index("item").sort_index()
    )
    assert estimates.n_rows.to_dict() == exact["size"].to_dict()
    errors = (estimates.support_estimate - exact["nunique"]).abs()
    assert (errors <= (0.05 * exact["nunique"]).clip(lower=1)).all()
    assert estimates.support_estimate.between(1, estimates.n_rows).all()
