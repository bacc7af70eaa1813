"""Tests for itemset counting at scale: hash bucket pruning, basket pruning, prefix tries and the negative border."""

import random
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, size

from goldpan.jobs.itemsets import BasketStore
from goldpan.kernels import tries
from goldpan.operators.itemsets import baskets as baskets_module
from goldpan.operators.itemsets.baskets import (
    EncodedBaskets,
    MinSupport,
    PrunedBaskets,
    build_item_catalog,
    count_itemset_support,
)
from goldpan.operators.itemsets.border import ItemsetCounts
from goldpan.operators.itemsets.pairs import count_all_pairs, count_pair_support
from goldpan.operators.tabular import count_by_key
from goldpan.plans.limits import MAX_GROUP_MEMBERS, MAX_TASK_ROWS
from goldpan.plans.workspace import materialize
from goldpan.sources.schemas import BASKET_SCHEMA
from tests import brute_force
from tests.support import assert_rows, settings, shuffled, table
from tests.test_itemsets import BASKETS, PAIRS

ITEMS = sorted(set().union(*BASKETS))


def basket_items_table(spark, **baskets):
    return table(
        spark,
        [(basket, item) for basket, items in baskets.items() for item in items],
        BASKET_SCHEMA,
    )


def coded(pairs):
    return EncodedBaskets(pairs, build_item_catalog(count_by_key(pairs, "item")))


@pytest.fixture(scope="module")
def long_tail(spark):
    """Return 20,000 encoded baskets, each with ten draws from a skewed distribution of 3,000 items."""
    item_expr = "CAST(exp(pmod(xxhash64(id), 8000) / 1000) AS bigint) AS item"
    return coded(spark.range(200_000).selectExpr("id div 10 AS basket_id", item_expr))


@pytest.mark.parametrize("threshold", [20, 300])
def test_hash_buckets_prune_most_pairs_but_keep_frequent_pairs(
    spark, long_tail, threshold
):
    item_lists = long_tail.lists
    with shuffled(spark) as baseline_shuffle:
        expected = (
            count_all_pairs(item_lists)
            .groupBy("a", "b")
            .count()
            .filter(col("count") >= threshold)
            .collect()
        )
    with shuffled(spark) as pruned_shuffle:
        assert_rows(count_pair_support(item_lists, 20_000 * 45, threshold), expected)
    assert (
        expected
        and pruned_shuffle["bytes"] < baseline_shuffle["bytes"] / 2
        and pruned_shuffle["rows"] < baseline_shuffle["rows"] / 10
    )


@pytest.mark.parametrize("at_once", [1, 40, 10**6])
def test_trie_finds_all_baskets_containing_each_itemset(monkeypatch, at_once):
    monkeypatch.setattr(tries, "STEPS_AT_ONCE", at_once)
    rng = random.Random(4)
    itemsets = [
        sorted(rng.sample(range(0, 14 << 33, 1 << 33), rng.randint(1, 5)))
        for _ in range(300)
    ]
    baskets = [
        sorted(rng.sample(range(0, 16 << 33, 1 << 33), rng.randint(0, 16)))
        for _ in range(50)
    ]
    candidate_table = pa.table({"candidate": range(len(itemsets)), "codes": itemsets})
    basket_table = pa.table({"basket_id": range(len(baskets)), "codes": baskets})
    expected = [
        (n, b)
        for n, codes in enumerate(itemsets)
        for b, basket in enumerate(baskets)
        if set(codes) <= set(basket)
    ]
    assert_rows(
        zip(
            *tries.find_containing_baskets(candidate_table, basket_table)
            .to_pydict()
            .values()
        ),
        expected,
    )
    assert not len(tries.count_holders(candidate_table[:0], basket_table)) and not len(
        tries.find_containing_baskets(candidate_table, basket_table[:0])
    )


def test_sharded_tries_handle_skewed_shard_key_and_oversized_baskets(
    spark, monkeypatch
):
    monkeypatch.setattr(baskets_module, "MOST_BITMAP_CANDIDATES", 0)
    rarest_item = min(ITEMS, key=lambda item: sum(pair[1] == item for pair in PAIRS))
    itemsets = [
        *combinations(ITEMS[:9], 3),
        *(s for s in combinations(ITEMS, 3) if rarest_item in s),
        *zip(ITEMS),
        ITEMS,
    ]
    itemsets = list(map(list, set(map(tuple, itemsets))))
    with settings(spark, {MAX_TASK_ROWS: 512, MAX_GROUP_MEMBERS: 1}):
        support_df = count_itemset_support(
            table(spark, PAIRS, BASKET_SCHEMA),
            table(spark, zip(itemsets), "itemset array<string>"),
        )
        assert_rows(
            support_df,
            [(itemset, brute_force.support(BASKETS, itemset)) for itemset in itemsets],
        )


def test_counts_large_candidate_set_without_shuffling_each_match(spark, long_tail):
    top_codes = sorted(
        row.code for row in long_tail.catalog.frame.orderBy(desc("n")).take(115)
    )
    candidates = long_tail.listed(
        spark.createDataFrame(pa.table({"codes": list(combinations(top_codes, 3))}))
    )
    pruned_baskets = [
        set(top_codes) & set(row.codes) for row in long_tail.lists.collect()
    ]
    with shuffled(spark) as shuffle_metrics:
        support_df = materialize(long_tail.support_of_listed(candidates))
    n_matches = sum(
        len(items) * (len(items) - 1) * (len(items) - 2) // 6
        for items in pruned_baskets
    )
    assert candidates.rows > baskets_module.MOST_BITMAP_CANDIDATES
    assert support_df.agg(F.sum("support")).first()[0] == n_matches
    assert all(
        row.support == brute_force.support(pruned_baskets, row.codes)
        for row in support_df.sample(0.0005, 1).collect()
    )
    n_probes = sum(
        2 * sum(top_codes.index(item) for item in items) for items in pruned_baskets
    )
    assert shuffle_metrics["rows"] < 6 * candidates.rows < n_probes / 5


@pytest.mark.parametrize("group_members", [1, 1024], ids=["joined", "filtered"])
def test_pruning_keeps_only_items_and_baskets_relevant_to_candidates(
    spark, group_members
):
    with settings(spark, {MAX_GROUP_MEMBERS: group_members}):
        baskets = coded(
            basket_items_table(
                spark, p="abcx", q="abxy", r="abcd", s="klmnopqrstuvwxyz"
            )
        )
        candidates = baskets.encode(
            table(spark, [(list("abc"),), (list("bcd"),)], "itemset array<string>")
        )
        pruned = PrunedBaskets(baskets, candidates, 3)
        assert_rows(
            pruned.lists.select("basket_id", size("codes")), [("p", 3), ("r", 4)]
        )
        assert_rows(
            pruned.support(candidates).drop("codes"),
            [(list("abc"), 2), (list("bcd"), 1)],
        )


def test_rescans_baskets_only_when_border_itemset_becomes_frequent(spark):
    existing_df = basket_items_table(
        spark, p="abc", q="ab", r="ab", s="ac", t="ac", u="d"
    )
    counts = ItemsetCounts.mine(existing_df, 3)
    assert_rows(counts.frame.filter("support < 3"), [(["b", "c"], 2, 1)])
    unreadable_df = spark.range(1).selectExpr(
        "'x' AS basket_id", "CAST(raise_error('read again') AS string) AS item"
    )

    def update_counts(before_df, added_df, pairs):
        return counts.updated(
            before_df,
            before_df.union(added_df),
            pairs,
            count_by_key(existing_df.union(added_df), "item"),
            3,
        ).frame

    incremental_df = update_counts(
        basket_items_table(spark, q="ab"),
        basket_items_table(spark, q="c", v="abd"),
        unreadable_df,
    )
    assert_rows(
        incremental_df.filter("size = 2"),
        [(list("ab"), 2, 4), (list("ac"), 2, 4), (list("bc"), 2, 2)],
    )
    before_df = basket_items_table(spark, q="ab", r="ab")
    added_df = basket_items_table(spark, q="c", r="c")
    with pytest.raises(PySparkException, match="read again"):
        update_counts(before_df, added_df, unreadable_df)
    assert_rows(
        update_counts(before_df, added_df, existing_df.union(added_df)).filter(
            "size = 3"
        ),
        [(list("abc"), 3, 3)],
    )


def test_large_catalog_rescans_baskets_only_when_support_upper_bound_reaches_threshold(
    spark,
):
    all_baskets = ["abc"] * 8 + ["de"] * 7 + ["fg"] * 3 + [*"defg"] * 5 + ["ah"] * 5
    unreadable_df = spark.range(1).selectExpr(
        "'x' AS basket_id", "CAST(raise_error('read again') AS string) AS item"
    )

    def build_pairs(baskets, start_id=0):
        return basket_items_table(
            spark, **{f"b{n}": items for n, items in enumerate(baskets, start_id)}
        )

    def append_and_verify(counts, new_baskets, pairs):
        added_df = build_pairs(new_baskets, len(all_baskets))
        all_baskets.extend(new_baskets)
        counts = counts.updated(
            build_pairs([]),
            added_df,
            pairs,
            count_by_key(build_pairs(all_baskets), "item"),
            8,
        )
        assert_rows(
            counts.frame.filter("support >= 8"),
            brute_force.frequent_itemsets(list(map(set, all_baskets)), 8),
        )
        return counts

    with settings(spark, {MAX_GROUP_MEMBERS: 3}):
        counts = ItemsetCounts.mine(build_pairs(all_baskets), 8)
        assert_rows(
            counts.frame.filter("support < 8"), [(list("de"), 2, 7), (list("ah"), 2, 5)]
        )
        assert counts.ceiling == 3
        # One item and two pairs become frequent, and the untracked pair's support increases by two.
        counts = append_and_verify(
            counts, ["de", "fg", "fg", "ah", "ah", "ah"], unreadable_df
        )
        assert counts.ceiling == 5
        assert (
            append_and_verify(
                counts, ["fg"] * 3, build_pairs(all_baskets + ["fg"] * 3)
            ).ceiling
            == 3
        )


@pytest.mark.parametrize(
    "group_members", [2, 1024], ids=["with_ceiling", "with_border"]
)
def test_incremental_itemsets_match_full_recompute_when_item_frequencies_shift(
    spark, tmp_path, group_members
):
    trending_pairs = [
        (f"b{n}", item)
        for n in range(440, 600)
        for item in ("new", "newer", "w14", "a")
    ]
    threshold = MinSupport(share=Fraction(1, 6))
    merged_pairs = []
    snapshots = []
    with settings(spark, {MAX_GROUP_MEMBERS: group_members}):
        store = BasketStore(spark, str(tmp_path), threshold)
        for batch in (PAIRS[:1500], PAIRS[1500:] + trending_pairs):
            store.merge(table(spark, batch, BASKET_SCHEMA))
            merged_pairs += batch
            snapshots.append(baskets := brute_force.build_baskets(merged_pairs))
            assert_rows(
                store.itemsets(),
                brute_force.frequent_itemsets(baskets, threshold.of(len(baskets))),
            )
        changes = store.changes_since(0).collect()
    assert max(len(row.itemset) for row in changes if row.change == "entered") == 4
    assert all(
        list(row[1:3])
        == [brute_force.support(snapshot, row.itemset) for snapshot in snapshots]
        for row in changes
    )
