"""Incremental frequent itemset mining using the negative border (Thomas, Bodagala, Alsabti and Ranka, KDD 1997).

The *negative border* consists of the infrequent itemsets whose proper subsets are all frequent. No itemset can become
frequent before a border itemset does. With supports stored for both frequent and border itemsets, an update only needs
to count the changed baskets. The rest are rescanned only when a border itemset crosses the threshold and generates new
candidates.

With thousands of frequent items there are too many pairs to store. In that case only the pairs that reach half the
threshold are stored (Hong, Wang and Tao, 2001), along with one upper bound, the ``ceiling``, on the support of all
other pairs. Each batch raises the bound by the largest support gain of any such pair, and pairs are recounted from
scratch only once it reaches the threshold.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    explode,
    lit,
    sort_array,
)

from goldpan.operators.itemsets.baskets import EncodedBaskets, build_item_catalog
from goldpan.operators.itemsets.mining import ItemsetMiner, generate_candidates
from goldpan.operators.itemsets.pairs import count_all_pairs
from goldpan.plans.limits import MAX_GROUP_MEMBERS
from goldpan.plans.lookup import Lookup
from goldpan.plans.parallelism import map_concurrently
from goldpan.plans.workspace import materialize, materialize_with_metrics

# Skip pairs that occur in only one basket, since the number of pairs is quadratic in basket length.
MIN_BORDER_SUPPORT = 2


@dataclass(frozen=True)
class ItemsetCounts:
    """``itemset, size, support`` for the frequent itemsets and the negative border itemsets of two or more items.

    If ``ceiling`` is ``None``, every pair of frequent items is stored. Otherwise it is an upper bound on the support
    of any item pair that is not stored.
    """

    frame: DataFrame
    ceiling: int | None = None

    @classmethod
    def mine(cls, pairs: DataFrame, threshold: int) -> Self:
        """Compute the counts from scratch. ``pairs`` must be deduplicated and contain no nulls."""
        miner = ItemsetMiner(pairs, threshold)
        if _has_small_border(miner.baskets.catalog):
            frequent = materialize(miner.coded_itemsets())
            return cls._completed(
                miner.baskets, frequent, miner.baskets.support, threshold
            )
        pair_threshold = min(threshold, max(MIN_BORDER_SUPPORT, threshold // 2))
        miner = ItemsetMiner(pairs, pair_threshold)
        count_support = partial(_count_candidate_support, pairs, miner.baskets.catalog)
        return cls._completed(
            miner.baskets,
            materialize(miner.coded_pairs()),
            count_support,
            threshold,
            pair_threshold - 1,
        )

    def updated(
        self,
        before: DataFrame,
        after: DataFrame,
        pairs: DataFrame,
        items: DataFrame,
        threshold: int,
    ) -> Self:
        """Return the updated counts, given the rows of the changed baskets ``before`` and ``after`` items were added.

        ``items`` has each ``item`` with its current support ``n``. ``pairs`` has all current baskets and is only
        scanned if needed.
        """
        catalog, ceiling = build_item_catalog(items.filter(col("n") >= threshold)), None
        if not _has_small_border(catalog):
            if self.ceiling is None:
                return self.mine(pairs, threshold)
            # If an item's support is at most the ceiling, so is the support of every pair that contains it.
            catalog = build_item_catalog(items.filter(col("n") > self.ceiling))
            ceiling = self.ceiling + self._unlisted_gain(before, after, catalog)
            if ceiling >= threshold:
                return self.mine(pairs, threshold)
        baskets = EncodedBaskets(pairs, catalog)
        stored = (
            baskets.encode(self.frame.filter("size > 1"))
            .filter("size(codes) = size")
            .select("codes", "support")
        )
        stored = baskets.listed(stored.withColumnRenamed("support", "stored"))
        old_counts, new_counts = map_concurrently(
            pairs.sparkSession,
            lambda changed: EncodedBaskets(changed, catalog).support_of_listed(stored),
            [before, after],
        )
        terms = new_counts.selectExpr("codes", "stored + support AS support").union(
            old_counts.selectExpr("codes", "-support")
        )
        counted = materialize(
            terms.groupBy("codes").agg(F.sum("support").alias("support"))
        )
        return self._completed(
            baskets,
            counted,
            partial(_count_candidate_support, pairs, catalog),
            threshold,
            ceiling,
        )

    def _unlisted_gain(
        self, before: DataFrame, after: DataFrame, catalog: Lookup
    ) -> int:
        """Return an upper bound on the support gained by any unstored pair of catalog items, at most one too high."""

        def count_pairs(changed: DataFrame) -> DataFrame:
            miner = ItemsetMiner(
                materialize(catalog.select("item").attach_to(changed, "item", "semi")),
                MIN_BORDER_SUPPORT,
            )
            return miner.pairs().select(
                array("item_a", "item_b").alias("itemset"), "support"
            )

        old_counts, new_counts = map_concurrently(
            after.sparkSession, count_pairs, [before, after]
        )
        unstored = new_counts.join(self.frame, "itemset", "anti").join(
            old_counts.toDF("itemset", "old"), "itemset", "left"
        )
        return max(
            MIN_BORDER_SUPPORT - 1,
            unstored.selectExpr("max(support - coalesce(old, 0))").first()[0] or 0,
        )

    @classmethod
    def _completed(
        cls,
        baskets: EncodedBaskets,
        counted: DataFrame,
        count_support: Callable[[DataFrame], DataFrame],
        threshold: int,
        ceiling: int | None = None,
    ) -> Self:
        """Complete the border by running ``count_support`` over all baskets for candidates missing from ``counted``."""
        frequent_items = baskets.catalog.frame.filter(col("n") >= threshold)
        if ceiling is None:
            item_pairs = count_all_pairs(
                frequent_items.agg(sort_array(collect_list("code")).alias("codes"))
            )
            item_pairs = item_pairs.select(array("a", "b").alias("codes"))
        else:
            item_pairs = counted.filter("size(codes) = 2").select("codes")
        is_frequent = col("support") >= threshold
        is_missing = col("support").isNull()
        while True:
            candidates = item_pairs.union(
                generate_candidates(counted.filter(is_frequent), "codes")
            )
            counted, metrics = materialize_with_metrics(
                candidates.join(counted, "codes", "left"), new=count_if(is_missing)
            )
            if not metrics["new"]:
                break
            new_counts = count_support(counted.filter(is_missing).select("codes"))
            counted = counted.dropna().unionByName(
                new_counts.withColumn("is_new", lit(True)), allowMissingColumns=True
            )
            counted, metrics = materialize_with_metrics(
                counted, frequent=count_if(col("is_new") & is_frequent)
            )
            counted = counted.drop("is_new")
            if not metrics["frequent"]:
                break
        return cls(
            materialize(
                baskets.decode(counted.union(frequent_items.select(array("code"), "n")))
            ),
            ceiling,
        )


def _has_small_border(frequent_items: Lookup) -> bool:
    return frequent_items.rows <= 2 * MAX_GROUP_MEMBERS.of(
        frequent_items.frame.sparkSession
    )


def _count_candidate_support(
    pairs: DataFrame, catalog: Lookup, candidates: DataFrame
) -> DataFrame:
    """Count the support of encoded candidates, filtering the scan of ``pairs`` to the items they use."""
    used_codes = candidates.select(explode("codes").alias("code")).distinct()
    return EncodedBaskets(
        pairs, Lookup.of(catalog.frame.join(used_codes, "code", "semi"), matches="n")
    ).support(candidates)
