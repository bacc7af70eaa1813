"""Frequent itemset jobs: reports from basket files, resumable level-wise mining and incremental refresh."""

from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit

from goldpan.jobs.parameters import pin_parameters
from goldpan.operators.itemsets.analysis import rank_itemsets_by_size
from goldpan.operators.itemsets.baskets import (
    MinSupport,
    as_min_support,
    drop_null_pairs,
    count_baskets,
    count_itemset_support,
)
from goldpan.operators.itemsets.border import ItemsetCounts
from goldpan.operators.itemsets.mining import ItemsetMiner, mine_frequent_itemsets
from goldpan.operators.tabular import count_by_key
from goldpan.plans.lookup import Lookup
from goldpan.plans.parallelism import run_concurrently, prefetch
from goldpan.plans.workspace import materialize, materialize_with_metrics
from goldpan.sources.readers import read_basket_pairs
from goldpan.sources.schemas import BASKET_SCHEMA
from goldpan.sources.store import AppendTable, OverwriteTable, TableStore, CounterTable
from goldpan.sources.tables import single_row_df
from goldpan.sources.writers import validate_report_path, write_itemsets

ITEMSETS_SCHEMA = "itemset array<string>, size int, support bigint"


def run_itemset_report(
    spark: SparkSession,
    input_path: str,
    support: int | MinSupport,
    output_path: str,
    method: str = "son",
    multiline: bool = False,
) -> DataFrame:
    """Mine the itemsets that occur in at least ``support`` baskets, write one line per size, and return them."""
    validate_report_path(spark, output_path)
    pairs = materialize(read_basket_pairs(spark, input_path, multiline))
    itemsets = rank_itemsets_by_size(mine_frequent_itemsets(pairs, support, method))
    write_itemsets(itemsets, output_path)
    return itemsets


class ResumableItemsetMiner:
    """Level-wise miner that checkpoints each itemset size and resumes from the last completed level.

    Each path holds a single run. Resuming with a different minimum support or number of pairs raises an error.
    """

    def __init__(self, spark: SparkSession, path: str):
        levels_table = AppendTable(
            "size int, n_candidates bigint, n_frequent bigint, total_support bigint"
        )
        self.store = TableStore(
            spark,
            path,
            {"itemsets": AppendTable(ITEMSETS_SCHEMA), "levels": levels_table},
        )

    def run(
        self,
        pairs: DataFrame,
        min_support: int | MinSupport,
        max_size: int | None = None,
    ) -> None:
        """Mine the remaining levels, up to itemsets of ``max_size`` if given."""
        pin_parameters(
            self.store, min_support=as_min_support(min_support), pairs=pairs.count()
        )
        miner = ItemsetMiner(pairs, min_support)
        n_completed = max(self.store.batches(), default=0)
        last_level = (
            miner.restore_level(
                n_completed, self.itemsets().filter(col("size") == n_completed)
            )
            if n_completed
            else None
        )
        remaining_levels = islice(
            miner.levels(last_level),
            None if max_size is None else max(0, max_size - n_completed),
        )
        for level in prefetch(self.store.spark, remaining_levels):
            n_candidates = (
                level.n_candidates
                or drop_null_pairs(pairs).select("item").distinct().count()
            )
            summary_df = single_row_df(
                self.store.spark,
                size=level.size,
                n_candidates=n_candidates,
                n_frequent=level.n_frequent,
                total_support=level.total_support,
            )
            self.store.commit(
                level.size,
                itemsets=miner.baskets.decode(level.frequent),
                levels=summary_df,
            )

    def itemsets(self) -> DataFrame:
        return self.store.read("itemsets")

    def levels(self) -> DataFrame:
        """Return ``size, n_candidates, n_frequent, total_support`` for each completed level that had candidates."""
        return self.store.read("levels").filter("n_candidates > 0")


class BasketStore:
    """Stores distinct basket-item pairs and incrementally updates their frequent itemsets as new pairs are merged.

    Support counts for all items and for the negative border are also stored (see ``operators.itemsets.border``). A
    batch is therefore counted only in the affected baskets, and the other baskets are scanned only for new candidates.
    """

    def __init__(self, spark: SparkSession, path: str, min_support: int | MinSupport):
        tables = {
            "pairs": AppendTable(BASKET_SCHEMA, ["basket_id"]),
            "totals": OverwriteTable("n_baskets bigint, ceiling bigint"),
            "items": CounterTable("item string, n bigint", ["item"]),
            "counted": OverwriteTable(f"{ITEMSETS_SCHEMA}, is_frequent boolean"),
        }
        self.store = TableStore(spark, path, tables)
        self.min_support = as_min_support(min_support)

    def merge(self, pairs: DataFrame) -> int:
        """Insert the pairs not yet stored, which may extend existing baskets, and return the current batch number."""
        store = self.store
        pairs = drop_null_pairs(pairs).select("basket_id", "item")
        pin_parameters(store, min_support=self.min_support)
        if not store.batches():
            new_pairs = materialize(pairs.distinct())
            n_baskets = count_baskets(new_pairs)
            return self._commit(
                new_pairs,
                n_baskets,
                ItemsetCounts.mine(new_pairs, self.min_support.of(n_baskets)),
            )

        affected_baskets = Lookup.of(pairs.select("basket_id").distinct())
        existing_pairs = materialize(store.read("pairs", matching=affected_baskets))
        new_pairs, metrics = materialize_with_metrics(
            pairs.subtract(existing_pairs), rows=count("*")
        )
        if not metrics["rows"]:
            return store.next_batch() - 1
        totals = store.read("totals").first()
        n_baskets = (
            totals.n_baskets + affected_baskets.rows - count_baskets(existing_pairs)
        )
        itemset_counts = ItemsetCounts(
            store.read("counted").drop("is_frequent"), totals.ceiling
        ).updated(
            existing_pairs,
            after=existing_pairs.union(new_pairs),
            pairs=store.read("pairs", pending=new_pairs),
            items=store.read("items", pending=count_by_key(new_pairs, "item")),
            threshold=self.min_support.of(n_baskets),
        )
        return self._commit(new_pairs, n_baskets, itemset_counts)

    def itemsets(self, as_of: int | None = None) -> DataFrame:
        """Return ``itemset, size, support`` for the frequent itemsets as of a batch (the latest by default)."""
        return (
            self.store.read("counted", as_of).filter("is_frequent").drop("is_frequent")
        )

    def changes_since(self, batch: int) -> DataFrame:
        """Return ``itemset, support_before, support_after, change`` for itemsets frequent at ``batch`` or now.

        Baskets are rescanned only for itemsets that are frequent in one snapshot and beyond the negative border in
        the other.
        """
        all_itemsets = materialize(
            self.itemsets(batch).union(self.itemsets()).select("itemset").distinct()
        )

        def get_supports(label: str, as_of: int | None) -> DataFrame:
            items_df = self.store.read("items", as_of).selectExpr(
                "array(item) AS itemset", "n"
            )
            support_df = all_itemsets.join(
                self.store.read("counted", as_of), "itemset", "left"
            ).join(items_df, "itemset", "left")
            support_df = support_df.selectExpr(
                "itemset",
                "is_frequent <=> true AS frequent",
                "coalesce(support, n) AS support",
            )
            support_df, metrics = materialize_with_metrics(
                support_df, missing=expr("count_if(support IS NULL)")
            )
            if metrics["missing"]:
                missing_df = support_df.filter("support IS NULL").drop("support")
                support_df = support_df.dropna().union(
                    count_itemset_support(self.store.read("pairs", as_of), missing_df)
                )
            return support_df.toDF("itemset", label, f"support_{label}")

        before_df, after_df = run_concurrently(
            self.store.spark,
            [
                lambda: get_supports("before", batch),
                lambda: get_supports("after", None),
            ],
        )
        change = expr(
            "CASE WHEN before AND after THEN 'stayed' WHEN after THEN 'entered' ELSE 'left' END"
        )
        return (
            before_df.join(after_df, "itemset")
            .withColumn("change", change)
            .drop("before", "after")
        )

    def _commit(
        self, new_pairs: DataFrame, n_baskets: int, itemset_counts: ItemsetCounts
    ) -> int:
        flagged_df = itemset_counts.frame.withColumn(
            "is_frequent", col("support") >= self.min_support.of(n_baskets)
        )
        batch = self.store.next_batch()
        totals_df = single_row_df(self.store.spark, n_baskets=n_baskets)
        totals_df = totals_df.withColumn(
            "ceiling", lit(itemset_counts.ceiling).cast("bigint")
        )
        self.store.commit(
            batch,
            pairs=new_pairs,
            totals=totals_df,
            items=count_by_key(new_pairs, "item"),
            counted=flagged_df,
        )
        return batch
