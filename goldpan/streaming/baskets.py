"""Streaming jobs over basket pairs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, lit

from goldpan.operators.cooccurrence import (
    IncidenceMatrix,
    canonical_pair,
    sum_pair_tables,
)
from goldpan.operators.itemsets.baskets import MinSupport, drop_null_pairs
from goldpan.plans.limits import MAX_GROUP_MEMBERS
from goldpan.plans.lookup import Lookup
from goldpan.plans.parallelism import run_concurrently
from goldpan.plans.workspace import materialize
from goldpan.sources.schemas import BASKET_SCHEMA
from goldpan.sources.store import AppendTable, CounterTable
from goldpan.sources.tables import single_row_df
from goldpan.streaming.job import StreamJob


class FrequentPairs(StreamJob):
    """Maintains support counts for items and item pairs. A basket's rows may be spread across batches.

    Pairs are counted only among *tracked* items: those that have been frequent at some point. This keeps the long tail
    out of the pair table and bounds the work for a large basket. When an item becomes tracked, its pair counts are
    backfilled from the stored baskets, so every support count is exact.
    """

    tables = {
        "memberships": AppendTable(BASKET_SCHEMA, ["basket_id"]),
        "totals": CounterTable("n_baskets bigint"),
        "items": CounterTable("item string, support bigint", ["item"]),
        "tracked": AppendTable("item string"),
        "pairs": CounterTable(
            "item_a string, item_b string, support bigint", ["item_a", "item_b"]
        ),
    }

    def __init__(self, spark: SparkSession, path: str, min_support: MinSupport):
        super().__init__(spark, path)
        self.min_support = min_support

    def prepare(self, stream: DataFrame) -> DataFrame:
        return drop_null_pairs(stream).select("basket_id", "item")

    def changes(self, batch_df: DataFrame) -> dict[str, DataFrame]:
        basket_ids = Lookup.of(batch_df.select("basket_id").distinct())
        # Filtering by too many ids to broadcast would add a shuffle of all stored rows to each step below.
        existing_rows = self.store.read(
            "memberships", matching=basket_ids if basket_ids.is_small else None
        )
        new_baskets = basket_ids.frame.join(
            existing_rows.select("basket_id").distinct(), "basket_id", "anti"
        )
        new_rows, n_new_baskets, n_existing_baskets = run_concurrently(
            self.spark,
            [
                lambda: materialize(batch_df.subtract(existing_rows)),
                new_baskets.count,
                self._n_baskets,
            ],
        )
        support_deltas = new_rows.groupBy("item").agg(count("*").alias("support"))
        tracked = self._tracked(
            support_deltas, self.min_support.of(n_existing_baskets + n_new_baskets)
        )
        return {
            "memberships": new_rows,
            "totals": single_row_df(self.spark, n_baskets=n_new_baskets),
            "items": support_deltas,
            "tracked": tracked.frame.filter("is_new"),
            "pairs": self._new_pairs(new_rows, existing_rows, tracked),
        }

    def result(self) -> DataFrame:
        """Return ``itemset, size, support`` for the currently frequent itemsets of size one or two."""
        items = self.store.read("items").selectExpr(
            "array(item) AS itemset", "1 AS size", "support"
        )
        pairs = self.store.read("pairs").selectExpr(
            "array(item_a, item_b)", "2", "support"
        )
        return items.union(pairs).filter(
            col("support") >= self.min_support.of(self._n_baskets())
        )

    def _n_baskets(self) -> int:
        return self.store.read("totals").agg(F.sum("n_baskets")).first()[0] or 0

    def _tracked(self, support_deltas: DataFrame, threshold: int) -> Lookup:
        """Return ``item, support, is_new`` for the items that are tracked after this batch."""
        tracked_flags = self.store.read("tracked").withColumn("mark", lit(1))
        combined = (
            self.store.read("items")
            .union(support_deltas)
            .unionByName(tracked_flags, allowMissingColumns=True)
        )
        items = combined.groupBy("item").agg(
            F.sum("support").alias("support"), expr("count(mark) = 0 AS is_new")
        )
        tracked = items.filter(f"support >= {threshold} OR NOT is_new")
        return Lookup.of(tracked, matches="support", any_new=bool_or("is_new"))

    def _new_pairs(
        self, new_rows: DataFrame, existing_rows: DataFrame, tracked: Lookup
    ) -> DataFrame:
        """Return support increments for pairs of tracked items that involve a new row or a newly tracked item."""
        stored = (
            self.store.read("memberships")
            if tracked.totals["any_new"]
            else existing_rows
        )
        memberships = new_rows.withColumn("is_fresh", lit(True)).union(
            stored.withColumn("is_fresh", lit(False))
        )
        cells = tracked.attach_to(memberships, "item").selectExpr(
            "basket_id AS group",
            "item AS member",
            "1D AS value",
            "is_fresh OR is_new AS in_focus",
        )
        if tracked.rows <= MAX_GROUP_MEMBERS.of(self.spark):
            pairs = _count_pairs_in_short_baskets(cells)
        else:
            incidence = IncidenceMatrix.of(materialize(cells))
            pairs = sum_pair_tables(incidence.products(incidence.cells))
        return pairs.selectExpr("a AS item_a", "b AS item_b", "n_common AS support")


def _count_pairs_in_short_baskets(cells: DataFrame) -> DataFrame:
    """Return ``a, b, n_common`` for pairs with an ``in_focus`` cell. Baskets must be short and are shuffled once."""
    baskets = cells.repartition("group").groupBy("group")
    baskets = baskets.agg(
        expr("collect_list(if(in_focus, member, NULL)) AS focus"),
        expr("collect_list(if(in_focus, NULL, member)) AS rest"),
    )
    exploded = baskets.selectExpr(
        "concat(focus, rest) AS members", "posexplode(focus) AS (place, member)"
    )
    pairs = exploded.selectExpr(
        "member", "explode(slice(members, place + 2, size(members))) AS partner"
    )
    return (
        pairs.withColumns(canonical_pair("member", "partner"))
        .groupBy("a", "b")
        .agg(count("*").alias("n_common"))
    )
