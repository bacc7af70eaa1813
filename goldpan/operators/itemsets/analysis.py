"""Analyses that need only a complete table of frequent itemsets (``itemset, size, support``), not the baskets."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    explode,
    expr,
    inline,
    lit,
    posexplode,
    struct,
)

from goldpan.operators.itemsets.baskets import MinSupport
from goldpan.plans.lookup import Lookup
from goldpan.plans.ranking import number_rows


def rank_itemsets_by_size(itemsets: DataFrame) -> DataFrame:
    """Add each itemset's 1-based ``position`` in lexicographic order among itemsets of the same size."""
    return number_rows(itemsets, ["itemset"], "position", start=1, by=["size"])


def generate_association_rules(itemsets: DataFrame, min_confidence: float) -> DataFrame:
    """Return single-consequent rules as ``antecedent, consequent, support, confidence, lift``. Requires ``n_baskets``."""
    supports = Lookup.of(itemsets)
    rules = supports.frame.filter("size >= 2").withColumn(
        "consequent", explode("itemset")
    )
    singletons = supports.frame.filter("size = 1").selectExpr(
        "itemset[0] AS consequent", "support AS consequent_support"
    )
    consequents = singletons.join(rules.groupBy("consequent").count(), "consequent")
    rules = rules.selectExpr("*", "array_remove(itemset, consequent) AS antecedent")
    rules = supports.select(
        antecedent="itemset", antecedent_support="support"
    ).attach_to(rules, "antecedent")
    rules = rules.withColumn("confidence", expr("support / antecedent_support"))
    rules = Lookup.of(consequents, matches="count").attach_to(rules, "consequent")
    return rules.filter(col("confidence") >= min_confidence).selectExpr(
        "antecedent",
        "consequent",
        "support",
        "confidence",
        "confidence / (consequent_support / n_baskets) AS lift",
    )


def find_closed_itemsets(itemsets: DataFrame) -> DataFrame:
    """Return the itemsets with no superset of equal support; ``is_maximal`` flags those with no frequent superset.

    Support is anti-monotone, so each itemset only needs to emit its support to the subsets with one item fewer.
    """
    self_entry = "array(struct(itemset, support AS own, CAST(NULL AS bigint) AS above))"
    subset_entries = "transform(itemset, i -> struct(array_remove(itemset, i) AS itemset, 0L AS own, support AS above))"
    entries = itemsets.selectExpr(
        f"inline(concat({self_entry}, {subset_entries}))"
    ).filter("size(itemset) > 0")
    supports = entries.groupBy("itemset").agg(
        F.max("own").alias("support"), F.max("above").alias("above")
    )
    return supports.filter("above IS NULL OR above < support").selectExpr(
        "itemset", "size(itemset) AS size", "support", "above IS NULL AS is_maximal"
    )


def sweep_support_thresholds(
    itemsets: DataFrame, thresholds: Mapping[int, MinSupport], label_col: str
) -> DataFrame:
    """Return ``<label_col>, size, threshold, n_itemsets, n_items`` for each labelled support threshold.

    ``itemsets`` must have been mined at the lowest threshold and must have an ``n_baskets`` column.
    """
    threshold_structs = [
        struct(
            lit(label).alias(label_col),
            threshold.column("n_baskets").alias("threshold"),
        )
        for label, threshold in thresholds.items()
    ]
    frequent_itemsets = itemsets.select("*", inline(array(*threshold_structs))).filter(
        "support >= threshold"
    )
    items = frequent_itemsets.select(
        label_col, "size", "threshold", posexplode("itemset").alias("place", "item")
    )
    return items.groupBy(label_col, "size", "threshold").agg(
        count_if(col("place") == 0).alias("n_itemsets"),
        count_distinct("item").alias("n_items"),
    )
