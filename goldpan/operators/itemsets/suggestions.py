"""Item suggestions from applying association rules to the baskets they were mined from."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    expr,
    inline,
    monotonically_increasing_id,
    row_number,
    sort_array,
    struct,
)

from goldpan.operators.itemsets.baskets import EncodedBaskets
from goldpan.plans.lookup import Lookup


def suggest_items(baskets: EncodedBaskets, rules: DataFrame) -> DataFrame:
    """Return ``basket_id, item, rank, confidence, n_rules`` for each predicted item that is not already in the basket.

    ``confidence`` is the maximum over the matching rules and determines the rank within a basket. Rules that share an
    antecedent are matched together, and a basket gets at most one row per frequent item, regardless of its length.
    """
    encoded_rules = baskets.catalog.select("code", consequent="item").attach_to(
        rules, "consequent"
    )
    antecedents = encoded_rules.groupBy(col("antecedent").alias("itemset")).agg(
        sort_array(collect_list(struct("code", "confidence"))).alias("predicted"),
        expr("max(support / confidence) AS n_holders"),
    )
    candidates = baskets.encode(antecedents).withColumn(
        "candidate", monotonically_increasing_id()
    )
    antecedents = Lookup.of(candidates.drop("itemset"), matches="n_holders")
    matched_rules = antecedents.attach_to(baskets.holders(antecedents), "candidate")
    predictions = matched_rules.select("basket_id", inline("predicted")).groupBy(
        "basket_id", "code"
    )
    predictions = predictions.agg(
        F.max("confidence").alias("confidence"), count("*").alias("n_rules")
    )
    new_items = predictions.join(baskets.memberships, ["basket_id", "code"], "anti")
    rank = row_number().over(
        Window.partitionBy("basket_id").orderBy(desc("confidence"), "item")
    )
    decoded = baskets.catalog.select("code", "item").attach_to(new_items, "code")
    return decoded.select(
        "basket_id", "item", rank.alias("rank"), "confidence", "n_rules"
    )
