"""Frequent itemset queries. The default minimum support is 0.5% of the baskets or 20, whichever is greater."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from goldpan.jobs.itemsets import BasketStore, ResumableItemsetMiner, run_itemset_report
from goldpan.operators.itemsets import analysis
from goldpan.operators.itemsets.baskets import (
    MinSupport,
    normalize_itemset,
    estimate_item_support,
    count_itemset_support,
)
from goldpan.operators.itemsets.mining import (
    ItemsetMiner,
    estimate_frequent_itemsets,
    mine_frequent_itemsets,
    compute_son_candidates,
)
from goldpan.operators.itemsets.suggestions import suggest_items
from goldpan.operators.tabular import group_to_sets
from goldpan.operators.text import tokenize
from goldpan.operators.uploads import parse_basket_lines
from goldpan.plans.parallelism import repartition_if_small
from goldpan.plans.workspace import new_scratch_path
from goldpan.queries.inputs import reviews, load_training_ratings
from goldpan.sources.tables import load_table, save_table
from goldpan.sources.writers import write_csv
from goldpan.streaming.baskets import FrequentPairs
from goldpan.streaming.replay import replay

FREQUENT = MinSupport(20, Fraction(5, 1000))


def basket_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the set of distinct items in each basket."""
    return group_to_sets(_pairs(spark, data_dir), "basket_id", "item")


def frequent_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequent items ranked by support, with the fraction of baskets containing each."""
    return ItemsetMiner(_pairs(spark, data_dir), FREQUENT).items()


def frequent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item pairs and their lift at a minimum support of 40 baskets, low enough to cover the long tail."""
    return ItemsetMiner(_pairs(spark, data_dir), 40).pairs()


def frequent_itemsets_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the frequent itemset report and return each itemset with its position in it."""
    path = new_scratch_path(spark, "basket-file")
    write_csv(
        repartition_if_small(_pairs(spark, data_dir), "basket_id"), path, header=False
    )
    return run_itemset_report(
        spark, path, FREQUENT, new_scratch_path(spark, "itemsets"), multiline=True
    )


def itemset_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the candidate and frequent itemsets of each size in a resumable level-wise run."""
    miner = ResumableItemsetMiner(spark, new_scratch_path(spark, "levels"))
    miner.run(_pairs(spark, data_dir), FREQUENT)
    return miner.levels()


def itemset_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact support of every candidate with three or more items, including infrequent candidates."""
    return ItemsetMiner(_pairs(spark, data_dir), FREQUENT).candidates()


def chunk_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SON candidates (itemsets frequent in any of four chunks), flagging the globally frequent ones."""
    return compute_son_candidates(_pairs(spark, data_dir), FREQUENT, chunks=4)


def watched_itemset_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the support of each itemset on the analysts' watchlist, whether or not it is frequent."""
    watchlist = load_table(spark, data_dir, "watched_itemsets")
    itemsets = watchlist.select(
        "set_id", normalize_itemset(col("members")).alias("itemset")
    )
    return count_itemset_support(_pairs(spark, data_dir), itemsets)


def itemset_support_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count frequent itemsets by size at several support thresholds, to help choose one. Mining runs only once."""
    thresholds = {
        per_mille: MinSupport(20, Fraction(per_mille, 1000))
        for per_mille in (2, 5, 10, 20, 50)
    }
    itemsets = ItemsetMiner(
        _pairs(spark, data_dir), thresholds[min(thresholds)]
    ).itemsets()
    return analysis.sweep_support_thresholds(itemsets, thresholds, "per_mille")


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return single-consequent association rules with at least 50% confidence, with their confidence and lift."""
    return analysis.generate_association_rules(
        ItemsetMiner(_pairs(spark, data_dir), FREQUENT).itemsets(), min_confidence=0.5
    )


def basket_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return rule-based suggestions of items not already in each basket, ranked by confidence."""
    miner = ItemsetMiner(_pairs(spark, data_dir), FREQUENT)
    suggestions = suggest_items(
        miner.baskets,
        analysis.generate_association_rules(miner.itemsets(), min_confidence=0.5),
    )
    return save_table(suggestions, new_scratch_path(spark, "suggestions"))


def closed_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closed frequent itemsets, flagging the maximal ones."""
    return analysis.find_closed_itemsets(
        mine_frequent_itemsets(_pairs(spark, data_dir), FREQUENT)
    )


def liked_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sets of two or more items that at least ten of the same users rated 4 or higher."""
    liked_pairs = (
        load_training_ratings(spark, data_dir)
        .filter("rating >= 4")
        .selectExpr("user_id AS basket_id", "item_id AS item")
    )
    return mine_frequent_itemsets(liked_pairs, 10, method="apriori").filter("size >= 2")


def review_word_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sets of words that co-occur in at least 10% of all reviews, with a minimum of 20 reviews."""
    documents = reviews(spark, data_dir)
    words = tokenize(documents).selectExpr(
        "doc_id AS basket_id", "explode(array_distinct(tokens)) AS item"
    )
    return mine_frequent_itemsets(
        words, MinSupport(20, Fraction(1, 10)).of(documents.count())
    )


def approx_item_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each item's support directly from the raw pairs, as a cheap way to choose a threshold."""
    return estimate_item_support(_pairs(spark, data_dir))


def approx_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the frequent itemsets and their support, for quick exploration of a very large basket file."""
    return estimate_frequent_itemsets(_pairs(spark, data_dir), FREQUENT)


def itemset_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the itemsets that became, remained or stopped being frequent after merging the uploaded basket lines."""
    store = BasketStore(spark, new_scratch_path(spark, "baskets"), FREQUENT)
    base_version = store.merge(_pairs(spark, data_dir))
    store.merge(
        parse_basket_lines(
            load_table(spark, data_dir, "upload_lines").filter("dataset = 'baskets'")
        )
    )
    return store.changes_since(base_version)


def stream_frequent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the frequent items and pairs from a stream of basket rows."""
    return replay(
        _pairs(spark, data_dir),
        FrequentPairs(spark, new_scratch_path(spark, "pairs"), FREQUENT),
    )


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "basket_pairs")
