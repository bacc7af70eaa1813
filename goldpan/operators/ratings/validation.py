"""Validation of raw rating text, and data quality checks for a train/test split."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit, when

from goldpan.functions.parsing import is_rating, parse_rating
from goldpan.operators.ratings import ITEM, PAIR_KEY, USER
from goldpan.operators.tabular import count_by_key, equals_row, union_with_label
from goldpan.plans.lookup import Lookup
from goldpan.plans.parallelism import map_concurrently
from goldpan.plans.workspace import materialize

HEADER = [USER, ITEM, "rating"]
ROW_CLASSES = ("header", "null_id", "bad_rating", "valid")


def filter_valid_ratings(raw_df: DataFrame) -> DataFrame:
    """Keep rows with non-null ids and a valid rating, and cast the rating to double. Supports streaming input."""
    rating = col("rating")
    valid_df = raw_df.filter("user_id IS NOT NULL AND item_id IS NOT NULL").filter(
        is_rating(rating)
    )
    return valid_df.withColumn("rating", rating.try_cast("double"))


def classify_row() -> Column:
    """Return an expression that labels a raw row with the first matching class in ``ROW_CLASSES``."""
    return (
        when(equals_row(HEADER, HEADER), "header")
        .when(col(USER).isNull() | col(ITEM).isNull(), "null_id")
        .when(parse_rating(col("rating")).isNull(), "bad_rating")
        .otherwise("valid")
    )


def union_splits(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union the training and test sets, labelling each row in a ``split`` column."""
    return union_with_label("split", {"train": train, "test": test})


def audit_split(raw_train: DataFrame, raw_test: DataFrame) -> DataFrame:
    """Return one row per ``split``, counting rows by class, distinct ids and pairs, and conflicting and leaked pairs."""
    raw_df = union_splits(raw_train, raw_test)
    class_counts = count_by_key(
        raw_df, "split", concat(lit("n_"), classify_row()).alias("figure")
    )

    # One row per pair and one column per split: null if the pair is absent, otherwise whether its ratings conflict.
    split_ratings = {
        split: when(col("split") == split, col("rating")) for split in ("train", "test")
    }
    conflict_flags = [
        (F.min(rating) < F.max(rating)).alias(split)
        for split, rating in split_ratings.items()
    ]
    pairs = materialize(
        filter_valid_ratings(raw_df).groupBy(*PAIR_KEY).agg(*conflict_flags)
    )
    pairs = pairs.withColumn("shared", expr("train IS NOT NULL AND test IS NOT NULL"))
    pairs = pairs.unpivot(
        [*PAIR_KEY, "shared"], list(split_ratings), "split", "conflicting"
    ).dropna(subset="conflicting")
    metric_sources = {
        "n_users": pairs.select("split", USER).distinct(),
        "n_items": pairs.select("split", ITEM).distinct(),
        "n_pairs": pairs,
        "n_conflicting": pairs.filter("conflicting"),
        "n_shared": pairs.filter("shared"),
    }

    metrics = raw_df.sparkSession.tvf.explode(lit(list(split_ratings))).toDF("split")
    metrics = metrics.unionByName(class_counts, allowMissingColumns=True)
    for name, df in metric_sources.items():
        metrics = metrics.unionByName(
            count_by_key(df, "split", lit(name).alias("figure"))
        )
    class_columns = [f"n_{name}" for name in ROW_CLASSES]
    audit_df = (
        metrics.groupBy("split")
        .pivot("figure", [*class_columns, *metric_sources])
        .sum("n")
        .fillna(0)
    )
    return audit_df.select(
        "split",
        sum(map(col, class_columns)).alias("n_rows"),
        *class_columns,
        *metric_sources,
    )


def classify_cold_start(pairs: DataFrame, train: DataFrame) -> DataFrame:
    """For each distinct pair, flag whether the user, item and pair occur in training, and add both ids' degrees."""
    train_pairs = materialize(train.select(*PAIR_KEY).distinct())
    degrees = [count_by_key(train_pairs, by) for by in PAIR_KEY]
    user_degrees, item_degrees = map_concurrently(
        train.sparkSession, lambda counts: Lookup.of(counts, matches="n"), degrees
    )
    joined_df = (
        pairs.select(*PAIR_KEY)
        .distinct()
        .join(train_pairs.withColumn("pair_known", lit(True)), PAIR_KEY, "left")
    )
    joined_df = user_degrees.select(USER, n_user_items="n").attach_to(
        joined_df, USER, "left"
    )
    joined_df = item_degrees.select(ITEM, n_item_users="n").attach_to(
        joined_df, ITEM, "left"
    )
    return (
        joined_df.fillna(0)
        .fillna(False)
        .select(
            *PAIR_KEY,
            (col("n_user_items") > 0).alias("user_known"),
            (col("n_item_users") > 0).alias("item_known"),
            "pair_known",
            "n_user_items",
            "n_item_users",
        )
    )
