"""Error metrics for scored rows (a true ``rating`` and a ``prediction``) and ranking metrics for recommendations."""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    element_at,
    expr,
    floor,
    least,
    lit,
    posexplode,
    sqrt,
    when,
)

from goldpan.functions.numeric import round_for_ranking
from goldpan.operators.ratings import PAIR_KEY, USER

# Display labels for the absolute error bands.
BAND_LABELS = (">=0 and <1", ">=1 and <2", ">=2 and <3", ">=3 and <4", ">=4")
BANDS = [f"band_{band}" for band in range(len(BAND_LABELS))]


def join_ground_truth(test: DataFrame, predictions: DataFrame) -> DataFrame:
    """Join each test row to the mean prediction for its user-item pair, e.g. as loaded from a prediction file."""
    return test.join(
        predictions.groupBy(*PAIR_KEY).agg(avg("prediction").alias("prediction")),
        PAIR_KEY,
    )


def squared_error(prediction: Column | str = "prediction") -> Column:
    return F.pow(
        col("rating")
        - (col(prediction) if isinstance(prediction, str) else prediction),
        2,
    )


def rmse(prediction: Column | str = "prediction") -> Column:
    """Return an aggregate expression for the root mean squared error."""
    return sqrt(avg(squared_error(prediction)))


def error_band_counts(condition: Column | bool = True) -> list[Column]:
    """Return aggregates ``band_0`` to ``band_4``, counting rows by absolute error rounded to nine decimal places."""
    abs_error = round_for_ranking(F.abs(col("rating") - col("prediction")))
    last_band = len(BANDS) - 1
    band = when(abs_error >= last_band, last_band).otherwise(floor(abs_error))
    return [
        count_if((band == index) & condition).alias(name)
        for index, name in enumerate(BANDS)
    ]


def summarize_errors(scored_df: DataFrame) -> DataFrame:
    """Return a single row with ``n``, ``mse`` and ``rmse``."""
    return scored_df.agg(
        count("*").alias("n"), avg(squared_error()).alias("mse"), rmse().alias("rmse")
    )


def error_histogram(scored_df: DataFrame, flag_column: str) -> DataFrame:
    """Return ``<flag_column>, band, n`` for both values of a boolean column and every band, including zero counts."""
    counts = scored_df.agg(
        *(
            array(*error_band_counts(col(flag_column) == value)).alias(f"if_{value}")
            for value in (True, False)
        )
    )
    counts = counts.selectExpr(
        f"stack(2, true, if_True, false, if_False) AS (`{flag_column}`, counts)"
    )
    return counts.select(flag_column, posexplode("counts").alias("band", "n"))


def select_relevant_pairs(
    test: DataFrame, train: DataFrame, min_rating: float
) -> DataFrame:
    """Return distinct test pairs rated at least ``min_rating``, excluding training pairs and cold-start users."""
    relevant_pairs = (
        test.filter(col("rating") >= min_rating)
        .select(*PAIR_KEY)
        .subtract(train.select(*PAIR_KEY))
    )
    return relevant_pairs.join(train.select(USER).distinct(), USER, "semi")


def compute_ranking_metrics(
    recommendations: DataFrame, relevant_pairs: DataFrame, n: int
) -> DataFrame:
    """Evaluate the top ``n`` ``user_id, rank, item_id`` recommendations against distinct ``relevant_pairs``.

    Returns one row. ``n_users`` counts the users with a relevant item and ``n_hits`` the relevant items recommended
    to them. ``hit_rate`` (at least one hit), ``precision``, ``recall`` and ``ndcg`` are averaged over those users;
    a user without recommendations scores 0.
    """
    ideal_dcgs = lit(
        list(accumulate(1 / math.log2(rank + 1) for rank in range(1, n + 1)))
    )
    user_stats = (
        relevant_pairs.join(recommendations.filter(col("rank") <= n), PAIR_KEY, "left")
        .groupBy(USER)
        .agg(
            count("*").alias("liked"),
            count("rank").alias("hits"),
            expr("sum(1 / log2(rank + 1)) AS gain"),
        )
        .withColumn(
            "best_gain", element_at(ideal_dcgs, least("liked", lit(n)).cast("int"))
        )
    )
    return user_stats.selectExpr(
        "count(*) AS n_users",
        "coalesce(sum(hits), 0) AS n_hits",
        "avg(if(hits > 0, 1D, 0D)) AS hit_rate",
        f"avg(hits / {n}) AS precision",
        "avg(hits / liked) AS recall",
        "avg(coalesce(gain, 0D) / best_gain) AS ndcg",
    )
