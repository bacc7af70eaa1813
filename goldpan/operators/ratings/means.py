"""Mean ratings and a baseline predictor built from them."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, expr, lit, nvl2, when

from goldpan.functions.numeric import mean_ignore_nulls
from goldpan.operators.ratings import ITEM, PAIR_KEY, USER
from goldpan.plans.lookup import Lookup
from goldpan.plans.parallelism import map_concurrently


def global_mean(ratings: DataFrame) -> DataFrame:
    """Compute ``n, mean_rating`` over all rows."""
    return ratings.agg(*_count_and_mean())


def compute_entity_means(ratings: DataFrame, by: str) -> DataFrame:
    """Compute ``id, n, mean_rating`` per user or per item, including duplicate rows."""
    return ratings.groupBy(col(by).alias("id")).agg(*_count_and_mean())


@dataclass(frozen=True)
class MeanModel:
    """Baseline model that predicts the average of the available global, user and item means."""

    users: Lookup
    items: Lookup
    global_mean: float | None

    @classmethod
    def fit(cls, ratings: DataFrame) -> Self:
        def build_mean_lookup(by: str) -> Lookup:
            return Lookup.of(
                compute_entity_means(ratings, by), matches="n", overall=pooled_mean()
            )

        users, items = map_concurrently(
            ratings.sparkSession, build_mean_lookup, PAIR_KEY
        )
        return cls(users, items, users.totals["overall"])

    def predict(
        self, pairs: DataFrame, **extra_columns: Mapping[str, str]
    ) -> DataFrame:
        """Add ``user_mean``, ``item_mean``, the ``basis`` (both, user, item or neither) and the ``prediction``.

        ``extra_columns`` adds other user or item columns in the same joins, e.g. ``user_id={"new_name": "column"}``.
        """
        users = self.users.select(
            user_id="id", user_mean="mean_rating", **extra_columns.get(USER, {})
        )
        items = self.items.select(
            item_id="id", item_mean="mean_rating", **extra_columns.get(ITEM, {})
        )
        pairs = items.attach_to(users.attach_to(pairs, USER, "left"), ITEM, "left")
        user_mean = col("user_mean")
        item_mean = col("item_mean")
        basis = when(user_mean.isNull(), nvl2(item_mean, lit("item"), lit("neither")))
        basis = basis.otherwise(nvl2(item_mean, lit("both"), lit("user")))
        prediction = mean_ignore_nulls(
            user_mean, item_mean, lit(self.global_mean).cast("double")
        )
        return pairs.withColumns({"basis": basis, "prediction": prediction})


def pooled_mean() -> Column:
    """Return an aggregate expression for the overall mean rating: ``mean_rating`` weighted by ``n``."""
    return expr("sum(n * mean_rating) / sum(n)")


def _count_and_mean() -> list[Column]:
    return [count("*").alias("n"), avg("rating").alias("mean_rating")]
