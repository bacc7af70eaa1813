"""Linear blending (stacking) of the item-based, user-based and matrix factorization models.

In-sample predictions are optimistically biased, so the blend weights are learned on a holdout set of training
pairs. The three base models are then refitted on the full training set.
"""

from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from goldpan.operators.ratings import ITEM, PAIR_KEY, USER
from goldpan.operators.ratings.factorization import AlsTrainer
from goldpan.operators.ratings.matrix import RatingMatrix
from goldpan.operators.ratings.neighborhood import NeighborhoodModel, cap_prediction
from goldpan.operators.tabular import count_by_key
from goldpan.plans.lookup import Lookup
from goldpan.plans.parallelism import run_concurrently, map_concurrently
from goldpan.plans.workspace import materialize

COMPONENTS = ("item_cf", "user_cf", "als")

# Ridge prior and per-weight regularization strength. With few holdout rows, the blend stays near a simple average.
PRIOR_WEIGHTS = (0.0, 1 / 3, 1 / 3, 1 / 3)
PRIOR_STRENGTH = (0.1, 5.0, 5.0, 5.0)


@dataclass(frozen=True)
class BlendWeights:
    """Blend coefficients: an intercept followed by one weight for each of the ``COMPONENTS``."""

    weights: tuple[float, ...]

    @classmethod
    def fit(cls, entries: DataFrame, holdout_one_in: int = 5, seed: int = 42) -> Self:
        """Fit on materialized ``build_matrix_entries`` output, holding out whole pairs by a hash of their ids."""
        if holdout_one_in < 2:
            raise ValueError(
                f"At most one pair in 2 can be held back, not one in {holdout_one_in}"
            )
        is_holdout = pmod(xxhash64(*PAIR_KEY, lit(seed)), lit(holdout_one_in)) == 0
        return cls.least_squares(
            with_component_predictions(
                entries.filter(~is_holdout), entries.filter(is_holdout)
            )
        )

    @classmethod
    def least_squares(cls, scored_df: DataFrame) -> Self:
        """Fit a ridge regression of ``mean_rating`` on the component predictions, weighted by rating count ``n``."""
        terms = ["1D", *COMPONENTS]
        sums = [
            f"coalesce(sum(n * {left} * {right}), 0D)"
            for left in terms
            for right in [*terms, "mean_rating"]
        ]
        sums = np.reshape(
            scored_df.dropna(subset=COMPONENTS).selectExpr(*sums).first(),
            (len(terms), -1),
        )
        penalty = np.diag(PRIOR_STRENGTH)
        return cls(
            tuple(
                np.linalg.solve(
                    sums[:, :-1] + penalty, sums[:, -1] + penalty @ PRIOR_WEIGHTS
                ).tolist()
            )
        )

    def predict(self, scored_df: DataFrame) -> DataFrame:
        """Add the ``weights`` and the capped ``prediction`` to rows that have component predictions."""
        intercept, *weights = self.weights
        blended = sum(
            (weight * col(name) for weight, name in zip(weights, COMPONENTS)),
            lit(intercept),
        )
        return scored_df.withColumns(
            {"weights": lit(list(self.weights)), "prediction": cap_prediction(blended)}
        )


def with_component_predictions(entries: DataFrame, df: DataFrame) -> DataFrame:
    """Add a prediction column for each of the ``COMPONENTS``, fitted on materialized ``build_matrix_entries`` output.

    The predictions are null if ``entries`` is empty.
    """
    spark = df.sparkSession
    pairs = materialize(count_by_key(df, *PAIR_KEY))

    def predict_from_neighbors() -> list[DataFrame]:
        matrix = RatingMatrix(entries, are_entries=True)
        return map_concurrently(
            spark,
            lambda by: NeighborhoodModel(matrix, by).predict(pairs.drop("n")),
            [ITEM, USER],
        )

    cf_predictions, als_model = run_concurrently(
        spark,
        [predict_from_neighbors, lambda: AlsTrainer(entries, are_entries=True).fit()],
    )
    predictions = zip(COMPONENTS, [*cf_predictions, als_model.predict(pairs)])
    component_dfs = [
        scored_df.select(*PAIR_KEY, col("prediction").alias(name))
        for name, scored_df in predictions
    ]
    prediction_lookup = Lookup.of(
        reduce(lambda left, right: left.join(right, PAIR_KEY), component_dfs, pairs),
        matches="n",
    )
    return (
        prediction_lookup.select(*PAIR_KEY, *COMPONENTS)
        .attach_to(df, PAIR_KEY)
        .select(*df.columns, *COMPONENTS)
    )
