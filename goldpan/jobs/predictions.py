"""Rating prediction jobs: fit on a training file, write predictions for a test file and report error metrics."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, when

from goldpan.operators.ratings import ITEM, USER
from goldpan.operators.ratings.blending import (
    COMPONENTS,
    BlendWeights,
    with_component_predictions,
)
from goldpan.operators.ratings.evaluation import (
    BAND_LABELS,
    BANDS,
    error_band_counts,
    join_ground_truth,
    rmse,
)
from goldpan.operators.ratings.factorization import AlsTrainer
from goldpan.operators.ratings.matrix import RatingMatrix, build_matrix_entries
from goldpan.operators.ratings.neighborhood import NeighborhoodModel
from goldpan.operators.ratings.validation import classify_row
from goldpan.plans.parallelism import run_concurrently, memoize
from goldpan.plans.workspace import materialize_with_metrics, shuffle_cleanup
from goldpan.sources.readers import read_predictions, read_ratings
from goldpan.sources.tables import single_row_df
from goldpan.sources.writers import (
    validate_report_path,
    write_predictions,
    write_weights,
)


class TrainingSet:
    """Materialized ratings or ``build_matrix_entries`` output, with a lazily built ``matrix`` shared by all models."""

    def __init__(self, rows: DataFrame, *, are_entries: bool = True):
        self.rows, self.are_entries = rows, are_entries
        self.matrix = memoize(lambda: RatingMatrix(rows, are_entries=are_entries))


def predict_item_based(train: TrainingSet, test: DataFrame) -> DataFrame:
    return NeighborhoodModel(train.matrix(), ITEM).predict(test).drop("has_neighbors")


def predict_user_based(train: TrainingSet, test: DataFrame) -> DataFrame:
    return NeighborhoodModel(train.matrix(), USER).predict(test).drop("has_neighbors")


def predict_als(train: TrainingSet, test: DataFrame) -> DataFrame:
    return (
        AlsTrainer(train.rows, are_entries=train.are_entries)
        .fit()
        .predict_rescaled(test)
    )


# Each predictor takes the training set and the test rows.
PREDICTORS: dict[str, Callable[[TrainingSet, DataFrame], DataFrame]] = {
    "item": predict_item_based,
    "user": predict_user_based,
    "als": predict_als,
}


@dataclass(frozen=True)
class PredictionRun:
    """Scored test rows, rejected row counts per input, and error metrics. ``str()`` formats the report.

    For blended predictions, ``component_rmse`` holds the RMSE of each component model.
    """

    scored: DataFrame
    rejected: dict[str, int]
    error_bands: dict[str, int]
    rmse: float | None
    component_rmse: dict[str, float | None]

    @classmethod
    def of(cls, scored_df: DataFrame, **rejected: int) -> Self:
        component_aggs = {
            name: rmse(name) for name in COMPONENTS if name in scored_df.columns
        }
        scored_df, metrics = materialize_with_metrics(
            scored_df,
            rmse=rmse(),
            **component_aggs,
            **dict(zip(BANDS, error_band_counts())),
        )
        band_counts = {label: metrics[band] for label, band in zip(BAND_LABELS, BANDS)}
        return cls(
            scored_df,
            rejected,
            band_counts,
            metrics["rmse"],
            {name: metrics[name] for name in component_aggs},
        )

    def __str__(self) -> str:
        rejected_lines = [
            f"Rejected {name} rows: {n}" for name, n in self.rejected.items()
        ]
        band_lines = [f"{band}: {n}" for band, n in self.error_bands.items()]
        component_lines = [
            f"RMSE of {name}: {error}" for name, error in self.component_rmse.items()
        ]
        return "\n".join(
            [*rejected_lines, *band_lines, *component_lines, f"RMSE: {self.rmse}"]
        )


def run_predictions(
    spark: SparkSession,
    model: str,
    train_path: str,
    test_path: str,
    output_path: str,
    multiline: bool = False,
) -> PredictionRun:
    """Fit a model, write a prediction for every valid test row, and report error metrics.

    The report is also saved alongside the predictions as ``_summary.txt``.
    """
    if model not in PREDICTORS:
        raise ValueError(
            f"Unknown model {model!r}; expected one of {sorted(PREDICTORS)}"
        )
    validate_report_path(spark, output_path)
    # Only ALS needs pre-aggregation: the neighborhood models merge duplicate pairs during a sort they already perform.
    as_entries = model == "als"
    train, test, rejected = _read_train_test(
        spark, train_path, test_path, multiline, as_entries
    )
    run = PredictionRun.of(
        PREDICTORS[model](TrainingSet(train, are_entries=as_entries), test), **rejected
    )
    write_predictions(run.scored, output_path, summary=f"{run}\n")
    return run


def run_blend(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    output_path: str,
    weights_path: str,
    multiline: bool = False,
) -> PredictionRun:
    """Blend all three models, write the predictions and blend weights, and report error metrics.

    The weights are fitted on a holdout split of the training ratings. No predictions are made if there are no valid
    training rows. Test ratings affect only the reported metrics.
    """
    for path in (output_path, weights_path):
        validate_report_path(spark, path)
    with shuffle_cleanup(spark):
        train, test, rejected = _read_train_test(
            spark, train_path, test_path, multiline
        )
        blend, scored_df = run_concurrently(
            spark,
            [
                lambda: BlendWeights.fit(train),
                lambda: with_component_predictions(train, test),
            ],
        )
    run = PredictionRun.of(
        blend.predict(scored_df.dropna(subset=COMPONENTS)), **rejected
    )
    write_weights(
        single_row_df(spark, **dict(zip(["intercept", *COMPONENTS], blend.weights))),
        weights_path,
    )
    write_predictions(run.scored, output_path, summary=f"{run}\n")
    return run


def run_evaluation(
    spark: SparkSession, test_path: str, predictions_path: str, multiline: bool = False
) -> PredictionRun:
    """Evaluate saved predictions against the matching rows of a rating file."""
    test, n_rejected = _validate_ratings(read_ratings(spark, test_path, multiline))
    return PredictionRun.of(
        join_ground_truth(test, read_predictions(spark, predictions_path, multiline)),
        test=n_rejected,
    )


def _read_train_test(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    multiline: bool,
    as_entries: bool = True,
) -> tuple[DataFrame, DataFrame, dict[str, int]]:
    """Return the training matrix entries or ratings, the test ratings, and the rejected row count for each file."""
    validate_train = _validate_matrix_entries if as_entries else _validate_ratings
    raw_train, raw_test = (
        read_ratings(spark, path, multiline) for path in (train_path, test_path)
    )
    (train, n_rejected_train), (test, n_rejected_test) = run_concurrently(
        spark, [lambda: validate_train(raw_train), lambda: _validate_ratings(raw_test)]
    )
    return train, test, {"training": n_rejected_train, "test": n_rejected_test}


def _validate_ratings(raw: DataFrame) -> tuple[DataFrame, int]:
    """Return the valid ratings and the rejected row count, parsing the file only once."""
    parsed_df, metrics = materialize_with_metrics(
        _parse_ratings(raw), rejected=count_if(col("rating").isNull())
    )
    return parsed_df.dropna(subset="rating"), metrics["rejected"]


def _validate_matrix_entries(raw: DataFrame) -> tuple[DataFrame, int]:
    """Return the matrix entries for the valid ratings and the rejected row count.

    Invalid rows get null ids, so they aggregate into a single entry that is counted and then dropped.
    """
    masked_ids = {
        column: when(col("rating").isNotNull(), col(column)) for column in (USER, ITEM)
    }
    rejected = expr("coalesce(sum(if(mean_rating IS NULL, n, 0)), 0)")
    entries_df, metrics = materialize_with_metrics(
        build_matrix_entries(_parse_ratings(raw).withColumns(masked_ids)),
        rejected=rejected,
    )
    return entries_df.dropna(subset="mean_rating"), metrics["rejected"]


def _parse_ratings(raw: DataFrame) -> DataFrame:
    return raw.withColumn(
        "rating", when(classify_row() == "valid", col("rating").try_cast("double"))
    )
