"""Resumable training job for the ALS matrix factorization model."""

from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from goldpan.jobs.parameters import pin_parameters
from goldpan.operators.ratings import ITEM, USER
from goldpan.operators.ratings.factorization import (
    FACTORS_SCHEMA,
    AlsSettings,
    AlsTrainer,
    FactorModel,
    signed_start,
)
from goldpan.operators.ratings.scoring import ErrorMeter
from goldpan.plans.parallelism import run_concurrently, prefetch
from goldpan.sources.store import AppendTable, OverwriteTable, TableStore
from goldpan.sources.tables import single_row_df


class ResumableAls:
    """Standard ALS with mixed-sign initialization that checkpoints factors and error metrics after each iteration.

    Training and held-out ratings stay partitioned in their blocks for both fitting and evaluation. Each path holds a
    single run. Resuming with different settings or a different number of ratings raises an error.
    """

    def __init__(self, spark: SparkSession, path: str):
        trace_schema = "round_no int, loss double, train_rmse double, test_rmse double"
        factors_table = OverwriteTable(FACTORS_SCHEMA)
        self.store = TableStore(
            spark,
            path,
            {
                "users": factors_table,
                "items": factors_table,
                "trace": AppendTable(trace_schema),
            },
        )

    def run(
        self, train: DataFrame, test: DataFrame, settings: AlsSettings = AlsSettings()
    ) -> None:
        """Run the remaining iterations, or none if there are no training rows. ``test`` is used only for evaluation."""
        trainer = AlsTrainer(train)
        n_completed = max(self.store.batches(), default=0)
        pin_parameters(
            self.store,
            rank=settings.rank,
            penalty=settings.penalty,
            seed=settings.seed,
            rows=trainer.rows,
        )
        if not trainer.rows or n_completed >= settings.iterations:
            return
        user_factors = (
            self.store.read("users")
            if n_completed
            else trainer.starting_users(signed_start(settings))
        )
        train_meter = trainer.training_meter(train)
        test_meter = trainer.held_out_meter(test)
        with trainer.blocks.in_place(), test_meter.blocks.in_place():
            remaining_steps = islice(
                trainer.iterate(user_factors, settings),
                settings.iterations - n_completed,
            )
            for iteration, model in enumerate(
                prefetch(self.store.spark, remaining_steps), n_completed + 1
            ):
                trace_df = _compute_error_metrics(
                    self.store.spark, model, train_meter, test_meter
                ).withColumn("round_no", lit(iteration))
                self.store.commit(
                    iteration,
                    users=model.factors[USER].frame,
                    items=model.factors[ITEM].frame,
                    trace=trace_df,
                )

    def trace(self) -> DataFrame:
        """Return ``round_no, loss, train_rmse, test_rmse`` for each completed iteration."""
        return self.store.read("trace")


def _compute_error_metrics(
    spark: SparkSession,
    model: FactorModel,
    train_meter: ErrorMeter,
    test_meter: ErrorMeter,
) -> DataFrame:
    metric_fns = [
        lambda: train_meter.rmse(model.placed),
        lambda: test_meter.rmse(model.factors),
        model.mean_penalty,
    ]
    train_rmse, test_rmse, penalty = run_concurrently(spark, metric_fns)
    return single_row_df(
        spark,
        loss=train_rmse**2 + penalty,
        train_rmse=train_rmse,
        test_rmse=lit(test_rmse).cast("double"),
    )
