"""Tests for blending item-based CF, user-based CF and ALS predictions."""

import json

import numpy as np
import pytest

from goldpan.jobs.predictions import run_blend
from goldpan.operators.ratings.blending import PRIOR_WEIGHTS, BlendWeights
from goldpan.queries.inputs import export_rating_files
from tests.support import table, write_parquet_tables

SCORED_SCHEMA = (
    "item_cf double, user_cf double, als double, mean_rating double, n bigint"
)


def test_recovers_known_weights_and_clips_predictions(spark):
    base_predictions = np.random.default_rng(1).uniform(1, 5, (200, 3))
    rows = [
        (*row.tolist(), float(0.5 + row @ [0.2, -0.1, 1.0]), 1000)
        for row in base_predictions
    ]
    blend = BlendWeights.least_squares(
        table(spark, [*rows, (None, None, None, 1.0, 9)], SCORED_SCHEMA)
    )
    assert blend.weights == pytest.approx([0.5, 0.2, -0.1, 1.0], abs=1e-3)
    assert (
        blend.predict(table(spark, [(5.0, 1.0, 5.0, None, None)], SCORED_SCHEMA))
        .first()
        .prediction
        == 5
    )
    assert BlendWeights.least_squares(
        table(spark, [], SCORED_SCHEMA)
    ).weights == pytest.approx(PRIOR_WEIGHTS)


def test_empty_training_set_produces_no_predictions(spark, tmp_path):
    rating_files = export_rating_files(
        spark,
        write_parquet_tables(
            tmp_path, ratings_train=[], ratings_test=[("u", "i", "4")]
        ),
    )
    result = run_blend(
        spark, *rating_files, str(tmp_path / "predictions"), str(tmp_path / "weights")
    )
    assert result.scored.isEmpty() and result.rmse is None
