"""Tests for the rent model: boosted trees, accuracy on held-out cities and prediction intervals."""

import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, lit

from rentlens.operators import accuracy
from rentlens.operators.bootstrap import with_prediction_intervals
from rentlens.operators.periods import pivot_periods
from tests.support import (
    assert_same_rows,
    observations,
    collect_sorted_rows,
)


def fit_reference_boosting(features, target, settings):
    """Return fitted values from gradient boosting with exact greedy splits and no subsampling."""

    def score(residuals):
        return residuals.sum() ** 2 / (len(residuals) + settings.leaf_penalty)

    def grow_tree(row_indices, residuals, depth):
        splits = [
            column <= threshold
            for column in features[row_indices].T
            for threshold in np.unique(column)
        ]
        if depth == 0 or not splits:
            leaf_weight = residuals.sum() / (len(row_indices) + settings.leaf_penalty)
            fitted[row_indices] += settings.learning_rate * leaf_weight
            return
        left_mask = max(
            splits, key=lambda mask: score(residuals[mask]) + score(residuals[~mask])
        )
        for child_mask in (left_mask, ~left_mask):
            grow_tree(row_indices[child_mask], residuals[child_mask], depth - 1)

    fitted = np.full(len(target), target.mean())
    for _ in range(settings.trees):
        grow_tree(np.arange(len(target)), target - fitted, settings.depth)
    return fitted


def make_training_data(spark, rents):
    """Build one market per target rent, with increasing unit counts and other features constant."""
    features = {
        "bedroom_type_enc": 0,
        "vacancy_rate_oct24": 2.0,
        "avg_rent_oct24": 1000.0,
    }
    data = {"city": range(len(rents)), "zone": "", "bedroom_type": "Studio", **features}
    training_pdf = pd.DataFrame({**data, "avg_rent_oct25": rents}).eval(
        "log_universe_oct24 = log1p(city)"
    )
    return spark.createDataFrame(training_pdf)


def test_error_report_aggregates_all_rows_and_ranks_cities(spark):
    rows = [("B", 3.0), ("B", -5.0), ("A", 4.0), ("C", -10.0)]
    report_df = accuracy.summarize_errors(
        spark.createDataFrame(rows, "city string, residual double")
    )
    assert_same_rows(
        report_df.collect(),
        [
            ("all", None, 4, 5.5, 37.5**0.5, None),
            ("city", "C", 1, 10.0, 10.0, 1),
            ("city", "A", 1, 4.0, 4.0, 2),
            ("city", "B", 2, 4.0, 17**0.5, 3),
        ],
    )


def test_pooled_residuals_give_low_coverage_for_high_rent_markets(spark):
    rent = np.repeat([500.0, 3000.0], 1000)
    residual = rent * np.random.default_rng(9).normal(0, 0.03, len(rent))
    data = {"city": range(len(rent)), "zone": "", "bedroom_type": "", "predicted": rent}
    holdout_pdf = pd.DataFrame(
        {**data, "actual": rent + residual, "residual": residual}
    )
    low_rent, high_rent = sorted(
        accuracy.interval_coverage(spark.createDataFrame(holdout_pdf)).collect()
    )
    assert (low_rent.n, low_rent.highest_rent, low_rent.coverage) == (1000, 500, 1)
    assert high_rent.coverage == pytest.approx(0.8, abs=0.03)
    assert high_rent.below + high_rent.above == round(1000 * (1 - high_rent.coverage))


def test_intervals_match_bootstrap_sample_quantiles(spark):
    residuals = np.sort(np.random.default_rng(8).normal(20, 50, 300).round())
    residuals_df = spark.createDataFrame(pd.DataFrame({"residual": residuals[::-1]}))
    forecasts_df = spark.range(40).withColumn("predicted_rent", col("id") * 100.0)
    hashes_col = expr("transform(sequence(1, 200), n -> xxhash64(xxhash64(42, id), n))")
    expected = []
    for row_id, rent, hashes in forecasts_df.select("*", hashes_col).collect():
        samples = residuals[
            [(value + 2**63) * len(residuals) >> 64 for value in hashes]
        ]
        expected.append((row_id, rent, *np.quantile(rent + samples, [0.05, 0.95])))
    assert len({row[2] - row[1] for row in expected}) > 10
    assert_same_rows(
        collect_sorted_rows(
            with_prediction_intervals(forecasts_df.repartition(3), residuals_df, ["id"])
        ),
        expected,
    )


def test_intervals_are_null_without_residuals(spark):
    forecasts_df = spark.range(1).withColumn("predicted_rent", lit(900.0))
    residuals_df = spark.createDataFrame([], "residual double")
    assert collect_sorted_rows(
        with_prediction_intervals(forecasts_df, residuals_df, ["id"])
    ) == [(0, 900.0, None, None)]


def assert_bounds_match_residuals(forecasts_pdf: pd.DataFrame, residuals: pd.Series):
    for bound, quantiles in {
        "lower_ci": [0.01, 0.13],
        "upper_ci": [0.87, 0.99],
    }.items():
        offsets = forecasts_pdf[bound] - forecasts_pdf["predicted_rent"]
        assert offsets.between(*residuals.quantile(quantiles)).mean() >= 0.99
