"""Tests for model accuracy on held-out data and for data leakage from after the cutoff."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest

from paceline.models import effort, forecasts, segments, session_types
from paceline.operators.cleaning import get_classified_sessions
from paceline.operators.frames import with_columns
from paceline.queries import estimates, inputs
from paceline.queries.estimates import DROPOUT_CUT_OFF, TEST_FROM
from paceline.rules import SESSION_TYPES
from tests.support.compare import run_duckdb
from tests.support.rows import make_log_df, session, values

ROW_KEY = ["athlete_id", "src_order"]


@pytest.fixture(scope="module")
def small(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def large(data_root):
    return str(data_root / "sf0.1")


def median_relative_error(predicted, actual):
    return ((predicted - actual).abs() / actual).median()


def test_calorie_model_beats_flat_rate_baseline(spark, small):
    predictions = estimates.learn_missing_calories(spark, small).toPandas()
    result = predictions.merge(
        run_duckdb(small, "FROM activities").to_pandas(), on=ROW_KEY
    )
    train, test, unlabeled = (
        result[result.split == split] for split in ("train", "test", "unknown")
    )
    baseline_kcal = test.moving_s * train.calories.sum() / train.moving_s.sum()
    baseline_error = median_relative_error(baseline_kcal, test.calories)
    assert (
        median_relative_error(test.predicted_kcal, test.calories)
        <= 0.5 * baseline_error
    )
    assert (np.isfinite(result.predicted_kcal) & (result.predicted_kcal > 0)).all()
    assert unlabeled.filled_kcal.equals(unlabeled.predicted_kcal)
    assert test.filled_kcal.equals(test.calories)


def test_watts_model_beats_median_baseline(spark, small):
    result = estimates.learn_ride_watts(spark, small).toPandas()
    train, test = (result[result.split == split] for split in ("train", "test"))
    baseline_error = median_relative_error(train.watts.median(), test.watts)
    assert (
        median_relative_error(test.predicted_watts, test.watts) <= 0.5 * baseline_error
    )
    assert (np.isfinite(result.predicted_watts) & (result.predicted_watts > 0)).all()


def test_classifier_predicts_activity_type_from_measures(spark, small):
    result = estimates.learn_activity_type(spark, small).toPandas()
    test = result[result.split == "test"]
    assert (test.predicted_type == test.activity_type).mean() >= 0.88
    assert (
        result.predicted_type.isin(SESSION_TYPES).all()
        and result.confidence.between(0, 1).all()
    )
    assert (
        0 < result.suspect.mean() < 0.05
        and not result[result.split == "unknown"].suspect.any()
    )


def test_segmentation_converges_to_compact_clusters(spark, large):
    result = estimates.learn_athlete_segments(spark, large).toPandas()
    profiles = result.filter(like="_share")
    centroids = profiles.groupby(result.segment).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert np.allclose(result.centre_distance, distances[result.index, result.segment])
    assert (distances.argmin(axis=1) == result.segment).mean() >= 0.98
    total_sum_of_squares = ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    assert (result.centre_distance**2).sum() <= 0.55 * total_sum_of_squares


def test_dropout_model_meets_auc_threshold(spark, large):
    result = estimates.learn_dropout_risk(spark, large).toPandas()
    risk_diffs = (
        result.risk[result.dropped_out].to_numpy()[:, None]
        - result.risk[~result.dropped_out].to_numpy()
    )
    assert (np.sign(risk_diffs).mean() + 1) / 2 >= 0.8
    assert result.risk.between(0, 1).all()


def test_year_end_forecast_beats_linear_extrapolation(spark, large):
    result = estimates.learn_year_end_distance(spark, large).toPandas()
    backtest = result[result.year == 2024]
    baseline_error = (
        (backtest.to_date_km * 366 / 213 - backtest.actual_km).abs().median()
    )
    assert (
        backtest.forecast_km - backtest.actual_km
    ).abs().median() < 0.95 * baseline_error
    assert (result.forecast_km >= result.to_date_km).all()
    assert result[result.year == 2025].actual_km.isna().all()


def test_held_out_calories_do_not_leak_into_predictions(spark, small):
    sessions_df = inputs.load_dated_sessions(spark, small)
    perturbed_df = with_columns(
        sessions_df, calories="IF(year >= 2025, calories * 3, calories)"
    )
    before, after = (
        values(effort.estimate_calories(df, TEST_FROM), "predicted_kcal", by=ROW_KEY)
        for df in (sessions_df, perturbed_df)
    )
    assert np.allclose(before, after, rtol=1e-9)


def test_dropout_training_data_includes_earliest_years(spark, small):
    sessions_df = inputs.load_dated_sessions(spark, small)
    with_early_years, without_early_years = (
        values(
            forecasts.predict_dropout_risk(df, DROPOUT_CUT_OFF), "risk", by="athlete_id"
        )
        for df in (sessions_df, sessions_df.where("year > 2019"))
    )
    assert not np.allclose(with_early_years, without_early_years, rtol=1e-6)


def test_future_sessions_do_not_leak_into_dropout_risk(spark, small):
    sessions_df = inputs.load_dated_sessions(spark, small)
    with_future, without_future = (
        values(
            forecasts.predict_dropout_risk(df, DROPOUT_CUT_OFF), "risk", by="athlete_id"
        )
        for df in (
            sessions_df,
            sessions_df.where(sessions_df.activity_date <= DROPOUT_CUT_OFF),
        )
    )
    assert np.allclose(with_future, without_future, rtol=1e-9)


def test_future_sessions_do_not_leak_into_year_end_forecast(spark, small):
    sessions_df = inputs.load_dated_sessions(spark, small)
    cutoff = date(2024, 7, 31)
    with_future, without_future = (
        values(
            forecasts.forecast_year_end_distance(df, cutoff, [2024]),
            "forecast_km",
            by="athlete_id",
        )
        for df in (sessions_df, sessions_df.where(sessions_df.activity_date <= cutoff))
    )
    assert np.allclose(with_future, without_future, rtol=1e-9)


@pytest.mark.parametrize("examples", [0, 1, 3])
def test_models_predict_with_little_or_no_training_data(spark, examples):
    ride = {"kind": "Fietsrit", "distance_km": 30, "moving_s": 3600}
    train_rows = [
        session(**ride, watts=100 + n, calories=500 + n) for n in range(examples)
    ]
    unlabeled_rows = [session("2025-05-01", **ride)] * 10
    outlier = session("2025-05-01", "Fietsrit", distance_km=1e300, moving_s=1e-3)
    sessions_df = get_classified_sessions(
        make_log_df(spark, *train_rows, *unlabeled_rows, outlier)
    )
    predictions = [
        *values(effort.estimate_calories(sessions_df, TEST_FROM), "predicted_kcal"),
        *values(effort.estimate_watts(sessions_df, TEST_FROM), "predicted_watts"),
        *values(session_types.predict_types(sessions_df, TEST_FROM), "confidence"),
        *values(
            forecasts.predict_dropout_risk(sessions_df, DROPOUT_CUT_OFF),
            "risk",
            by="athlete_id",
        ),
        *values(
            forecasts.forecast_year_end_distance(sessions_df, inputs.AS_OF),
            "forecast_km",
            by="year",
        ),
    ]
    assert all(0 < prediction < np.inf for prediction in predictions)
    assert values(
        segments.segment_athletes(sessions_df), "centre_distance", by="segment"
    ) == [0]
