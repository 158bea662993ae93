"""Approximate and machine learning queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from paceline.models import effort, forecasts, segments, session_types
from paceline.operators import similarity, sketches
from paceline.plans.upkeep import DAILY_SUMMARIES, publish_daily_summaries
from paceline.queries import inputs
from paceline.queries.inputs import AS_OF
from paceline.sources.scratch import scratch_path
from paceline.sources.tables import ACTIVITIES

# By default the current year is the test set, and the cut-off leaves time to observe dropouts.
TEST_FROM = date(AS_OF.year, 1, 1)
DROPOUT_CUT_OFF = date(2025, 5, 31)


def approx_active_athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and four-week active athlete counts from stored daily sketches."""
    output = scratch_path(spark, DAILY_SUMMARIES)
    version = publish_daily_summaries(spark, ACTIVITIES.path_in(data_dir), output)
    return sketches.estimate_active_athletes(version.read(DAILY_SUMMARIES))


def approx_measure_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distance, duration and heart rate percentiles per sport and year."""
    return sketches.estimate_measure_percentiles(
        inputs.load_classified_sessions(spark, data_dir)
    )


def approx_distance_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each athlete's percentile rank by yearly distance, counting ties as at or below."""
    return sketches.estimate_distance_percentile_rank(
        inputs.load_dated_sessions(spark, data_dir)
    )


def approx_frequent_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent session names per year, for tuning the keyword rules."""
    return sketches.find_frequent_names(inputs.load_dated_sessions(spark, data_dir))


def approx_similar_athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each athlete's five approximate nearest neighbours by weekly training schedule."""
    return similarity.find_similar_athletes(inputs.load_dated_sessions(spark, data_dir))


def learn_missing_calories(
    spark: SparkSession, data_dir: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Impute calories that are missing due to the API call budget or the recording device."""
    return effort.estimate_calories(
        inputs.load_dated_sessions(spark, data_dir), test_from
    )


def learn_ride_watts(
    spark: SparkSession, data_dir: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Estimate mean power for rides without a power meter."""
    return effort.estimate_watts(inputs.load_dated_sessions(spark, data_dir), test_from)


def learn_activity_type(
    spark: SparkSession, data_dir: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Predict missing session types and flag mislabelled ones."""
    return session_types.predict_types(
        inputs.load_dated_sessions(spark, data_dir), test_from
    )


def learn_athlete_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster athletes into five segments by sport mix and training schedule."""
    return segments.segment_athletes(inputs.load_classified_sessions(spark, data_dir))


def learn_dropout_risk(
    spark: SparkSession, data_dir: str, cut_off: date = DROPOUT_CUT_OFF
) -> DataFrame:
    """Predict the probability that a recently active athlete logs no sessions for 60 days."""
    return forecasts.predict_dropout_risk(
        inputs.load_dated_sessions(spark, data_dir), cut_off
    )


def learn_year_end_distance(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Forecast each athlete's year-end distance, backtested on the previous year."""
    return forecasts.forecast_year_end_distance(
        inputs.load_dated_sessions(spark, data_dir), as_of
    )
