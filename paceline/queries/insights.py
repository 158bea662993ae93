"""Analytics queries: training load, gear wear, data quality and cross-athlete metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from paceline.operators import (
    duplicates,
    gear,
    habits,
    outliers,
    partners,
    population,
    progress,
    records,
    speeds,
    streaks,
)
from paceline.queries import inputs
from paceline.queries.inputs import AS_OF
from paceline.sources.tables import ACTIVITIES, ATHLETE_ZONES


def streaks_at_risk(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Find streaks that will end unless the athlete trains on the ``as_of`` day or in that week."""
    return streaks.streaks_at_risk(inputs.load_dated_sessions(spark, data_dir), as_of)


def record_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of each athlete's distance and duration records."""
    return records.record_progression(inputs.load_classified_sessions(spark, data_dir))


def rolling_training_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 7-day and 28-day distance and hours to detect spikes in training load."""
    return progress.rolling_volume(inputs.load_dated_sessions(spark, data_dir))


def personal_zone_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly training time per heart-rate zone, using each athlete's own thresholds."""
    return habits.zone_time(
        inputs.load_dated_sessions(spark, data_dir), ATHLETE_ZONES.load(spark, data_dir)
    )


def gear_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions in which gear crossed a multiple of 500 km, for service reminders."""
    return gear.gear_milestones(inputs.load_sessions_with_gear(spark, data_dir))


def overlapping_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping sessions and the time that is double-counted in totals."""
    return duplicates.overlapping_sessions(ACTIVITIES.load(spark, data_dir))


def speed_unit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each athlete's actual speed unit and whether the report infers it incorrectly."""
    return speeds.speed_unit_audit(inputs.load_dated_sessions(spark, data_dir))


def speed_trends(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Fit the yearly trend in each athlete's riding, walking and running speed."""
    return speeds.speed_trends(inputs.load_dated_sessions(spark, data_dir), as_of)


def speed_outlier_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find speed outliers that indicate GPS glitches or mislabelled session types."""
    return outliers.find_speed_outliers(ACTIVITIES.load(spark, data_dir))


def yearly_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten athletes by distance per year and sport."""
    return population.build_yearly_leaderboard(
        inputs.load_classified_sessions(spark, data_dir)
    )


def population_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly, yearly and all-time totals across all athletes."""
    return population.population_rollup(
        inputs.load_classified_sessions(spark, data_dir)
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for each monthly cohort of new athletes."""
    return population.cohort_retention(inputs.load_dated_sessions(spark, data_dir))


def training_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of athletes who train together, directly or via shared partners."""
    return partners.training_groups(ACTIVITIES.load(spark, data_dir))
