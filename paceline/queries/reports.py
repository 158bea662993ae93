"""Queries for an athlete's report tables and the aggregates they are built from."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from paceline.operators import (
    cleaning,
    gear,
    habits,
    progress,
    records,
    streaks,
    totals,
)
from paceline.queries import inputs
from paceline.queries.inputs import AS_OF


def active_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the years in which each athlete trained, ranked most recent first."""
    return totals.active_years(inputs.load_dated_sessions(spark, data_dir))


def yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sessions, distance, time, energy and elevation gain per athlete and year."""
    return totals.yearly_totals(inputs.load_dated_sessions(spark, data_dir))


def comparison_slice(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the sessions in each year's baseline, for tracing a difference to its source rows."""
    return totals.comparison_slice(
        inputs.load_dated_sessions(spark, data_dir), as_of
    ).selectExpr("athlete_id", "src_order", "started_at", "report_year")


def year_over_year(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compare each year with the previous one, using year-to-date totals for the current year."""
    return totals.year_over_year(inputs.load_dated_sessions(spark, data_dir), as_of)


def headline_labels(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Format the display labels for the year-over-year table."""
    return totals.format_headline_labels(
        inputs.load_dated_sessions(spark, data_dir), as_of
    )


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sessions per athlete, year and sport."""
    return totals.category_summary(inputs.load_classified_sessions(spark, data_dir))


def category_year_over_year(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compare each sport's yearly totals with its baseline."""
    return totals.category_year_over_year(
        inputs.load_classified_sessions(spark, data_dir), as_of
    )


def monthly_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions per athlete, sport and month."""
    return totals.monthly_sessions(inputs.load_classified_sessions(spark, data_dir))


def monthly_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly session counts for the three main sports with the previous year."""
    return totals.monthly_year_over_year(
        inputs.load_classified_sessions(spark, data_dir)
    )


def daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the distance in kilometres per athlete and active day."""
    return progress.daily_distance(inputs.load_dated_sessions(spark, data_dir))


def cumulative_distance(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the cumulative distance by day for each athlete's five most recent years."""
    return progress.cumulative_distance(
        inputs.load_dated_sessions(spark, data_dir), as_of
    )


def weekday_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions per athlete, year, weekday and start hour."""
    return habits.weekday_hour_counts(inputs.load_dated_sessions(spark, data_dir))


def weekday_hour_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each athlete's sessions into a matrix of start hour by weekday."""
    return habits.weekday_hour_matrix(inputs.load_dated_sessions(spark, data_dir))


def gear_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance, hours and main sport of each gear item, per year and all-time."""
    return gear.gear_usage(inputs.load_sessions_with_gear(spark, data_dir))


def gear_year_vs_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each gear item's yearly usage with its lifetime totals."""
    return gear.gear_year_vs_lifetime(inputs.load_sessions_with_gear(spark, data_dir))


def active_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct days and weeks in which each athlete trained."""
    return streaks.active_periods(inputs.load_dated_sessions(spark, data_dir))


def streak_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every streak of consecutive active days or weeks."""
    return streaks.streak_runs(inputs.load_dated_sessions(spark, data_dir))


def longest_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each athlete's longest daily and weekly streak."""
    return streaks.longest_streaks(inputs.load_dated_sessions(spark, data_dir))


def current_streaks(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each athlete's daily and weekly streak as of the report date."""
    return streaks.current_streaks(inputs.load_dated_sessions(spark, data_dir), as_of)


def personal_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three longest rides, fastest rides and longest walks, yearly and all-time."""
    sessions_df = inputs.load_classified_sessions(spark, data_dir)
    return records.personal_records(
        sessions_df, cleaning.get_speed_conversions(sessions_df)
    )


def logbook(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all sessions per athlete and year, most recent first."""
    return records.logbook(inputs.load_classified_sessions(spark, data_dir))
