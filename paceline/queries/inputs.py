"""Input loaders and default dates shared by the built-in queries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from paceline.functions.bodies import ALL_FIELDS, ID_AND_START
from paceline.operators import calories, cleaning
from paceline.operators.csv_records import assemble_files
from paceline.operators.fetches import RunFetches, read_run
from paceline.sources.tables import (
    ACTIVITIES,
    CSV_FILES,
    DETAIL_RESPONSES,
    PAGE_RESPONSES,
)

# Default as-of date for reports. The system clock is never read.
AS_OF = date(2025, 8, 1)


def load_dated_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dated sessions from the stored log."""
    return cleaning.get_dated_sessions(ACTIVITIES.load(spark, data_dir))


def load_classified_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dated sessions with their category."""
    return cleaning.classify_sessions(load_dated_sessions(spark, data_dir))


def load_sessions_with_gear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dated sessions with their category and cleaned gear."""
    return cleaning.get_classified_sessions(ACTIVITIES.load(spark, data_dir))


def load_run_fetches(
    spark: SparkSession, data_dir: str, fields: Sequence[str] = ALL_FIELDS
) -> RunFetches:
    """Load the refresh run's fetches."""
    return read_run(PAGE_RESPONSES.load(spark, data_dir), fields=fields)


def fetched(
    spark: SparkSession, data_dir: str, fields: Sequence[str] = ALL_FIELDS
) -> DataFrame:
    """Load the sessions from the refresh run's valid fetches."""
    return load_run_fetches(spark, data_dir, fields).sessions


def load_calorie_sources(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Load the fetched sessions, their athletes' calorie cache and the latest detail responses."""
    fetches = load_run_fetches(spark, data_dir, ID_AND_START)
    cache = calories.build_calorie_cache(
        fetches.of_accepted(ACTIVITIES.load(spark, data_dir))
    )
    return fetches.sessions, cache, details(spark, data_dir)


def details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest detail response for each session."""
    return calories.get_latest_details(DETAIL_RESPONSES.load(spark, data_dir))


def load_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV logs, reassembling each file from its chunks."""
    return assemble_files(CSV_FILES.load(spark, data_dir))
