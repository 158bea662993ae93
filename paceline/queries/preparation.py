"""Queries for the individual cleaning steps: CSV logs, text fields, categories, speed and gear."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paceline.operators import cleaning, csv_records, imports, rule_tables, snapshots
from paceline.queries import inputs
from paceline.sources.tables import ACTIVITIES, CATEGORY_RULES, IMPORT_ROWS

_ROW_KEY = ("athlete_id", "src_order")


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each CSV log has the required columns and is well formed."""
    return csv_records.audit_files(inputs.load_log_files(spark, data_dir))


def read_csv_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records of all valid CSV logs as string columns, in file order."""
    return csv_records.read_records(inputs.load_log_files(spark, data_dir))


def parse_import_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each imported date string and return its start time and detected format."""
    parsed_df = imports.parse_dates(IMPORT_ROWS.load(spark, data_dir))
    return parsed_df.selectExpr(*_ROW_KEY, "started_at", "form")


def rescue_free_form_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return date strings that match no fixed format, with their leniently parsed start time."""
    recovered_df = imports.recover_unparsed_dates(IMPORT_ROWS.load(spark, data_dir))
    return recovered_df.selectExpr(*_ROW_KEY, "date_text", "started_at", "form")


def date_imports_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill start times for imports with unparseable dates from matching stored log records."""
    typed_df = imports.cast_imports(IMPORT_ROWS.load(spark, data_dir))
    return snapshots.fill_dates_from_log(typed_df, ACTIVITIES.load(spark, data_dir))


def repair_import_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return imported dates that the default rules parse incorrectly, with their corrections."""
    return imports.repair_dates(IMPORT_ROWS.load(spark, data_dir))


def coerce_import_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the imported measures from strings to numbers."""
    return imports.coerce_measures(IMPORT_ROWS.load(spark, data_dir)).selectExpr(
        *_ROW_KEY,
        *(name for name, dtype in ACTIVITIES.columns.items() if dtype == "double"),
    )


def import_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the imported values that cleaning drops or sets to zero, per athlete and field."""
    return imports.profile_data_quality(IMPORT_ROWS.load(spark, data_dir))


def classify_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a sport category to every logged session."""
    return cleaning.classify_sessions(ACTIVITIES.load(spark, data_dir)).selectExpr(
        *_ROW_KEY, "category"
    )


def reclassify_with_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category that a user-defined rule table would assign to each session."""
    log_df = ACTIVITIES.load(spark, data_dir)
    rules_df = CATEGORY_RULES.load(spark, data_dir)
    return rule_tables.reclassify(log_df, rules_df).selectExpr(
        *_ROW_KEY, "category", "rule_id", "new_category", "changed"
    )


def activity_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar columns of every dated session."""
    return inputs.load_dated_sessions(spark, data_dir).selectExpr(
        *_ROW_KEY,
        "activity_date",
        "year",
        "month",
        "day_of_year",
        "hour",
        "weekday",
        "week_start",
    )


def normalize_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert speeds to km/h using the unit inferred for each athlete."""
    normalized_df = cleaning.normalize_speed(
        inputs.load_dated_sessions(spark, data_dir)
    )
    return normalized_df.selectExpr(*_ROW_KEY, "mean_speed", "converted", "speed_kmh")


def clean_gear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dated session's gear after applying aliases and the date-based override."""
    return inputs.load_sessions_with_gear(spark, data_dir).selectExpr(
        *_ROW_KEY, "category", "gear", "overridden"
    )


def heart_rate_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a heart-rate zone to every logged session."""
    zones_df = cleaning.assign_zones(ACTIVITIES.load(spark, data_dir))
    return zones_df.selectExpr(*_ROW_KEY, "heart_rate", "zone")
