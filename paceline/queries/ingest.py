"""Queries for individual refresh steps: pagination, fetch audits, gear and calorie enrichment."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from paceline.functions.bodies import CORE_FIELDS
from paceline.operators import calories, fetch_history, fetches, gear, snapshots
from paceline.queries import inputs
from paceline.session import run_concurrently
from paceline.sources.tables import (
    ACTIVITIES,
    GEAR_NAMES,
    GEAR_PERIODS,
    LANDED_FETCHES,
    PAGE_RESPONSES,
)


def fetch_page_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed page's outcome and whether it is read before pagination stops."""
    return fetches.resolve_pagination(PAGE_RESPONSES.load(spark, data_dir))


def fetch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit verdict for each athlete's fetch; only ``ok`` may replace a stored log."""
    return fetches.audit_run(PAGE_RESPONSES.load(spark, data_dir))


def fetched_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions from valid fetches as typed log rows."""
    return inputs.fetched(spark, data_dir)


def api_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types of API records to catch schema drift before a refresh."""
    return fetches.profile_fields(PAGE_RESPONSES.load(spark, data_dir))


def resolve_gear_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the gear name for each fetched session's gear id."""
    gear_names = GEAR_NAMES.load(spark, data_dir)
    resolved_df = gear.resolve_gear_names(
        inputs.fetched(spark, data_dir, ["gear_id"]), gear_names
    )
    return resolved_df.selectExpr(
        "athlete_id", "src_order", "gear_id", "is_known", "gear"
    )


def assign_gear_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign gear to fetched sessions from the athlete's gear periods, default bikes or gear id."""
    load_sessions = partial(
        inputs.fetched, spark, data_dir, ["start_date_local", "type", "gear_id"]
    )
    build_timeline = partial(gear.stored_timeline, GEAR_PERIODS.load(spark, data_dir))
    sessions, timeline = run_concurrently(spark, [load_sessions, build_timeline])
    assigned_df = gear.assign_gear(sessions, timeline, GEAR_NAMES.load(spark, data_dir))
    return assigned_df.selectExpr(
        "athlete_id", "src_order", "gear", "origin", "period_id"
    )


def gear_period_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gear periods that can never match, overlap other periods or leave a gap."""
    return gear.audit_periods(GEAR_PERIODS.load(spark, data_dir))


def detail_calories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome and calories from each session's latest detail response."""
    return inputs.details(spark, data_dir)


def calorie_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cached calories that a refresh does not need to refetch, keyed by start time."""
    return calories.build_calorie_cache(ACTIVITIES.load(spark, data_dir))


def enrich_calories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add calories to fetched sessions from the stored log or budget-limited detail requests."""
    enriched_df = calories.enrich_calories(
        *inputs.load_calorie_sources(spark, data_dir)
    )
    return enriched_df.selectExpr(
        "athlete_id", "src_order", "activity_id", "calories", "origin"
    )


def calorie_backfill_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many refreshes it takes to backfill each session's calories, if ever."""
    return calories.build_backfill_schedule(
        *inputs.load_calorie_sources(spark, data_dir)
    )


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions that a refresh would insert, update or delete."""
    log = ACTIVITIES.load(spark, data_dir)
    return snapshots.snapshot_changes(log, inputs.fetched(spark, data_dir, CORE_FIELDS))


def athlete_sync_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failed and out-of-order fetches per athlete."""
    return fetch_history.get_sync_health(LANDED_FETCHES.load(spark, data_dir))
