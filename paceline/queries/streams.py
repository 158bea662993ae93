"""Queries that run a streaming job over all available input and return its output."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from paceline.sources.scratch import scratch_path
from paceline.sources.store import Version, get_latest_version
from paceline.sources.tables import (
    ACTIVITIES,
    DETAIL_RESPONSES,
    GEAR_NAMES,
    GEAR_PERIODS,
    IMPORT_ROWS,
    LANDED_FETCHES,
    PAGE_RESPONSES,
    Table,
)
from paceline.streaming import fetches, refresh, responses, sessions
from paceline.streaming.runner import Feed


def refresh_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored log after applying all landed fetches in the correct order."""
    tables = (LANDED_FETCHES, ACTIVITIES, GEAR_NAMES, GEAR_PERIODS)
    return _run_stream_to_completion(
        spark, data_dir, refresh.refresh_stream, *tables
    ).read(ACTIVITIES.name)


def stream_fetch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit result for every landed fetch, whether accepted or quarantined."""
    output = _run_stream_to_completion(
        spark, data_dir, fetches.audit_fetches, LANDED_FETCHES
    )
    audit_df = output.read(fetches.ACCEPTED).unionByName(
        output.read(fetches.QUARANTINE)
    )
    return audit_df.drop("failed_page")


def stream_new_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions that the fetches add to the stored log, with their upload delay."""
    output = _run_stream_to_completion(
        spark, data_dir, fetches.new_activities, LANDED_FETCHES, ACTIVITIES
    )
    return output.read(fetches.NEW_ACTIVITIES)


def stream_report_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly totals updated with each athlete's latest valid fetch."""
    output = _run_stream_to_completion(
        spark, data_dir, fetches.yearly_totals, LANDED_FETCHES, ACTIVITIES
    )
    return output.read(fetches.YEARLY_TOTALS)


def stream_import_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export row with its destination: the log (typed) or the quarantine (raw)."""
    output = _run_stream_to_completion(
        spark, data_dir, sessions.type_import_rows, IMPORT_ROWS
    )
    key_columns = ("athlete_id", "src_order")
    logged_df = output.read(ACTIVITIES.name).selectExpr(
        *key_columns,
        "'log' AS destination",
        "started_at",
        "category",
        "distance_km",
        "moving_s",
    )
    quarantined_df = output.read(sessions.QUARANTINE).selectExpr(
        *key_columns, "'quarantine' AS destination", "date_text AS rejected_text"
    )
    return logged_df.unionByName(quarantined_df, allowMissingColumns=True)


def stream_weekly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sessions, active days, distance and hours per athlete and week."""
    output = _run_stream_to_completion(
        spark, data_dir, sessions.weekly_totals, ACTIVITIES
    )
    return output.read(sessions.WEEKLY_TOTALS)


def stream_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each athlete's longest and most recent streak of active days."""
    output = _run_stream_to_completion(
        spark, data_dir, sessions.daily_streaks, ACTIVITIES
    )
    return output.read(sessions.DAILY_STREAKS)


def stream_personal_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each athlete's all-time top three distances and times."""
    output = _run_stream_to_completion(
        spark, data_dir, sessions.all_time_records, ACTIVITIES
    )
    return output.read(sessions.ALL_TIME_RECORDS).selectExpr(
        "athlete_id", "category", "measure", "place", "value", "started_at", "src_order"
    )


def stream_rate_limit_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count detail API calls by result over 15-minute sliding windows."""
    output = _run_stream_to_completion(
        spark, data_dir, responses.rate_limit_windows, DETAIL_RESPONSES
    )
    return output.read(responses.CALL_WINDOWS)


def stream_detail_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join listed sessions to the detail responses received within the next 15 minutes."""
    output = _run_stream_to_completion(
        spark, data_dir, responses.pair_details, PAGE_RESPONSES, DETAIL_RESPONSES
    )
    return output.read(responses.DETAIL_PAIRS)


def _run_stream_to_completion(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., StreamingQuery],
    landing: Table,
    *further_inputs: Table,
) -> Version:
    scratch_dir = scratch_path(spark, job.__name__)
    config = Feed(
        landing.path_in(data_dir), f"{scratch_dir}/output", f"{scratch_dir}/progress"
    )
    job(
        spark, config, *(table.path_in(data_dir) for table in further_inputs)
    ).awaitTermination()
    return get_latest_version(spark, config.output)
