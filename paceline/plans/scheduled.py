"""Scheduled job that refreshes the stored log and updates the published year-over-year table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from paceline.operators.cleaning import get_dated_sessions
from paceline.operators.totals import year_over_year
from paceline.plans.refresh import ACCEPTED_TABLE, Run, is_refresh_of, refresh_snapshot
from paceline.rules import DEFAULT_RULES, Rules
from paceline.sources.store import Version, publish, get_latest_version
from paceline.sources.tables import ACTIVITIES

YEAR_OVER_YEAR = "year_over_year"

# Version metadata keys that record the published table's source log and as-of date.
_SOURCE = "year_over_year source"
_DAY = "year_over_year day"


def publish_year_over_year(
    spark: SparkSession,
    log: str,
    output: str,
    as_of: date,
    rules: Rules = DEFAULT_RULES,
) -> Version:
    """Compute and publish the year-over-year table from the full stored log."""
    metadata = _build_source_metadata(spark, log, as_of)
    yoy_df = _build_year_over_year(ACTIVITIES.read(spark, log), as_of, rules)
    with publish(spark, output) as draft:
        draft.replace(YEAR_OVER_YEAR, yoy_df)
        draft.marks |= metadata
    return draft


def refresh_and_report(
    spark: SparkSession,
    run: Run,
    snapshot: str,
    report: str,
    as_of: date,
    start: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> Version:
    """Refresh the log in ``snapshot``, then replace the refreshed athletes' rows in ``report``.

    ``start`` is the initial log, used while ``snapshot`` is empty. Each stage records what it has
    applied, so rerunning an interrupted job skips completed stages. The table is updated
    incrementally only if it was built for the same as-of date from the exact log that this run
    refreshed; otherwise it is fully rebuilt.
    """
    base_path = (
        snapshot if ACTIVITIES.name in get_latest_version(spark, snapshot) else start
    )
    log_version = refresh_snapshot(spark, run, base_path, snapshot, rules)

    report_version = get_latest_version(spark, report)
    metadata = _build_source_metadata(spark, snapshot, as_of)
    if metadata.items() <= report_version.marks.items():
        return report_version
    if report_version.marks.get(_DAY) != metadata[_DAY] or not is_refresh_of(
        log_version, report_version.marks[_SOURCE]
    ):
        return publish_year_over_year(spark, snapshot, report, as_of, rules)

    athlete_ids = log_version.read(ACCEPTED_TABLE).select("athlete_id")
    refreshed_df = log_version.read(ACTIVITIES.name, only=athlete_ids)
    with publish(spark, report) as draft:
        yoy_df = _build_year_over_year(refreshed_df, as_of, rules)
        draft.upsert(YEAR_OVER_YEAR, yoy_df, ["athlete_id"], cleared=athlete_ids)
        draft.marks |= metadata
    return draft


def _build_year_over_year(log: DataFrame, as_of: date, rules: Rules) -> DataFrame:
    return year_over_year(get_dated_sessions(log, rules), as_of)


def _build_source_metadata(
    spark: SparkSession, log: str, as_of: date
) -> dict[str, str]:
    return {_SOURCE: ACTIVITIES.identity(spark, log), _DAY: as_of.isoformat()}
