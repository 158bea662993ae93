"""Queries that run the batch jobs end to end and read back their output."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from paceline.functions.dates import parse_iso_date
from paceline.operators.csv_records import read_records
from paceline.operators.frames import with_columns, aggregate_by
from paceline.operators.imports import parse_measures
from paceline.plans import clean, erasure, pages, refresh, report, scheduled, upkeep
from paceline.plans.refresh import Run
from paceline.queries.inputs import AS_OF
from paceline.sources.csv_logs import read_log_files
from paceline.sources.scratch import scratch_path
from paceline.sources.store import Version, get_latest_version
from paceline.sources.tables import (
    ACTIVITIES,
    CSV_FILES,
    IMPORT_ROWS,
    LANDED_FETCHES,
    PAGE_RESPONSES,
)


def refresh_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored log after replacing the rows of each athlete with a valid fetch."""
    log_path = ACTIVITIES.path_in(data_dir)
    output = scratch_path(spark, "snapshot")
    version = refresh.refresh_snapshot(spark, Run.in_folder(data_dir), log_path, output)
    return version.read(ACTIVITIES.name)


def merge_keep_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored log with the fetched sessions upserted, and each row's merge outcome."""
    log_path = ACTIVITIES.path_in(data_dir)
    output = scratch_path(spark, "merged")
    version = refresh.merge_keep_history(
        spark, Run.in_folder(data_dir), log_path, output
    )
    return version.read(ACTIVITIES.name)


def refresh_csv_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of the CSV logs written by the refresh run."""
    csv_path = CSV_FILES.path_in(data_dir)
    output = scratch_path(spark, "logs")
    refresh.refresh_csv_logs(spark, Run.in_folder(data_dir), csv_path, output)
    return _read_published_logs(spark, output)


def refresh_and_report(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the year-over-year table after a scheduled run, flagging ``refreshed`` athletes."""
    log_path = ACTIVITIES.path_in(data_dir)
    snapshot_path = scratch_path(spark, "snapshot")
    output = scratch_path(spark, "report")
    scheduled.publish_year_over_year(spark, log_path, output, as_of)
    run = Run.in_folder(data_dir)
    version = scheduled.refresh_and_report(
        spark, run, snapshot_path, output, as_of, start=log_path
    )
    accepted_df = (
        get_latest_version(spark, snapshot_path)
        .read(refresh.ACCEPTED_TABLE)
        .select("athlete_id", "verdict")
    )
    joined_df = version.read(scheduled.YEAR_OVER_YEAR).join(
        accepted_df, "athlete_id", "left"
    )
    return with_columns(joined_df, refreshed="verdict IS NOT NULL").drop("verdict")


def calorie_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backlog of sessions whose details should be fetched next."""
    pages_path = PAGE_RESPONSES.path_in(data_dir)
    log_path = ACTIVITIES.path_in(data_dir)
    version = refresh.publish_calorie_backlog(
        spark, pages_path, log_path, scratch_path(spark, "backlog")
    )
    return version.read(refresh.BACKLOG_TABLE)


def clean_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored log's dated sessions, cleaned and classified."""
    log_path = ACTIVITIES.path_in(data_dir)
    output = scratch_path(spark, "cleaned")
    return clean.clean_snapshot(spark, log_path, output).read(clean.SESSIONS)


def clean_csv_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dated records from valid CSV logs, cleaned and classified."""
    csv_path = CSV_FILES.path_in(data_dir)
    output = scratch_path(spark, "cleaned")
    return clean.clean_csv_logs(spark, [csv_path], output).read(clean.SESSIONS)


def yearly_report(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Run the report job and return a digest of its twelve tables per athlete and year."""
    log_path = ACTIVITIES.path_in(data_dir)
    output = scratch_path(spark, "report")
    return report.build_report_digest(
        report.yearly_report(spark, log_path, output, as_of), as_of
    )


def csv_report(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return the :func:`yearly_report` digest, using the CSV logs as input."""
    csv_path = CSV_FILES.path_in(data_dir)
    output = scratch_path(spark, "report")
    return report.build_report_digest(
        report.csv_report(spark, [csv_path], output, as_of), as_of
    )


def career_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one career card per athlete, built from the all-time gear and record tables."""
    log_path = ACTIVITIES.path_in(data_dir)
    output = scratch_path(spark, "career")
    return report.build_career_cards(report.career_report(spark, log_path, output))


def athlete_report_pages(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the location of each athlete's published page, with tab and logbook row counts."""
    site = _publish_site(spark, data_dir, as_of)
    tabs = site.read(pages.TAB_INDEX)
    page_stats = aggregate_by(
        tabs, ["athlete_id"], tabs="count(*)", log_rows="sum(log_rows)"
    )
    return site.read(pages.PAGE_INDEX).join(page_stats, "athlete_id")


def report_site_index(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return one row per published page tab, with its contents and whether it is the default."""
    return _publish_site(spark, data_dir, as_of).read(pages.TAB_INDEX)


def export_snapshot_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored log as one CSV log per athlete and read it back."""
    output = scratch_path(spark, "export")
    upkeep.export_snapshot_csv(spark, ACTIVITIES.path_in(data_dir), output)
    return _read_published_logs(spark, output).withColumnRenamed(
        "src_order", "record_no"
    )


def backfill_from_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the stored log from legacy exports and return the action taken for each record."""
    imports_path = IMPORT_ROWS.path_in(data_dir)
    log_path = ACTIVITIES.path_in(data_dir)
    version = upkeep.backfill_from_imports(
        spark, imports_path, log_path, scratch_path(spark, "backfilled")
    )
    return version.read(upkeep.IMPORT_ACTIONS)


def dedupe_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated sessions with the number of times each was logged."""
    log_path = ACTIVITIES.path_in(data_dir)
    output = scratch_path(spark, "deduplicated")
    deduplicated_df = upkeep.dedupe_activities(spark, log_path, output).read(
        ACTIVITIES.name
    )
    return deduplicated_df.selectExpr(
        "athlete_id", "src_order", "activity_id", "started_at", "calories", "copies"
    )


def activity_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's edit history, derived from successive fetches."""
    landing_path = LANDED_FETCHES.path_in(data_dir)
    output = scratch_path(spark, "history")
    return upkeep.publish_activity_versions(spark, landing_path, output).read(
        upkeep.VERSIONS
    )


def migrate_csv_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the migrated CSV logs, showing how each record was matched to a fetched session."""
    csv_path = CSV_FILES.path_in(data_dir)
    pages_path = PAGE_RESPONSES.path_in(data_dir)
    version = upkeep.migrate_csv_logs(
        spark, [csv_path], pages_path, scratch_path(spark, "migrated")
    )
    return version.read(ACTIVITIES.name)


def salvage_csv_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each CSV record's salvage outcome, with its field values from the repaired log."""
    output = scratch_path(spark, "salvaged")
    version = upkeep.salvage_csv_logs(spark, CSV_FILES.path_in(data_dir), output)
    outcomes = version.read(upkeep.RECORD_OUTCOMES)
    repaired_df = read_records(read_log_files(spark, output)).withColumnRenamed(
        "src_order", "record_no"
    )
    recovered_df = outcomes.join(repaired_df, ["athlete_id", "record_no"])
    quarantined_df = version.read(upkeep.QUARANTINE).drop("raw_text")
    return quarantined_df.unionByName(recovered_df, allowMissingColumns=True)


def erase_revoked_athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase athletes who revoked access and return before/after row counts for all athletes."""
    version = erasure.erase_revoked_athletes(
        spark, data_dir, scratch_path(spark, "erased")
    )
    return version.read(erasure.RECEIPT_TABLE)


def repair_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repair action for each row, combining the repaired log and quarantine table."""
    log_path = ACTIVITIES.path_in(data_dir)
    output = scratch_path(spark, "repaired")
    version = upkeep.repair_snapshot(spark, log_path, output)
    valid_df = with_columns(
        version.read(ACTIVITIES.name), action="'kept'", repeat_of="bigint(NULL)"
    )
    return valid_df.unionByName(
        with_columns(version.read(upkeep.QUARANTINE), converted="false")
    ).selectExpr(
        *("athlete_id", "src_order", "action", "repeat_of", "converted"),
        *("activity_id", "started_at", "distance_km", "moving_s", "speed_kmh"),
    )


def replay_report_history(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the report's point-in-time summary metrics and streaks per athlete and day."""
    log_path = ACTIVITIES.path_in(data_dir)
    output = scratch_path(spark, "history")
    return report.replay_report_history(spark, log_path, output, as_of).read(
        report.REPORT_HISTORY
    )


def refresh_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of the refresh run and of each hour of landed fetches to detect outages."""
    pages_path = PAGE_RESPONSES.path_in(data_dir)
    landing_path = LANDED_FETCHES.path_in(data_dir)
    version = refresh.publish_run_status(
        spark, scratch_path(spark, "runs"), pages_path, landing_path
    )
    return version.read(refresh.RUNS)


def _publish_site(spark: SparkSession, data_dir: str, as_of: date) -> Version:
    report_path = scratch_path(spark, "report")
    report.yearly_report(spark, ACTIVITIES.path_in(data_dir), report_path, as_of)
    return pages.publish_pages(spark, report_path, scratch_path(spark, "pages"))


def _read_published_logs(spark: SparkSession, output: str) -> DataFrame:
    """Read published CSV logs as typed rows, without cleaning or filling missing values."""
    records = parse_measures(read_records(read_log_files(spark, output)))
    typed_df = with_columns(
        records, started_at=parse_iso_date("date_text"), moving_s="bigint(moving_text)"
    )
    return typed_df.selectExpr(
        *(name for name in ACTIVITIES.columns if name != "activity_id")
    )
