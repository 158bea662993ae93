"""Maintenance jobs that export, backfill, repair or summarise the stored log."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from paceline.functions.bodies import CORE_FIELDS
from paceline.operators import cleaning, repairs, salvage, snapshots
from paceline.operators.duplicates import deduplicate
from paceline.operators.fetch_history import build_activity_versions
from paceline.operators.fetches import read_run
from paceline.operators.frames import with_columns
from paceline.operators.imports import cast_imports
from paceline.operators.sketches import build_daily_summaries
from paceline.operators.skew import ROWS_BEFORE, filter_join, running
from paceline.plans.clean import REJECTED_FILES, UNDATED, load_csv_logs
from paceline.rules import DEFAULT_RULES, Rules
from paceline.sources.csv_logs import (
    LOG_INDEX,
    LOGS,
    RECORDS_PER_CHUNK,
    read_log_chunks,
    write_log_files,
    write_log_pieces,
)
from paceline.sources.scratch import materialize, staged
from paceline.sources.store import Version, publish
from paceline.sources.tables import (
    ACTIVITIES,
    IMPORT_ROWS,
    LANDED_FETCHES,
    PAGE_RESPONSES,
)

IMPORT_ACTIONS = "import_actions"
QUARANTINE = "quarantine"
RECORD_OUTCOMES = "record_outcomes"
VERSIONS = "activity_versions"
DAILY_SUMMARIES = "daily_summaries"


def export_snapshot_csv(spark: SparkSession, log: str, output: str) -> Version:
    """Export the stored log as one CSV log per athlete, in a format that round-trips losslessly."""
    activities = ACTIVITIES.read(spark, log)
    indexed_df = running(
        activities, ["athlete_id"], ["src_order"], {"rows_before": ROWS_BEFORE}
    )
    with publish(spark, output) as draft:
        numbered_df = with_columns(indexed_df, src_order="rows_before + 1")
        draft.replace(LOG_INDEX, write_log_files(numbered_df, draft.add_folder(LOGS)))
    return draft


def backfill_from_imports(
    spark: SparkSession,
    imports: str,
    log: str,
    output: str,
    rules: Rules = DEFAULT_RULES,
) -> Version:
    """Publish the log with missing sessions backfilled from legacy exports.

    Also publishes the undated records and the action taken for each imported record.
    """
    existing_df = ACTIVITIES.read(spark, log)
    typed_df = cast_imports(IMPORT_ROWS.read(spark, imports), rules)
    importer_activities = filter_join(
        existing_df, typed_df, ["athlete_id"], "left_semi"
    )
    matched_df = materialize(snapshots.match_imports(typed_df, importer_activities))
    numbered_df = snapshots.number_inserts(matched_df, importer_activities)
    inserts = with_columns(
        numbered_df.filter("action = 'inserted'"), src_order="new_src_order"
    )
    action_columns = [
        "athlete_id",
        "src_order",
        "started_at",
        "action",
        "new_src_order",
    ]
    with publish(spark, output) as draft:
        draft.replace_all(
            {
                ACTIVITIES.name: existing_df.unionByName(ACTIVITIES.conform(inserts)),
                UNDATED: IMPORT_ROWS.conform(cleaning.undated(matched_df)),
                IMPORT_ACTIONS: numbered_df.selectExpr(*action_columns),
            }
        )
    return draft


def load_imports(
    spark: SparkSession, imports: str, output: str, rules: Rules = DEFAULT_RULES
) -> Version:
    """Publish legacy exports as a standalone log, with undated records in a separate table."""
    return publish_imports(IMPORT_ROWS.read(spark, imports), output, rules)


def publish_imports(
    raw_df: DataFrame, output: str, rules: Rules = DEFAULT_RULES
) -> Version:
    """Like :func:`load_imports`, but for a DataFrame of raw text records.

    The published log includes each record's original date text and detected date format.
    """
    typed_df = materialize(cast_imports(raw_df, rules))
    classified_df = cleaning.classify_sessions(cleaning.drop_undated(typed_df), rules)
    log = classified_df.selectExpr(*ACTIVITIES.columns, "category", "date_text", "form")
    with publish(raw_df.sparkSession, output) as draft:
        draft.replace_all(
            {
                ACTIVITIES.name: log,
                UNDATED: IMPORT_ROWS.conform(cleaning.undated(typed_df)),
            }
        )
    return draft


def salvage_csv_logs(spark: SparkSession, damaged: str, output: str) -> Version:
    """Publish repaired CSV logs that pass the audit and contain every recoverable record.

    Valid files are copied unchanged. In invalid files, records that match the header are rewritten
    as comma-delimited, and the rest are quarantined with their raw text. ``record_outcomes`` holds
    the outcome of each record. The source logs in ``damaged`` are not modified.
    """
    with (
        staged(salvage.triage_files(read_log_chunks(spark, damaged))) as files,
        staged(salvage.classify_records(files)) as classified_df,
        staged(salvage.number_records(classified_df)) as records,
        publish(spark, output) as draft,
    ):
        csv_chunks = salvage.build_repaired_csv(files, records, RECORDS_PER_CHUNK)
        outcome_columns = ("athlete_id", "src_order", "outcome")
        tables = {
            LOG_INDEX: partial(write_log_pieces, csv_chunks, draft.add_folder(LOGS)),
            RECORD_OUTCOMES: records.select(*outcome_columns, "record_no"),
            QUARANTINE: records.filter("record_no IS NULL").select(
                *outcome_columns, "raw_text"
            ),
        }
        draft.replace_all(tables)
    return draft


def migrate_csv_logs(
    spark: SparkSession,
    logs: Sequence[str],
    pages: str,
    output: str,
    rules: Rules = DEFAULT_RULES,
) -> Version:
    """Migrate CSV logs to a stored log, adding ids and exact start times from a refresh run.

    Unreadable files are listed with their audit verdict. The source logs are not modified.
    """
    records, reject_tables = load_csv_logs(spark, logs, rules)
    fetches = read_run(PAGE_RESPONSES.read(spark, pages), rules, CORE_FIELDS)
    linked_df = snapshots.link_to_fetched(records, fetches)
    with publish(spark, output) as draft:
        draft.replace_all(
            {ACTIVITIES.name: linked_df, REJECTED_FILES: reject_tables[REJECTED_FILES]}
        )
    return draft


def repair_snapshot(spark: SparkSession, log: str, output: str) -> Version:
    """Publish the log without duplicates, undated rows or speed glitches, with speeds in km/h.

    Removed rows are quarantined unchanged, with the reason in the ``action`` column.
    """
    labelled_df = repairs.assign_repair_actions(ACTIVITIES.read(spark, log))
    valid_df = repairs.convert_by_measured_unit(
        ACTIVITIES.conform(labelled_df.filter("action = 'kept'"))
    )
    with publish(spark, output) as draft:
        draft.replace_all(
            {
                ACTIVITIES.name: valid_df,
                QUARANTINE: labelled_df.filter("action <> 'kept'"),
            }
        )
    return draft


def dedupe_activities(spark: SparkSession, log: str, output: str) -> Version:
    """Publish the deduplicated log; ``copies`` holds each session's original row count."""
    deduplicated_df = deduplicate(ACTIVITIES.read(spark, log))
    with publish(spark, output) as draft:
        draft.replace(ACTIVITIES.name, deduplicated_df)
    return draft


def publish_activity_versions(
    spark: SparkSession, landing: str, output: str, rules: Rules = DEFAULT_RULES
) -> Version:
    """Publish the edit history of every session in the landed fetches."""
    history = build_activity_versions(LANDED_FETCHES.read(spark, landing), rules)
    with publish(spark, output) as draft:
        draft.replace(VERSIONS, history)
    return draft


def publish_daily_summaries(spark: SparkSession, log: str, output: str) -> Version:
    """Publish daily sketches that can be merged to estimate active athletes over any window."""
    sessions = cleaning.get_dated_sessions(ACTIVITIES.read(spark, log))
    with publish(spark, output) as draft:
        draft.replace(DAILY_SUMMARIES, build_daily_summaries(sessions))
    return draft
