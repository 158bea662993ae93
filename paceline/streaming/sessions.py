"""Streaming jobs over sessions: import parsing, weekly totals, streaks and all-time records."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from paceline.operators import cleaning, records, streaks
from paceline.operators.frames import aggregate_by
from paceline.operators.imports import build_dated_log, get_undated_records
from paceline.operators.totals import HOURS_EXPR
from paceline.rules import DEFAULT_RULES, Rules
from paceline.session import run_concurrently
from paceline.sources.scratch import staged
from paceline.sources.store import DraftVersion
from paceline.sources.tables import ACTIVITIES, IMPORT_ROWS
from paceline.streaming.runner import Feed

QUARANTINE = "quarantine"
WEEKLY_TOTALS = "weekly_totals"
DAILY_STREAKS = "daily_streaks"
ALL_TIME_RECORDS = "all_time_records"


def type_import_rows(
    spark: SparkSession, feed: Feed, rules: Rules = DEFAULT_RULES
) -> StreamingQuery:
    """Parse, classify and append export rows to the log, quarantining undated rows unparsed."""

    def write_batch(batch_df: DataFrame, draft: DraftVersion) -> None:
        outputs = {
            ACTIVITIES.name: cleaning.classify_sessions(
                build_dated_log(batch_df, rules), rules
            ),
            QUARANTINE: get_undated_records(batch_df, rules),
        }
        run_concurrently(
            spark, (partial(draft.append, *output) for output in outputs.items())
        )

    return feed.publish_batches(feed.read(spark, IMPORT_ROWS), write_batch)


def weekly_totals(
    spark: SparkSession, feed: Feed, rules: Rules = DEFAULT_RULES
) -> StreamingQuery:
    """Maintain each athlete's weekly session count, active days, distance and hours."""
    key_cols = ["athlete_id", "week_start"]
    totals = aggregate_by(
        cleaning.get_dated_sessions(feed.read(spark, ACTIVITIES), rules),
        key_cols,
        sessions="count(*)",
        # Streaming aggregations do not support distinct counts, so use a weekday bitmask.
        active_days="bit_count(bit_or(shiftleft(1, weekday)))",
        distance_km="sum(distance_km)",
        hours=f"sum({HOURS_EXPR})",
    )
    return feed.keep_current(totals, WEEKLY_TOTALS, key_cols)


def daily_streaks(
    spark: SparkSession, feed: Feed, rules: Rules = DEFAULT_RULES
) -> StreamingQuery:
    """Maintain each athlete's longest and most recent streak of active days.

    A late-arriving day can merge two streaks, so the state holds the full set of active days. Its
    size is bounded by the number of calendar days, regardless of the athlete's session count.
    """
    days_by_athlete = aggregate_by(
        cleaning.get_dated_sessions(feed.read(spark, ACTIVITIES), rules),
        ["athlete_id"],
        days="collect_set(activity_date)",
    )

    def write_batch(batch_df: DataFrame, draft: DraftVersion) -> None:
        active_days = batch_df.selectExpr(
            "athlete_id", "'day' AS grain", "explode(days) AS period"
        )
        summary = streaks.summarise_runs(streaks.runs_of(active_days)).selectExpr(
            "athlete_id",
            "periods AS active_days",
            "runs",
            "longest.run_length AS longest_days",
            "longest.run_start AS longest_start",
            "latest.run_end AS last_day",
            "latest.run_length AS last_run_days",
        )
        draft.upsert(DAILY_STREAKS, summary, ["athlete_id"])

    return feed.publish_batches(days_by_athlete, write_batch, "update")


def all_time_records(
    spark: SparkSession, feed: Feed, rules: Rules = DEFAULT_RULES
) -> StreamingQuery:
    """Maintain each athlete's three longest rides and walks. The output table is the only state."""
    sessions = cleaning.get_classified_sessions(feed.read(spark, ACTIVITIES), rules)
    key_cols = records.RECORD_LIST

    def write_batch(batch_df: DataFrame, draft: DraftVersion) -> None:
        batch_records = records.top_values(batch_df, key_cols)
        if ALL_TIME_RECORDS not in draft:
            draft.replace(ALL_TIME_RECORDS, batch_records)
            return
        with staged(batch_records) as staged_records:
            existing_records = draft.read(
                ALL_TIME_RECORDS, only=staged_records.select("athlete_id")
            )
            affected_records = existing_records.join(
                staged_records, key_cols, "left_semi"
            )
            merged_records = records.top_values(
                staged_records.unionByName(affected_records), key_cols
            )
            draft.upsert(ALL_TIME_RECORDS, merged_records, key_cols)

    candidates = records.record_candidates(sessions, records.LONGEST).drop("year")
    return feed.publish_batches(candidates, write_batch)
