"""Streaming refresh job that updates the stored activity log as complete fetches arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from paceline.operators.calories import build_calorie_cache, extract_landed_details
from paceline.operators.fetch_history import FETCH_ORDER
from paceline.operators.fetches import (
    AUDIT_COLUMNS,
    audit_landed,
    extract_fetched_sessions,
)
from paceline.operators.frames import aggregate_by
from paceline.operators.gear import assign_gear, build_gear_timeline
from paceline.operators.skew import filter_by_athletes
from paceline.rules import DEFAULT_RULES, Rules
from paceline.session import run_concurrently
from paceline.sources.scratch import staged
from paceline.sources.store import DraftVersion, publish, get_latest_version
from paceline.sources.tables import ACTIVITIES, GEAR_NAMES, GEAR_PERIODS, LANDED_FETCHES
from paceline.streaming import calorie_ledger
from paceline.streaming.fetches import FETCH_COLUMNS, QUARANTINE
from paceline.streaming.runner import Feed

LEDGER = "calorie_ledger"
STARTING_CALORIES = "starting_calories"

_FETCH_KEY = ["athlete_id", "fetch_id"]


def refresh_stream(
    spark: SparkSession,
    feed: Feed,
    start: str | None = None,
    gear_names: str | None = None,
    gear_periods: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Replace each fetched athlete's rows in the output log, which is seeded from ``start``.

    The result is equivalent to running one batch refresh per fetch in fetch order, regardless of
    arrival order. Invalid fetches leave the log unchanged and are quarantined with their verdict.
    All tables are bucketed by athlete, so a micro-batch reads and rewrites only affected buckets.
    """
    _publish_initial_state(spark, feed.output, start)

    def enrich_with_gear(sessions: DataFrame, timeline: DataFrame) -> DataFrame:
        gear_names_df = GEAR_NAMES.read(spark, gear_names)
        return ACTIVITIES.conform(assign_gear(sessions, timeline, gear_names_df, rules))

    def write_batch(batch_df: DataFrame, draft: DraftVersion) -> None:
        gear_periods_df = GEAR_PERIODS.read(spark, gear_periods)
        with (
            staged(
                audit_landed(_filter_new_fetches(batch_df, draft), rules)
            ) as fetches,
            staged(_replay_ledger(fetches, draft, rules)) as replayed_entries,
            staged(
                build_gear_timeline(filter_by_athletes(gear_periods_df, fetches))
            ) as timeline,
        ):
            latest_calories = _get_latest_calories(replayed_entries)
            sessions = extract_fetched_sessions(fetches, rules, keep=["fetch_id"])
            activities = enrich_with_gear(
                sessions.join(latest_calories, [*_FETCH_KEY, "src_order"]), timeline
            )
            updates = _add_restated_rows(activities, latest_calories, draft)
            invalid_fetches = fetches.filter("verdict <> 'ok'").select(
                *FETCH_COLUMNS, *AUDIT_COLUMNS
            )
            writes = [
                partial(draft.upsert, ACTIVITIES.name, updates, ["athlete_id"]),
                partial(
                    draft.upsert, LEDGER, replayed_entries.drop("role"), _FETCH_KEY
                ),
                partial(draft.upsert, QUARANTINE, invalid_fetches, _FETCH_KEY),
            ]
            run_concurrently(spark, writes)

    return feed.publish_batches(feed.read(spark, LANDED_FETCHES), write_batch)


def _publish_initial_state(spark: SparkSession, output: str, start: str | None) -> None:
    """Publish the initial log and calorie cache, unless they have already been published.

    The cache is retained because an athlete's earliest fetch can still arrive at any time.
    """
    if STARTING_CALORIES in get_latest_version(spark, output):
        return
    with publish(spark, output) as draft:
        log_df = ACTIVITIES.read_if_present(
            spark, output if ACTIVITIES.name in draft else start
        )
        tables = {
            ACTIVITIES.name: log_df,
            STARTING_CALORIES: build_calorie_cache(log_df),
        }
        write_table = partial(draft.replace_bucketed, about_rows=log_df.count())
        run_concurrently(
            spark, (partial(write_table, *table) for table in tables.items())
        )


def _filter_new_fetches(landed_fetches: DataFrame, draft: DraftVersion) -> DataFrame:
    fetches = landed_fetches.dropDuplicates(["fetch_id"])
    for table_name in (LEDGER, QUARANTINE):
        if table_name in draft:
            fetches = fetches.join(
                draft.read(table_name, only=landed_fetches), "fetch_id", "left_anti"
            )
    return fetches


def _replay_ledger(fetches: DataFrame, draft: DraftVersion, rules: Rules) -> DataFrame:
    athletes = fetches.select("athlete_id")
    new_entries = calorie_ledger.build_new_entries(
        extract_fetched_sessions(fetches, rules, keep=["fetch_id", "fetched_at"]),
        extract_landed_details(fetches),
        draft.read(STARTING_CALORIES, only=athletes),
    )
    ledger = draft.read(LEDGER, only=athletes) if LEDGER in draft else None
    return calorie_ledger.replay(new_entries, ledger, rules.detail_budget)


def _get_latest_calories(replayed_entries: DataFrame) -> DataFrame:
    """Return per-session calories from each athlete's latest fetch."""
    latest_entries = aggregate_by(
        replayed_entries,
        ["athlete_id"],
        last=f"max_by(struct(fetch_id, role, calories), {FETCH_ORDER})",
    )
    sessions = latest_entries.selectExpr(
        "athlete_id",
        "last.fetch_id",
        "last.role",
        "posexplode(last.calories) AS (position, calories)",
    )
    return sessions.selectExpr("*", "position + 1L AS src_order").drop("position")


def _add_restated_rows(
    activities: DataFrame, latest_calories: DataFrame, draft: DraftVersion
) -> DataFrame:
    """Add existing rows, with recomputed calories, for athletes whose new fetches were all late."""
    restated_calories = latest_calories.filter("role = 'later'")
    if LEDGER not in draft or restated_calories.isEmpty():
        return activities
    existing_df = draft.read(
        ACTIVITIES.name, only=restated_calories.select("athlete_id")
    ).drop("calories")
    return activities.unionByName(
        ACTIVITIES.conform(
            existing_df.join(restated_calories, ["athlete_id", "src_order"])
        )
    )
