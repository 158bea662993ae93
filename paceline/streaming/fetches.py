"""Streaming jobs over complete fetches: validation, new session detection and yearly totals."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from paceline.functions.bodies import CORE_FIELDS
from paceline.functions.periods import SECONDS_PER_HOUR
from paceline.operators.cleaning import get_dated_sessions
from paceline.operators.fetch_history import FETCH_ORDER
from paceline.operators.fetches import (
    AUDIT_COLUMNS,
    audit_landed,
    extract_fetched_sessions,
)
from paceline.operators.frames import with_columns, first_per_key, aggregate_by
from paceline.rules import DEFAULT_RULES, Rules
from paceline.session import run_concurrently
from paceline.sources.scratch import staged
from paceline.sources.store import DraftVersion, publish, get_latest_version
from paceline.sources.tables import ACTIVITIES, LANDED_FETCHES
from paceline.streaming.runner import Feed

FETCH_COLUMNS = ("fetch_id", "athlete_id", "fetched_at")

ACCEPTED = "accepted_fetches"
QUARANTINE = "quarantine"
RECORDS = "records"
KNOWN_SESSIONS = "known_sessions"
NEW_ACTIVITIES = "new_activities"
YEARLY_TOTALS = "yearly_totals"
FETCHES_USED = "fetches_used"


def audit_fetches(
    spark: SparkSession, feed: Feed, rules: Rules = DEFAULT_RULES
) -> StreamingQuery:
    """Deduplicate fetches, append the records of valid ones and quarantine the rest."""
    landed_fetches = feed.read(spark, LANDED_FETCHES).selectExpr(
        *FETCH_COLUMNS, "page_list"
    )

    def write_batch(batch_df: DataFrame, draft: DraftVersion) -> None:
        with staged(batch_df) as fetches:
            audit_df = fetches.selectExpr(*FETCH_COLUMNS, *AUDIT_COLUMNS)
            outputs = {
                ACCEPTED: audit_df.filter("verdict = 'ok'"),
                QUARANTINE: audit_df.filter("verdict <> 'ok'"),
                RECORDS: extract_fetched_sessions(
                    fetches, rules, keep=["fetch_id", "fetched_at"]
                ),
            }
            run_concurrently(
                spark, (partial(draft.append, *output) for output in outputs.items())
            )

    return feed.publish_batches(
        audit_landed(landed_fetches.dropDuplicates(["fetch_id"]), rules), write_batch
    )


def new_activities(
    spark: SparkSession, feed: Feed, log: str, rules: Rules = DEFAULT_RULES
) -> StreamingQuery:
    """Maintain one row per session missing from ``log``, from the earliest valid fetch listing it."""
    session_key = ["athlete_id", "activity_id"]
    log_fingerprint = ACTIVITIES.identity(spark, log)
    if (
        get_latest_version(spark, feed.output).marks.get(KNOWN_SESSIONS)
        != log_fingerprint
    ):
        known_keys = ACTIVITIES.read(spark, log).selectExpr(*session_key)
        with publish(spark, feed.output) as initial_draft:
            initial_draft.replace_bucketed(
                KNOWN_SESSIONS, known_keys.distinct(), about_rows=known_keys.count()
            )
            initial_draft.marks[KNOWN_SESSIONS] = log_fingerprint

    def write_batch(batch_df: DataFrame, draft: DraftVersion) -> None:
        with staged(
            first_per_key(batch_df, session_key, f"struct({FETCH_ORDER}, src_order)")
        ) as deduped_df:
            new_sessions = deduped_df.join(
                draft.read(KNOWN_SESSIONS, only=deduped_df), session_key, "left_anti"
            )
            if NEW_ACTIVITIES in draft:
                existing_df = draft.read(
                    NEW_ACTIVITIES, only=deduped_df.select("athlete_id")
                ).selectExpr(
                    *session_key,
                    "struct(first_seen_at AS fetched_at, fetch_id) AS fed_from",
                )
                is_earliest = f"fed_from IS NULL OR {FETCH_ORDER} < fed_from"
                new_sessions = new_sessions.join(
                    existing_df, session_key, "left"
                ).filter(is_earliest)
            updates = new_sessions.selectExpr(
                *session_key,
                "fetch_id",
                "fetched_at AS first_seen_at",
                "started_at",
                "activity_type",
                "distance_km",
                "datediff(date(fetched_at), date(started_at)) AS days_late",
            )
            draft.upsert(NEW_ACTIVITIES, updates, session_key)

    fetches = audit_landed(feed.read(spark, LANDED_FETCHES), rules, CORE_FIELDS)
    return feed.publish_batches(
        extract_fetched_sessions(fetches, rules, ["fetch_id", "fetched_at"]),
        write_batch,
    )


def yearly_totals(
    spark: SparkSession, feed: Feed, log: str, rules: Rules = DEFAULT_RULES
) -> StreamingQuery:
    """Maintain yearly totals, seeded from ``log`` and updated from each athlete's latest valid fetch.

    A fetch replaces all of its athlete's years, so totals reflect edited and deleted sessions.
    """
    if YEARLY_TOTALS not in get_latest_version(spark, feed.output):
        log_df = with_columns(
            get_dated_sessions(ACTIVITIES.read(spark, log), rules),
            fetch_id="bigint(NULL)",
        )
        with publish(spark, feed.output) as initial_draft:
            initial_draft.replace_bucketed(
                YEARLY_TOTALS, _aggregate_yearly_totals(log_df)
            )

    def write_batch(batch_df: DataFrame, draft: DraftVersion) -> None:
        with staged(batch_df) as fetches:
            latest_df = _get_latest_unapplied_fetches(
                fetches.filter("verdict = 'ok'"), draft
            )
            fetches_to_apply = fetches.dropDuplicates(["fetch_id"]).join(
                latest_df, "fetch_id", "left_semi"
            )
            sessions = extract_fetched_sessions(
                fetches_to_apply, rules, keep=["fetch_id"]
            )
            dated_df = with_columns(sessions, year="year(date(started_at))").filter(
                "year IS NOT NULL"
            )
            key_cols = ["athlete_id"]
            writes = [
                partial(
                    draft.upsert,
                    YEARLY_TOTALS,
                    _aggregate_yearly_totals(dated_df),
                    key_cols,
                    cleared=latest_df,
                ),
                partial(draft.upsert, FETCHES_USED, latest_df, key_cols),
            ]
            run_concurrently(spark, writes)

    required_fields = [
        "start_date_local",
        "distance",
        "moving_time",
        "total_elevation_gain",
    ]
    fetches = audit_landed(feed.read(spark, LANDED_FETCHES), rules, required_fields)
    return feed.publish_batches(
        fetches.selectExpr(*FETCH_COLUMNS, "verdict", "records"), write_batch
    )


def _aggregate_yearly_totals(sessions: DataFrame) -> DataFrame:
    return aggregate_by(
        sessions,
        ["athlete_id", "year"],
        sessions="count(*)",
        distance_km="coalesce(sum(distance_km), 0)",
        hours=f"coalesce(sum(moving_s), 0) / {SECONDS_PER_HOUR}",
        elevation_m="sum(elevation_m)",
        fetch_id="max(fetch_id)",
    )


def _get_latest_unapplied_fetches(
    valid_fetches: DataFrame, draft: DraftVersion
) -> DataFrame:
    """Return each athlete's latest fetch in the batch, unless it or a later one is already applied."""
    candidates = valid_fetches.selectExpr(*FETCH_COLUMNS, "false AS is_used")
    if FETCHES_USED in draft:
        applied_fetches = draft.read(
            FETCHES_USED, only=valid_fetches.select("athlete_id")
        )
        candidates = candidates.unionByName(
            with_columns(applied_fetches, is_used="true")
        )
    latest_df = aggregate_by(
        candidates, ["athlete_id"], latest="max(struct(fetched_at, fetch_id, is_used))"
    )
    return (
        latest_df.selectExpr("athlete_id", "latest.*")
        .filter("NOT is_used")
        .drop("is_used")
    )
