"""Derive run status, sync health and session version history from successive fetches.

An athlete's fetches are ordered by ``fetched_at``, then ``fetch_id``, regardless of arrival time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from paceline.functions.bodies import CORE_FIELDS, ID_ONLY
from paceline.operators.fetches import (
    AUDIT_COLUMNS,
    EDITABLE_FIELDS,
    audit_landed,
    audit_run,
    extract_fetched_sessions,
)
from paceline.operators.frames import with_columns, aggregate_by
from paceline.operators.skew import ROWS_BEFORE, Total, running
from paceline.rules import DEFAULT_RULES, Rules
from paceline.sources.scratch import materialize

FETCH_ORDER = "struct(fetched_at, fetch_id)"

_LATEST_FIRST = ["fetched_at DESC", "fetch_id DESC"]


def get_run_verdicts(
    responses: DataFrame, landed: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each fetch's verdict with the ``source`` and ``run_hour`` that identify its run.

    All ``responses`` form a single ``batch`` run; ``landing`` fetches form one run per clock hour.
    """
    batch_start = responses.selectExpr("min(fetched_at)").scalar()
    batch = with_columns(audit_run(responses, rules), source="'batch'").withColumn(
        "fetched_at", batch_start
    )
    landing = audit_landed(landed, rules, ID_ONLY).selectExpr(
        "athlete_id", *AUDIT_COLUMNS, "'landing' AS source", "fetched_at", "fetch_id"
    )
    combined = batch.unionByName(
        landing.dropDuplicates(["fetch_id"]), allowMissingColumns=True
    )
    hour_expr = (
        "CAST(date(fetched_at) AS TIMESTAMP_NTZ) + INTERVAL 1 HOUR * hour(fetched_at)"
    )
    return with_columns(combined, run_hour=hour_expr).drop("fetched_at")


def get_run_status(verdicts: DataFrame) -> DataFrame:
    """Aggregate :func:`get_run_verdicts` per run; a run has ``failed`` if no fetch succeeded.

    ``failed_in_a_row`` counts the source's consecutive failed runs, up to and including this one.
    """
    run_keys = ["source", "run_hour"]
    verdict_counts = aggregate_by(
        verdicts, [*run_keys, "verdict"], n="count(*)", n_records="sum(n_records)"
    )
    runs = aggregate_by(
        verdict_counts,
        run_keys,
        fetches="sum(n)",
        ok_fetches="sum(IF(verdict = 'ok', n, 0))",
        n_records="sum(IF(verdict = 'ok', n_records, 0))",
        main_failure="min_by(verdict, struct(-n, verdict)) FILTER (WHERE verdict <> 'ok')",
    )
    # A source has at most one run per hour, so the window partitions stay small.
    window = "OVER (PARTITION BY source ORDER BY run_hour)"
    return with_columns(
        with_columns(runs, run_no=f"count(*) {window}"),
        status="CASE ok_fetches WHEN 0 THEN 'failed' WHEN fetches THEN 'ok' ELSE 'partial' END",
        exit_code="int(ok_fetches = 0)",
        failed_in_a_row=f"run_no - max(IF(ok_fetches > 0, run_no, 0)) {window}",
    ).drop("run_no")


def get_sync_health(landed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each athlete's fetch counts, last verdict, last success and failures since then.

    ``overtaken`` counts out-of-order fetches: those that landed after a newer fetch.
    """
    fetches = (
        audit_landed(landed, rules, ID_ONLY)
        .selectExpr("athlete_id", "fetch_id", "fetched_at", "landed_at", "verdict")
        .dropDuplicates(["athlete_id", "fetch_id"])
    )
    later_fetch_aggs = {
        "later_ok": Total("sum", "IF(verdict = 'ok', 1, 0)"),
        "first_later_landing": Total("min", "landed_at"),
    }
    return aggregate_by(
        running(fetches, ["athlete_id"], _LATEST_FIRST, later_fetch_aggs),
        ["athlete_id"],
        fetches="count(*)",
        ok_fetches="count_if(verdict = 'ok')",
        last_verdict=f"max_by(verdict, {FETCH_ORDER})",
        last_ok_at="max(IF(verdict = 'ok', fetched_at, NULL))",
        failures_since="count_if(verdict <> 'ok' AND later_ok = 0)",
        overtaken="count_if(first_later_landing < landed_at)",
    )


def build_activity_versions(
    landed: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build an SCD Type 2 history with one row per session version.

    A version is valid from the successful fetch that first returned it until the next successful
    fetch in which the session is ``edited`` or ``unlisted``. Failed fetches never close a version.
    """
    session_keys = ["athlete_id", "activity_id"]
    prior_counts = {
        "change_no": ROWS_BEFORE,
        "versions_before": Total("sum", "int(state IS NOT NULL)"),
    }
    changes = running(
        materialize(_detect_changes(landed, rules)),
        session_keys,
        ["position"],
        prior_counts,
    )
    version_ends = changes.selectExpr(
        *session_keys,
        "change_no - 1 AS change_no",
        "position.fetched_at AS valid_to",
        "IF(state IS NULL, 'unlisted', 'edited') AS closed_by",
    )
    version_starts = changes.filter("state IS NOT NULL")
    return version_starts.join(
        version_ends, [*session_keys, "change_no"], "left"
    ).selectExpr(
        *session_keys,
        "int(versions_before + 1) AS version_no",
        "state.*",
        "position.fetched_at AS valid_from",
        "valid_to",
        "closed_by",
    )


def _detect_changes(landed: DataFrame, rules: Rules) -> DataFrame:
    """Return the fetches where a session's ``state`` differs from the previous successful fetch.

    Each listing is exploded to its own fetch and the next one, so a single aggregation can compare
    consecutive states. Unchanged listings, the vast majority, are filtered out at that point.
    """
    audited = audit_landed(landed.dropDuplicates(["fetch_id"]), rules, CORE_FIELDS)
    ok_fetches = materialize(
        audited.selectExpr("athlete_id", "fetch_id", "fetched_at", "verdict", "records")
    ).filter("verdict = 'ok'")
    with_next = running(
        ok_fetches,
        ["athlete_id"],
        _LATEST_FIRST,
        {"next_position": Total("min", FETCH_ORDER)},
    )
    listings = extract_fetched_sessions(
        with_next, rules, keep=["fetch_id", "fetched_at", "next_position"]
    )
    exploded = listings.selectExpr(
        "athlete_id",
        "activity_id",
        "src_order",
        f"struct({', '.join(EDITABLE_FIELDS)}) AS state",
        f"posexplode(array({FETCH_ORDER}, next_position)) AS (fetches_ago, position)",
    ).filter("position IS NOT NULL")
    state_pairs = aggregate_by(
        exploded,
        ["athlete_id", "activity_id", "position"],
        state="min_by(state, IF(fetches_ago = 0, src_order, NULL))",
        earlier="min_by(state, IF(fetches_ago = 1, src_order, NULL))",
    )
    return state_pairs.filter("state IS DISTINCT FROM earlier").drop("earlier")
