"""Enrich fetched sessions with calories, which listings omit, within a budget of detail calls."""

from __future__ import annotations

from pyspark.sql import DataFrame

from paceline.functions import bodies
from paceline.functions.dates import parse_iso_date
from paceline.functions.periods import format_local_timestamp
from paceline.operators.frames import (
    with_columns,
    aggregate_by,
    filter_without_pushdown,
)
from paceline.operators.imports import parse_measures
from paceline.operators.skew import ROWS_BEFORE, Total, running, splittable_join
from paceline.rules import DEFAULT_RULES, Rules


def parse_details(responses: DataFrame) -> DataFrame:
    """Parse each response into ``calories`` and ``outcome``, and drop its body.

    The outcome is ``success``, ``limited`` or ``failed``; only a success has calories.
    """
    parsed = with_columns(
        responses, calories=bodies.parse_detail_calories("http_status", "body")
    )
    return with_columns(
        parsed, outcome=bodies.classify_detail_response("http_status", "calories")
    ).drop("body")


def get_latest_details(responses: DataFrame) -> DataFrame:
    """Return the latest detail response for each session, even if an earlier one succeeded."""
    latest = aggregate_by(
        parse_details(responses),
        ["athlete_id", "activity_id"],
        attempts="count(DISTINCT response_id)",
        latest="max_by(struct(http_status, outcome, calories), struct(fetched_at, response_id))",
    )
    return latest.selectExpr("athlete_id", "activity_id", "attempts", "latest.*")


def extract_landed_details(landed: DataFrame) -> DataFrame:
    """Explode ``detail_list`` and keep the last entry for each fetch and session."""
    entries = landed.selectExpr(
        "fetch_id", "posexplode(detail_list) AS (call_no, entry)"
    )
    calls = entries.selectExpr("fetch_id", "call_no", "entry.*").filter(
        "activity_id IS NOT NULL"
    )
    latest = aggregate_by(
        parse_details(calls),
        ["fetch_id", "activity_id"],
        latest="max_by(struct(outcome, calories), call_no)",
    )
    return latest.selectExpr("fetch_id", "activity_id", "latest.*")


def build_calorie_cache(log: DataFrame) -> DataFrame:
    """Return the last positive calorie value in the log for each athlete and start time."""
    return _get_latest_per_start_time(
        log.filter("started_at IS NOT NULL AND calories > 0")
    )


def build_csv_calorie_cache(imports: DataFrame) -> DataFrame:
    """Build the same cache as :func:`build_calorie_cache` from CSV records.

    Only records whose date is in the exact format written by a refresh are used.
    """
    parsed = with_columns(
        parse_measures(imports), started_at=parse_iso_date("date_text")
    )
    valid = filter_without_pushdown(
        parsed, f"calories > 0 AND date_text = {format_local_timestamp('started_at')}"
    )
    return _get_latest_per_start_time(valid)


def add_cached_calories(fetched: DataFrame, cache: DataFrame) -> DataFrame:
    """Add ``cached_kcal``, looked up by athlete and start time; null on a cache miss."""
    lookup = cache.selectExpr("athlete_id", "started_at", "calories AS cached_kcal")
    return fetched.join(lookup, ["athlete_id", "started_at"], "left")


def calorie_backlog(
    fetched: DataFrame, cache: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each athlete's uncached sessions in fetch order, limited to the detail budget."""
    uncached = fetched.join(cache, ["athlete_id", "started_at"], "left_anti")
    queued = _add_running_totals(
        uncached, rules, ahead=ROWS_BEFORE, pending=Total("sum", "1", True)
    )
    return queued.filter(f"ahead < {rules.detail_budget}").selectExpr(
        "athlete_id",
        "int(ahead + 1) AS queue_no",
        "src_order",
        "activity_id",
        "started_at",
        "pending",
    )


def enrich_calories(
    fetched: DataFrame,
    cache: DataFrame,
    details: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Add ``calories`` and their ``origin``: cache, detail, limited, failed or skipped.

    Cache misses are filled from :func:`get_latest_details` in fetch order, until the budget of
    successful calls is exhausted or a call is rate limited. The remaining sessions get 0.
    """
    joined = _join_details(add_cached_calories(fetched, cache), details, "left")
    prior_call_counts = {
        f"{outcome}_before": Total(
            "sum", f"IF(cached_kcal IS NULL AND outcome = '{outcome}', 1, 0)"
        )
        for outcome in ("success", "limited")
    }
    origin_expr = f"""CASE
        WHEN cached_kcal IS NOT NULL THEN 'cache'
        WHEN success_before >= {rules.detail_budget} OR limited_before > 0 THEN 'skipped'
        WHEN outcome = 'success' THEN 'detail'
        ELSE coalesce(outcome, 'failed') END"""
    with_origin = with_columns(
        _add_running_totals(joined, rules, **prior_call_counts), origin=origin_expr
    )
    enriched = with_columns(
        with_origin,
        calories="coalesce(cached_kcal, IF(origin = 'detail', detail_kcal, 0D))",
    )
    return enriched.drop("cached_kcal", "outcome", "detail_kcal", *prior_call_counts)


def build_backfill_schedule(
    fetched: DataFrame,
    cache: DataFrame,
    details: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the refresh round in which each uncached session would first be requested.

    A session whose detail has no calories is never cached, so it consumes budget on every
    refresh. Once these blockers fill the budget, the sessions queued after them are ``starved``.
    """
    uncached = fetched.join(cache, ["athlete_id", "started_at"], "left_anti")
    candidates = _join_details(uncached, details.filter("outcome = 'success'"), "inner")
    budget = rules.detail_budget
    queued = _add_running_totals(
        with_columns(candidates, is_filled="coalesce(detail_kcal > 0, false)"),
        rules,
        ahead=ROWS_BEFORE,
        blocked_by=Total("sum", "IF(is_filled, 0, 1)"),
    )
    # Only the first `budget` blockers matter, which bounds the size of the collected array.
    blockers = aggregate_by(
        queued.filter(f"NOT is_filled AND blocked_by < {budget}"),
        ["athlete_id"],
        blockers="sort_array(collect_list(ahead))",
    )
    # Each refresh advances through the queue by the budget minus the blockers already passed.
    # Sum the rounds from one blocker to the next, then from the last one to the session itself.
    effective_budget = f"({budget} - passed.blockers)"
    rounds_needed = (
        f"IF(passed.reach > goal, 0, (goal - passed.reach) DIV {effective_budget} + 1)"
    )
    total_rounds = f"""aggregate(
        array_append(slice(coalesce(blockers, array()), 1, int(blocked_by)), ahead),
        named_struct('rounds', 0L, 'reach', 0L, 'blockers', 0),
        (passed, goal) -> named_struct(
            'rounds', passed.rounds + {rounds_needed},
            'reach', passed.reach + {rounds_needed} * {effective_budget},
            'blockers', passed.blockers + 1)).rounds"""
    return with_columns(
        splittable_join(queued, blockers, ["athlete_id"], "left"),
        first_round=f"IF(blocked_by < {budget}, int({total_rounds}), NULL)",
    ).selectExpr(
        "athlete_id",
        "src_order",
        "activity_id",
        """CASE
            WHEN first_round IS NULL THEN 'starved'
            WHEN is_filled THEN 'filled'
            ELSE 'no_calories' END AS state""",
        "first_round",
        "IF(first_round IS NULL, 0D, greatest(detail_kcal, 0D)) AS calories",
    )


def _add_running_totals(
    sessions: DataFrame, rules: Rules, **totals: Total
) -> DataFrame:
    return running(
        sessions, ["athlete_id"], ["src_order"], totals, most_rows=rules.history_cap
    )


def _get_latest_per_start_time(df: DataFrame) -> DataFrame:
    keys = ["athlete_id", "started_at"]
    return aggregate_by(
        df, keys, calories="max_by(calories, src_order)", n_rows="count(*)"
    )


def _join_details(fetched: DataFrame, details: DataFrame, how: str) -> DataFrame:
    outcomes = details.selectExpr(
        "athlete_id", "activity_id", "outcome", "calories AS detail_kcal"
    )
    return fetched.join(outcomes, ["athlete_id", "activity_id"], how)
