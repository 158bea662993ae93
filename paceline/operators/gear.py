"""Assign gear to fetched sessions and compute usage statistics for each piece of gear."""

from __future__ import annotations

from pyspark.sql import DataFrame

from paceline.functions.sports import gear_by_date
from paceline.functions.sql import literal, fail_on_overflow
from paceline.operators.frames import (
    with_columns,
    aggregate_by,
    sums,
    filter_without_pushdown,
)
from paceline.operators.intervals import build_disjoint_spans, lookup_span_winner
from paceline.operators.skew import ROWS_BEFORE, Total, running
from paceline.operators.totals import HOURS_EXPR, YEAR_AND_ALL_TIME_EXPR
from paceline.rules import DEFAULT_RULES, WALK, Rules
from paceline.sources.scratch import materialize

MILESTONE_KM = 500

_TIMELINE_KEYS = ["athlete_id", "activity_type"]
# Sentinels outside the range of real timestamps, for undated sessions and open-ended bounds.
_UNDATED_TIMESTAMP = "TIMESTAMP_NTZ '-200001-01-01'"
_MIN_TIMESTAMP = "TIMESTAMP_NTZ '-200000-01-01'"
_MAX_TIMESTAMP = "TIMESTAMP_NTZ '+200000-01-01'"


def resolve_gear_names(sessions: DataFrame, gear_names: DataFrame) -> DataFrame:
    """Add ``gear``, the name for each ``gear_id``, using the id itself if ``is_known`` is false."""
    name_lookup = gear_names.selectExpr(
        "gear_id AS lookup_id", "nullif(gear, '') AS name", "true AS found"
    )
    # About half of all sessions have no gear id. A substitute join key avoids skew on the nulls.
    with_join_key = with_columns(
        sessions, lookup_id="coalesce(gear_id, string(athlete_id))"
    )
    is_known = "gear_id IS NOT NULL AND found IS NOT NULL"
    return with_columns(
        with_join_key.join(name_lookup, "lookup_id", "left"),
        is_known=is_known,
        gear=f"IF({is_known}, name, gear_id)",
    ).drop("lookup_id", "name", "found")


def build_gear_timeline(periods: DataFrame) -> DataFrame:
    """Resolve gear periods into non-overlapping spans, each with its effective period.

    Where periods overlap, the ``winner`` is the one with the latest start, with ties broken by the
    highest ``period_id``; an earlier period resumes when it ends. Only a period with neither bound
    covers undated sessions.
    """
    intervals = periods.filter("activity_type IS NOT NULL").selectExpr(
        *_TIMELINE_KEYS,
        f"coalesce(valid_from, IF(valid_to IS NULL, {_UNDATED_TIMESTAMP}, {_MIN_TIMESTAMP})) AS since",
        f"coalesce(valid_to, {_MAX_TIMESTAMP}) AS until",
        "struct(valid_from, period_id, gear) AS winner",
    )
    return build_disjoint_spans(intervals, _TIMELINE_KEYS)


def stored_timeline(periods: DataFrame) -> DataFrame:
    """Materialize :func:`build_gear_timeline` so that the planner knows its actual size."""
    return materialize(build_gear_timeline(periods))


def assign_gear(
    sessions: DataFrame,
    timeline: DataFrame,
    gear_names: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Add ``gear`` and its ``origin``: the athlete's own period, a default, or the gear id.

    A range join to the materialized output of :func:`build_gear_timeline` matches each session to
    at most one period.
    """
    with_gear_names = resolve_gear_names(sessions, gear_names)
    default_gear_expr = gear_by_date("activity_type", "started_at", rules.default_gear)
    return with_columns(
        lookup_span_winner(
            with_gear_names,
            timeline,
            _TIMELINE_KEYS,
            f"coalesce(started_at, {_UNDATED_TIMESTAMP})",
        ),
        gear=f"IF(winner IS NOT NULL, winner.gear, coalesce({default_gear_expr}, gear))",
        origin=f"""CASE
            WHEN winner IS NOT NULL THEN 'period'
            WHEN {default_gear_expr} IS NOT NULL THEN 'default'
            ELSE 'gear_id' END""",
        period_id="winner.period_id",
    ).drop("winner", "is_known")


def audit_periods(periods: DataFrame) -> DataFrame:
    """Return the manually maintained gear periods that fail validation, with their ``problem``.

    Periods that cannot match any session are ``untyped`` or ``empty``. The rest are compared with
    the athlete's earlier periods for the same type and flagged as ``overlaps`` or ``after_gap``.
    ``covered_until`` is the latest end of those earlier periods, or null if one is open-ended.
    """
    open_end = "TIMESTAMP_NTZ '9999-12-31 23:59:59'"
    unusable_reason_expr = """CASE
        WHEN activity_type IS NULL THEN 'untyped'
        WHEN valid_to <= valid_from THEN 'empty' END"""
    with_coverage = running(
        with_columns(periods, unusable=unusable_reason_expr),
        ["athlete_id", "activity_type"],
        ["valid_from", "period_id"],
        {
            "reach": Total(
                "max", f"IF(unusable IS NULL, coalesce(valid_to, {open_end}), NULL)"
            )
        },
    )
    problem_expr = """CASE
        WHEN unusable IS NOT NULL OR reach IS NULL THEN unusable
        WHEN valid_from IS NULL OR valid_from < reach THEN 'overlaps'
        WHEN valid_from > reach THEN 'after_gap' END"""
    return with_coverage.selectExpr(
        *periods.columns,
        f"{problem_expr} AS problem",
        f"IF(unusable IS NULL AND reach < {open_end}, reach, NULL) AS covered_until",
    ).filter("problem IS NOT NULL")


def gear_usage(sessions: DataFrame) -> DataFrame:
    """Compute distance, hours and main sport per piece of gear, by year and for the period ``all``.

    ``list_no`` ranks an athlete's gear by first appearance in the log.
    """
    measures = {**sums("distance_km", "moving_s"), "src_order": "min(src_order)"}
    yearly_usage = aggregate_by(
        _filter_has_gear(sessions),
        ["athlete_id", "year", "gear", "category"],
        sessions="count(*)",
        **measures,
    )
    # Only a few rows per gear and year remain, and one shuffle serves both aggregations below.
    period_usage = with_columns(
        yearly_usage.repartition("athlete_id", "gear"), period=YEAR_AND_ALL_TIME_EXPR
    )
    keys = ["athlete_id", "period", "gear"]
    usage_by_sport = aggregate_by(
        period_usage, [*keys, "category"], **sums("sessions"), **measures
    )
    usage = aggregate_by(
        usage_by_sport,
        keys,
        main_category="min_by(category, struct(-sessions, category))",
        **measures,
    )
    # A club account lists the gear of all its members, so it can be a hot key.
    ranked = running(
        materialize(usage),
        ["athlete_id", "period"],
        ["src_order"],
        {"listed_before": ROWS_BEFORE},
    )
    return ranked.selectExpr(
        *keys,
        "int(listed_before + 1) AS list_no",
        "distance_km",
        f"{HOURS_EXPR} AS hours",
        "main_category",
        f"IF(main_category = {literal(WALK)}, 'Gelopen', 'Gereden') AS usage_label",
    )


def gear_year_vs_lifetime(sessions: DataFrame) -> DataFrame:
    """Return yearly usage per piece of gear with its lifetime totals, which include later years."""
    keys = ["athlete_id", "year", "gear"]
    lifetime_window = "OVER (PARTITION BY athlete_id, gear)"
    return aggregate_by(
        _filter_has_gear(sessions), keys, **sums("distance_km", "moving_s")
    ).selectExpr(
        *keys,
        "distance_km AS year_km",
        f"{HOURS_EXPR} AS year_hours",
        f"sum(distance_km) {lifetime_window} AS lifetime_km",
        f"sum({HOURS_EXPR}) {lifetime_window} AS lifetime_hours",
    )


def gear_milestones(sessions: DataFrame, every_km: int = MILESTONE_KM) -> DataFrame:
    """Return the sessions in which a piece of gear reached a new multiple of ``every_km``.

    A distance too large for a bigint milestone raises an error that identifies the row.
    """
    # Use decimals: floating-point error in a long sum can assign a milestone to the wrong session.
    decimal_km_expr = fail_on_overflow(
        "try_cast(distance_km AS DECIMAL(31, 12))", "distance_km"
    )
    gear_sessions = _filter_has_gear(sessions.filter("distance_km > 0")).selectExpr(
        "athlete_id",
        "gear",
        "started_at",
        "src_order",
        f"{decimal_km_expr} AS distance_km",
    )
    running_aggregates = {
        "km_before": Total("sum", "distance_km"),
        "sessions_before": ROWS_BEFORE,
    }
    order_by = ["started_at", "src_order"]
    with_totals = running(
        materialize(gear_sessions), ["athlete_id", "gear"], order_by, running_aggregates
    )

    def floor_to_milestone(km_expr: str) -> str:
        return f"(round({km_expr}, 6) DIV {every_km}) * {every_km}"

    odometer_expr = "km_before + distance_km"
    return with_totals.filter(
        f"{floor_to_milestone(odometer_expr)} > {floor_to_milestone('km_before')}"
    ).selectExpr(
        "athlete_id",
        "src_order",
        "gear",
        "started_at",
        f"{floor_to_milestone(odometer_expr)} AS milestone_km",
        f"double(round({odometer_expr}, 6)) AS odometer_km",
        "sessions_before + 1 AS sessions_so_far",
    )


def _filter_has_gear(sessions: DataFrame) -> DataFrame:
    return filter_without_pushdown(sessions, "gear IS NOT NULL")
