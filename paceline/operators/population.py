"""Exact aggregates across all athletes: totals, retention and leaderboards."""

from __future__ import annotations

from pyspark.sql import DataFrame

from paceline.functions.sql import literal
from paceline.operators.frames import (
    with_columns,
    aggregate_by,
    sums,
    filter_without_pushdown,
)
from paceline.operators.skew import ROWS_BEFORE, Total, running
from paceline.operators.totals import HOURS_EXPR
from paceline.rules import PADEL
from paceline.sources.scratch import materialize

LEADERBOARD_SIZE = 10


def population_rollup(sessions: DataFrame) -> DataFrame:
    """Roll up totals and distinct athletes by period (month, year, ``all``) and sport (or ``all``)."""
    measures = sums("distance_km", "moving_s", "calories")
    # Pre-aggregate to athlete-months before exploding each row into its six rollup groups.
    monthly = aggregate_by(
        sessions,
        ["athlete_id", "year", "month", "category"],
        sessions="count(*)",
        **measures,
    )
    year = "lpad(year, 4, '0')"
    month = "lpad(month, 2, '0')"
    periods = with_columns(
        monthly, period=f"explode(array(concat({year}, '-', {month}), {year}, 'all'))"
    )
    rollup = aggregate_by(
        with_columns(periods, category="explode(array(category, 'all'))"),
        ["period", "category"],
        athletes="count(DISTINCT athlete_id)",
        **sums("sessions"),
        **measures,
    )
    return rollup.selectExpr(
        "period",
        "category",
        "sessions",
        "athletes",
        "distance_km",
        f"{HOURS_EXPR} AS hours",
        "calories",
    )


def cohort_retention(sessions: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts defined by each athlete's first active month."""
    active_months = sessions.selectExpr(
        "athlete_id", "trunc(activity_date, 'month') AS month"
    ).distinct()
    with_cohort = with_columns(
        active_months, cohort_month="min(month) OVER (PARTITION BY athlete_id)"
    )
    months_since = (
        "(year(month) - year(cohort_month)) * 12 + month(month) - month(cohort_month)"
    )
    active_counts = aggregate_by(
        with_columns(with_cohort, months_since=months_since),
        ["cohort_month", "months_since"],
        active_athletes="count(*)",
    )
    # Every member is active in the cohort's first month, so the maximum count is the cohort size.
    cohort_size = "max(active_athletes) OVER (PARTITION BY cohort_month)"
    return with_columns(
        active_counts,
        cohort_size=cohort_size,
        retention=f"active_athletes / {cohort_size}",
    )


def build_yearly_leaderboard(
    sessions: DataFrame, places: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the top athletes by distance per year and sport, with their previous year's rank.

    Ties share a rank. The previous rank is exact even if it was outside the top ``places``.
    """
    partition_keys = ["year", "category"]
    totals = aggregate_by(
        filter_without_pushdown(sessions, f"category <> {literal(PADEL)}"),
        [*partition_keys, "athlete_id"],
        distance_km="round(sum(distance_km), 6)",
        sessions="count(*)",
    )
    # Each partition holds a large share of all athletes, so use the skew-safe window. The first
    # athlete at each distance is ranked by row number, and tied athletes inherit that rank.
    rank_if_first = "IF(distance_km = distance_ahead, NULL, ahead + 1)"
    windowed = running(
        materialize(totals.filter("distance_km > 0")),
        partition_keys,
        ["distance_km DESC", "athlete_id"],
        {"ahead": ROWS_BEFORE, "distance_ahead": Total("min", "distance_km")},
        {"place_ahead": Total("max", rank_if_first)},
    )
    previous_year_window = """OVER (PARTITION BY athlete_id, category ORDER BY year
        RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"""
    ranked = with_columns(
        windowed, place=f"coalesce({rank_if_first}, place_ahead)"
    ).selectExpr(
        *partition_keys,
        "athlete_id",
        "place",
        "distance_km",
        "sessions",
        f"first(place) {previous_year_window} AS previous_place",
    )
    return ranked.filter(f"place <= {places}")
