"""Approximate aggregates across all athletes, using mergeable sketches of bounded size.

Grouping by day or year produces a few very large groups. Sketches allow partial aggregation in each
task before the shuffle, whereas an exact result would shuffle or sort every athlete or session.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.functions.sql import literal_list
from paceline.functions.text import strip
from paceline.operators.frames import (
    with_columns,
    aggregate_by,
    filter_without_pushdown,
)
from paceline.operators.totals import ATHLETE_YEAR_KEYS

WINDOW_DAYS = (1, 7, 28)
PERCENTILES = (10, 25, 50, 75, 90, 99)
FREQUENT_NAME_SHARE = 0.0045

# 2^14 registers: at most 16 kB per day, with a standard error of 0.8%.
_HLL_PRECISION = 14
# The rank error of a quantile is at most 0.05% of the row count.
_PERCENTILE_ACCURACY = 2000
_PERCENTILE_RANK_STEPS = 200
# The error of a frequency estimate is at most 3.5 / 8192 of the row count.
_MAX_TRACKED_NAMES = 6000


def build_daily_summaries(sessions: DataFrame) -> DataFrame:
    """Return the session count and a HyperLogLog sketch of athlete ids for each date."""
    return aggregate_by(
        sessions,
        ["activity_date"],
        sessions="count(*)",
        athlete_sketch=f"hll_sketch_agg(athlete_id, {_HLL_PRECISION})",
    )


def estimate_active_athletes(
    summaries: DataFrame, window_days: Sequence[int] = WINDOW_DAYS
) -> DataFrame:
    """Count sessions and estimate distinct athletes in trailing windows ending on each summary date."""
    windows = with_columns(
        summaries, window_days=f"explode(array({literal_list(window_days)}))"
    )
    with_offsets = with_columns(windows, age="explode(sequence(0, window_days - 1))")
    totals = aggregate_by(
        with_columns(with_offsets, activity_date="date_add(activity_date, age)"),
        ["activity_date", "window_days"],
        is_active_date="min(age) = 0",
        sessions="sum(sessions)",
        athletes="hll_sketch_estimate(hll_union_agg(athlete_sketch))",
    )
    return totals.filter("is_active_date").drop("is_active_date")


def estimate_measure_percentiles(
    sessions: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of positive distances, moving times and heart rates per year and sport."""
    probabilities = literal_list(percentile / 100 for percentile in percentiles)
    measures = {
        name: f"""named_struct(
            'measure', '{name}',
            'n_values', count_if({name} > 0),
            'estimates', percentile_approx(
                IF({name} > 0, {name}, NULL), array({probabilities}), {_PERCENTILE_ACCURACY}))"""
        for name in ("distance_km", "moving_s", "heart_rate")
    }
    measure_stats = aggregate_by(sessions, ["year", "category"], **measures).selectExpr(
        "year", "category", f"inline(array({', '.join(measures)}))"
    )
    return measure_stats.selectExpr(
        "*", "posexplode(estimates) AS (position, estimate)"
    ).selectExpr(
        "year",
        "category",
        "measure",
        f"array({literal_list(percentiles)})[position] AS percentile",
        "n_values",
        "estimate",
    )


def estimate_distance_percentile_rank(sessions: DataFrame) -> DataFrame:
    """Return each athlete's yearly distance and the estimated fraction of athletes at or below it."""
    totals = aggregate_by(
        sessions, ATHLETE_YEAR_KEYS, distance_km="round(sum(distance_km), 6)"
    )
    probabilities = literal_list(
        step / _PERCENTILE_RANK_STEPS for step in range(1, _PERCENTILE_RANK_STEPS + 1)
    )
    yearly_quantiles = aggregate_by(
        totals,
        ["year"],
        athletes="count(*)",
        rungs=f"percentile_approx(distance_km, array({probabilities}), {_PERCENTILE_ACCURACY})",
    )
    # Safe to broadcast: one row of under 2 kB per calendar year, regardless of athlete count.
    return totals.join(F.broadcast(yearly_quantiles), "year").selectExpr(
        *ATHLETE_YEAR_KEYS,
        "distance_km",
        "athletes",
        f"array_size(filter(rungs, rung -> rung <= distance_km)) / {_PERCENTILE_RANK_STEPS} AS standing",
    )


def find_frequent_names(
    sessions: DataFrame, min_share: float = FREQUENT_NAME_SHARE
) -> DataFrame:
    """Return the names estimated to make up at least ``min_share`` of a year's named sessions."""
    keyed = with_columns(sessions, name_key=strip("lower(activity_name)"))
    named = filter_without_pushdown(keyed, "name_key <> ''")
    # At most 1 / min_share names can qualify; doubling that leaves room for overestimates.
    top_k = min(int(2 / min_share), _MAX_TRACKED_NAMES)
    yearly_top_names = aggregate_by(
        named,
        ["year"],
        named_sessions="count(*)",
        names=f"approx_top_k(name_key, {top_k}, {_MAX_TRACKED_NAMES})",
    )
    name_counts = yearly_top_names.selectExpr(
        "year", "inline(names) AS (name_key, sessions)", "named_sessions"
    )
    return name_counts.filter(f"sessions >= {min_share} * named_sessions")
