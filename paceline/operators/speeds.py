"""Speed unit audits and long-term speed trends."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from paceline.functions.sports import IMPLIED_KMH
from paceline.functions.sql import literal, is_in
from paceline.operators.cleaning import MIN_MEAN_KMH
from paceline.operators.frames import with_columns, aggregate_by
from paceline.operators.skew import ROWS_BEFORE, Total, running

TREND_TYPES = ("Fietsrit", "Wandelen", "Hardlopen")
MIN_TREND_DATES = 10

_HAS_MOVEMENT = "distance_km > 0 AND moving_s > 0"
_EPSILON = 1e-9


def speed_unit_audit(sessions: DataFrame) -> DataFrame:
    """Infer each athlete's actual speed unit and flag where the mean-speed heuristic is wrong.

    The unit comes from the exact median ratio of implied speed (distance / time) to stored speed.
    """
    ratio_expr = (
        f"IF({_HAS_MOVEMENT} AND speed_kmh > 0, {IMPLIED_KMH} / speed_kmh, NULL)"
    )
    ratio_count = Total("sum", "int(ratio IS NOT NULL)", whole_group=True)
    # Spark's built-in median would collect all of an athlete's ratios in one aggregation buffer.
    ranked = running(
        sessions.selectExpr(
            "athlete_id", "src_order", "speed_kmh", f"{ratio_expr} AS ratio"
        ),
        ["athlete_id"],
        ["ratio DESC", "src_order"],
        {"above": ROWS_BEFORE, "measured": ratio_count},
    )
    athlete_stats = aggregate_by(
        ranked,
        ["athlete_id"],
        n_measured="count(ratio)",
        median_ratio="avg(IF(above IN ((measured - 1) DIV 2, measured DIV 2), ratio, NULL))",
        converted=f"avg(speed_kmh) < {MIN_MEAN_KMH}",
    )
    unit_expr = """CASE
        WHEN median_ratio BETWEEN 0.9 AND 1.1 THEN 'kmh'
        WHEN median_ratio BETWEEN 3.24 AND 3.96 THEN 'ms'
        ELSE 'unknown' END"""
    return with_columns(athlete_stats, unit=unit_expr).selectExpr(
        "athlete_id",
        "n_measured",
        "median_ratio",
        "unit",
        "converted",
        "unit = IF(converted, 'kmh', 'ms') AS wrong_guess",
    )


def speed_trends(sessions: DataFrame, as_of: date) -> DataFrame:
    """Fit a linear regression of speed on time per athlete and type with enough distinct dates."""
    points = with_columns(
        sessions.filter(f"{_HAS_MOVEMENT} AND {is_in('activity_type', TREND_TYPES)}"),
        kmh=IMPLIED_KMH,
        years=f"datediff(activity_date, {literal(as_of)}) / 365.25D",
    )
    regressions = aggregate_by(
        points,
        ["athlete_id", "activity_type"],
        dates="count(DISTINCT activity_date)",
        sessions="count(*)",
        mean_kmh="avg(kmh)",
        kmh_per_year="regr_slope(kmh, years)",
        kmh_at_as_of="regr_intercept(kmh, years)",
    )
    trends = regressions.filter(f"dates >= {MIN_TREND_DATES}").drop("dates")
    return with_columns(
        trends, kmh_per_year=f"IF(abs(kmh_per_year) < {_EPSILON}, 0D, kmh_per_year)"
    )
