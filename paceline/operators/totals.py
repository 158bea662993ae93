"""Yearly totals per athlete and sport, with year-over-year comparisons.

Each operator aggregates sessions to a few rows per athlete and year in its first shuffle, then
looks up the previous year with a window over those aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from paceline.functions import labels
from paceline.functions.periods import SECONDS_PER_HOUR, day_of_year
from paceline.functions.sql import literal, literal_list
from paceline.operators.frames import with_columns, aggregate_by, sums
from paceline.rules import CATEGORIES, PADEL, RIDE, WALK

ATHLETE_YEAR_KEYS = ["athlete_id", "year"]
HOURS_EXPR = f"moving_s / {SECONDS_PER_HOUR}"
YEAR_AND_ALL_TIME_EXPR = "explode(array(string(year), 'all'))"
RECENCY_RANK_EXPR = "dense_rank() OVER (PARTITION BY athlete_id ORDER BY year DESC)"

MONTHLY_SPORTS = (RIDE, WALK, PADEL)

# The SQL expression summed for each headline measure.
_MEASURE_EXPRS = {
    "sessions": "1",
    "distance_km": "distance_km",
    "hours": "moving_s",
    "calories": "calories",
    "elevation_m": "elevation_m",
}
HEADLINE_MEASURES = tuple(_MEASURE_EXPRS)

_IS_DISTANCE_SPORT = f"category <> {literal(PADEL)}"


def active_years(sessions: DataFrame) -> DataFrame:
    """Return the years in which each athlete has a session; ``recency`` is 1 for the latest."""
    return with_columns(
        sessions.selectExpr(*ATHLETE_YEAR_KEYS).distinct(), recency=RECENCY_RANK_EXPR
    )


def yearly_totals(sessions: DataFrame) -> DataFrame:
    """Sum sessions, distance, time, calories and elevation per year in :func:`active_years`."""
    sum_exprs = sums("distance_km", "moving_s", "calories", "elevation_m")
    totals = aggregate_by(sessions, ATHLETE_YEAR_KEYS, sessions="count(*)", **sum_exprs)
    return with_columns(totals, recency=RECENCY_RANK_EXPR)


def comparison_slice(sessions: DataFrame, as_of: date) -> DataFrame:
    """Return the baseline sessions, each with the ``report_year`` it is compared against."""
    return with_columns(
        sessions.filter(_in_baseline_expr(as_of)), report_year="year + 1"
    )


def year_over_year(sessions: DataFrame, as_of: date) -> DataFrame:
    """Return the total, baseline and difference for each active year and headline measure.

    The baseline is the previous calendar year, even if it has no sessions. For the year of
    ``as_of``, the baseline ends on the same day of year. The reported year is never truncated.
    """
    return _compute_headline_metrics(sessions, as_of).drop("amount")


def format_headline_labels(sessions: DataFrame, as_of: date) -> DataFrame:
    """Format the totals and differences of :func:`year_over_year` as display labels."""
    return _compute_headline_metrics(sessions, as_of).selectExpr(
        *ATHLETE_YEAR_KEYS,
        "measure",
        f"{labels.total('measure', 'amount')} AS total_label",
        f"{labels.difference('diff', labels.unit('measure'))} AS diff_label",
    )


def category_summary(sessions: DataFrame) -> DataFrame:
    """Compute totals and means per year and sport, with null for values that reports omit.

    Padel has no distance or speed. Elevation, calories, heart rate and watts are null unless positive.
    """
    totals = aggregate_by(
        sessions,
        [*ATHLETE_YEAR_KEYS, "category"],
        sessions="count(*)",
        **sums("moving_s", "distance_km", "elevation_m", "calories"),
        heart_rate="avg(heart_rate)",
        watts="avg(watts)",
    )
    positive_only_cols = ("elevation_m", "calories", "heart_rate", "watts")
    return totals.selectExpr(
        *ATHLETE_YEAR_KEYS,
        "category",
        # Categories from user-defined rules sort after the built-in ones.
        f"int(array_position(array({literal_list(CATEGORIES)}, category), category)) AS display_order",
        "sessions",
        "moving_s",
        f"IF({_IS_DISTANCE_SPORT}, distance_km, NULL) AS distance_km",
        f"IF({_IS_DISTANCE_SPORT} AND moving_s > 0, distance_km / ({HOURS_EXPR}), NULL) AS speed_kmh",
        *(f"IF({name} > 0, {name}, NULL) AS {name}" for name in positive_only_cols),
    )


def category_year_over_year(sessions: DataFrame, as_of: date) -> DataFrame:
    """Return yearly totals per sport and their differences from the :func:`year_over_year` baseline."""
    return _aggregate_with_baseline(
        sessions, as_of, ["athlete_id", "category"]
    ).selectExpr(
        *ATHLETE_YEAR_KEYS,
        "category",
        "total.sessions",
        "total.sessions - baseline.sessions AS sessions_diff",
        f"{_display_unit_expr('total', 'hours')} AS hours",
        f"{_difference_expr('hours')} AS hours_diff",
        f"IF({_IS_DISTANCE_SPORT}, total.distance_km, NULL) AS distance_km",
        f"IF({_IS_DISTANCE_SPORT}, {_difference_expr('distance_km')}, NULL) AS distance_diff",
        "IF(total.elevation_m > 0, total.elevation_m, NULL) AS elevation_m",
        f"IF(total.elevation_m > 0, {_difference_expr('elevation_m')}, NULL) AS elevation_diff",
    )


def monthly_sessions(sessions: DataFrame) -> DataFrame:
    """Count sessions per year, sport and month, omitting empty months."""
    return aggregate_by(
        sessions, [*ATHLETE_YEAR_KEYS, "category", "month"], sessions="count(*)"
    )


def monthly_year_over_year(sessions: DataFrame) -> DataFrame:
    """Compare each active year's main-sport session counts with the prior year, for all 12 months."""
    # At most 48 rows per year remain, so one shuffle by athlete serves the aggregation and window.
    yearly_counts = aggregate_by(
        monthly_sessions(sessions).repartition("athlete_id"),
        ATHLETE_YEAR_KEYS,
        counts="map_from_entries(collect_list(struct(struct(month, category), sessions)))",
    )
    with_previous = with_columns(
        yearly_counts, earlier=f"first(counts) {_previous_year_window(['athlete_id'])}"
    )
    by_sport = with_columns(
        with_previous, category=f"explode(array({literal_list(MONTHLY_SPORTS)}))"
    )
    map_key = "struct(month, category)"
    return with_columns(by_sport, month="explode(sequence(1, 12))").selectExpr(
        *ATHLETE_YEAR_KEYS,
        "category",
        "month",
        f"{labels.month('month')} AS month_label",
        f"coalesce(try_element_at(counts, {map_key}), 0) AS sessions",
        f"coalesce(try_element_at(earlier, {map_key}), 0) AS previous_sessions",
    )


def _compute_headline_metrics(sessions: DataFrame, as_of: date) -> DataFrame:
    """Compute the :func:`year_over_year` rows, with each total's unconverted sum in ``amount``."""
    measure_structs = ", ".join(f"""named_struct(
            'measure', '{measure}',
            'amount', double(total.{measure}),
            'total', {_display_unit_expr("total", measure)},
            'baseline', {_display_unit_expr("baseline", measure)},
            'diff', {_difference_expr(measure)})""" for measure in HEADLINE_MEASURES)
    with_baseline = _aggregate_with_baseline(sessions, as_of, ["athlete_id"])
    unpivoted = with_baseline.selectExpr(
        *ATHLETE_YEAR_KEYS, f"inline(array({measure_structs}))"
    )
    return with_columns(unpivoted, direction="IF(diff >= 0, 'up', 'down')")


def _aggregate_with_baseline(
    sessions: DataFrame, as_of: date, keys: Sequence[str]
) -> DataFrame:
    """Sum every measure per key and year into the ``total`` and ``baseline`` structs."""

    def build_measure_struct(agg_template: str) -> str:
        fields = (
            f"{agg_template.format(measure=measure, value=value)} AS {measure}"
            for measure, value in _MEASURE_EXPRS.items()
        )
        return f"struct({', '.join(fields)})"

    yearly_totals = aggregate_by(
        sessions,
        [*keys, "year"],
        total=build_measure_struct("sum({value})"),
        to_date=build_measure_struct(
            f"sum(IF({_in_baseline_expr(as_of)}, {{value}}, 0))"
        ),
    )
    baseline_expr = build_measure_struct(
        f"coalesce(sum(to_date.{{measure}}) {_previous_year_window(keys)}, 0)"
    )
    return with_columns(yearly_totals, baseline=baseline_expr)


def _in_baseline_expr(as_of: date) -> str:
    return f"year + 1 <> {as_of.year} OR day_of_year <= {day_of_year(as_of)}"


def _previous_year_window(keys: Sequence[str]) -> str:
    """Return a window over only the previous calendar year; ``lag`` would skip over gap years."""
    frame = "RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    return f"OVER (PARTITION BY {', '.join(keys)} ORDER BY year {frame})"


def _display_unit_expr(struct_col: str, measure: str) -> str:
    sum_expr = f"double({struct_col}.{measure})"
    return f"{sum_expr} / {SECONDS_PER_HOUR}" if measure == "hours" else sum_expr


def _difference_expr(measure: str) -> str:
    # Round so that floating-point summation error does not turn "no change" into "down".
    return f"round({_display_unit_expr('total', measure)} - {_display_unit_expr('baseline', measure)}, 6)"
