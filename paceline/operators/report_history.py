"""Daily point-in-time snapshots of the headline metrics and streaks in each athlete's report.

Totals only change on a day with a session, or on the same day of year one year later. Running
totals are computed over those days only, and the other days are forward-filled after the last
shuffle. Each athlete's window partition is bounded by the number of calendar days.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from paceline.functions.periods import SECONDS_PER_HOUR, week_start
from paceline.functions.sql import literal
from paceline.operators.frames import with_columns, aggregate_by, sums
from paceline.rules import DEFAULT_RULES, Rules

_MEASURES = ("sessions", "distance_km", "moving_s", "calories", "elevation_m")
# Maps each grain to its period column and period length in days.
_GRAINS = {"day": ("activity_date", 1), "week": ("week_start", 7)}
_CUMULATIVE_WINDOW = "OVER (PARTITION BY athlete_id ORDER BY activity_date)"
_YEAR_TO_DATE_WINDOW = "OVER (PARTITION BY athlete_id, year ORDER BY day_of_year)"


def build_report_history(
    sessions: DataFrame, as_of: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per athlete and ``report_date``, from each year's first session to ``as_of``.

    Each row has the year-to-date totals, the previous year's ``base_`` totals up to the same day of
    year, and the current and record streaks. Sessions after ``report_date`` do not affect it.
    """
    daily_totals = aggregate_by(
        sessions.filter(f"activity_date <= {literal(as_of)}"),
        ["athlete_id", "activity_date", "week_start"],
        sessions="count(*)",
        **sums(*_MEASURES[1:]),
    )
    changes = with_columns(
        _add_streaks(daily_totals),
        is_base="explode(array(false, true))",
        day_of_year="dayofyear(activity_date)",
    )
    aggregates = {name: f"sum(IF(is_base, 0, {name}))" for name in _MEASURES}
    aggregates |= {f"base_{name}": f"sum(IF(is_base, {name}, 0))" for name in _MEASURES}
    deltas = aggregate_by(
        with_columns(changes, year="year(activity_date) + int(is_base)"),
        ["athlete_id", "year", "day_of_year"],
        streaks="max(IF(is_base, NULL, streaks))",
        **aggregates,
    )
    last_day = f"dayofyear(least(make_date(year, 12, 31), {literal(as_of)}))"
    running_totals = with_columns(
        deltas,
        streaks=f"last(streaks) IGNORE NULLS {_YEAR_TO_DATE_WINDOW}",
        lasts_to=f"least(lead(day_of_year) {_YEAR_TO_DATE_WINDOW} - 1, {last_day})",
        **{name: f"sum({name}) {_YEAR_TO_DATE_WINDOW}" for name in aggregates},
    ).filter("sessions > 0 AND day_of_year <= lasts_to")
    snapshots = with_columns(
        with_columns(
            running_totals, day_of_year="explode(sequence(day_of_year, lasts_to))"
        ),
        report_date="date_add(make_date(year, 1, 1), day_of_year - 1)",
    )

    def to_output_expr(name: str) -> str:
        alias = name.replace("moving_s", "hours")
        return name if name == alias else f"{name} / {SECONDS_PER_HOUR} AS {alias}"

    lapsed_streak = (
        "streaks.day_run - 1" if rules.lapsed_day_streak == "minus_one" else "0"
    )
    week_gap_days = f"datediff({week_start('report_date', rules.first_weekday)}, streaks.week_start)"
    return snapshots.selectExpr(
        "athlete_id",
        "report_date",
        *map(to_output_expr, aggregates),
        f"IF(report_date <= streaks.activity_date + 1, streaks.day_run, {lapsed_streak}) AS day_streak",
        f"IF({week_gap_days} <= 7, streaks.week_run, 0) AS week_streak",
        "streaks.record_day_streak",
        "streaks.record_week_streak",
    )


def _add_streaks(daily_totals: DataFrame) -> DataFrame:
    """Add a ``streaks`` struct with the current and longest streaks as of each active day."""
    starts, lengths, longest = {}, {}, {}
    for grain, (period, period_days) in _GRAINS.items():
        is_consecutive = (
            f"datediff({period}, lag({period}) {_CUMULATIVE_WINDOW}) <= {period_days}"
        )
        starts[f"{grain}_opened"] = f"IF({is_consecutive}, NULL, {period})"
        lengths[f"{grain}_run"] = (
            f"datediff({period}, max({grain}_opened) {_CUMULATIVE_WINDOW}) DIV {period_days} + 1"
        )
        longest[f"record_{grain}_streak"] = f"max({grain}_run) {_CUMULATIVE_WINDOW}"
    with_streaks = with_columns(
        with_columns(with_columns(daily_totals, **starts), **lengths), **longest
    )
    return with_columns(
        with_streaks,
        streaks=f"struct(activity_date, week_start, {', '.join(lengths | longest)})",
    )
