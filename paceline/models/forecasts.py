"""Per-athlete forecasts, trained on snapshots taken at earlier cut-off dates."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from paceline.functions.periods import day_of_year
from paceline.functions.sql import case_when, literal
from paceline.models.fitting import fit_linear, fit_logistic
from paceline.operators.frames import with_columns, aggregate_by
from paceline.operators.progress import LAST_DAY
from paceline.operators.totals import ATHLETE_YEAR_KEYS
from paceline.sources.scratch import materialize

LOOKBACK_DAYS = 180
HORIZON_DAYS = 60

# Days added to an athlete's active span, so that session frequency is defined for a single session.
_SPAN_PADDING = 14
# The probability that an athlete is still active decays by a factor of e per five missed sessions.
_PATIENCE = 5


def predict_dropout_risk(sessions: DataFrame, cut_off: date) -> DataFrame:
    """Predict the ``risk`` of 60 inactive days after ``cut_off`` for recently active athletes.

    Covers athletes active in the 180 days up to ``cut_off``. The model is trained on earlier
    cut-offs at 60-day intervals over the full history, whose labels were known by ``cut_off``.
    The returned ``dropped_out`` is the actual outcome and does not affect the prediction.
    """
    examples = materialize(_build_dropout_examples(sessions, cut_off))
    missed_sessions = f"days_idle * recent_days / (active_span + {_SPAN_PADDING})"
    risk_expr = fit_logistic(
        examples.filter("days_back > 0"),
        [
            "log1p(days_idle)",
            "days_idle / 30",
            "ln(recent_days)",
            f"log1p({missed_sessions})",
        ],
        "dropped_out",
        fallback=f"1 - exp(-{missed_sessions} / {_PATIENCE})",
    )
    return examples.filter("days_back = 0").selectExpr(
        "athlete_id",
        "recent_sessions",
        "days_idle",
        "dropped_out",
        f"{risk_expr} AS risk",
    )


def forecast_year_end_distance(
    sessions: DataFrame, as_of: date, years: Sequence[int] = ()
) -> DataFrame:
    """Forecast each athlete's annual distance from sessions up to the day of year of ``as_of``.

    ``years`` defaults to the year of ``as_of`` and the previous year, whose ``actual_km`` serves
    as a backtest. Each year has its own model, trained on the preceding years.
    """
    years = years or (as_of.year - 1, as_of.year)
    as_of_day = day_of_year(as_of)
    days_left = LAST_DAY - as_of_day
    is_to_date = f"day_of_year <= {as_of_day}"
    yearly_stats = aggregate_by(
        sessions.filter(f"year <= {max(years)}"),
        ATHLETE_YEAR_KEYS,
        sessions=f"count_if({is_to_date})",
        first_day=f"min(IF({is_to_date}, day_of_year, NULL))",
        last_day=f"max(IF({is_to_date}, day_of_year, NULL))",
        to_date_km=f"sum(IF({is_to_date}, distance_km, 0))",
        quarter_km=f"sum(IF({is_to_date} AND day_of_year > {as_of_day - 90}, distance_km, 0))",
        year_km="sum(distance_km)",
    )
    yearly_stats = materialize(yearly_stats.filter("sessions > 0"))

    span = f"(last_day - first_day + {_SPAN_PADDING})"
    active_probability = (
        f"exp(-({as_of_day} - last_day) * sessions / {span} / {_PATIENCE})"
    )
    features = [
        f"to_date_km / {span} * {days_left} * {active_probability}",
        "quarter_km",
    ]

    def fit_remaining_distance(year: int) -> str:
        return fit_linear(
            yearly_stats.filter(f"year < {year}"),
            features,
            "year_km - to_date_km",
            fallback=f"to_date_km * {days_left} / {as_of_day}",
            # Minimise relative error so that a single club account cannot dominate the fit.
            weight="pow(abs(to_date_km) + 200, -2)",
            intercept=False,
        )

    remaining_km = case_when(
        (f"year = {year}", fit_remaining_distance(year)) for year in years
    )
    return yearly_stats.filter(yearly_stats.year.isin(*years)).selectExpr(
        *ATHLETE_YEAR_KEYS,
        "to_date_km",
        f"IF(year < {as_of.year}, year_km, NULL) AS actual_km",
        f"to_date_km + greatest({remaining_km}, 0) AS forecast_km",
    )


def _build_dropout_examples(sessions: DataFrame, cut_off: date) -> DataFrame:
    """Build one example per recently active athlete and cut-off, ``days_back`` from ``cut_off``."""
    session_ages = sessions.selectExpr(
        "athlete_id", f"datediff({literal(cut_off)}, activity_date) AS age"
    )
    daily_counts = aggregate_by(
        session_ages.filter(f"age >= -{HORIZON_DAYS}"),
        ["athlete_id", "age"],
        sessions="count(*)",
    )
    # Each day is in the label window of the previous cut-off and the lookback of the next few.
    step = f"int(floor(age / {HORIZON_DAYS})) + 1"
    steps = f"sequence(greatest({step} - {LOOKBACK_DAYS // HORIZON_DAYS}, 0), {step})"
    exploded = with_columns(
        with_columns(daily_counts, step=f"explode({steps})"),
        days_back=f"step * {HORIZON_DAYS}",
    )
    relative_ages = with_columns(exploded, age="age - days_back")
    days_idle = "min(IF(age >= 0, age, NULL))"
    examples = aggregate_by(
        relative_ages,
        ["athlete_id", "days_back"],
        recent_sessions="sum(IF(age >= 0, sessions, 0))",
        recent_days="count_if(age >= 0)",
        days_idle=days_idle,
        active_span=f"max(age) - {days_idle}",
        dropped_out="min(age) >= 0",
    )
    return examples.filter("recent_days > 0")
