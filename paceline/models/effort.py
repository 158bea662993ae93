"""Impute calories and power for sessions where they were not measured.

Both scale multiplicatively with speed and heart rate, so the regression uses a log target. Body
weight and equipment are not recorded; each athlete's mean training residual is a proxy for them.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from paceline.functions.periods import SECONDS_PER_HOUR
from paceline.functions.sports import IMPLIED_KMH
from paceline.functions.sql import literal, map_lookup, is_in
from paceline.models.fitting import clamp, fit_linear, quantize, time_split_expr
from paceline.operators.frames import with_columns, aggregate_by
from paceline.operators.skew import add_athlete_sums
from paceline.rules import RIDE_TYPES, SESSION_TYPES
from paceline.sources.scratch import materialize

# Fallback estimates for when there is no usable training data. They also center the clamp range.
_TYPICAL_KCAL_PER_HOUR = 450
_TYPICAL_WATTS = 170

# Shrink each athlete's adjustment as if they had this many extra sessions with zero residual.
_PRIOR_SESSIONS = 3
_MAX_FACTOR = 20

# Heart rate rounded to whole beats per minute, or 0 if missing or implausible.
_HEART_RATE_EXPR = "IF(heart_rate BETWEEN 40 AND 220, rint(heart_rate), 0)"
_HEART_RATE_FEATURES = ("pulse > 0", "IF(pulse > 0, ln(pulse / 125), 0)")


def estimate_calories(sessions: DataFrame, cutoff_date: date) -> DataFrame:
    """Return ``predicted_kcal`` per timed session, imputing unknown calories in ``filled_kcal``."""
    timed_sessions = with_columns(
        sessions.filter("moving_s > 0"),
        split=time_split_expr("calories > 0", cutoff_date),
        hours=f"moving_s / {SECONDS_PER_HOUR}",
    )
    sport_ids = {
        name.lower(): sport_id for sport_id, name in enumerate(SESSION_TYPES, start=1)
    }
    inputs = {
        "sport": map_lookup("lower(trim(activity_type))", sport_ids, "0"),
        "pace": quantize(f"log1p({IMPLIED_KMH})", 0, 4, 0.05),
        "pulse": _HEART_RATE_EXPR,
    }
    sport_indicators = [f"sport = {sport_id}" for sport_id in sport_ids.values()]
    pace_interactions = [f"IF({is_sport}, pace, 0)" for is_sport in sport_indicators]
    features = [*sport_indicators, *pace_interactions, "pace", *_HEART_RATE_FEATURES]
    kcal_per_hour = "try_divide(calories, hours)"
    hourly_estimates = _fit_and_predict(
        timed_sessions, inputs, features, kcal_per_hour, _TYPICAL_KCAL_PER_HOUR
    )
    return with_columns(
        hourly_estimates, predicted_kcal=clamp("estimate * hours", 1e-3, 1e9)
    ).selectExpr(
        "athlete_id",
        "src_order",
        "split",
        "predicted_kcal",
        "IF(split = 'unknown', predicted_kcal, calories) AS filled_kcal",
    )


def estimate_watts(sessions: DataFrame, cutoff_date: date) -> DataFrame:
    """Return ``predicted_watts`` for every ride with a positive distance and moving time."""
    is_ride = is_in("activity_type", RIDE_TYPES)
    rides = with_columns(
        sessions.filter(f"distance_km > 0 AND moving_s > 0 AND {is_ride}"),
        split=time_split_expr("watts > 0", cutoff_date),
    )
    inputs = {
        "outdoors": f"int(activity_type = {literal(RIDE_TYPES[0])})",
        "pace": quantize(f"ln({IMPLIED_KMH} / 25)", -1.5, 1, 0.025),
        "climb": quantize("try_divide(elevation_m, moving_s)", 0, 0.5, 0.01),
        "pulse": _HEART_RATE_EXPR,
    }
    ride_features = [
        "pace",
        "pace * pace",
        "climb",
        "climb * pace",
        "outdoors",
        "outdoors * pace",
    ]
    return _fit_and_predict(
        rides, inputs, [*ride_features, *_HEART_RATE_FEATURES], "watts", _TYPICAL_WATTS
    ).selectExpr(
        "athlete_id", "src_order", "split", "watts", "estimate AS predicted_watts"
    )


def _fit_and_predict(
    df: DataFrame,
    inputs: Mapping[str, str],
    features: Sequence[str],
    target: str,
    baseline: float,
) -> DataFrame:
    """Fit a model on the ``train`` split and add a positive ``estimate`` of ``target`` to each row.

    ``features`` are SQL expressions over the ``inputs``, each of which has low cardinality.
    """
    log_baseline = math.log(baseline)
    max_deviation = math.log(_MAX_FACTOR)

    def clamp_log_value(log_value: str) -> str:
        return clamp(
            log_value, log_baseline - max_deviation, log_baseline + max_deviation
        )

    df = with_columns(
        df,
        **inputs,
        known=f"IF(split = 'train', {clamp_log_value(f'ln({target})')}, NULL)",
    )
    train_groups = aggregate_by(
        df.filter("split = 'train'"), list(inputs), mean="avg(known)", n="count(*)"
    )
    global_prediction = fit_linear(
        materialize(train_groups),
        features,
        "mean",
        fallback=literal(log_baseline),
        weight="n",
    )
    with_residuals = add_athlete_sums(
        with_columns(df, general=global_prediction),
        errors="known - general",
        examples="int(known IS NOT NULL)",
    )
    # Leave-one-out: exclude a training row's own residual to avoid target leakage.
    loo_residual_sum = "coalesce(errors, 0) - coalesce(known - general, 0)"
    loo_count = "examples - int(known IS NOT NULL)"
    athlete_prediction = (
        f"general + ({loo_residual_sum}) / ({loo_count} + {_PRIOR_SESSIONS})"
    )
    return with_columns(
        with_residuals, estimate=f"exp({clamp_log_value(athlete_prediction)})"
    )
