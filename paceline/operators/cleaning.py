"""Clean the stored log into dated, classified and normalised sessions for reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame

from paceline.functions import sports
from paceline.functions.periods import week_start
from paceline.functions.sql import literal
from paceline.operators.frames import with_columns, aggregate_by
from paceline.operators.skew import add_athlete_sums
from paceline.rules import DEFAULT_RULES, KMH_PER_MS, Rules

# Measures whose nulls are filled with 0. Heart rate and watts stay null.
ZERO_FILL_COLUMNS = ("distance_km", "elevation_m", "moving_s", "speed_kmh", "calories")

# If an athlete's mean stored speed is below this threshold, their speeds are assumed to be in m/s.
MIN_MEAN_KMH = 10


def drop_undated(log: DataFrame) -> DataFrame:
    """Drop rows with a null start time."""
    return log.filter("started_at IS NOT NULL")


def undated(log: DataFrame) -> DataFrame:
    """Return rows with a null start time, the complement of :func:`drop_undated`."""
    return log.filter("started_at IS NULL")


def fill_missing_measures(log: DataFrame) -> DataFrame:
    """Fill null distance, elevation, moving time, speed and calories with 0."""
    return with_columns(
        log, **{measure: f"coalesce({measure}, 0D)" for measure in ZERO_FILL_COLUMNS}
    )


def add_calendar_fields(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the calendar fields that reports group by. ``weekday`` is 0 for Monday."""
    date_expr = "CAST(started_at AS DATE)"
    return log.selectExpr(
        "*",
        f"{date_expr} AS activity_date",
        f"year({date_expr}) AS year",
        f"month({date_expr}) AS month",
        f"dayofyear({date_expr}) AS day_of_year",
        "hour(started_at) AS hour",
        f"weekday({date_expr}) AS weekday",
        f"{week_start(date_expr, rules.first_weekday)} AS week_start",
    )


def classify_sessions(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``category`` by matching keyword rules against the session's type and name."""
    return with_columns(
        log,
        category=sports.category("activity_type", "activity_name", rules.categories),
    )


def clean_gear(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Trim gear names, apply aliases and convert blank values to null."""
    normalized = with_columns(
        log, gear=sports.normalise_gear_name("gear", rules.gear_aliases)
    )
    return with_columns(normalized, gear="nullif(gear, '')")


def override_gear(sessions: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Apply gear overrides to classified sessions and flag matching rows as ``overridden``."""
    override = sports.gear_by_date("category", "started_at", rules.gear_overrides)
    return with_columns(
        sessions,
        gear=f"coalesce({override}, gear)",
        overridden=f"{override} IS NOT NULL",
    )


def normalize_speed(sessions: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Convert speeds to km/h and flag the affected rows as ``converted``.

    With the unit ``auto``, add the athlete's ``mean_speed`` and infer the unit from it. This
    heuristic also converts the speeds of slow athletes that were already in km/h.
    """
    if rules.speed_unit == "auto":
        with_sums = add_athlete_sums(sessions, _speeds="speed_kmh", _rows="1")
        sessions = with_columns(with_sums, mean_speed="_speeds / _rows").drop(
            "_speeds", "_rows"
        )
        needs_conversion = f"mean_speed < {MIN_MEAN_KMH}"
    else:
        needs_conversion = literal(rules.speed_unit == "ms")
    speed_expr = f"IF({needs_conversion}, speed_kmh * {KMH_PER_MS}, speed_kmh)"
    return with_columns(sessions, converted=needs_conversion, speed_kmh=speed_expr)


def get_speed_conversions(
    sessions: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return a ``converted`` flag per athlete: whether :func:`normalize_speed` converts speeds."""
    is_slow = f"sum(speed_kmh) / count(*) < {MIN_MEAN_KMH}"
    needs_conversion = (
        is_slow if rules.speed_unit == "auto" else literal(rules.speed_unit == "ms")
    )
    return aggregate_by(sessions, ["athlete_id"], converted=needs_conversion)


def assign_zones(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the heart-rate ``zone``."""
    bounds = [literal(bound) for bound in rules.zone_bounds]
    return with_columns(log, zone=sports.heart_rate_zone("heart_rate", bounds))


def get_dated_sessions(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Drop undated rows, fill missing measures and add calendar fields."""
    return add_calendar_fields(fill_missing_measures(drop_undated(log)), rules)


def get_classified_sessions(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return :func:`get_dated_sessions` with category and cleaned gear.

    This covers every cleaning step that does not require a shuffle.
    """
    return _add_category_and_gear(get_dated_sessions(log, rules), rules)


def get_cleaned_sessions(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return :func:`get_classified_sessions` with speeds normalised to km/h."""
    # Normalise speeds first to keep the derived columns out of the shuffle.
    normalized = normalize_speed(fill_missing_measures(drop_undated(log)), rules)
    return _add_category_and_gear(add_calendar_fields(normalized, rules), rules)


def _add_category_and_gear(sessions: DataFrame, rules: Rules) -> DataFrame:
    return override_gear(clean_gear(classify_sessions(sessions, rules), rules), rules)
