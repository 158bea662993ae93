"""Jobs that publish the yearly and all-time reports, and summaries built from their output."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from paceline.functions.sql import literal
from paceline.operators import (
    cleaning,
    gear,
    habits,
    progress,
    records,
    streaks,
    totals,
)
from paceline.operators.frames import with_columns, aggregate_by
from paceline.operators.report_history import build_report_history
from paceline.plans.clean import load_csv_logs, read_cleaned
from paceline.rules import DEFAULT_RULES, RIDE, WALK, Rules
from paceline.session import compute_once
from paceline.sources.scratch import materialize
from paceline.sources.store import TableSource, Version, publish
from paceline.sources.tables import ACTIVITIES

REPORT_HISTORY = "report_history"

_REPORTED_COLUMNS = [
    *(
        name
        for name in ACTIVITIES.columns
        if name not in ("activity_id", "activity_type")
    ),
    "category",
]

# Personal bests shown on a career card: output column -> (sport, measure).
_CAREER_RECORDS = {
    "longest_ride_km": (RIDE, "distance_km"),
    "longest_ride_s": (RIDE, "moving_s"),
    "fastest_ride_kmh": (RIDE, "speed_kmh"),
    "longest_walk_km": (WALK, "distance_km"),
    "longest_walk_s": (WALK, "moving_s"),
}


def build_report_tables(
    cleaned_df: DataFrame, as_of: date, rules: Rules = DEFAULT_RULES
) -> dict[str, TableSource]:
    """Map each report table name to a callable that builds it from stored, cleaned sessions."""
    sessions = _with_calendar(cleaned_df, rules)
    get_runs = compute_once(
        lambda: materialize(streaks.summarise_runs(streaks.streak_runs(sessions)))
    )
    return {
        "year_over_year": partial(totals.year_over_year, sessions, as_of),
        "category_summary": partial(totals.category_summary, sessions),
        "category_year_over_year": partial(
            totals.category_year_over_year, sessions, as_of
        ),
        "monthly_year_over_year": partial(totals.monthly_year_over_year, sessions),
        "cumulative_distance": partial(progress.cumulative_distance, sessions, as_of),
        "weekday_hour_matrix": partial(habits.weekday_hour_matrix, sessions),
        "gear_usage": partial(gear.gear_usage, sessions),
        "gear_year_vs_lifetime": partial(gear.gear_year_vs_lifetime, sessions),
        "personal_records": partial(records.personal_records, sessions),
        "logbook": partial(records.logbook, sessions),
        "longest_streaks": lambda: streaks.longest_of(get_runs()),
        "current_streaks": lambda: streaks.current_of(get_runs(), as_of, rules),
    }


def yearly_report(
    spark: SparkSession,
    log: str,
    output: str,
    as_of: date,
    rules: Rules = DEFAULT_RULES,
) -> Version:
    """Publish all tables from :func:`build_report_tables` for the stored log as of ``as_of``.

    If ``log`` is the output of the cleaning job, its sessions are not cleaned again.
    """
    if (cleaned_df := read_cleaned(spark, log)) is None:
        cleaned_df = _clean_and_materialize(ACTIVITIES.read(spark, log), rules)
    tables = build_report_tables(cleaned_df, as_of, rules)
    with publish(spark, output) as draft:
        draft.replace_all(tables)
        draft.marks["as_of"] = as_of.isoformat()
    return draft


def csv_report(
    spark: SparkSession,
    logs: Sequence[str],
    output: str,
    as_of: date,
    rules: Rules = DEFAULT_RULES,
) -> Version:
    """Publish the :func:`yearly_report` tables for CSV logs, plus rejected files and undated rows."""
    log, reject_tables = load_csv_logs(spark, logs, rules)
    with publish(spark, output) as draft:
        draft.replace_all(
            {
                **build_report_tables(_clean_and_materialize(log, rules), as_of, rules),
                **reject_tables,
            }
        )
        draft.marks["as_of"] = as_of.isoformat()
    return draft


def career_report(
    spark: SparkSession, log: str, output: str, rules: Rules = DEFAULT_RULES
) -> Version:
    """Publish each athlete's active years, lifetime gear totals and all-time records.

    If ``log`` is the output of the cleaning job, its sessions are not cleaned again.
    """
    if (cleaned_df := read_cleaned(spark, log)) is None:
        sessions = cleaning.get_classified_sessions(ACTIVITIES.read(spark, log), rules)
        personal_bests = records.personal_records(
            sessions, cleaning.get_speed_conversions(sessions, rules)
        )
    else:
        sessions = _with_calendar(cleaned_df, rules)
        personal_bests = records.personal_records(sessions)
    with publish(spark, output) as draft:
        draft.replace_all(
            {
                "active_years": totals.active_years(sessions),
                "gear_usage": gear.gear_usage(sessions).filter("period = 'all'"),
                "personal_records": personal_bests.filter("period = 'all'"),
            }
        )
    return draft


def replay_report_history(
    spark: SparkSession,
    log: str,
    output: str,
    as_of: date,
    rules: Rules = DEFAULT_RULES,
) -> Version:
    """Publish the report's point-in-time summary metrics and streaks for each past day."""
    history = build_report_history(
        cleaning.get_dated_sessions(ACTIVITIES.read(spark, log), rules), as_of, rules
    )
    with publish(spark, output) as draft:
        draft.replace(REPORT_HISTORY, history)
    return draft


def build_report_digest(report: Version, as_of: date) -> DataFrame:
    """Return one row per athlete and year with key metrics from a published report's tables."""
    is_weekly = "grain = 'week'"

    def pivot_expr(measure: str, column: str) -> str:
        return f"max(IF(measure = '{measure}', {column}, NULL))"

    agg_exprs_by_table = {
        "year_over_year": {
            "sessions": f"bigint({pivot_expr('sessions', 'total')})",
            "distance_km": pivot_expr("distance_km", "total"),
            "hours": pivot_expr("hours", "total"),
            "sessions_diff": f"bigint({pivot_expr('sessions', 'diff')})",
            "distance_diff": pivot_expr("distance_km", "diff"),
        },
        "category_summary": {"categories": "count(*)"},
        "monthly_year_over_year": {"monthly_sessions": "sum(sessions)"},
        "cumulative_distance": {
            "curve_km": "max_by(cumulative_km, IF(cumulative_km IS NULL, NULL, day_of_year))"
        },
        "weekday_hour_matrix": {
            "busiest_cell": f"max(greatest({', '.join(habits.WEEKDAY_COLUMNS)}))"
        },
        "gear_year_vs_lifetime": {"gears": "count(*)"},
        "personal_records": {"records": "count(*)"},
        "logbook": {"log_rows": "count(*)"},
        "longest_streaks": {
            "longest_week_streak": f"max(IF({is_weekly}, run_length, NULL))"
        },
        "current_streaks": {
            "current_week_streak": f"max(IF({is_weekly}, current_streak, NULL))"
        },
    }
    # Derive the year for tables without a year column. Streaks are assigned to the as_of year.
    year_exprs = {
        "personal_records": "try_cast(nullif(period, 'all') AS INT)",
        "longest_streaks": str(as_of.year),
        "current_streaks": str(as_of.year),
    }
    aggregates = [
        aggregate_by(
            with_columns(report.read(name), year=year_exprs.get(name, "year")),
            totals.ATHLETE_YEAR_KEYS,
            **agg_exprs,
        )
        for name, agg_exprs in agg_exprs_by_table.items()
    ]
    digest = _join_aggregates(aggregates, totals.ATHLETE_YEAR_KEYS)
    return digest.fillna(0, ["gears", "records"])


def build_career_cards(report: Version) -> DataFrame:
    """Return one summary row per athlete from a published :func:`career_report`."""
    year_stats = aggregate_by(
        report.read("active_years"),
        ["athlete_id"],
        first_year="min(year)",
        last_year="max(year)",
        active_years="count(*)",
    )
    gear_stats = aggregate_by(
        report.read("gear_usage"),
        ["athlete_id"],
        gears="count(*)",
        gear_km="sum(distance_km)",
        first_gear="min_by(gear, list_no)",
    )
    record_exprs = {
        name: f"max(IF(category = {literal(sport)} AND measure = '{measure}', value, NULL))"
        for name, (sport, measure) in _CAREER_RECORDS.items()
    }
    personal_bests = aggregate_by(
        report.read("personal_records"), ["athlete_id"], **record_exprs
    )
    return _join_aggregates(
        [year_stats, gear_stats, personal_bests], ["athlete_id"]
    ).fillna(0, ["gears", "gear_km"])


def _clean_and_materialize(log: DataFrame, rules: Rules) -> DataFrame:
    """Clean and materialize the log.

    Cleaning also co-locates each athlete's sessions, which benefits downstream aggregations.
    """
    return materialize(
        cleaning.get_cleaned_sessions(log, rules).selectExpr(*_REPORTED_COLUMNS)
    )


def _with_calendar(cleaned_df: DataFrame, rules: Rules) -> DataFrame:
    return cleaning.add_calendar_fields(
        cleaned_df.selectExpr(*_REPORTED_COLUMNS), rules
    )


def _join_aggregates(
    aggregates: Sequence[DataFrame], join_keys: list[str]
) -> DataFrame:
    """Left-join the aggregates onto the first one. They are already partitioned by the join keys."""
    return reduce(
        lambda left, right: left.join(right.hint("shuffle_hash"), join_keys, "left"),
        aggregates,
    )
