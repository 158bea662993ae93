"""Business rules for yearly and all-time reports, using cases small enough to verify by hand."""

from __future__ import annotations

from datetime import date

import pytest

from paceline.operators import (
    duplicates,
    gear,
    population,
    totals,
)
from paceline.operators.cleaning import get_classified_sessions
from tests.support.rows import at, make_log_df, session, values

AS_OF = date(2025, 8, 1)


def make_sessions_df(spark, *rows):
    return get_classified_sessions(make_log_df(spark, *rows))


def make_sessions_on_days(spark, *days):
    return make_sessions_df(spark, *map(session, days))


def test_year_to_date_baseline_applies_only_to_current_year(spark):
    sessions_df = make_sessions_on_days(
        spark, "2023-12-31", "2024-07-31", "2024-08-01", "2025-12-01"
    )
    comparison_df = totals.year_over_year(sessions_df, AS_OF).filter(
        "measure = 'sessions'"
    )
    actual = values(comparison_df, "total", "baseline", "direction", by="year")
    assert actual == [(1, 0, "up"), (2, 1, "up"), (1, 1, "up")]


def test_baseline_is_zero_when_previous_year_is_missing(spark):
    sessions_df = make_sessions_on_days(spark, "2018-05-01", "2021-05-01")
    assert set(
        values(totals.year_over_year(sessions_df, AS_OF), "baseline", by="year")
    ) == {0}
    monthly_df = totals.monthly_year_over_year(sessions_df)
    assert values(monthly_df, "previous_sessions", by="year") == [0] * 72


def test_floating_point_error_is_not_reported_as_decrease(spark):
    distances = [("2020-01-01", 0.1), ("2020-01-02", 0.2), ("2021-01-01", 0.3)]
    sessions_df = make_sessions_df(
        spark, *(session(day, distance_km=km) for day, km in distances)
    )
    labels_df = totals.format_headline_labels(sessions_df, AS_OF).filter(
        "measure = 'distance_km'"
    )
    assert values(labels_df, "diff_label", by="year") == ["▲ 0.3 km", "▲ 0.0 km"]


def test_category_summary_returns_null_for_inapplicable_metrics(spark):
    sessions_df = make_sessions_df(
        spark,
        session(kind="Tennis", distance_km=2, moving_s=3600, heart_rate=0),
        session(distance_km=9, moving_s=7200, elevation_m=-5, heart_rate=100),
        session(heart_rate=0),
        session(),
    )
    columns = ("distance_km", "speed_kmh", "elevation_m", "heart_rate")
    summary = values(totals.category_summary(sessions_df), *columns, by="display_order")
    assert summary == [(None, None, None, None), (9, 4.5, None, 50)]


def test_gear_usage_breaks_sport_ties_alphabetically(spark):
    rows = [
        session("2020-01-01", gear="Mos"),
        session("2021-01-01", "Fietsrit", gear="Mos"),
    ]
    usage_df = gear.gear_usage(make_sessions_df(spark, *rows))
    assert values(usage_df, "usage_label", by="period") == [
        "Gelopen",
        "Gereden",
        "Gereden",
    ]


def test_single_session_can_cross_multiple_milestones(spark):
    rows = [session(gear="Mos", distance_km=km) for km in (499.9, 0.1, 1200, 1)]
    milestones_df = gear.gear_milestones(make_sessions_df(spark, *rows))
    assert values(milestones_df, "milestone_km", "sessions_so_far") == [
        (500, 2),
        (1500, 3),
    ]


def test_odometer_does_not_accumulate_rounding_error(spark):
    sessions_df = spark.range(1, 625_001).selectExpr(
        "1 AS athlete_id",
        "id AS src_order",
        "TIMESTAMP_NTZ '2024-06-05 07:30:00' AS started_at",
        "'Mos' AS gear",
        "40.2632D AS distance_km",
    )
    last_milestone = values(
        gear.gear_milestones(sessions_df), "sessions_so_far", "odometer_km"
    )[-1]
    assert last_milestone == (625_000, 25_164_500)


def test_leaderboard_ties_share_rank_and_previous_rank_can_exceed_top_n(strained_spark):
    distances = {2023: [1, 9, 9, 7], 2024: [8, 8, 2, 0]}
    rows = [
        session(f"{year}-05-01", athlete_id=athlete, distance_km=km)
        for year in distances
        for athlete, km in enumerate(distances[year])
    ]
    leaderboard_df = population.build_yearly_leaderboard(
        make_sessions_df(strained_spark, *rows), places=2
    )
    actual = values(
        leaderboard_df.filter("year = 2024"), "place", "previous_place", by="athlete_id"
    )
    assert actual == [(1, 4), (1, 1)]


def test_overlaps_merge_transitively_and_exclude_adjacent_sessions(spark):
    intervals = [("10:00", 7200), ("10:10", 60), ("11:59", 119.5), ("12:01", 600)]
    log_df = make_log_df(
        spark,
        *(
            session(f"2024-06-05 {time}", moving_s=duration)
            for time, duration in intervals
        ),
    )
    [overlap] = duplicates.overlapping_sessions(log_df).collect()
    assert tuple(overlap) == (
        1,
        at("2024-06-05 10:00"),
        at("2024-06-05 12:01"),
        3,
        1,
        120,
    )


def test_deduplicate_keeps_most_complete_record(spark):
    log_df = make_log_df(
        spark,
        session(None, activity_id=7, calories=900),
        session(activity_id=7),
        session(activity_id=7, calories=10),
        *[session()] * 2,
        *[session(None)] * 2,
    )
    deduplicated = values(duplicates.deduplicate(log_df), "src_order", "copies")
    assert deduplicated == [(3, 3), (4, 2), (6, 1), (7, 1)]
