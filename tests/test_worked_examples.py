"""Test catalog queries on small synthetic datasets against hand-calculated results."""

from __future__ import annotations

import math
from datetime import date, timedelta

import pytest
from pytest import approx

from paceline.operators.csv_records import HEADER_LINE
from paceline.queries.catalog import QUERIES
from paceline.sources.tables import (
    ACTIVITIES,
    ATHLETE_ZONES,
    CSV_FILES,
    IMPORT_ROWS,
    LANDED_FETCHES,
    PAGE_RESPONSES,
)
from tests.support.rows import (
    at,
    make_fetch_pages,
    write_input_file,
    make_landed_fetch,
    listed,
    make_page,
    session,
)

day = date.fromisoformat
TABLES = {
    "log": ACTIVITIES,
    "zones": ATHLETE_ZONES,
    "files": CSV_FILES,
    "imports": IMPORT_ROWS,
    "fetches": LANDED_FETCHES,
    "pages": PAGE_RESPONSES,
}


@pytest.fixture
def answer(spark, tmp_path):
    """Provide a runner that writes input tables and returns a query's selected columns, sorted."""

    def run_query(query_name: str, columns: str, **tables) -> list[tuple]:
        for table, rows in tables.items():
            write_input_file(tmp_path, TABLES[table], rows)
        result_df = QUERIES[query_name](spark, str(tmp_path)).select(columns.split())
        return list(map(tuple, result_df.orderBy(result_df.columns).collect()))

    return run_query


def test_year_over_year_truncates_baseline_only_for_current_year(answer):
    log = [
        session("2023-12-31", distance_km=1, moving_s=900),
        # In a leap year, day 213 is 31 July.
        session("2024-07-31", distance_km=4, moving_s=3600, elevation_m=30),
        session("2024-08-01", distance_km=6, moving_s=1800),
        session("2024-01-01", "Zwemmen", distance_km=1),
        session("2025-12-01", distance_km=3, moving_s=7200, elevation_m=-5),
        session("2025-01-01", "Padel", distance_km=9, moving_s=3600),
    ]
    columns = """year category sessions sessions_diff hours_diff
        distance_km distance_diff elevation_diff"""
    assert answer("category_year_over_year", columns, log=log) == [
        (2023, "Wandelen", 1, 1, 0.25, 1, 1, None),
        (2024, "Overig", 1, 1, 0, 1, 1, None),
        (2024, "Wandelen", 2, 1, 1.25, 10, 9, 30),
        (2025, "Padel", 1, 1, 1, None, None, None),
        (2025, "Wandelen", 1, 0, 1, 3, -1, None),
    ]
    expected_baseline = [(1, 2024), (2, 2025), (4, 2025), (5, 2026), (6, 2026)]
    assert answer("comparison_slice", "src_order report_year") == expected_baseline


def test_lifetime_gear_totals_span_all_years_per_athlete_and_case_sensitive_name(
    answer,
):
    log = [
        session("2020-01-01", gear="Lowa", distance_km=5, moving_s=3600),
        session("2024-01-01", gear=" Lowa\t", distance_km=7),
        session("2024-01-02", gear="lowa", distance_km=1),
        session("2024-01-03", gear="nan", distance_km=1),
        session(None, gear="Lowa", distance_km=100),
        session("2024-01-01", gear="Lowa", distance_km=2, athlete_id=2),
    ]
    columns = "athlete_id year gear year_km year_hours lifetime_km lifetime_hours"
    assert answer("gear_year_vs_lifetime", columns, log=log) == [
        (1, 2020, "Lowa", 5, 1, 12, 1),
        (1, 2024, "Lowa", 7, 0, 12, 1),
        (1, 2024, "lowa", 1, 0, 1, 0),
        (2, 2024, "Lowa", 2, 0, 2, 0),
    ]


def test_calorie_backlog_returns_first_80_sessions_missing_calories(answer):
    pages = make_fetch_pages(listed(1), listed(2), *map(listed, range(2, 90)))
    pages += [make_page(1, [listed(1)], athlete_id=2)]
    log = [
        session("2025-01-01 00:01", calories=50),
        session("2025-01-01 00:02", calories=0),
        session("2025-01-01 00:03", calories=50, athlete_id=2),
    ]
    rows = answer(
        "calorie_backlog",
        "queue_no src_order activity_id pending",
        pages=pages,
        log=log,
    )
    assert rows[:3] == [(1, 2, 2, 89), (2, 3, 2, 89), (3, 4, 3, 89)]
    assert rows[79:] == [(80, 81, 80, 89)]


def test_field_profile_reports_all_json_types_in_well_formed_pages(answer):
    first_page = make_page(
        1, [{"id": 1, "Map": {"id": 2}}, {"id": 1, "name": None}, {"id": "x"}]
    )
    pages = [
        first_page,
        first_page,
        make_page(2, "[{"),
        make_page(7, [{"id": 1.5, "tags": []}], 500, athlete_id=2),
    ]
    columns = "field_name json_type records athletes share is_used"
    assert answer("api_field_profile", columns, pages=pages) == [
        ("Map", "object", 1, 1, 0.25, False),
        ("id", "number", 3, 2, 0.75, True),
        ("id", "string", 1, 1, 0.25, True),
        ("name", "null", 1, 1, 0.25, True),
        ("tags", "array", 1, 1, 0.25, False),
    ]


def test_snapshot_diff_compares_first_row_per_activity_id(answer):
    def make_stored_session(activity_id, **overrides):
        defaults = {"activity_name": "Rondje", "distance_km": 5, "moving_s": 3600}
        return session(
            f"2025-01-01 00:0{activity_id}",
            activity_id=activity_id,
            **defaults | overrides,
        )

    log = [
        make_stored_session(1, distance_km=5.0000005),
        make_stored_session(1, moving_s=1),
        make_stored_session(3),
        session(),
    ]
    log += [
        make_stored_session(2, activity_name="rondje", moving_s=None),
        make_stored_session(5, athlete_id=2),
    ]
    pages = make_fetch_pages(
        listed(1), listed(2), listed(4), listed(1, name="later copy")
    )
    assert answer(
        "snapshot_changes",
        "activity_id change_type changed_fields",
        log=log,
        pages=pages,
    ) == [
        (2, "updated", "activity_name,moving_s"),
        (3, "removed", None),
        (4, "inserted", None),
    ]


def test_import_profile_classifies_values_as_blank_valid_or_invalid(answer):
    raw_values = [" \t", "0", "4,5", " 5 km", "2024-01-01"]
    imports = [
        dict.fromkeys(["date_text", "distance_text", "watts_text"], value)
        for value in raw_values
    ]
    columns = "n_blank field_name n_rows n_valid n_invalid first_invalid"
    rows = answer("import_quality_profile", columns, imports=imports)
    assert len(rows) == 8
    assert rows[:4] == [
        (1, "date_text", 5, 1, 3, "0"),
        (1, "distance_text", 5, 2, 2, " 5 km"),
        (1, "watts_text", 5, 1, 3, "4,5"),
        (5, "calories_text", 5, 0, 0, None),
    ]


def test_career_report_shows_top_ranked_values_and_includes_athletes_without_any(
    answer,
):
    log = [
        session("2024-01-01", gear="Lowa", distance_km=12, moving_s=9000, speed_kmh=1),
        session(
            "2019-01-01",
            "Fietsrit",
            gear="Giant",
            distance_km=40,
            moving_s=5000,
            speed_kmh=5,
        ),
        session(
            "2019-02-01",
            "Fietsrit",
            gear="Giant",
            distance_km=30,
            moving_s=6000,
            speed_kmh=10,
        ),
        session("2021-01-01", "Zwemmen", athlete_id=2),
        session(None, athlete_id=3),
    ]
    columns = """athlete_id first_year last_year active_years gears gear_km first_gear
        longest_ride_km longest_ride_s fastest_ride_kmh longest_walk_km longest_walk_s"""
    assert answer("career_report", columns, log=log) == [
        (1, 2019, 2024, 2, 2, 82, "Lowa", 40, 6000, 36, 12, 9000),
        (2, 2021, 2021, 1, 0, 0, *[None] * 6),
    ]


@pytest.mark.parametrize("name", ["yearly_report", "csv_report"])
def test_report_computes_yearly_summary_metrics(answer, name):
    records = [
        ("2024-09-01 08:00:00", "Zwemmen", 2, 1800, ""),
        ("2025-07-21 08:00:00", "Wandelen", 5, 3600, "Lowa"),
        ("2025-07-28 08:30:00", "Wandelen", 6, 3600, "Lowa"),
    ]
    log = [
        session(start, activity_type, distance_km=km, moving_s=seconds, gear=gear)
        for start, activity_type, km, seconds, gear in records
    ]
    csv_text = HEADER_LINE + "".join(
        "{},,{},{},,{},,,,{},\n".format(*record) for record in records
    )
    columns = """year sessions distance_km hours sessions_diff distance_diff categories
        monthly_sessions curve_km busiest_cell gears records log_rows
        longest_week_streak current_week_streak"""
    assert answer(name, columns, log=log, files=[{"csv_text": csv_text}]) == [
        (2024, 1, 2, 0.5, 1, 2, 1, 0, 2, 1, 0, 0, 1, None, None),
        (2025, 2, 11, 2, 2, 11, 1, 2, 11, 2, 1, 4, 2, 2, 2),
    ]


def test_rolling_windows_use_calendar_days_across_year_boundary(answer):
    starts = ["2023-12-26", "2024-01-01", "2024-01-02", "2024-01-02", "2024-01-23"]
    log = [
        *(session(start, distance_km=2, moving_s=3600) for start in starts),
        session("2024-06-01"),
    ]
    assert answer(
        "rolling_training_volume",
        "activity_date sessions km_7d km_28d load_ratio",
        log=log,
    ) == [
        (day("2023-12-26"), 1, 2, 2, 4),
        (day("2024-01-01"), 1, 4, 4, 4),
        (day("2024-01-02"), 2, 6, 8, 3),
        (day("2024-01-23"), 1, 2, 8, 1),
        (day("2024-06-01"), 1, 0, 0, None),
    ]


def test_personal_zone_bounds_apply_in_order_and_fall_back_to_defaults(answer):
    log = [session(heart_rate=rate, moving_s=3600) for rate in (0, 119.9, 120, 180)]
    log += [session(heart_rate=134, athlete_id=2)]
    zones = [{"z1_below": 120, "z2_below": 100}]
    assert answer(
        "personal_zone_time", "athlete_id zone hours time_share", log=log, zones=zones
    ) == [
        (1, "Onbekend", 1, 0.25),
        (1, "Z1 Herstel", 1, 0.25),
        (1, "Z3 Tempo", 1, 0.25),
        (1, "Z5 Max", 1, 0.25),
        (2, "Z1 Herstel", 0, None),
    ]


def test_speed_unit_audit_uses_median_ratio_and_flags_misdetected_units(answer):
    samples_by_athlete = {
        1: [(4, 4), (4.5, 4), (90, 4), (3, 4)],
        2: [(45, 12.5)],
        3: [(0, 20)],
        4: [(18, 5)],
    }
    log = [
        session(athlete_id=athlete_id, distance_km=km, moving_s=3600, speed_kmh=speed)
        for athlete_id in samples_by_athlete
        for km, speed in samples_by_athlete[athlete_id]
    ]
    columns = "athlete_id n_measured median_ratio unit converted wrong_guess"
    assert answer("speed_unit_audit", columns, log=log) == [
        (1, 4, 1.0625, "kmh", True, True),
        (2, 1, 3.6, "ms", False, True),
        (3, 0, None, "unknown", False, False),
        (4, 1, 3.6, "ms", True, False),
    ]


def test_speed_trend_requires_ten_distinct_dates(answer):
    log = [
        session(
            str(day("2025-08-01") - timedelta(days_ago)),
            activity_type,
            distance_km=20 - days_ago,
            moving_s=3600,
        )
        for activity_type, day_offsets in (
            ("Fietsrit", range(10)),
            ("Wandelen", [0, *range(9)]),
        )
        for days_ago in day_offsets
    ]
    columns = "activity_type sessions mean_kmh kmh_per_year kmh_at_as_of"
    assert answer("speed_trends", columns, log=log) == [
        ("Fietsrit", 10, 15.5, approx(365.25), approx(20))
    ]


def test_outlier_clipping_detects_masked_outlier_in_next_iteration(answer):
    speeds = [*[5] * 20, 5 * math.exp(9), 5 / math.e]
    log = [session(distance_km=speed, moving_s=3600) for speed in speeds]
    log += [session(kind="wandelen", distance_km=900, moving_s=3600)]
    rows = answer("speed_outlier_clipping", "src_order round_no side", log=log)
    assert rows == [(21, 1, "fast"), (22, 2, "slow")]


def test_population_rollup_sums_sessions_and_counts_distinct_athletes(answer):
    log = [session("2024-03-01", distance_km=1), session("2024-04-01", distance_km=2)]
    log += [session("2024-04-02", "Padel", athlete_id=2), session(None, athlete_id=3)]
    yearly_totals = [("Padel", 1, 1, 0), ("Wandelen", 2, 1, 3), ("all", 3, 2, 3)]
    assert answer(
        "population_rollup", "period category sessions athletes distance_km", log=log
    ) == [
        *(("2024", *row) for row in yearly_totals),
        ("2024-03", "Wandelen", 1, 1, 1),
        ("2024-03", "all", 1, 1, 1),
        ("2024-04", "Padel", 1, 1, 0),
        ("2024-04", "Wandelen", 1, 1, 2),
        ("2024-04", "all", 2, 2, 2),
        *(("all", *row) for row in yearly_totals),
    ]


def test_cohort_retention_counts_returning_athletes(answer):
    starts = {
        1: ["2023-12-31", "2023-12-01", "2024-03-01"],
        2: ["2023-12-15"],
        3: ["2024-03-31"],
    }
    log = [
        session(start, athlete_id=athlete_id)
        for athlete_id in starts
        for start in starts[athlete_id]
    ]
    columns = "cohort_month months_since active_athletes cohort_size retention"
    assert answer("cohort_retention", columns, log=log) == [
        (day("2023-12-01"), 0, 2, 2, 1),
        (day("2023-12-01"), 3, 1, 2, 0.5),
        (day("2024-03-01"), 0, 1, 1, 1),
    ]


def test_report_aggregates_group_by_calendar_period(answer):
    # 31 December 2024 is a Tuesday, and day 366.
    starts = [
        "2018-01-01 23:59",
        "2024-12-31 07:00",
        "2024-12-31 07:59",
        "2025-01-06 00:00",
        None,
    ]
    log = [session(start, distance_km=1.5) for start in starts]
    assert answer("active_years", "year recency", log=log) == [
        (2018, 3),
        (2024, 2),
        (2025, 1),
    ]
    monthly_counts = answer("monthly_sessions", "year month sessions")
    assert monthly_counts == [(2018, 1, 1), (2024, 12, 2), (2025, 1, 1)]
    daily_distances = answer("daily_distance", "year day_of_year day_km")
    assert daily_distances == [(2018, 1, 1.5), (2024, 366, 3), (2025, 6, 1.5)]
    hourly_counts = answer("weekday_hour_counts", "year weekday hour sessions")
    assert hourly_counts == [(2018, 0, 23, 1), (2024, 1, 7, 2), (2025, 0, 0, 1)]
    assert answer("active_periods", "grain period") == [
        *(
            ("day", day(iso_date))
            for iso_date in ("2018-01-01", "2024-12-31", "2025-01-06")
        ),
        *(("week", day(iso_date)) for iso_date in ("2017-12-26", "2024-12-31")),
    ]


def test_report_history_replay_is_point_in_time_correct(answer):
    starts = ["2024-07-15", "2025-07-13", "2025-07-14", "2025-07-15", "2025-08-02"]
    log = [session(start, distance_km=2) for start in starts]
    columns = """report_date distance_km base_distance_km
        day_streak week_streak record_day_streak record_week_streak"""
    rows_by_date = {
        str(row[0]): row[1:]
        for row in answer("replay_report_history", columns, log=log)
    }
    assert (
        len(rows_by_date) == 170 + 20
        and "2025-07-12" not in rows_by_date
        and max(rows_by_date) == "2025-08-01"
    )
    assert rows_by_date["2024-12-31"] == (2, 0, 0, 0, 1, 1)
    assert rows_by_date["2025-07-14"] == (4, 0, 2, 1, 2, 1)
    assert rows_by_date["2025-07-15"] == (6, 0, 3, 2, 3, 2)
    assert rows_by_date["2025-07-16"] == (6, 2, 3, 2, 3, 2)
    assert rows_by_date["2025-07-28"] == (6, 2, 2, 2, 3, 2)
    assert rows_by_date["2025-07-29"] == (6, 2, 2, 0, 3, 2)


def test_migration_links_records_with_exactly_one_match(answer):
    dates = ["1 jan 2025", "2025-01-02", "2025-01-03", "gisteren"]
    csv_text = HEADER_LINE + "".join(
        f"{date_text},,Wandelen,,,3600\n" for date_text in dates
    )
    files = [
        {"csv_text": csv_text},
        {"athlete_id": 2, "csv_text": f"{HEADER_LINE}1 jan 2025"},
    ]
    ambiguous_matches = [
        listed(2, "2025-01-02T08:00:00"),
        listed(3, "2025-01-02T09:00:00"),
    ]
    pages = make_fetch_pages(
        listed(1), *ambiguous_matches, listed(1, "2025-01-03T08:00:00")
    )
    columns = "athlete_id src_order link activity_id started_at"
    assert answer("migrate_csv_logs", columns, files=files, pages=pages) == [
        (1, 1, "linked", 1, at("2025-01-01 00:01")),
        (1, 2, "ambiguous", None, at("2025-01-02")),
        (1, 3, "unmatched", None, at("2025-01-03")),
        (1, 4, "undated", None, None),
        (2, 1, "not_fetched", None, at("2025-01-01 12:00")),
    ]


def test_snapshot_repair_assigns_an_action_to_every_row(answer):
    walk_metrics = {"distance_km": 4.5, "moving_s": 3600, "speed_kmh": 1.25}
    log = [
        session(None, activity_id=99, **walk_metrics),
        session(None, **walk_metrics),
        session(activity_id=99, **walk_metrics | {"distance_km": 900}),
        *(
            session(activity_id=activity_id, **walk_metrics)
            for activity_id in range(20)
        ),
    ]
    rows = answer(
        "repair_snapshot", "src_order action repeat_of converted speed_kmh", log=log
    )
    assert len(rows) == 23
    assert rows[:4] == [
        (1, "repeat", 3, False, 1.25),
        (2, "undated", None, False, 1.25),
        (3, "outlier", None, False, 1.25),
        (4, "kept", None, True, 4.5),
    ]


def test_consecutive_failure_count_resets_when_any_athlete_is_refreshed(answer):
    valid_pages = make_fetch_pages(listed(1))
    empty_pages = [make_page(1, [])]
    unauthorized_pages = [make_page(1, None, 401)]
    daily_fetches = [
        (1, unauthorized_pages),
        (1, empty_pages),
        (2, empty_pages),
        (3, valid_pages),
        (3, unauthorized_pages),
        (4, unauthorized_pages),
        (5, valid_pages),
    ]
    fetches = [
        make_landed_fetch(index, *fetch) for index, fetch in enumerate(daily_fetches)
    ]
    columns = "source run_hour fetches n_records main_failure status exit_code failed_in_a_row"
    assert answer(
        "refresh_run_status", columns, pages=unauthorized_pages, fetches=fetches * 2
    ) == [
        ("batch", at("2025-08-08 02:00"), 1, 0, "http_error", "failed", 1, 1),
        ("landing", at("2025-08-01"), 2, 0, "empty", "failed", 1, 1),
        ("landing", at("2025-08-02"), 1, 0, "empty", "failed", 1, 2),
        ("landing", at("2025-08-03"), 2, 1, "http_error", "partial", 0, 0),
        ("landing", at("2025-08-04"), 1, 0, "http_error", "failed", 1, 1),
        ("landing", at("2025-08-05"), 1, 1, None, "ok", 0, 0),
    ]


def test_extreme_values_are_preserved_or_raise_an_error_identifying_the_row(answer):
    log = [
        session("1970-01-01", moving_s=2e11, distance_km=2e15, gear="A"),
        session(moving_s=1),
    ]
    assert answer("overlapping_sessions", "block_end", log=log) == [
        (at("8307-10-01 19:33:20"),)
    ]
    assert answer("gear_milestones", "milestone_km") == [(2 * 10**15,)]
    overflow_log = [session(src_order=7, moving_s=1e300, distance_km=1e300, gear="A")]
    with pytest.raises(Exception, match="moving_s 1.0E300 of athlete 1 at src_order 7"):
        answer("overlapping_sessions", "block_end", log=overflow_log)
    with pytest.raises(
        Exception, match="distance_km 1.0E300 of athlete 1 at src_order 7"
    ):
        answer("gear_milestones", "milestone_km")
