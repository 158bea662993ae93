"""Tests for pagination, fetch verdicts, gear and calories. Malformed responses are synthetic."""

from __future__ import annotations

from random import Random

import pytest

from paceline.operators import calories, fetches
from paceline.operators.fetch_history import build_activity_versions, get_sync_health
from paceline.operators.gear import assign_gear, audit_periods, build_gear_timeline
from paceline.rules import Rules
from paceline.sources.tables import (
    DETAIL_RESPONSES,
    GEAR_NAMES,
    GEAR_PERIODS,
    LANDED_FETCHES,
    PAGE_RESPONSES,
)
from tests.support.rows import (
    at,
    make_detail,
    make_fetch_pages,
    make_df,
    make_landed_fetch,
    listed,
    make_log_df,
    make_page,
    session,
    values,
)


def make_fetched_df(spark, *records):
    pages_df = make_df(spark, PAGE_RESPONSES, make_fetch_pages(*records))
    return fetches.read_run(pages_df).sessions


def make_details_df(spark, *responses):
    return calories.get_latest_details(make_df(spark, DETAIL_RESPONSES, responses))


def test_first_terminal_page_determines_verdict(spark):
    first_page = make_page(1, [listed(1)])
    cases = [
        (
            [first_page, first_page, make_page(2, " [ ]\n"), make_page(3, None, 500)],
            ("ok", 2, 1, None),
        ),
        ([make_page(1, [])], ("empty", 1, 0, None)),
        ([first_page, make_page(3, [])], ("incomplete", 1, 1, 2)),
        ([make_page(0, []), make_page(9000, [])], ("incomplete", 0, 0, 1)),
        ([first_page, make_page(2, [listed(2)], 429)], ("http_error", 2, 1, 2)),
        ([make_page(1, {"message": None})], ("api_error", 1, 0, 1)),
        *(
            ([make_page(1, body)], ("bad_body", 1, 0, 1))
            for body in (
                None,
                '{"message": 1',
                {"a": {"message": 1}},
                "[] x",
                "[]]",
                "[{'id': 1}]",
            )
        ),
        *(
            ([make_page(1, f'[{{"id":1}}]{suffix}')], ("bad_body", 1, 0, 1))
            for suffix in (',"x":1', ',"body":[]', ',"closed":true}', ",[]")
        ),
    ]
    pages = [
        {**page, "athlete_id": n}
        for n, (pages, _) in enumerate(cases)
        for page in pages
    ]
    responses_df = make_df(spark, PAGE_RESPONSES, pages)
    audit_df = fetches.audit_run(responses_df)
    assert values(audit_df, *fetches.AUDIT_COLUMNS, by="athlete_id") == [
        expected for _, expected in cases
    ]
    assert values(fetches.read_run(responses_df).sessions, "athlete_id") == [0]


def test_history_cap_never_splits_a_page(spark):
    pages_df = make_df(
        spark, PAGE_RESPONSES, [make_page(n, [listed(n)] * 200) for n in range(1, 10)]
    )
    assert values(fetches.resolve_pagination(pages_df), "is_read", by="page_no") == [
        True
    ] * 8 + [False]
    sessions_df = fetches.read_run(pages_df).sessions
    expected = [(n + 1, n // 200 + 1) for n in range(1600)]
    assert values(sessions_df, "src_order", "activity_id") == expected


def test_uncapped_fetch_reads_all_300_pages(spark):
    uncapped_rules = Rules(history_cap=None)
    pages = [
        *(make_page(n, [listed(n)] * 200) for n in range(1, 301)),
        make_page(301, []),
    ]
    pages += [make_page(n, [listed(n)] * 200, athlete_id=2) for n in range(1, 10)]
    verdicts_df, sessions_df, _ = fetches.read_run(
        make_df(spark, PAGE_RESPONSES, pages), uncapped_rules
    )
    audit_rows = values(verdicts_df, *fetches.AUDIT_COLUMNS, by="athlete_id")
    assert audit_rows == [("ok", 301, 60_000, None), ("incomplete", 9, 1800, 10)]

    empty_cache_df = calories.build_calorie_cache(make_log_df(spark))
    enriched_df = calories.enrich_calories(
        sessions_df,
        empty_cache_df,
        make_details_df(spark, make_detail(300, 7)),
        uncapped_rules,
    )
    expected = [
        (n + 1, n // 200 + 1, 7 * (59_800 <= n < 59_880)) for n in range(60_000)
    ]
    assert values(enriched_df, "src_order", "activity_id", "calories") == expected


def test_records_are_converted_to_log_units_and_types(spark):
    gravel_ride = listed(1, "2024-03-31T02:30:00", type="GravelRide", gear_id="")
    fetched_df = make_fetched_df(spark, gravel_ride, listed(2, type="ride"))
    assert values(fetched_df, "activity_type") == ["Fietsrit", "ride"]
    columns = (
        "started_at",
        "distance_km",
        "speed_kmh",
        "elevation_m",
        "heart_rate",
        "gear_id",
    )
    assert values(fetched_df, *columns)[0] == (
        at("2024-03-31 02:30"),
        5,
        4.5,
        0,
        None,
        None,
    )


def test_gear_precedence_is_period_then_default_then_id(spark):
    fetched_df = make_fetched_df(
        spark,
        listed(1, "2025-05-08T23:59:59", type="Ride", gear_id="g1"),
        listed(2, "2025-05-09T00:00:00", type="Ride"),
        listed(3, "2020-06-01T00:00:00", type="Ride"),
        listed(4, "2020-01-01T00:00:00", type="Ride"),
        listed(5, gear_id="g1"),
        listed(6, gear_id="g9"),
        listed(7),
    )
    base_period = {"activity_type": "Fietsrit", "valid_to": at("2021-01-01")}
    periods = [
        {**base_period, "period_id": 2, "gear": "Oud"},
        {**base_period, "period_id": 1, "valid_from": at("2020-06-01")},
    ]
    gear_names = [{"gear_id": "g1", "gear": "Mos"}, {"gear_id": "1", "gear": "Veer"}]
    timeline = build_gear_timeline(make_df(spark, GEAR_PERIODS, periods))
    assigned_df = assign_gear(
        fetched_df, timeline, make_df(spark, GEAR_NAMES, gear_names)
    )
    assert values(assigned_df, "gear", "origin") == [
        ("Proracer", "default"),
        ("Merida Scultura 5000", "default"),
        (None, "period"),
        ("Oud", "period"),
        ("Mos", "gear_id"),
        ("g9", "gear_id"),
        (None, "gear_id"),
    ]


def test_audit_flags_invalid_gear_periods(spark):
    year_ranges = [
        (None, 2020),
        (2020, 2022),
        (2021, 2021),
        (2021, 2023),
        (2024, None),
        (2025, 2026),
    ]
    periods = [
        {
            "period_id": period_id,
            "activity_type": "Fietsrit",
            "valid_from": start_year and at(f"{start_year}-01-01"),
            "valid_to": end_year and at(f"{end_year}-01-01"),
        }
        for period_id, (start_year, end_year) in enumerate(year_ranges)
    ]
    audit_df = audit_periods(make_df(spark, GEAR_PERIODS, periods))
    problems = values(audit_df, "period_id", "problem", by="period_id")
    assert problems == [
        (2, "empty"),
        (3, "overlaps"),
        (4, "after_gap"),
        (5, "overlaps"),
    ]


def test_calorie_cache_keeps_last_positive_value_per_start_time(spark):
    log_df = make_log_df(spark, *(session(calories=kcal) for kcal in (100, 200, 0)))
    assert values(
        calories.build_calorie_cache(log_df), "calories", "n_rows", by="started_at"
    ) == [(200, 2)]


@pytest.mark.parametrize(
    ("statuses", "origins"),
    [
        ([429, 200, 500, 200, 200], ["cache", "detail", "failed", "detail", "skipped"]),
        ([200, 200, 429, 200], ["cache", "detail", "limited", "skipped", "skipped"]),
        ([], ["cache", "failed", "failed", "failed", "failed"]),
    ],
)
def test_detail_enrichment_stops_at_budget_or_rate_limit(spark, statuses, origins):
    fetched_df = make_fetched_df(spark, *map(listed, range(5)))
    cache_df = calories.build_calorie_cache(
        make_log_df(spark, session("2025-01-01", calories=70))
    )
    details_df = make_details_df(
        spark, *(make_detail(n, 300, status) for n, status in enumerate(statuses))
    )
    enriched_df = calories.enrich_calories(
        fetched_df, cache_df, details_df, Rules(detail_budget=2)
    )
    kcal_by_origin = {"cache": 70, "detail": 300}
    assert values(enriched_df, "origin", "calories") == [
        (origin, kcal_by_origin.get(origin, 0)) for origin in origins
    ]


@pytest.mark.parametrize("budget", [0, 1, 3, 12])
def test_backfill_schedule_matches_repeated_refreshes(spark, budget):
    kcal = Random(budget).choices([0, 250], [1, 6], k=60)
    first_request_round, pending_ids = {}, list(range(len(kcal)))
    for refresh_no in range(1, len(kcal) + 2):
        for n in pending_ids[:budget]:
            first_request_round.setdefault(n, refresh_no)
        pending_ids = [
            n for n in pending_ids if n not in first_request_round or not kcal[n]
        ]

    schedule_df = calories.build_backfill_schedule(
        make_fetched_df(spark, *map(listed, range(len(kcal)))),
        calories.build_calorie_cache(make_log_df(spark)),
        make_details_df(
            spark, *(make_detail(n, value) for n, value in enumerate(kcal))
        ),
        Rules(detail_budget=budget),
    )
    assert values(schedule_df, "first_round") == [
        first_request_round.get(n) for n in range(len(kcal))
    ]


def test_versions_are_closed_by_edits_and_removals_but_not_failed_fetches(spark):
    history = [
        make_fetch_pages(listed(1)),
        [make_page(1, None, 500)],
        make_fetch_pages(listed(1), listed(1, name="Second copy")),
        make_fetch_pages(listed(1, name=None)),
        make_fetch_pages(listed(2)),
        make_fetch_pages(listed(1)),
    ]
    rows = [
        make_landed_fetch(day, day, pages) for day, pages in enumerate(history, start=1)
    ]
    versions_df = build_activity_versions(make_df(spark, LANDED_FETCHES, rows)).filter(
        "activity_id = 1"
    )
    columns = ("activity_name", "valid_from", "valid_to", "closed_by")
    assert values(versions_df, *columns, by="version_no") == [
        ("Rondje", at("2025-08-01"), at("2025-08-04"), "edited"),
        (None, at("2025-08-04"), at("2025-08-05"), "unlisted"),
        ("Rondje", at("2025-08-06"), None, None),
    ]


def test_sync_health_counts_failures_and_out_of_order_fetches(spark):
    late_fetch = make_landed_fetch(
        1, 1, make_fetch_pages(listed(1)), landed_at=at("2025-08-09")
    )
    rows = [
        late_fetch,
        late_fetch,
        make_landed_fetch(2, 2, None),
        make_landed_fetch(3, 2, [make_page(1, [])]),
    ]
    [health] = get_sync_health(make_df(spark, LANDED_FETCHES, rows)).collect()
    assert tuple(health) == (1, 3, 1, "empty", at("2025-08-01"), 2, 1)
