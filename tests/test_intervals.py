"""Tests for resolving overlapping intervals into disjoint spans."""

from __future__ import annotations

from collections import Counter
from itertools import product
from random import Random

import pytest

from paceline.operators.gear import assign_gear, build_gear_timeline
from paceline.operators.intervals import build_disjoint_spans, lookup_span_winner
from paceline.sources.scratch import materialize
from paceline.sources.tables import GEAR_NAMES, GEAR_PERIODS
from tests.support.plans import explain_plan
from tests.support.rows import at, make_df, make_log_df, session, values


@pytest.mark.parametrize("which_spark", ["spark", "strained_spark"])
def test_each_covered_point_maps_to_one_span_with_highest_priority_interval(
    request, which_spark
):
    rng = Random(5)
    starts = [(n % 3, rng.randrange(100)) for n in range(90)]
    intervals = [
        (key, start, start + rng.choice([-2, 0, 1, 3, 9, 60]), priority)
        for priority, (key, start) in enumerate(starts)
    ]
    expected = {}
    for key, start, end, priority in intervals:
        expected |= {(key, point): priority for point in range(start, end)}

    spark = request.getfixturevalue(which_spark)
    intervals_df = spark.createDataFrame(
        intervals, "key int, since int, until int, winner int"
    )
    spans_df = materialize(build_disjoint_spans(intervals_df, ["key"]))
    actual = [
        ((span.key, point), span.winner)
        for span in spans_df.collect()
        for point in range(span.since, span.until)
    ]
    assert sorted(actual) == sorted(expected.items())

    lookup_points = [*product([0, 1, 2, 3, None], [*range(-2, 165), None]), (0, 50)]
    result_df = lookup_span_winner(
        spark.createDataFrame(lookup_points, "key int, at int"), spans_df, ["key"], "at"
    )
    assert Counter(map(tuple, result_df.collect())) == Counter(
        (*point, expected.get(point)) for point in lookup_points
    )


@pytest.mark.parametrize("n_spans, n_joins", [(1000, 1), (300_000, 2)])
def test_span_lookup_is_chunked_only_for_long_timelines(spark, n_spans, n_joins):
    spans_df = spark.range(n_spans).selectExpr(
        "0 AS key",
        "id AS span",
        "3 * id AS since",
        "3 * id + 2 AS until",
        "id AS winner",
    )
    points_df = spark.range(3 * n_spans).selectExpr("id DIV 1000000 AS key", "id AS at")
    result_df = lookup_span_winner(points_df, materialize(spans_df), ["key"], "at")
    matches_expected = "winner <=> IF(at % 3 < 2, at DIV 3, NULL)"
    assert explain_plan(result_df).count("Join") == n_joins
    assert tuple(
        result_df.selectExpr("count(*)", f"every({matches_expected})").first()
    ) == (3 * n_spans, True)


def test_deeply_nested_intervals_resolve_without_pairwise_comparison(spark):
    nested_df = spark.range(60_000).selectExpr(
        "0 AS key", "id AS since", "120000 - id AS until", "id AS winner"
    )
    spans_df = build_disjoint_spans(nested_df, ["key"])
    matches_expected = "winner = least(since, 120000 - until)"
    assert tuple(
        spans_df.selectExpr("count(*)", f"every({matches_expected})").first()
    ) == (119_999, True)


def test_period_resumes_after_override_and_null_dates_match_only_unbounded_periods(
    spark,
):
    january = {"valid_from": at("2022-01-01"), "valid_to": at("2022-02-01")}
    periods = [
        {"period_id": 1, "gear": "always"},
        {"period_id": 2, "gear": "early", "valid_to": at("2020-01-01")},
        {"period_id": 3, "gear": "loan", **january},
    ]
    walking_periods = [{**period, "activity_type": "Wandelen"} for period in periods]
    start_dates = ["0001-01-01", "2020-01-01", "2022-01-01", "2022-02-01", None]
    fetched_df = make_log_df(spark, *map(session, start_dates)).withColumnRenamed(
        "gear", "gear_id"
    )
    timeline = build_gear_timeline(make_df(spark, GEAR_PERIODS, walking_periods))
    assigned_df = assign_gear(fetched_df, timeline, GEAR_NAMES.empty(spark))
    assert values(assigned_df, "gear") == [
        "early",
        "always",
        "loan",
        "always",
        "always",
    ]
