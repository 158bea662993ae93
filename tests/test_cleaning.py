"""Tests for session cleaning: categories, calendar fields, speed, gear and heart rate zones."""

from __future__ import annotations

from datetime import date

import pytest

from paceline.operators import cleaning
from paceline.operators.rule_tables import reclassify
from paceline.rules import CategoryRule, Rules
from paceline.sources.tables import ACTIVITIES, CATEGORY_RULES
from tests.support.awkward import make_edge_case_tables
from tests.support.rows import make_df, make_log_df, session, values


def test_first_matching_rule_sets_category(spark):
    cases = {
        ("Fietsrit", "Hill training"): "Padel",
        ("Krachttraining", None): "Padel",
        ("Wandelen", "Favorite loop"): "Mountainbike",
        (" E-BIKE ", None): "Mountainbike",
        ("Sneeuwwandeling", ""): "Wandelen",
        ("Hardlopen", "Padel"): "Overig",
        (None, "walk"): "Overig",
        (None, None): "Overig",
    }
    log_df = make_log_df(
        spark, *(session(kind=kind, activity_name=name) for kind, name in cases)
    )
    assert values(cleaning.classify_sessions(log_df), "category") == list(
        cases.values()
    )


def test_classification_uses_custom_rules(spark):
    rules = Rules(categories=[CategoryRule("Water", ["ZWEM"])])
    log_df = make_log_df(spark, session(kind="Zwemmen"), session(kind="Fietsrit"))
    assert values(cleaning.classify_sessions(log_df, rules), "category") == [
        "Water",
        "Overig",
    ]


def test_joined_and_inlined_rules_give_same_result(spark):
    tables = make_edge_case_tables(seed=2)
    log_df, rules_df = (
        make_df(spark, table, tables[table]) for table in (ACTIVITIES, CATEGORY_RULES)
    )
    inlined, joined = (
        values(
            reclassify(log_df, rules_df, most_inlined=limit),
            "rule_id",
            "new_category",
            "changed",
        )
        for limit in (100, 1)
    )
    assert joined == inlined
    assert len({rule_id for rule_id, *_ in joined}) > 2


def test_week_start_defaults_to_tuesday_and_is_configurable(spark):
    log_df = make_log_df(
        spark, session("2026-03-09 23:59"), session("2026-03-10"), session("2024-01-01")
    )
    tuesdays = [date(2026, 3, 3), date(2026, 3, 10), date(2023, 12, 26)]
    mondays = [date(2026, 3, 9), date(2026, 3, 9), date(2024, 1, 1)]
    assert values(cleaning.add_calendar_fields(log_df), "week_start") == tuesdays
    assert (
        values(
            cleaning.add_calendar_fields(log_df, Rules(first_weekday=0)), "week_start"
        )
        == mondays
    )


def test_hour_in_dst_gap_is_preserved(spark):
    assert values(
        cleaning.add_calendar_fields(make_log_df(spark, session("2024-03-31 02:30"))),
        "hour",
    ) == [2]


@pytest.mark.parametrize(
    ("unit", "speeds"),
    [("auto", [0, 64.8, 0, 20]), ("kmh", [0, 18, 0, 20]), ("ms", [0, 64.8, 0, 72])],
)
def test_speed_unit_is_inferred_from_dated_rows_unless_configured(spark, unit, speeds):
    log_df = make_log_df(
        spark,
        session(speed_kmh=None),
        session(speed_kmh=18),
        session(None, speed_kmh=500),
        session(athlete_id=2, speed_kmh=0),
        session(athlete_id=2, speed_kmh=20),
    )
    assert (
        values(
            cleaning.get_cleaned_sessions(log_df, Rules(speed_unit=unit)), "speed_kmh"
        )
        == speeds
    )


def test_gear_names_are_trimmed_renamed_or_nulled(spark):
    cases = {
        None: None,
        "nan": None,
        "None": None,
        " nan ": "nan",
        "\u00a0\t": None,
        "\u00a0Mos 2\t": "Mos 2",
        "my MERIDA proracer": "Trek E-MTB",
        "ProRacer 2": None,
    }
    log_df = make_log_df(spark, *(session(gear=gear) for gear in cases))
    assert values(cleaning.clean_gear(log_df), "gear") == list(cases.values())


def test_gear_override_starts_at_midnight_and_takes_precedence_over_hidden_gear(spark):
    log_df = make_log_df(
        spark,
        session("2022-08-31 23:59:59", "Fietsrit", gear="Proracer"),
        session("2022-09-01", "Fietsrit", gear="Proracer"),
        session("2022-09-01", "Wandelen", gear="Mos"),
    )
    cleaned = values(cleaning.get_classified_sessions(log_df), "gear", "overridden")
    assert cleaned == [(None, False), ("Trek E-MTB", True), ("Mos", False)]


def test_zones_have_exclusive_upper_bounds(spark):
    heart_rates = [None, 0, -1, 134.9, 135, 152, 168, 180, 230]
    log_df = make_log_df(spark, *(session(heart_rate=rate) for rate in heart_rates))
    zones = [zone[:2] for zone in values(cleaning.assign_zones(log_df), "zone")]
    assert zones == ["On", "On", "Z1", "Z1", "Z2", "Z3", "Z4", "Z5", "Z5"]
