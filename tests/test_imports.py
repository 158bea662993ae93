"""Tests for parsing dates and numbers from strings. Malformed values are synthetic."""

from __future__ import annotations

from datetime import datetime, timedelta
from random import Random

import pytest

from paceline.operators import imports
from paceline.operators.snapshots import fill_dates_from_log
from paceline.rules import Rules
from paceline.sources.tables import IMPORT_ROWS
from tests.support.rows import (
    at,
    make_df,
    make_imports_df,
    make_log_df,
    session,
    values,
)


def test_parses_each_supported_date_format(spark):
    cases = {
        "5 mrt. 2024, 07:30:00": ("2024-03-05 12:00", "dutch"),
        " 13  MEI 2023 20:53:34": ("2023-05-13 12:00", "dutch"),
        "7\u00a0okt\u202f2023": ("2023-10-07 12:00", "dutch"),
        "\u00a02024-06-05\u3000": ("2024-06-05", "iso"),
        "\u20033/4/2024\u00a0": ("2024-03-04", "numeric"),
        "5 maart 2024": ("2024-01-05 12:00", "dutch"),
        "5 Oct 2024": ("2024-01-05 12:00", "dutch"),
        "2024-06-05": ("2024-06-05", "iso"),
        " 2024-03-31T02:30:00Z\t": ("2024-03-31 02:30", "iso"),
        "Mar 5, 2024, 7:30:00 PM": ("2024-03-05 19:30", "english"),
        "Mar 5, 2024, 12:00:01 AM": ("2024-03-05 00:00:01", "english"),
        "3/4/2024": ("2024-03-04", "numeric"),
        "13-04-2024 07:05": ("2024-04-13 07:05", "numeric"),
    }
    parsed_df = imports.parse_dates(make_imports_df(spark, "date_text", cases))
    expected = [
        (at(timestamp), date_format) for timestamp, date_format in cases.values()
    ]
    assert values(parsed_df, "started_at", "form") == expected


def test_malformed_and_invalid_dates_parse_to_null(spark):
    date_strings = [
        None,
        "",
        "junk",
        "31 feb 2025",
        "5 mrt 24",
        "0000-01-01",
        "2024-13-40",
        "14/14/2022",
    ]
    date_strings += ["2024-06-05 24:00:00", "2024-06-05 07:30"]
    date_strings += ["Mar 5, 2024, 13:30:00 PM", "1/2/2024 25:00"]
    parsed_df = imports.parse_dates(make_imports_df(spark, "date_text", date_strings))
    assert set(values(parsed_df, "started_at", "form")) == {(None, None)}


def test_unknown_month_parses_to_null_when_fallback_is_disabled(spark):
    imports_df = make_imports_df(spark, "date_text", ["5 maart 2024", "5 mrt 2024"])
    parsed_df = imports.parse_dates(imports_df, Rules(unknown_month=None))
    assert values(parsed_df, "started_at") == [None, at("2024-03-05 12:00")]


def test_amounts_accept_decimal_commas_and_default_to_zero(spark):
    cases = {"4,5": 4.5, "1,234": 1.234, " -.5\t": -0.5, "9.": 9, "1e2": 100}
    cases |= dict.fromkeys(
        [None, "", "1.234,5", "NaN", "Infinity", "1e999", "5d", "0x1", "٣"], 0
    )
    coerced_df = imports.coerce_measures(make_imports_df(spark, "distance_text", cases))
    assert values(coerced_df, "distance_km") == list(cases.values())


def test_sensor_readings_reject_decimal_commas_and_default_to_null(spark):
    imports_df = make_imports_df(
        spark, "heart_rate_text", ["124.3", "124,3", "0", None]
    )
    assert values(imports.coerce_measures(imports_df), "heart_rate") == [
        124.3,
        None,
        0,
        None,
    ]


def test_repair_restores_months_and_times(spark):
    date_strings = [
        "5 maart 2024",
        "5 okt. 2024, 07:30:00",
        "5 xyz 2024",
        "5 okt 2024 25:00:00",
    ]
    repaired_df = imports.repair_dates(
        make_imports_df(spark, "date_text", date_strings)
    )
    expected = [at("2024-03-05 12:00"), at("2024-10-05 07:30"), None]
    assert values(repaired_df, "new_started_at") == expected


def test_repair_infers_day_first_format_per_athlete(spark):
    dates_by_athlete = {
        1: ["3/4/2024", "13/4/2024"],
        2: ["3/4/2024", "13/4/2024", "4/13/2024"],
    }
    rows = [
        {"athlete_id": n, "date_text": text}
        for n in dates_by_athlete
        for text in dates_by_athlete[n]
    ]
    repaired_df = imports.repair_dates(make_df(spark, IMPORT_ROWS, rows))
    assert values(repaired_df, "athlete_id", "new_started_at") == [
        (1, at("2024-04-03"))
    ]


def test_recovery_parses_free_form_dates(spark):
    cases = {
        "dinsdag 5 maart 2024 om 7u30": "2024-03-05 07:30",
        "Tue, March 5th, 2024 at 7pm": "2024-03-05 19:00",
        "Tue Mar 05 12:10:00 a.m. CET 2024": "2024-03-05 00:10",
        "okt\u00a05\u00a02024": "2024-10-05",
        "05-Mar-24": "2024-03-05",
        "2024-03-05T07:30:15.250+02:00": "2024-03-05 07:30:15",
        "20240305T073015Z": "2024-03-05 07:30:15",
        "5/3/2024 7:30": "2024-05-03 07:30",
        "15.03.2024 7:30": "2024-03-15 07:30",
        "3/25/99": "1999-03-25",
        "1709623815000": "2024-03-05 07:30:15",
    }
    recovered_df = imports.recover_unparsed_dates(
        make_imports_df(spark, "date_text", cases)
    )
    assert values(recovered_df, "started_at") == [
        at(timestamp) for timestamp in cases.values()
    ]


def test_recovery_round_trips_random_timestamps_across_formats(spark):
    formats = [
        "%Y/%m/%d %H:%M",
        "%A %d %B %Y, %H:%M",
        "%B %d %Y %I:%M %p",
        "%m.%d.%y %Hh%M",
        "%c",
    ]
    formats += [
        "%a, %d %b %Y %H:%M:%S +0100",
        "%Y-%b-%d %H:%M",
        "%H:%M %m-%d-%Y",
        "%Y%m%d%H%M%S",
    ]
    rng = Random(0)
    minute_offsets = rng.sample(range(4_000_000), 450)
    timestamps = [
        datetime(2018, 1, 1) + timedelta(minutes=offset) for offset in minute_offsets
    ]
    date_strings = [timestamp.strftime(rng.choice(formats)) for timestamp in timestamps]
    recovered_df = imports.recover_unparsed_dates(
        make_imports_df(spark, "date_text", date_strings)
    )
    assert values(recovered_df, "started_at") == timestamps


def test_recovery_returns_null_for_invalid_dates_and_skips_parsed_dates(spark):
    invalid_dates = ["gisteren", "########", "30 feb 2024", "maart 2024"]
    invalid_dates += [
        "14/14/2022",
        "2024/03/05 25:00",
        "2024/03/05 19:30 am",
        "2024/03/05 0:30 pm",
    ]
    imports_df = make_imports_df(
        spark, "date_text", [*invalid_dates, "2024-03-05", " ", None]
    )
    recovered_df = imports.recover_unparsed_dates(imports_df)
    assert values(recovered_df, "date_text", "started_at") == [
        (text, None) for text in invalid_dates
    ]


@pytest.mark.parametrize("mode, n_dated", [("off", 1), ("common", 7), ("any", 8)])
def test_lenient_date_parsing_applies_only_when_enabled(spark, mode, n_dated):
    cases = {
        "3/5/2024 07:30": "2024-03-05 07:30",
        "2024-03-05 07:30": "2024-03-05 07:30",
        " MARCH 5, 2024\u00a0": "2024-03-05",
        "Friday, 5th March 2024 12:30 am": "2024-03-05 00:30",
        "2024/03/05 07:30:15": "2024-03-05 07:30:15",
        "3.5.2024 7:30": "2024-03-05 07:30",
        "2024-03-05T07:30:15-02:00": "2024-03-05 07:30:15",
        "dinsdag 5 maart 2024": "2024-03-05",
        "Tuesday, 5th March 2024 19:30 am": None,
        "February 30, 2024": None,
    }
    parsed_df = imports.parse_dates(
        make_imports_df(spark, "date_text", cases), Rules(lenient_dates=mode)
    )
    expected_parsed = zip(
        map(at, list(cases.values())[:n_dated]), ["numeric", *["lenient"] * 7]
    )
    assert values(parsed_df, "started_at", "form") == [
        *expected_parsed,
        *[(None, None)] * (10 - n_dated),
    ]


def test_fills_dates_from_log_only_for_unambiguous_matches(spark):
    logged_sessions = [
        ("2024-01-01", 600),
        ("2024-01-01", 600),
        ("2024-02-01", 900),
        ("2024-03-01", 900),
    ]
    log_df = make_log_df(
        spark, *(session(day, moving_s=seconds) for day, seconds in logged_sessions)
    )
    rows = [
        {"activity_type": "Wandelen", "moving_text": text}
        for text in ("600", "900", "1200")
    ]
    typed_df = imports.cast_imports(make_df(spark, IMPORT_ROWS, rows))
    assert values(fill_dates_from_log(typed_df, log_df), "src_order", "started_at") == [
        (1, at("2024-01-01"))
    ]
