"""Tests for the command-line interface and rules validation."""

from __future__ import annotations

import json

import pytest

from paceline import cli
from paceline.plans.refresh import REJECTED_TABLE
from paceline.rules import Rules
from paceline.sources.store import get_latest_version
from paceline.sources.tables import ACTIVITIES, DETAIL_RESPONSES, PAGE_RESPONSES
from paceline.streaming.sessions import WEEKLY_TOTALS
from tests.support.rows import (
    make_fetch_pages,
    write_input_file,
    listed,
    make_page,
    session,
    values,
)


@pytest.fixture
def log(spark, tmp_path):
    return write_input_file(
        tmp_path, ACTIVITIES, [session(kind="Zwemmen", speed_kmh=2)]
    )


def test_fail_on_outage_exits_after_publishing_rejected_fetches(spark, log, tmp_path):
    pages_path = write_input_file(tmp_path, PAGE_RESPONSES, [make_page(1, None, 401)])
    output_dir = str(tmp_path / "out")
    details_path = write_input_file(tmp_path, DETAIL_RESPONSES, [])
    command = [
        "refresh",
        "--pages",
        pages_path,
        "--details",
        details_path,
        "--previous",
        log,
        "--output",
        output_dir,
    ]
    with pytest.raises(SystemExit, match="no fetch was sound"):
        cli.main([*command, "--fail-on-outage"])
    version = get_latest_version(spark, output_dir)
    assert values(version.read(REJECTED_TABLE), "verdict", by="athlete_id") == [
        "http_error"
    ]
    assert values(version.read(ACTIVITIES.name), "activity_type") == ["Zwemmen"]

    cli.main(command)
    write_input_file(
        tmp_path, PAGE_RESPONSES, make_fetch_pages(listed(1), athlete_id=2)
    )
    cli.main([*command, "--fail-on-outage"])


def test_query_job_publishes_named_query_and_rejects_unknown_name(spark, log, tmp_path):
    path_args = ["--data-dir", str(tmp_path), "--output", str(tmp_path / "out")]
    cli.main(["query", "--name", "yearly_totals", *path_args])
    totals_df = get_latest_version(spark, path_args[-1]).read("yearly_totals")
    assert values(totals_df, "year", "sessions", by="year") == [(2024, 1)]
    with pytest.raises(ValueError, match="no query named 'totals'"):
        cli.main(["query", "--name", "totals", *path_args])


def test_stream_processes_all_available_files_then_stops(spark, log, tmp_path):
    write_input_file(tmp_path, ACTIVITIES, [session(src_order=2)])
    output_dir = str(tmp_path / "out")
    checkpoint_dir = str(tmp_path / "progress")
    path_args = ["--landing", log, "--output", output_dir, "--progress", checkpoint_dir]
    cli.main(["stream-weekly-totals", *path_args, "--files-per-batch", "1"])
    version = get_latest_version(spark, output_dir)
    assert version.number == 2
    assert values(version.read(WEEKLY_TOTALS), "sessions", by="week_start") == [2]


@pytest.mark.parametrize("job", cli.JOBS)
def test_every_job_reports_missing_required_options(job, capsys):
    with pytest.raises(SystemExit):
        cli.main([job])
    assert "the following arguments are required: --" in capsys.readouterr().err


@pytest.mark.parametrize(
    "setting",
    [
        {"speed_unit": "mph"},
        {"history_cap": 0},
        {"first_weekday": 7},
        {"zone_bounds": [1, 2]},
    ],
)
def test_invalid_rules_raise_error_naming_the_setting(setting):
    with pytest.raises(ValueError, match=next(iter(setting))):
        Rules(**setting)
