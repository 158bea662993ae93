"""Tests for batch job guarantees: auxiliary tables, idempotent reruns and failure recovery."""

from __future__ import annotations

from datetime import date
from itertools import count

import pytest

from paceline.operators import totals
from paceline.operators.cleaning import get_dated_sessions
from paceline.operators.csv_records import HEADER_LINE, read_records
from paceline.plans import refresh, scheduled, upkeep
from paceline.plans.refresh import Run
from paceline.rules import Rules
from paceline.sources.csv_logs import read_log_files
from paceline.sources.store import get_latest_version
from paceline.sources.tables import (
    ACTIVITIES,
    CSV_FILES,
    DETAIL_RESPONSES,
    IMPORT_ROWS,
    PAGE_RESPONSES,
)
from paceline.streaming.sessions import type_import_rows
from tests.support.compare import assert_tables_equal, expected
from tests.support.rows import (
    make_detail,
    make_fetch_pages,
    write_input_file,
    listed,
    make_page,
    session,
    values,
)

AS_OF = date(2025, 8, 1)
ROW_KEY = ["athlete_id", "src_order"]


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def log(spark, tmp_path):
    rows = [
        session("2019-05-01", athlete_id=athlete_id, activity_id=99)
        for athlete_id in (1, 2, 3)
    ]
    return write_input_file(tmp_path, ACTIVITIES, [*rows, session(None, athlete_id=3)])


@pytest.fixture
def run(spark, tmp_path):
    """Build a run with two sessions for athlete 1, a failed fetch for 2 and no fetch for 3."""
    pages = [
        *make_fetch_pages(listed(1), listed(2)),
        make_page(1, None, 429, athlete_id=2),
    ]
    details = [make_detail(1, 100), make_detail(2, 200)]
    return Run(
        write_input_file(tmp_path, PAGE_RESPONSES, pages),
        write_input_file(tmp_path, DETAIL_RESPONSES, details),
    )


def stop(*_arguments):
    raise RuntimeError("stopped")


def test_refresh_replaces_only_athletes_with_successful_fetch(spark, run, log, output):
    version = refresh.refresh_snapshot(spark, run, log, output)
    rows = values(
        version.read(ACTIVITIES.name), "athlete_id", "activity_id", by=ROW_KEY
    )
    assert rows == [(1, 1), (1, 2), (2, 99), (3, 99), (3, None)]
    rejected = values(
        version.read(refresh.REJECTED_TABLE), "athlete_id", "verdict", by="athlete_id"
    )
    assert rejected == [(2, "http_error")]


def test_refresh_is_idempotent_and_next_run_resumes_backfill(
    spark, run, tmp_path, output
):
    def refresh_and_get_calories():
        version = refresh.refresh_snapshot(
            spark, run, output, output, Rules(detail_budget=1)
        )
        return values(version.read(ACTIVITIES.name), "calories")

    assert refresh_and_get_calories() == [100, 0]
    assert refresh_and_get_calories() == [100, 0]
    write_input_file(tmp_path, DETAIL_RESPONSES, [make_detail(2, 250, response_id=3)])
    assert refresh_and_get_calories() == [100, 250]


def test_repeated_merge_adds_no_rows(spark, run, log, output):
    def merge(previous_path):
        merged_df = refresh.merge_keep_history(spark, run, previous_path, output).read(
            ACTIVITIES.name
        )
        return values(merged_df.filter("athlete_id = 1"), "activity_id", "action")

    assert merge(log) == [(99, "kept"), (1, "inserted"), (2, "inserted")]
    assert merge(output) == [(99, "kept"), (1, "updated"), (2, "updated")]


def test_csv_refresh_reuses_calories_and_leaves_other_logs_unchanged(
    spark, run, tmp_path, output
):
    logs_dir = tmp_path / "logs"
    logs_dir.mkdir()
    original_csv = f"{HEADER_LINE}2025-01-01 00:02:00,,,,,,,,,,55\n1 jan 2025 00:01:00,,,,,,,,,,66\n"
    for athlete_id in (1, 2):
        (logs_dir / f"{athlete_id}.csv").write_text(original_csv, encoding="utf-8")
    # Synthetic file with deliberately invalid UTF-8.
    (logs_dir / "3.csv").write_bytes(b"\xff\xfe\x00")

    refresh.refresh_csv_logs(spark, run, str(logs_dir), output)
    current_df = read_records(read_log_files(spark, str(logs_dir), output))
    assert values(current_df, "calories_text", by=ROW_KEY) == [
        "100.0",
        "55.0",
        "55",
        "66",
    ]
    assert (logs_dir / "1.csv").read_text(encoding="utf-8") == original_csv


@pytest.fixture
def compared(monkeypatch) -> list[set[int]]:
    """Record the athlete IDs in each year-over-year comparison the scheduled job computes."""
    athlete_ids_per_call = []

    def year_over_year_spy(sessions_df, as_of):
        athlete_ids_per_call.append(set(values(sessions_df, "athlete_id")))
        return totals.year_over_year(sessions_df, as_of)

    monkeypatch.setattr(scheduled, "year_over_year", year_over_year_spy)
    return athlete_ids_per_call


def test_rerun_recovers_from_failure_between_refresh_and_report(
    spark, run, log, tmp_path, output, monkeypatch, compared
):
    snapshot_path = str(tmp_path / "snapshot")
    scheduled.publish_year_over_year(spark, log, output, AS_OF)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(scheduled, "year_over_year", stop)
        scheduled.refresh_and_report(
            spark, run, snapshot_path, output, AS_OF, start=log
        )

    for _ in range(2):
        report_version = scheduled.refresh_and_report(
            spark, run, snapshot_path, output, AS_OF, start=log
        )
    assert (get_latest_version(spark, snapshot_path).number, report_version.number) == (
        1,
        2,
    )
    yearly_df = report_version.read(scheduled.YEAR_OVER_YEAR).filter(
        "measure = 'sessions'"
    )
    assert values(yearly_df, "year", "total", by="athlete_id") == [
        (2025, 2),
        (2019, 1),
        (2019, 1),
    ]
    assert compared[-1] == {1}

    scheduled.refresh_and_report(spark, run, snapshot_path, output, date(2025, 8, 2))
    assert len(compared[-1]) == 3


@pytest.mark.parametrize(
    "start_version, reported", [(1, "start"), (2, "start"), (1, "other")]
)
def test_report_matches_snapshot_regardless_of_previous_source_log(
    spark, run, log, tmp_path, output, compared, start_version, reported
):
    start_path, other_path, snapshot_path = (
        str(tmp_path / name) for name in ("start", "other", "snapshot")
    )
    for _ in range(start_version):
        upkeep.dedupe_activities(spark, log, start_path)
    upkeep.dedupe_activities(
        spark,
        write_input_file(tmp_path / "x", ACTIVITIES, [session(athlete_id=8)]),
        other_path,
    )
    scheduled.publish_year_over_year(spark, str(tmp_path / reported), output, AS_OF)

    def rerun_and_compare() -> set[int]:
        report_version = scheduled.refresh_and_report(
            spark, run, snapshot_path, output, AS_OF, start=start_path
        )
        expected_df = totals.year_over_year(
            get_dated_sessions(ACTIVITIES.read(spark, snapshot_path)), AS_OF
        )
        assert_tables_equal(
            report_version.read(scheduled.YEAR_OVER_YEAR).toArrow(),
            expected_df.toArrow(),
        )
        return compared[-1]

    assert (rerun_and_compare() == {1}) == (reported == "start")
    upkeep.dedupe_activities(spark, other_path, snapshot_path)
    scheduled.publish_year_over_year(spark, start_path, output, AS_OF)
    assert 8 in rerun_and_compare()
