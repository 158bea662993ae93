"""Streaming results must not depend on arrival order, batch boundaries, restarts or replays."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Sequence
from pathlib import Path
from random import Random
from typing import NamedTuple

import pytest

from paceline.plans.refresh import Run, refresh_snapshot
from paceline.rules import Rules
from paceline.sources.buckets import BUCKET_BYTES_SETTING
from paceline.sources.store import Version, compact, get_latest_version
from paceline.sources.tables import (
    ACTIVITIES,
    DETAIL_RESPONSES,
    GEAR_NAMES,
    GEAR_PERIODS,
    IMPORT_ROWS,
    LANDED_FETCHES,
    PAGE_RESPONSES,
    Table,
)
from paceline.streaming import fetches, responses, sessions
from paceline.streaming.refresh import refresh_stream
from paceline.streaming.runner import Feed
from tests.support.ahead import prefetch_results
from tests.support.awkward import make_edge_case_tables
from tests.support.compare import assert_tables_equal, expected
from tests.support.plans import explain_plan
from tests.support.rows import (
    make_arrow_table,
    make_detail,
    make_fetch_pages,
    write_input_file,
    make_landed_fetch,
    listed,
    session,
    values,
)

TABLES = make_edge_case_tables(seed=3)
NUM_DELIVERIES = 3


def make_stream_config(folder: Path, table) -> Feed:
    return Feed(
        table.path_in(str(folder)), str(folder / "output"), str(folder / "progress")
    )


def deliver_in_batches(spark, folder: Path, streamed_tables, start_query) -> Version:
    """Write the shuffled input rows in batches, restarting the query for each batch.

    After the second batch, delete its checkpoint commit file to simulate a crash just after
    publishing, so Spark replays that batch. The output tables are compacted before the replay.
    """
    config = make_stream_config(folder, streamed_tables[0])
    rows_by_table = {
        table: make_arrow_table(table, TABLES[table]).to_pylist()
        for table in streamed_tables
    }
    for rows in rows_by_table.values():
        Random(0).shuffle(rows)
    for table in TABLES.keys() - streamed_tables:
        write_input_file(folder, table, TABLES[table])
    for batch_index in range(NUM_DELIVERIES):
        for table, rows in rows_by_table.items():
            write_input_file(folder, table, rows[batch_index::NUM_DELIVERIES])
        start_query(config).awaitTermination()
        if batch_index == 1:
            for commit_file in Path(config.progress, "commits").glob("*1*"):
                commit_file.unlink()
            compact(spark, config.output)
    return get_latest_version(spark, config.output)


class StreamingCase(NamedTuple):
    """A streaming job, its output table, and its streaming and static input tables."""

    job: Callable
    table: str
    streamed: list[Table]
    fixed: Sequence[Table] = ()


# Keyed by the name of the reference SQL statement that produces the expected final table.
CASES = {
    "stream_weekly_totals": StreamingCase(
        sessions.weekly_totals, sessions.WEEKLY_TOTALS, [ACTIVITIES]
    ),
    "stream_streaks": StreamingCase(
        sessions.daily_streaks, sessions.DAILY_STREAKS, [ACTIVITIES]
    ),
    "stream_personal_records": StreamingCase(
        sessions.all_time_records, sessions.ALL_TIME_RECORDS, [ACTIVITIES]
    ),
    "landed_sessions": StreamingCase(
        fetches.audit_fetches, fetches.RECORDS, [LANDED_FETCHES]
    ),
    "stream_new_activities": StreamingCase(
        fetches.new_activities, fetches.NEW_ACTIVITIES, [LANDED_FETCHES], [ACTIVITIES]
    ),
    "stream_report_upkeep": StreamingCase(
        fetches.yearly_totals, fetches.YEARLY_TOTALS, [LANDED_FETCHES], [ACTIVITIES]
    ),
    "stream_rate_limit_windows": StreamingCase(
        responses.rate_limit_windows, responses.CALL_WINDOWS, [DETAIL_RESPONSES]
    ),
    "stream_detail_join": StreamingCase(
        responses.pair_details,
        responses.DETAIL_PAIRS,
        [PAGE_RESPONSES, DETAIL_RESPONSES],
    ),
}


@pytest.fixture(scope="module")
def disturbed(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")

    def run_case(statement: str) -> tuple[Path, Version]:
        case, folder = CASES[statement], root / statement
        _, *extra_paths = (
            table.path_in(str(folder)) for table in (*case.streamed, *case.fixed)
        )
        return folder, deliver_in_batches(
            spark,
            folder,
            case.streamed,
            lambda config: case.job(spark, config, *extra_paths),
        )

    yield from prefetch_results(request, run_case, "statement")


def test_each_import_row_is_either_loaded_or_quarantined(spark, tmp_path):
    version = deliver_in_batches(
        spark,
        tmp_path,
        [IMPORT_ROWS],
        lambda config: sessions.type_import_rows(spark, config),
    )
    typed_table = expected(tmp_path, "typed_texts")
    has_start_time = typed_table["started_at"].is_valid()
    activities_df = version.read(ACTIVITIES.name).drop("category")
    assert_tables_equal(activities_df.toArrow(), typed_table.filter(has_start_time))
    expected_quarantined = typed_table.filter(typed_table["started_at"].is_null())[
        "src_order"
    ].to_pylist()
    assert values(version.read(sessions.QUARANTINE), "src_order") == sorted(
        expected_quarantined
    )


def reference_refresh(folder: Path, budget: int) -> list[tuple]:
    """Return the expected IDs and calories of the final log by applying valid fetches in order."""
    logs = defaultdict(list)
    listings = defaultdict(list)
    for row in sorted(TABLES[ACTIVITIES], key=lambda row: row["src_order"]):
        logs[row["athlete_id"]].append(row)
    for row in expected(folder, "landed_sessions").sort_by("src_order").to_pylist():
        listings[row["fetch_id"]].append(row)
    fetches_by_id = {fetch["fetch_id"]: fetch for fetch in TABLES[LANDED_FETCHES]}
    valid_fetches = [fetches_by_id[fetch_id] for fetch_id in listings]

    for fetch in sorted(
        valid_fetches, key=lambda fetch: (fetch["fetched_at"], fetch["fetch_id"])
    ):
        rows_with_calories = [
            row for row in logs[fetch["athlete_id"]] if (row["calories"] or 0) > 0
        ]
        calorie_cache = {
            row["started_at"]: row["calories"] for row in rows_with_calories
        }
        calls = {
            call["activity_id"]: call for call in fetch["detail_list"] or [] if call
        }
        remaining_calls = budget
        for row in listings[fetch["fetch_id"]]:
            row["calories"] = calorie_cache.get(row["started_at"], 0)
            call = calls.get(row["activity_id"])
            if row["calories"] or not remaining_calls or not call:
                continue
            if call["http_status"] == 429:
                remaining_calls = 0
            elif call["http_status"] == 200 and isinstance(
                body := parse_json_or_none(call["body"]), dict
            ):
                row["calories"] = body.get("calories") or 0
                remaining_calls -= 1
        logs[fetch["athlete_id"]] = listings[fetch["fetch_id"]]
    columns = ("athlete_id", "src_order", "activity_id", "calories")
    return sorted(
        tuple(row[name] for name in columns) for log in logs.values() for row in log
    )


def parse_json_or_none(body: str | None):
    try:
        return json.loads(body or "")
    except ValueError:
        return None


def test_streaming_refresh_matches_applying_fetches_in_order(strained_spark, tmp_path):
    log_path = ACTIVITIES.path_in(str(tmp_path))
    rules = Rules(detail_budget=2)
    version = deliver_in_batches(
        strained_spark,
        tmp_path,
        [LANDED_FETCHES],
        lambda config: refresh_stream(strained_spark, config, log_path, rules=rules),
    )
    key_columns = ["athlete_id", "src_order"]
    actual = values(
        version.read(ACTIVITIES.name),
        *key_columns,
        "activity_id",
        "calories",
        by=key_columns,
    )
    assert actual == reference_refresh(tmp_path, rules.detail_budget)

    audit_rows = (
        expected(tmp_path, "stream_fetch_audit").sort_by("fetch_id").to_pylist()
    )
    rejected = [
        (row["fetch_id"], row["verdict"])
        for row in audit_rows
        if row["verdict"] != "ok"
    ]
    assert (
        values(version.read(fetches.QUARANTINE), "fetch_id", "verdict", by="fetch_id")
        == rejected
    )


def test_late_arriving_fetch_propagates_calories_like_batch_refresh(spark, tmp_path):
    initial_rows = [session("2025-01-01 00:03", calories=30), session(athlete_id=2)]
    log_path = write_input_file(tmp_path, ACTIVITIES, initial_rows)
    gear_paths = [
        write_input_file(tmp_path, table, TABLES[table])
        for table in (GEAR_NAMES, GEAR_PERIODS)
    ]
    older_responses = (make_fetch_pages(listed(1)), [make_detail(1, 10)])
    all_activities = [listed(1, gear_id="g1"), listed(2, type="Ride"), listed(3)]
    newer_responses = (make_fetch_pages(*all_activities), [make_detail(2, 20)])
    config = make_stream_config(tmp_path, LANDED_FETCHES)

    def refresh_with_fetch(fetch):
        write_input_file(tmp_path, LANDED_FETCHES, [fetch])
        refresh_stream(spark, config, log_path, *gear_paths).awaitTermination()
        return get_latest_version(spark, config.output).read(ACTIVITIES.name)

    first_df = refresh_with_fetch(make_landed_fetch(2, 2, *newer_responses))
    assert values(first_df.filter("athlete_id = 1"), "calories") == [0, 20, 30]
    final_df = refresh_with_fetch(make_landed_fetch(1, 1, *older_responses))
    assert values(final_df.filter("athlete_id = 1"), "calories") == [10, 20, 0]

    previous_path = log_path
    for run_index, (pages, details) in enumerate([older_responses, newer_responses]):
        folder = tmp_path / f"run{run_index}"
        response_paths = write_input_file(
            folder, PAGE_RESPONSES, pages
        ), write_input_file(folder, DETAIL_RESPONSES, details)
        batch_version = refresh_snapshot(
            spark,
            Run(*response_paths, *gear_paths),
            previous_path,
            str(folder / "snapshot"),
        )
        previous_path = str(folder / "snapshot")
    assert_tables_equal(
        final_df.toArrow(), batch_version.read(ACTIVITIES.name).toArrow()
    )


@pytest.mark.parametrize(
    "job, table",
    [(refresh_stream, "starting_calories"), (fetches.new_activities, "known_sessions")],
)
def test_incremental_batch_prunes_buckets_by_athlete(
    spark, tmp_path, monkeypatch, job, table
):
    spark = spark.newSession()
    spark.conf.set(BUCKET_BYTES_SETTING, "8000")
    initial_rows = [
        session(athlete_id=athlete, activity_id=9, calories=1)
        for athlete in range(10_000)
    ]
    log_path = write_input_file(tmp_path, ACTIVITIES, initial_rows)
    config = make_stream_config(tmp_path, LANDED_FETCHES)
    write_input_file(
        tmp_path,
        LANDED_FETCHES,
        [make_landed_fetch(1, 1, make_fetch_pages(listed(1)), athlete_id=41)],
    )
    job(spark, config, log_path).awaitTermination()

    scan_plans = {}
    scanned_folders = {}
    original_read = Version.read
    first_version = get_latest_version(spark, config.output)

    def spy_on_read(version, name, only=None):
        df = original_read(version, name, only)
        scan_plans[name] = explain_plan(df, "formatted")
        scanned_folders[name] = {Path(file).parent for file in df.inputFiles()}
        return df

    monkeypatch.setattr(Version, "read", spy_on_read)
    write_input_file(
        tmp_path,
        LANDED_FETCHES,
        [make_landed_fetch(2, 2, make_fetch_pages(listed(2)), athlete_id=42)],
    )
    job(spark, config, log_path).awaitTermination()
    assert len(scanned_folders[table]) == 1 < len(first_version.folders(table))
    second_version = get_latest_version(spark, config.output)
    for name in first_version:
        unchanged_folders = set(first_version.folders(name)) & set(
            second_version.folders(name)
        )
        assert (
            unchanged_folders or len(first_version.folders(name)) == 1
        ), f"all of {name} was rewritten"
    assert len(scan_plans) > 1 and all(
        "EqualTo(athlete_id,42)" in plan for plan in scan_plans.values()
    )
