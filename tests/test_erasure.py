"""Tests for erasing the data of athletes who have revoked access. All responses are synthetic."""

from __future__ import annotations

from datetime import datetime

import pytest

from paceline.operators.revocations import find_revocations
from paceline.plans import erasure
from paceline.plans.erasure import (
    PERSONAL_DATA_TABLES,
    RECEIPT_TABLE,
    erase_revoked_athletes,
)
from paceline.sources.csv_logs import read_log_files
from paceline.sources.store import get_latest_version
from paceline.sources.tables import LANDED_FETCHES, PAGE_RESPONSES
from tests.support.rows import (
    make_df,
    write_input_file,
    make_landed_fetch,
    make_page,
    values,
)


def make_page_response(athlete_id: int, day: int, status: int | None) -> dict:
    return make_page(
        day, [], status, athlete_id=athlete_id, fetched_at=datetime(2025, 8, day)
    )


def test_only_401_after_last_success_counts_as_revocation(spark):
    statuses_by_athlete = {
        1: [401, 200, 500, 401, 401],
        2: [401, 200],
        3: [429, None],
        4: [200],
        5: [401],
        6: [401],
    }
    pages = [
        make_page_response(athlete_id, day, status)
        for athlete_id, statuses in statuses_by_athlete.items()
        for day, status in enumerate(statuses, 1)
    ]
    fetches = [
        make_landed_fetch(1, 1, [None, make_page(1, [], 401)], athlete_id=4),
        make_landed_fetch(2, 9, [make_page(7, "junk")], athlete_id=5),
        make_landed_fetch(3, 9, None, athlete_id=6),
    ]
    revocations_df = find_revocations(
        make_df(spark, PAGE_RESPONSES, pages), make_df(spark, LANDED_FETCHES, fetches)
    )
    assert values(revocations_df, "athlete_id", "revoked_at", by="athlete_id") == [
        (1, datetime(2025, 8, 4)),
        (6, datetime(2025, 8, 1)),
    ]


def test_no_version_retains_erased_athlete_and_failed_run_publishes_nothing(
    spark, tmp_path, monkeypatch
):
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    for table in PERSONAL_DATA_TABLES:
        write_input_file(
            input_dir, table, [{"athlete_id": athlete_id} for athlete_id in (1, 2, 2)]
        )
    write_input_file(input_dir, PAGE_RESPONSES, [make_page_response(1, 1, 401)])
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(erasure, "erasure_receipt", None)
        erase_revoked_athletes(spark, str(input_dir), output_dir)
    assert not list(get_latest_version(spark, output_dir))

    receipt_df = erase_revoked_athletes(spark, str(input_dir), output_dir).read(
        RECEIPT_TABLE
    )
    remaining_counts = values(receipt_df, "athlete_id", "rows_after", by="athlete_id")
    assert remaining_counts == [(1, 0)] * 8 + [(2, 2)] * 8
    for table in PERSONAL_DATA_TABLES:
        assert values(table.read(spark, output_dir), "athlete_id", by="athlete_id") == [
            2,
            2,
        ]
    assert read_log_files(spark, output_dir).count() == 2

    write_input_file(input_dir, PAGE_RESPONSES, [make_page_response(2, 1, 401)])
    with pytest.raises(FileExistsError, match="earlier files"):
        erase_revoked_athletes(spark, str(input_dir), output_dir)
    assert get_latest_version(spark, output_dir).number == 1
