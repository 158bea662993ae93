"""Tests for reading and writing CSV logs. The malformed files are synthetic."""

from __future__ import annotations

import csv
from pathlib import Path
from random import Random

from paceline.operators.csv_records import (
    HEADER_LINE,
    audit_files,
    read_records,
    assemble_files,
)
from paceline.plans.upkeep import export_snapshot_csv
from paceline.sources.csv_logs import LOGS, read_log_files
from paceline.sources.tables import ACTIVITIES, CSV_FILES
from tests.support.rows import make_df, write_input_file, session, values


def make_files_df(spark, *csv_texts):
    rows = [
        {"athlete_id": athlete_id, "csv_text": text}
        for athlete_id, text in enumerate(csv_texts)
    ]
    return assemble_files(make_df(spark, CSV_FILES, rows))


def export_logs(spark, tmp_path, rows) -> Path:
    version = export_snapshot_csv(
        spark, write_input_file(tmp_path, ACTIVITIES, rows), str(tmp_path / "out")
    )
    return Path(version.folders(LOGS)[0].removeprefix("file:"))


def test_audit_assigns_first_matching_verdict_to_each_file(spark):
    cases = {
        None: ("empty", None),
        "\ufeff\r\n\n": ("empty", None),
        HEADER_LINE: ("ok", 0),
        f"\ufeff\n{HEADER_LINE}\r\nshort\r\n\n \n,": ("ok", 3),
        f'{HEADER_LINE}a,5" wheel,"x""\n"': ("ok", 1),
        f'{HEADER_LINE}a,"cut""': ("malformed", None),
        f"{HEADER_LINE}{',' * 11}\n": ("malformed", None),
        HEADER_LINE.replace(",", ";"): ("missing_column", None),
        HEADER_LINE.replace("Afstand", "afstand") + '"cut': ("missing_column", None),
    }
    audit_df = audit_files(make_files_df(spark, *cases))
    assert values(audit_df, "verdict", "n_records", by="athlete_id") == list(
        cases.values()
    )
    missing_columns = values(audit_df, "first_missing", by="athlete_id")
    assert missing_columns[-2:] == ["Datum van activiteit", "Afstand"]


def test_fields_are_mapped_by_header_name(spark):
    header = f"Elevatiewinst,Afstand,Wattage,{HEADER_LINE}"
    records_df = read_records(
        make_files_df(spark, f'{header}1,2,,d,"", t ,3,,,,,4\n5,,6,,,,7,8,,,,9\n')
    )
    columns = (
        "distance_text",
        "elevation_text",
        "watts_text",
        "activity_name",
        "activity_type",
    )
    assert values(records_df, *columns) == [
        ("2", "1", "4", None, " t "),
        (None, "8", "6", None, None),
    ]


def test_long_fields_are_not_truncated(spark):
    name = 'a",\n' * 100_000
    escaped_name = name.replace('"', '""')
    records_df = read_records(
        make_files_df(spark, f'{HEADER_LINE}d,"{escaped_name}",t')
    )
    assert values(records_df, "activity_name", "activity_type") == [(name, "t")]


def test_export_round_trips_special_characters_and_is_readable_by_stdlib_csv(
    spark, tmp_path
):
    rng = Random(0)
    alphabet = 'a ,"\r\n\\\t#é朝\N{ZERO WIDTH NO-BREAK SPACE}'
    names = ["".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(300)]
    export_dir = export_logs(
        spark, tmp_path, [session(activity_name=name, gear=name) for name in names]
    )

    records_df = read_records(read_log_files(spark, str(export_dir)))
    assert values(records_df, "activity_name", "gear") == list(zip(names, names))
    with open(export_dir / "1.csv", encoding="utf-8", newline="") as file:
        assert [row["Naam activiteit"] for row in csv.DictReader(file)] == names


def test_export_writes_one_file_per_athlete_in_exchange_format(spark, tmp_path):
    rows = [
        session(None, None, src_order=9_000_000),
        session("2024-03-31 02:30", distance_km=4.5, moving_s=3688.9, src_order=-2),
        session(athlete_id=2),
    ]
    export_dir = export_logs(spark, tmp_path, rows)
    assert sorted(path.name for path in export_dir.iterdir()) == ["1.csv", "2.csv"]
    expected_lines = "2024-03-31 02:30:00,,Wandelen,4.5,,3688,,,,,\n,,,,,,,,,,\n"
    assert (export_dir / "1.csv").read_text(
        encoding="utf-8"
    ) == HEADER_LINE + expected_lines


def test_duration_outside_bigint_range_is_exported_in_full(spark, tmp_path):
    export_dir = export_logs(spark, tmp_path, [session(moving_s=-1e20)])
    assert f",-1{'0' * 20}," in (export_dir / "1.csv").read_text(encoding="utf-8")
