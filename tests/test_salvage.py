"""Tests for recovering records from CSV logs, using synthetic malformed files."""

from __future__ import annotations

from pathlib import Path

from paceline.operators.csv_records import HEADER_LINE, audit_files, read_records
from paceline.plans.upkeep import QUARANTINE, RECORD_OUTCOMES, salvage_csv_logs
from paceline.sources.csv_logs import LOGS, read_log_files
from paceline.sources.store import Version
from tests.support.rows import values

SEMICOLON_HEADER = HEADER_LINE.replace(",", ";")
SORT_COLUMNS = ["athlete_id", "src_order"]


def run_salvage(
    spark, tmp_path: Path, *csv_texts: str, folder: str = "logs"
) -> Version:
    (tmp_path / folder).mkdir()
    for athlete, text in enumerate(csv_texts):
        (tmp_path / folder / f"{athlete}.csv").write_bytes(text.encode())
    return salvage_csv_logs(spark, str(tmp_path / folder), str(tmp_path / "out"))


def read_files(folder: str | Path) -> dict[str, str]:
    files = Path(str(folder).removeprefix("file:")).iterdir()
    return {file.name: file.read_bytes().decode() for file in files}


def test_salvage_validates_each_record_and_rerun_overwrites_output(
    strained_spark, tmp_path
):
    csv_texts = [
        f'\ufeff\r\n{HEADER_LINE}a,"b"\r\n\nc',
        f'\n{SEMICOLON_HEADER}a;"x;\ny"; pad ;1,5\r\n{";" * 11}\n""\nb;"cut\noff',
        f"{HEADER_LINE}{',' * 11}\nsame\nsame\n",
        "Afstand,Beweegtijd\n1,2\n",
        HEADER_LINE,
        SEMICOLON_HEADER,
        "",
    ]
    version = run_salvage(strained_spark, tmp_path, *csv_texts)
    assert read_files(version.folders(LOGS)[0]) == {
        "0.csv": csv_texts[0],
        "1.csv": f'{HEADER_LINE}a,"x;\ny", pad ,"1,5"\n""\n',
        "2.csv": f"{HEADER_LINE}same\nsame\n",
        "4.csv": HEADER_LINE,
    }
    assert values(
        version.read(QUARANTINE), *SORT_COLUMNS, "outcome", "raw_text", by=SORT_COLUMNS
    ) == [
        (1, 2, "overlong", ";" * 11),
        (1, 4, "cut_off", 'b;"cut\noff'),
        (2, 1, "overlong", "," * 11),
        (3, 1, "missing_column", "1,2"),
    ]
    record_numbers = values(version.read(RECORD_OUTCOMES), "record_no", by=SORT_COLUMNS)
    assert record_numbers == [1, 2, 1, None, 2, None, None, 1, 2, None]
    audit_df = audit_files(read_log_files(strained_spark, str(tmp_path / "out")))
    assert values(audit_df, "verdict", by="athlete_id") == ["ok"] * 4
    assert read_files(tmp_path / "logs") == {
        f"{n}.csv": text for n, text in enumerate(csv_texts)
    }

    rerun_version = run_salvage(strained_spark, tmp_path, HEADER_LINE, folder="mended")
    assert [read_files(folder) for folder in rerun_version.folders(LOGS)] == [
        {"0.csv": HEADER_LINE}
    ]
    assert rerun_version.read(QUARANTINE).isEmpty()
