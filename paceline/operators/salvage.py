"""Recover valid records from CSV logs that fail the file audit.

A semicolon-delimited spreadsheet export, a truncated transfer or a single extra delimiter fails the
audit for the whole file, even though nearly all of its records are valid. This module validates
each record individually.

``chunks`` are logs as returned by :func:`paceline.sources.csv_logs.read_log_chunks`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from paceline.functions import csv_text
from paceline.functions.text import concat_ordered
from paceline.operators.csv_records import first_missing, validate_files
from paceline.operators.frames import with_columns, aggregate_by
from paceline.operators.skew import ROWS_BEFORE, Total, running

IS_PUBLISHED = "outcome IN ('intact', 'salvaged')"


def triage_files(chunks: DataFrame) -> DataFrame:
    """Add ``is_sound`` (the chunk's file is valid) and, for invalid files, ``has_semicolons``."""
    validated = with_columns(
        validate_files(chunks), is_sound="verdict = 'ok' AND NOT is_damaged_elsewhere"
    )
    return validated.selectExpr(
        *chunks.columns,
        "is_sound",
        f"NOT is_sound AND {csv_text.is_semicolon_delimited('csv_text')} AS has_semicolons",
    )


def classify_records(triaged: DataFrame) -> DataFrame:
    """Return one row per data record of every file, with its ``outcome``.

    Records in a valid file are ``intact``. Otherwise the outcome is ``missing_column`` if the header
    lacks a column even when split on the detected delimiter, ``cut_off`` if the record has an
    unclosed quote, ``overlong`` if it has more fields than the header, and ``salvaged`` if none of
    these apply. Salvaged records have a rewritten ``line`` and ``header_line``; rejected records
    have their ``raw_text``.
    """

    def apply_with_delimiter(build_expr: Callable[[str, str], str], text: str) -> str:
        return f"IF(has_semicolons, {build_expr(text, ';')}, {build_expr(text, ',')})"

    with_records = with_columns(
        triaged, records=apply_with_delimiter(csv_text.records, "csv_text")
    )
    with_header = with_columns(
        with_records, header=apply_with_delimiter(csv_text.fields, "get(records, 0)")
    )
    records = with_header.selectExpr(
        *("athlete_id", "part_no", "is_sound", "has_semicolons", "records"),
        "array_size(header) AS width",
        f"{first_missing('header')} IS NOT NULL AS lacks_column",
        f"{csv_text.format_csv_line('header')} AS header_line",
    ).selectExpr("*", "posexplode_outer(records) AS (position, record)")
    outcome = f"""CASE
        WHEN is_sound THEN 'intact'
        WHEN lacks_column THEN 'missing_column'
        WHEN NOT {apply_with_delimiter(csv_text.quotes_are_closed, "record")} THEN 'cut_off'
        WHEN array_size(fields) > width THEN 'overlong'
        ELSE 'salvaged' END"""
    fields = f"IF(is_sound, NULL, {apply_with_delimiter(csv_text.fields, 'record')})"
    return with_columns(
        with_columns(records.filter("position > 0"), fields=fields), outcome=outcome
    ).selectExpr(
        *("athlete_id", "part_no", "position", "outcome"),
        f"IF(outcome = 'salvaged', {csv_text.format_csv_line('fields')}, NULL) AS line",
        "IF(outcome = 'salvaged', header_line, NULL) AS header_line",
        f"IF({IS_PUBLISHED}, NULL, record) AS raw_text",
    )


def number_records(classified: DataFrame) -> DataFrame:
    """Add each record's position in the original (``src_order``) and repaired log (``record_no``)."""
    preceding_counts = {
        "ahead": ROWS_BEFORE,
        "kept_ahead": Total("sum", f"IF({IS_PUBLISHED}, 1, 0)"),
    }
    return with_columns(
        running(classified, ["athlete_id"], ["part_no", "position"], preceding_counts),
        src_order="ahead + 1",
        record_no=f"IF({IS_PUBLISHED}, kept_ahead + 1, NULL)",
    ).drop("part_no", "position", *preceding_counts)


def build_repaired_csv(
    triaged: DataFrame, numbered: DataFrame, records_per_chunk: int
) -> DataFrame:
    """Return the repaired logs in chunks.

    Valid files are unchanged. Other files are rebuilt from their header and salvaged records.
    """
    unchanged = triaged.filter("is_sound").selectExpr(
        "athlete_id",
        "part_no AS piece_order",
        "is_whole",
        f"IF(part_no = 0, csv_text, {csv_text.strip_header('csv_text')}) AS text",
    )
    salvaged = with_columns(
        numbered.filter("outcome = 'salvaged'"),
        piece_order=f"(record_no - 1) DIV {records_per_chunk}",
        line="IF(record_no = 1, concat(header_line, line), line)",
    )
    rewritten = aggregate_by(
        salvaged,
        ["athlete_id", "piece_order"],
        is_whole=f"max(record_no) < {records_per_chunk}",
        text=concat_ordered("line", "record_no"),
    )
    return unchanged.unionByName(rewritten)
