"""Builders for small input tables. All athletes, sessions and responses are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path
from typing import Any
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paceline.sources.tables import ACTIVITIES, IMPORT_ROWS, Table

Record = dict[str, Any]

at = datetime.fromisoformat

RUN_TIME = at("2025-08-08 02:00")


def make_arrow_table(table: Table, rows: Iterable[Mapping[str, Any]]) -> pa.Table:
    """Build an Arrow table from the rows using the table's schema.

    ``athlete_id`` defaults to 1 and ``src_order`` to the row's 1-based position.
    """
    records = [
        {"athlete_id": 1, "src_order": n, **row} for n, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(StructType.fromDDL(table.ddl)))


def make_df(
    spark: SparkSession, table: Table, rows: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Build a DataFrame from the rows using the table's schema."""
    return spark.createDataFrame(make_arrow_table(table, rows), table.ddl)


def write_input_file(
    data_dir: Path, table: Table, rows: Iterable[Mapping[str, Any]]
) -> str:
    """Append the rows to a table in ``data_dir`` as a new Parquet file; return the table path."""
    table_dir = Path(table.path_in(str(data_dir)))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table, rows), table_dir / f"{uuid4().hex}.parquet")
    return str(table_dir)


def make_log_df(spark: SparkSession, *rows: Record) -> DataFrame:
    """Build an activity log DataFrame from :func:`session` rows."""
    return make_df(spark, ACTIVITIES, rows)


def make_imports_df(
    spark: SparkSession, column: str, texts: Iterable[str | None]
) -> DataFrame:
    """Build a DataFrame of import rows, one per text, setting only the given column."""
    return make_df(spark, IMPORT_ROWS, ({column: text} for text in texts))


def values(
    df: DataFrame, *columns: str, by: str | list[str] = "src_order"
) -> list[Any]:
    """Collect one column as values, or several columns as tuples, ordered by ``by``."""
    rows = df.orderBy(by).select(*columns).collect()
    return [tuple(row) if len(columns) > 1 else row[0] for row in rows]


def session(
    start: str | None = "2024-06-05 07:30", kind: str | None = "Wandelen", **fields
) -> Record:
    """Build an activity log row."""
    return {"started_at": start and at(start), "activity_type": kind, **fields}


def listed(activity_id: int, start: str | None = None, **fields) -> Record:
    """Build a session in the tracking service's listing format.

    The default start time is derived from the ID, so different IDs get different start times.
    """
    start = (
        start or f"2025-01-01T{activity_id // 60 % 24:02d}:{activity_id % 60:02d}:00"
    )
    return {
        "id": activity_id,
        "name": "Rondje",
        "type": "Walk",
        "start_date_local": f"{start}Z",
        "distance": 5000,
        "moving_time": 3600,
        "average_speed": 1.25,
        **fields,
    }


def make_page(
    page_no: int | None, body: Any, status: int | None = 200, **fields
) -> Record:
    """Build a listing page response. A body other than a string or None is serialised as JSON."""
    return {"page_no": page_no, **_make_response(body, status), **fields}


def make_fetch_pages(*records: Record, **fields) -> list[Record]:
    """Build the pages of a valid fetch: one with the records, then an empty final page."""
    return [make_page(1, records, **fields), make_page(2, [], **fields)]


def make_detail(
    activity_id: int, calories: float | None, status: int = 200, **fields
) -> Record:
    """Build an activity detail response."""
    response = _make_response({"id": activity_id, "calories": calories}, status)
    return {
        "response_id": activity_id,
        "activity_id": activity_id,
        **response,
        **fields,
    }


def make_landed_fetch(
    fetch_id: int, day: int, pages: list | None, details: list | None = None, **fields
) -> Record:
    """Build a complete fetch record dated the given day of August 2025."""
    timestamp = datetime(2025, 8, day)
    return {
        "fetch_id": fetch_id,
        "athlete_id": 1,
        "fetched_at": timestamp,
        "landed_at": timestamp,
        "page_list": pages,
        "detail_list": details,
        **fields,
    }


def _make_response(body: Any, status: int | None) -> Record:
    body_text = body if body is None or isinstance(body, str) else json.dumps(body)
    return {"fetched_at": RUN_TIME, "http_status": status, "body": body_text}
