"""Helpers for comparing Spark results with DuckDB results on the same input tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from paceline.queries.expected import get_expected_sql


def run_duckdb(data_dir: str | Path, sql: str) -> pa.Table:
    """Run SQL in an in-process DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        return connection.sql(sql).to_arrow_table()


def expected(data_dir: str | Path, query_name: str) -> pa.Table:
    """Run the library's reference SQL for the named query in DuckDB and return the result."""
    return run_duckdb(data_dir, get_expected_sql(query_name))


def assert_tables_equal(actual: pa.Table, reference: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Doubles are compared with a tolerance to allow for floating-point summation error.
    """
    assert _get_column_types(actual) == _get_column_types(reference)
    assert (
        actual.num_rows == reference.num_rows
    ), f"{actual.num_rows} rows, not {reference.num_rows}"
    actual = _sort_table(actual)
    reference = _sort_table(reference)
    for name in actual.column_names:
        mismatches = np.flatnonzero(~_compare_columns(actual[name], reference[name]))
        assert mismatches.size == 0, (
            f"{name} differs in {mismatches.size} rows, first in\n"
            f"{actual.take(mismatches[:1]).to_pylist()}\n{reference.take(mismatches[:1]).to_pylist()}"
        )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _sort_table(table: pa.Table) -> pa.Table:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])


def _compare_columns(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    both_null = pc.and_(left.is_null(), right.is_null()).to_numpy()
    if pa.types.is_floating(left.type):
        return both_null | np.isclose(
            left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-9
        )
    return both_null | pc.equal(left, right).fill_null(False).to_numpy()
