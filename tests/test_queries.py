"""Tests for the catalog queries on sample, edge-case and empty tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import pytest

from paceline.queries.catalog import QUERIES
from paceline.queries.expected import has_expected_sql
from tests.support.ahead import prefetch_results
from tests.support.awkward import make_edge_case_tables
from tests.support.compare import expected
from tests.support.rows import write_input_file

QUERIES_WITH_SQL = [name for name in QUERIES if has_expected_sql(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if not has_expected_sql(name)]


@pytest.fixture(scope="module")
def folders(spark, data_root, tmp_path_factory) -> dict[str, Path]:
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    empty_dir = tmp_path_factory.mktemp("empty")
    for table, rows in make_edge_case_tables(seed=1).items():
        write_input_file(edge_case_dir, table, rows)
        write_input_file(empty_dir, table, [])
    return {
        "sample": data_root / "sf0.001",
        "awkward": edge_case_dir,
        "empty": empty_dir,
    }


@pytest.fixture(scope="module")
def result(
    request, spark, strained_spark, folders
) -> Iterator[Callable[[str, str], pa.Table]]:
    def run_query(tables: str, name: str) -> pa.Table:
        spark_session = strained_spark if tables == "awkward" else spark
        return QUERIES[name](spark_session, str(folders[tables])).toArrow()

    yield from prefetch_results(request, run_query, "tables", "name")


@pytest.mark.parametrize("tables", ["awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_reference_sql_is_empty_iff_input_is_empty(result, tables, name):
    assert (result(tables, name).num_rows == 0) == (tables == "empty")
