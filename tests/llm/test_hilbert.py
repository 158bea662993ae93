"""Tests for Hilbert curve indexing and sharding."""

from __future__ import annotations

import itertools
import zlib
from collections import Counter

import numpy as np
import pytest

from paceline.llm import hilbert, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_documents,
    with_conflicting_columns,
)
from tests.support.plans import explain_plan


def assert_balanced_shards(rows, n_shards: int) -> None:
    rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    sizes = [sum(row.shard == shard for row in rows) for shard in range(n_shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert [row.slot for row in rows] == [
        slot for size in sizes for slot in range(size)
    ]
    assert [row.curve_index for row in rows] == sorted(row.curve_index for row in rows)


@pytest.mark.parametrize("n_axes, bits", [(1, 3), (2, 1), (2, 4), (3, 3), (4, 2)])
def test_curve_visits_every_cell_once_in_unit_steps(spark, n_axes, bits):
    axes = [f"x{i}" for i in range(n_axes)]
    cells = [
        (*cell, cell) for cell in itertools.product(range(1 << bits), repeat=n_axes)
    ]
    grid_df = spark.createDataFrame(cells, [*axes, "point"])
    path = (
        hilbert.with_curve_index(grid_df, axes, bits).orderBy("curve_index").collect()
    )
    assert [row.curve_index for row in path] == list(range(len(cells)))
    steps = np.abs(np.diff([tuple(row.point) for row in path], axis=0)).sum(axis=1)
    assert set(steps) == {1}


def test_filter_on_either_dimension_prunes_most_shards(spark, tmp_path):
    # The second dimension is skewed, so equal-frequency binning has to compensate.
    grid_df = spark.range(4096).selectExpr(
        "id AS doc_id", "id % 64 AS x", "pow(2, id DIV 64) AS y"
    )
    sharded_df = hilbert.assign_shards(grid_df, ["x", "y"], 16)
    hilbert.write_shards(sharded_df, str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert to_multiset(stored_df, "doc_id", "shard", "slot") == to_multiset(
        sharded_df, "doc_id", "shard", "slot"
    )
    shard_bounds = hilbert.compute_shard_bounds(stored_df, ["x", "y"]).collect()
    assert {
        sum(bounds.min_x <= x <= bounds.max_x for bounds in shard_bounds)
        for x in range(64)
    } == {4}
    assert {
        sum(bounds.min_y <= 2**y <= bounds.max_y for bounds in shard_bounds)
        for y in range(64)
    } == {4}


def test_shards_are_balanced_with_nulls_ties_and_duplicate_rows(strained_spark):
    texts = [*EDGE_CASE_TEXTS, *["same"] * 40]
    ids = [*range(len(EDGE_CASE_TEXTS)), *[7] * 20, *[None] * 20]
    docs = make_documents(strained_spark, texts, ids, lang=[None] * len(texts))
    conflicting_df = with_conflicting_columns(
        docs, "shard", "position", "cell", "axis_0"
    )
    rows = hilbert.assign_shards(
        conflicting_df, ["text", "lang", "doc_id"], 5
    ).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(zip(ids, texts))
    assert {row.position for row in rows} == {"mine"}
    assert_balanced_shards(rows, 5)


@pytest.mark.parametrize("n_rows", [0, 3])
def test_handles_fewer_rows_than_shards(spark, n_rows):
    rows = hilbert.assign_shards(
        make_documents(spark, ["a"] * n_rows), ["text"], 16
    ).collect()
    assert len(rows) == n_rows
    assert_balanced_shards(rows, 16)


def test_query_shards_every_document_without_python_udfs(
    spark, sample_dir, sample_docs
):
    result_df = queries.hilbert_shards(spark, sample_dir)
    encoded = [(doc["doc_id"], doc["text"].encode()) for doc in sample_docs]
    expected = Counter(
        (doc_id, len(raw) + 1, zlib.crc32(raw)) for doc_id, raw in encoded
    )
    assert to_multiset(result_df, "doc_id", "size", "text_crc32") == expected
    assert_balanced_shards(result_df.collect(), 16)
    assert not any(
        node in explain_plan(result_df)
        for node in ("Python", "Arrow", "SinglePartition")
    )


def reference_curve(order: int) -> list[tuple[int, int]]:
    """Build the 2D Hilbert curve from four copies of the previous order, first and last mirrored."""
    if not order:
        return [(0, 0)]
    half = 1 << order - 1
    subcurve = reference_curve(order - 1)
    return (
        [(y, x) for x, y in subcurve]
        + [(x, y + half) for x, y in subcurve]
        + [(x + half, y + half) for x, y in subcurve]
        + [(2 * half - 1 - y, half - 1 - x) for x, y in subcurve]
    )


def test_shard_assignment_matches_reference(spark):
    points = np.random.default_rng(3).integers(0, [40, 6], (103, 2)) ** 2
    midranks = [
        (points < point).sum(axis=0) + (points == point).sum(axis=0) // 2
        for point in points
    ]
    curve_indices = [
        reference_curve(3).index(tuple(midrank * 8 // 103)) for midrank in midranks
    ]
    sorted_ids = sorted(range(103), key=curve_indices.__getitem__)
    rows = [(doc_id, *point) for doc_id, point in enumerate(points.tolist())]
    sharded_df = hilbert.assign_shards(
        spark.createDataFrame(rows, "doc_id int, x int, y int"), ["x", "y"], 5, bits=3
    )
    assert to_multiset(sharded_df, "doc_id", "curve_index", "shard") == Counter(
        (doc_id, curve_indices[doc_id], rank * 5 // 103)
        for rank, doc_id in enumerate(sorted_ids)
    )


def test_empty_input_produces_no_bounds_or_files(spark, tmp_path):
    sharded_df = spark.createDataFrame([], "x int, shard int, slot bigint")
    hilbert.write_shards(sharded_df, str(tmp_path / "out"))
    assert hilbert.compute_shard_bounds(sharded_df, ["x"]).isEmpty() and not list(
        tmp_path.rglob("*.parquet")
    )


def test_query_treats_null_text_as_empty(spark, tmp_path):
    docs = make_documents(spark, [None, "", "é"], source=[None] * 3, lang=[None] * 3)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    actual = to_multiset(
        queries.hilbert_shards(spark, str(tmp_path)), "size", "text_crc32"
    )
    assert actual == {(1, 0): 2, (3, zlib.crc32("é".encode())): 1}
