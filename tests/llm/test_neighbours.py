"""Tests for the block matrix nearest-neighbour join, checked against brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest

from paceline.llm import queries
from paceline.llm.neighbours import (
    deal_into_blocks,
    nearest_neighbours,
    find_candidate_pairs,
)
from paceline.llm.statements import load_sql
from tests.llm.corpus import to_multiset, with_conflicting_columns
from tests.support.compare import assert_tables_equal, run_duckdb

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


@pytest.mark.parametrize("width, block_rows", [(16, 40), (1200, 4096)])
def test_full_recall_when_int8_quantisation_cannot_distinguish_vectors(
    spark, width, block_rows
):
    rng = np.random.default_rng(width)
    centre = rng.normal(size=width)
    vectors = np.vstack(
        [
            rng.normal(size=(100, width)) * 10.0 ** rng.integers(-6, 1, (100, 1)),
            centre + 1e-4 * rng.normal(size=(100, width)),
            np.tile(centre, (100, 1)),
        ]
    )
    rng.shuffle(vectors)
    vectors_df = spark.createDataFrame(list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    actual = sorted(
        nearest_neighbours(
            vectors_df.filter("vec_id % 10 = 0"), vectors_df, 70, block_rows
        ).collect()
    )
    expected = []
    for query_id in range(0, 300, 10):
        scores = [
            (-math.fsum(vectors[query_id] * other), vec_id)
            for vec_id, other in enumerate(vectors)
        ]
        top_k = sorted(pair for pair in scores if pair[1] != query_id)[:70]
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row.score for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=1e-9
    )


def test_candidate_pairs_do_not_grow_with_tile_count(spark):
    vectors = np.random.default_rng(0).normal(size=(600, 16))
    vectors_df = spark.createDataFrame(list(enumerate(vectors.tolist())), VECTOR_SCHEMA)

    def collect_candidate_pairs(block_rows: int) -> set:
        sides = (
            deal_into_blocks(side, block_rows)
            for side in (vectors_df.filter("vec_id < 30"), vectors_df)
        )
        return set(
            to_multiset(
                find_candidate_pairs(*sides, 5).selectExpr("query_id", "explode(ids)")
            )
        )

    single_tile_pairs = collect_candidate_pairs(4096)
    assert (
        collect_candidate_pairs(10) == single_tile_pairs
        and len(single_tile_pairs) < 30 * 2 * 5
    )


def test_drops_invalid_vectors_and_deduplicates_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (2, [9.0, 9.0]),
        (3, [-1.0, 0.0]),
    ]
    rows += [(None, [5.0, 5.0]), (4, [1.0, 1.0, 1.0]), *enumerate(invalid_vectors, 10)]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(rows, VECTOR_SCHEMA), "id", "score", "rank", "vector"
    )
    assert sorted(
        to_multiset(nearest_neighbours(vectors_df, vectors_df, 5)).elements()
    ) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, -1.0),
        (2, 1, 1, 2.0),
        (2, 2, 3, -2.0),
        (3, 1, 1, -1.0),
        (3, 2, 2, -2.0),
    ]


def test_empty_queries_or_candidates_return_no_rows(spark):
    one_row_df = spark.createDataFrame([(1, [1.0])], VECTOR_SCHEMA)
    empty_df = spark.createDataFrame([], VECTOR_SCHEMA)
    assert (
        nearest_neighbours(one_row_df, empty_df, 3).count()
        == nearest_neighbours(empty_df, one_row_df, 3).count()
        == 0
    )


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_duckdb(sample_dir, load_sql("embedding_neighbours"))
    assert_tables_equal(
        queries.embedding_neighbours(spark, sample_dir).toArrow(), expected
    )
