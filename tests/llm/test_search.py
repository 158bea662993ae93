"""Tests for BM25 search, which streams index shards through blocks of seed texts."""

from __future__ import annotations

import time
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from paceline.llm import search
from paceline.llm.arrays import encode_varints
from paceline.llm.meetings import lean_transfers, stream_past
from paceline.llm.search import best_matches
from paceline.llm.terms import WEIGHT_UNIT, Bm25, TermTable
from tests.support.shuffles import list_shuffle_files


def test_each_block_receives_every_streamed_row_once_in_order(strained_spark):
    def process_block(block, rows):
        yield pa.record_batch(
            {"held": [len(block)], "met": [[row["n"].as_py() for row in rows]]}
        )

    blocks_df = strained_spark.range(0, 30, 1, 3).filter("id < 17")
    streamed_df = strained_spark.range(0, 9, 1, 4).selectExpr("8 - id AS n")
    result_df = stream_past(
        blocks_df, streamed_df, process_block, "held bigint, met array<bigint>", "n"
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (7, [*range(9)]),
        (10, [*range(9)]),
    ]


def test_lean_transfers_restores_spark_conf(spark):
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(conf_key)
    with lean_transfers(spark):
        assert spark.conf.get(conf_key) != original_value
    assert spark.conf.get(conf_key) == original_value


def test_multi_pass_search_is_exact_and_cleans_up_shuffle_files(spark):
    ids, lengths = np.arange(120), np.full(120, 8)
    terms = np.sort(np.random.default_rng(0).random((120, 30)).argsort()[:, :8])
    columns = {"text_id": ids, "lane": ids % 2, "length": lengths, "n_terms": lengths}
    columns["terms"] = encode_varints(np.diff(terms, prepend=0).ravel(), lengths)
    columns["uses"] = encode_varints(np.ones(terms.size, int), lengths)
    bm25 = Bm25(8.0, np.arange(30), 1.0 + np.arange(30) // 10)
    selection_df = spark.range(120).selectExpr(
        "id AS text_id", "id < 20 AS is_seed", "id % 3 AS band"
    )

    files_before = list_shuffle_files(spark)
    term_table = TermTable(spark.createDataFrame(pa.table(columns)), bm25)
    matches_df = best_matches(term_table, selection_df, depth=4, tile_postings=100)
    # Spark removes shuffle files asynchronously.
    time.sleep(1)
    assert not list_shuffle_files(spark) - files_before

    expected = set()
    for seed_id in range(20):
        shared_terms = (
            np.intersect1d(terms[seed_id], text_terms) for text_terms in terms
        )
        scores = [
            bm25.weights(ranks, 1, 8).sum() / WEIGHT_UNIT for ranks in shared_terms
        ]
        top_ids = sorted(
            range(20, 120), key=lambda text_id: (-scores[text_id], text_id)
        )[:4]
        expected |= {(seed_id, text_id, scores[text_id]) for text_id in top_ids}
    assert sorted(map(tuple, matches_df.drop("lift").collect())) == sorted(expected)


def make_term_rows(term_mask: np.ndarray) -> pa.Table:
    """Build term table rows in a single lane and band from a boolean text-by-term matrix."""
    n_terms = term_mask.sum(axis=1)
    zeros = np.zeros(len(term_mask), int)
    deltas = np.concatenate(
        [np.diff(np.flatnonzero(row), prepend=0) for row in term_mask]
    )
    columns = {"text_id": np.arange(len(term_mask)), "lane": zeros, "band": zeros}
    columns |= {
        "length": n_terms,
        "n_terms": n_terms,
        "terms": encode_varints(deltas, n_terms),
    }
    columns |= {
        "uses": encode_varints(np.ones_like(deltas), n_terms),
        "hits": [b""] * len(term_mask),
    }
    return pa.table(columns)


def test_only_rare_terms_use_posting_lists_and_scores_are_exact(monkeypatch):
    rng = np.random.default_rng(0)
    term_probs = np.repeat([0.05, 0.01], 100)
    text_mask = rng.random((2000, 200)) < term_probs
    query_mask = rng.random((300, 200)) < 4 * term_probs
    bm25 = Bm25(6.0, np.array([0, 100]), np.array([3.0, 4.6]))
    posting_list_counts = []
    add_postings = search._ShardScorer._add_postings

    def spy_add_postings(scorer, scores, terms, offsets):
        posting_list_counts.append(len(terms))
        add_postings(scorer, scores, terms, offsets)

    monkeypatch.setattr(search._ShardScorer, "_add_postings", spy_add_postings)
    (shard,) = search._build_index_shards(
        iter(make_term_rows(text_mask).to_batches()), bm25
    )
    shard_rows = shard.append_column("is_own", pa.array([True])).to_struct_array()
    batches = search._search_block(make_term_rows(query_mask), shard_rows, depth=3)
    matches = [
        row
        for batch in batches
        for row in search._select_top_matches(batch, 3, 0).to_pylist()
    ]

    scores = (
        query_mask.astype(int)
        @ (text_mask * bm25.weights(np.arange(200), 1, text_mask.sum(1)[:, None])).T
    )
    assert [(row["seed_id"], row["text_id"], row["score"]) for row in matches] == [
        (seed_id, text_id, seed_scores[text_id] / WEIGHT_UNIT)
        for seed_id, seed_scores in enumerate(scores)
        for text_id in np.argsort(-seed_scores, kind="stable")[:3]
    ]
    assert sum(posting_list_counts) == query_mask[:, 100:].sum()


@pytest.mark.parametrize(
    "bits, n_texts, n_columns",
    [
        ((17, 18, 18), 30, 10),
        ((17, 0, 18), 29, 10),
        ((17, 17, 17), 1, 1),
        ((18, 18, 18), 30, 30),
    ],
)
def test_packs_three_texts_per_column_only_when_sums_stay_exact(
    bits, n_texts, n_columns
):
    rng = np.random.default_rng(0)
    totals = np.repeat(2 ** np.array(bits) - 1, 10)[:n_texts]
    weights = rng.multinomial(totals, np.full(100, 0.01)).T
    query_mask = rng.random((20, 100)) < np.linspace(0, 1, 20)[:, None]
    dense_weights = search._DenseTermWeights(weights.astype(np.uint16))
    assert dense_weights.cells.shape == (100, n_columns)
    assert np.array_equal(
        dense_weights.sums(query_mask.nonzero()[1], query_mask.sum(axis=1)),
        query_mask @ weights,
    )


def test_indexing_peak_memory_per_posting_is_bounded():
    term_mask = np.random.default_rng(0).random((4000, 400)) < 0.25
    term_rows = make_term_rows(term_mask)
    bm25 = Bm25(100.0, np.array([0]), np.array([3.0]))
    tracemalloc.start()
    try:
        shard = search._IndexShard.of(term_rows, bm25)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    terms, text_indices = term_mask.T.nonzero()
    assert np.array_equal(shard.holders, text_indices)
    assert np.array_equal(
        shard.weights, bm25.weights(terms, 1, term_mask.sum(axis=1)[text_indices])
    )
    assert peak_bytes < 45 * len(terms)
