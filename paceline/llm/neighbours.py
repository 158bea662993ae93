"""Exact nearest-neighbour search by inner product, as a block matrix join on int8 codes.

Queries and candidates are quantised into blocks, and each pair of blocks forms a tile. An int8
matrix product estimates the tile's scores, each with a bound on the quantisation error. A heap
merges the lower bounds across tiles into a per-query threshold, the k-th largest, and pairs whose
upper bound falls below it are pruned. The remaining pairs are joined to the original vectors and
rescored in double precision, and a second heap selects the top k. The bounds are rigorous, so
pruning never drops a true neighbour.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from paceline.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten_lists,
    positions_in_runs,
    runs,
    stable_argsort,
)
from paceline.operators.frames import with_columns, aggregate_by
from paceline.session import run_concurrently
from paceline.sources.scratch import materialize

# Maximum number of scores, or vector components during rescoring, that a task holds at once.
_CELLS_PER_BATCH = 1 << 20
# Int8 dot products up to this dimension are exact in float32, the fastest type for BLAS.
_MAX_EXACT_FLOAT32_DIMS = 2**24 // 127**2
# Added to each vector's error bound, relative to its norm, to cover double-precision rounding.
_ROUNDING_TOLERANCE = 1e-9
# Every query may match the same candidate block, so limit the query blocks per rescoring task.
_QUERY_BLOCKS_PER_PASS = 16
_ROWS_PER_BATCH = 256
_BLOCK_KEY_COLUMNS = ["width", "number"]
_NEIGHBOUR_LISTS_SCHEMA = "query_id bigint, ids array<bigint>, scores array<double>"


class BlockedVectors(NamedTuple):
    """Valid vectors, each with its ``id``, dimension (``width``) and block ``number``."""

    rows: DataFrame
    n_blocks: int


class _QuantisedBlock(NamedTuple):
    """Vectors of equal dimension, each within Euclidean distance ``error`` of ``scale * code``."""

    ids: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def quantise(cls, ids: np.ndarray, vectors: np.ndarray) -> _QuantisedBlock:
        scales = np.maximum(np.abs(vectors).max(axis=1) / 127, np.finfo(float).tiny)
        codes = np.rint(vectors / scales[:, None])
        residual_norms = np.linalg.norm(vectors / scales[:, None] - codes, axis=1)
        errors = (
            residual_norms + _ROUNDING_TOLERANCE * np.linalg.norm(codes, axis=1)
        ) * scales
        return cls(ids, codes.astype(np.int8), scales, errors)

    @classmethod
    def unpack(cls, packed: list[bytes]) -> _QuantisedBlock:
        ids, codes, scales, errors = map(
            np.frombuffer, packed, (np.int64, np.int8, float, float)
        )
        return cls(ids, codes.reshape(len(ids), -1), scales, errors)

    def coded_lengths(self) -> np.ndarray:
        return np.linalg.norm(self.codes.astype(float), axis=1) * self.scales


def nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int, block_rows: int = 4096
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The score is the inner
    product in double precision, ties are broken by lowest ``vec_id``, and a query never matches its
    own id. A query with fewer than ``k`` candidates gets all of them, or no rows if it has none.

    Rows are dropped if the id is null, or if the vector is null, empty, all zeros, or contains a
    null or non-finite value. Rows are deduplicated by id, keeping the lexicographically smallest
    vector. Only vectors of the same dimension are compared.
    """
    if k < 1 or block_rows < 1:
        raise ValueError("k and block_rows must be at least 1")
    blocked_queries, blocked_candidates = run_concurrently(
        queries.sparkSession,
        (partial(deal_into_blocks, rows, block_rows) for rows in (queries, candidates)),
    )
    # Hash queries into bounded buckets (`shift`). Each receives only the vectors it must rescore.
    query_bucket = f"pmod(xxhash64(query_id), {blocked_queries.n_blocks // _QUERY_BLOCKS_PER_PASS + 1})"
    pairs = materialize(
        with_columns(
            find_candidate_pairs(blocked_queries, blocked_candidates, k),
            shift=query_bucket,
        )
    )
    query_pairs = pairs.join(
        blocked_queries.rows.selectExpr("id AS query_id", "width", "vector"), "query_id"
    )
    candidate_vectors = (
        pairs.selectExpr("shift", "explode(ids) AS id")
        .distinct()
        .join(blocked_candidates.rows, "id")
    )
    # Both sides derive from `pairs`, so re-alias one side's columns to avoid self-join ambiguity.
    rescored = (
        query_pairs.groupBy(*_BLOCK_KEY_COLUMNS, "shift")
        .cogroup(
            candidate_vectors.toDF(*candidate_vectors.columns).groupBy(
                *_BLOCK_KEY_COLUMNS, "shift"
            )
        )
        .applyInArrow(
            lambda shortlists, block: _rescore(shortlists, block, k),
            _NEIGHBOUR_LISTS_SCHEMA,
        )
    )

    def merge_top_k(query_id: int, block_results: Iterable[dict]) -> Iterator[dict]:
        entries = (
            (-score, id_)
            for row in block_results
            for id_, score in zip(row["ids"], row["scores"])
        )
        negated_scores, ids = zip(*heapq.nsmallest(k, entries))
        yield {
            "query_id": query_id,
            "ids": ids,
            "scores": [-score for score in negated_scores],
        }

    top_k = _reduce_by_query(rescored, merge_top_k, _NEIGHBOUR_LISTS_SCHEMA)
    return top_k.selectExpr(
        "query_id", "scores", "posexplode(ids) AS (at, vec_id)"
    ).selectExpr("query_id", "at + 1 AS rank", "vec_id", "scores[at] AS score")


def find_candidate_pairs(
    queries: BlockedVectors, candidates: BlockedVectors, k: int
) -> DataFrame:
    """Return the candidate ``ids`` left after pruning, per ``query_id`` and block ``number``."""
    query_blocks = _blocks(queries.rows).selectExpr(
        "width",
        "number AS tile_row",
        f"explode(sequence(0L, {candidates.n_blocks - 1})) AS number",
        "block AS queries",
    )
    candidate_blocks = _blocks(candidates.rows, most_copies=k + 1).selectExpr(
        *_BLOCK_KEY_COLUMNS,
        f"explode(sequence(0L, {queries.n_blocks - 1})) AS tile_row",
        "block AS candidates",
    )
    tiles = query_blocks.join(
        candidate_blocks.hint("merge"), [*_BLOCK_KEY_COLUMNS, "tile_row"]
    )

    def compute_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_number, *block_pair in zip(*batch.columns):
                for bounds in _prune_tile(
                    *(_QuantisedBlock.unpack(block.as_py()) for block in block_pair), k
                ):
                    yield bounds.append_column(
                        "number", pa.repeat(block_number, len(bounds))
                    )

    def filter_by_threshold(
        query_id: int, tile_results: Iterable[dict]
    ) -> Iterator[dict]:
        top_lower_bounds, shortlist = [-math.inf] * k, []
        for tile in tile_results:
            for id_, lower, upper in zip(tile["ids"], tile["lower"], tile["upper"]):
                heapq.heappushpop(top_lower_bounds, lower)
                if upper >= top_lower_bounds[0]:
                    heapq.heappush(shortlist, (upper, tile["number"], id_))
            while shortlist and shortlist[0][0] < top_lower_bounds[0]:
                heapq.heappop(shortlist)
        for block_number, entries in groupby(
            sorted(shortlist, key=itemgetter(1)), itemgetter(1)
        ):
            yield {
                "query_id": query_id,
                "number": block_number,
                "ids": [id_ for *_, id_ in entries],
            }

    tile_bounds = tiles.select("number", "queries", "candidates").mapInArrow(
        compute_bounds,
        "query_id bigint, ids array<bigint>, lower array<double>, upper array<double>, "
        "number bigint",
    )
    return _reduce_by_query(
        tile_bounds,
        filter_by_threshold,
        "query_id bigint, number bigint, ids array<bigint>",
    )


def deal_into_blocks(rows: DataFrame, block_rows: int) -> BlockedVectors:
    """Drop invalid rows, then deduplicate and hash-partition by id into similarly sized blocks."""
    typed = rows.selectExpr(
        "bigint(vec_id) AS id", "CAST(embedding AS array<double>) AS vector"
    )
    valid = typed.filter(
        "id IS NOT NULL AND exists(vector, x -> x <> 0) "
        "AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    )
    n_blocks = valid.count() // block_rows + 1
    deduplicated = aggregate_by(valid, ["id"], vector="min(vector)")
    return BlockedVectors(
        with_columns(
            deduplicated, width="size(vector)", number=f"pmod(xxhash64(id), {n_blocks})"
        ),
        n_blocks,
    )


def _blocks(rows: DataFrame, most_copies: int | None = None) -> DataFrame:
    """Quantise each block into a single row, keeping up to ``most_copies`` of each vector.

    Duplicate vectors tie on score, so only those with the lowest ids can be in the top k.
    """

    def quantise_block(block: pa.Table) -> pa.Table:
        ids, vectors = _get_ids_and_vectors(block)
        if most_copies:
            vector_bytes = to_binary_array(
                vectors.reshape(-1), np.full(len(ids), vectors.shape[1])
            )
            group_ids = vector_bytes.dictionary_encode().indices.to_numpy()
            order = stable_argsort(group_ids)
            keep_indices = order[positions_in_runs(group_ids[order]) < most_copies]
            ids, vectors = ids[keep_indices], vectors[keep_indices]
        packed = [values.tobytes() for values in _QuantisedBlock.quantise(ids, vectors)]
        return block.select(_BLOCK_KEY_COLUMNS)[:1].append_column(
            "block", pa.array([packed])
        )

    schema = "width int, number bigint, block array<binary>"
    return rows.groupBy(*_BLOCK_KEY_COLUMNS).applyInArrow(quantise_block, schema)


def _get_ids_and_vectors(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    block = block.sort_by("id")
    return block["id"].to_numpy(), flatten_lists(block["vector"]).reshape(
        len(block), -1
    )


def _prune_tile(
    queries: _QuantisedBlock, candidates: _QuantisedBlock, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's possible top ``k`` candidates in this tile, with their score bounds."""
    n_candidates, width = candidates.codes.shape
    exact_dtype = np.float32 if width <= _MAX_EXACT_FLOAT32_DIMS else np.float64
    candidate_codes = candidates.codes.T.astype(exact_dtype)
    candidate_norms = candidates.coded_lengths()
    batch_size = max(_CELLS_PER_BATCH // n_candidates, 1)
    for start in range(0, len(queries.ids), batch_size):
        query_batch = _QuantisedBlock(
            *(values[start : start + batch_size] for values in queries)
        )
        estimate = (query_batch.codes.astype(exact_dtype) @ candidate_codes) * np.outer(
            query_batch.scales, candidates.scales
        )
        # For quantised vectors q' and x', the error is q.x - q'.x' = q.(x - x') + (q - q').x'.
        error = np.outer(
            query_batch.coded_lengths() + query_batch.errors, candidates.errors
        )
        error += np.outer(query_batch.errors, candidate_norms)
        is_not_self = query_batch.ids[:, None] != candidates.ids
        # Treat a bound that overflows to NaN as infinite, so that it prunes nothing.
        lower = np.where(is_not_self, np.fmax(estimate - error, -np.inf), -np.inf)
        upper = np.fmin(estimate + error, np.inf)
        kth_index = max(n_candidates - k, 0)
        keep_indices = np.nonzero(
            is_not_self
            & (upper >= np.partition(lower, kth_index, axis=1)[:, [kth_index]])
        )
        starts, lengths = runs(keep_indices[0])
        flat_columns = {
            "ids": candidates.ids[keep_indices[1]],
            "lower": lower[keep_indices],
            "upper": upper[keep_indices],
        }
        list_columns = {
            name: to_list_array(values, lengths)
            for name, values in flat_columns.items()
        }
        yield pa.record_batch(
            {"query_id": query_batch.ids[keep_indices[0][starts]]} | list_columns
        )


def _rescore(shortlists: pa.Table, block: pa.Table, k: int) -> pa.Table:
    """Compute exact scores for each query's shortlist in one block and return its top ``k``."""
    (block_ids, vectors), ids = _get_ids_and_vectors(block), flatten_lists(
        shortlists["ids"]
    )
    lengths = pc.list_value_length(shortlists["ids"]).to_numpy()
    width = vectors.shape[1]
    query_indices = np.repeat(np.arange(len(shortlists)), lengths)
    candidate_indices = np.searchsorted(block_ids, ids)
    query_vectors = flatten_lists(shortlists["vector"]).reshape(-1, width)
    scores = np.empty(len(ids))
    for batch in np.array_split(
        np.arange(len(ids)), len(ids) * width // _CELLS_PER_BATCH + 1
    ):
        scores[batch] = (
            query_vectors[query_indices[batch]] * vectors[candidate_indices[batch]]
        ).sum(axis=1)
    top_indices = np.lexsort((ids, -scores, query_indices))[
        positions_in_runs(query_indices) < k
    ]
    list_columns = [
        to_list_array(values[top_indices], np.minimum(lengths, k))
        for values in (ids, scores)
    ]
    return pa.table(
        [shortlists["query_id"], *list_columns], ["query_id", "ids", "scores"]
    )


def _reduce_by_query(
    rows: DataFrame,
    reducer: Callable[[int, Iterable[dict]], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Stream each query's rows through ``reducer`` without loading the whole group into memory."""

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sub_batches = (
            sub_batch
            for batch in batches
            for sub_batch in pa.table(batch).to_batches(_ROWS_PER_BATCH)
        )
        input_rows = (row for sub_batch in sub_batches for row in sub_batch.to_pylist())
        query_groups = groupby(input_rows, itemgetter("query_id"))
        reduced_rows = (row for group in query_groups for row in reducer(*group))
        while output_batch := list(islice(reduced_rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(output_batch)

    sorted_rows = rows.repartition("query_id").sortWithinPartitions("query_id")
    return sorted_rows.mapInArrow(reduce_partition, schema)
