"""Count pairs of frequency-ranked ids by their linear address in a tiled matrix.

Frequent items have low ids, so most pairs fall into a few tiles in one corner of the matrix. These
dense tiles are counted by direct addressing, with no hashing or sorting. Pairs in sparse tiles are
sorted into a coordinate list (COO).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from paceline.llm.arrays import (
    to_binary_array,
    from_binary_array,
    rebatch_arrays,
    runs,
    mix_hash64,
    stable_argsort,
)

_SIDE_BITS = 8
_SIDE = 1 << _SIDE_BITS
_CELL_BITS = 2 * _SIDE_BITS
_CELLS_PER_TILE = 1 << _CELL_BITS
# A tile is dense if it has at least one pair per four cells, which also bounds counter memory.
_DENSE_TILE_THRESHOLD = _CELLS_PER_TILE // 4
# Only this many leading tiles are checked for density; the rest are treated as sparse.
_TESTED_TILES = 1 << 20
# Number of pairs a task counts before emitting partial counts, and the target size of a merge task.
_PAIRS_PER_BATCH = 3 << 20
_COUNTS_DTYPE = np.dtype([("address", np.int64), ("n", np.uint32)])


@dataclass(frozen=True)
class TiledMatrix:
    """Linear addressing for ``n_left`` by ``n_right`` id pairs, ordered by tile and then by row."""

    n_left: int
    n_right: int

    def __post_init__(self) -> None:
        if (self.n_left + _SIDE) * (self.n_right + _SIDE) >= 1 << 63:
            raise OverflowError(
                f"{self.n_left} by {self.n_right} ids do not fit 64-bit addresses"
            )

    @property
    def _tiles_per_row(self) -> int:
        return self.n_right // _SIDE + 1

    def address(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the linear address of each id pair."""
        tile = (left >> _SIDE_BITS) * self._tiles_per_row + (right >> _SIDE_BITS)
        return tile << _CELL_BITS | (left & _SIDE - 1) << _SIDE_BITS | right & _SIDE - 1

    def pair(self, address: str) -> tuple[str, str]:
        """Return SQL expressions that decode an address into its left and right ids."""
        tile = f"({address} DIV {_CELLS_PER_TILE})"
        width = self._tiles_per_row
        return (
            f"({tile} DIV {width}) * {_SIDE} + ({address} DIV {_SIDE}) % {_SIDE}",
            f"({tile} % {width}) * {_SIDE} + {address} % {_SIDE}",
        )


def count_addresses(addresses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct addresses and their counts, with dense tiles before sparse tiles."""
    tiles = np.minimum(addresses >> _CELL_BITS, _TESTED_TILES)
    is_dense = np.bincount(tiles) >= _DENSE_TILE_THRESHOLD
    is_dense[_TESTED_TILES:] = False
    in_dense = is_dense[tiles]

    slots = (np.cumsum(is_dense) - 1)[tiles[in_dense]]
    counters = np.bincount(
        slots << _CELL_BITS | addresses[in_dense] & _CELLS_PER_TILE - 1
    )
    nonzero = np.flatnonzero(counters)
    dense = (
        np.flatnonzero(is_dense)[nonzero >> _CELL_BITS] << _CELL_BITS
        | nonzero & _CELLS_PER_TILE - 1
    )

    sparse = np.sort(addresses[~in_dense])
    starts, counts = runs(sparse)
    return np.append(dense, sparse[starts]), np.append(counters[nonzero], counts)


def find_frequent_addresses(
    df: DataFrame,
    extract_addresses: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    n_pairs: int,
    min_count: int,
) -> DataFrame:
    """Return each address ``key`` that occurs at least ``min_count`` times, with its count ``n``.

    Partial counts are merged in buckets, whose number scales with ``n_pairs``. Hash partitioning
    by cell avoids skew, as even the densest tile is spread across all tasks.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(n_pairs // _PAIRS_PER_BATCH + 1, parallelism)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = (
            addresses for batch in batches for addresses in extract_addresses(batch)
        )
        for addresses, counts in map(
            count_addresses, rebatch_arrays(pairs, _PAIRS_PER_BATCH)
        ):
            cells = np.empty(len(counts), _COUNTS_DTYPE)
            cells["address"], cells["n"] = addresses, counts
            buckets = (mix_hash64(addresses) % n_buckets).astype(np.int32)
            order = stable_argsort(buckets)
            starts, lengths = runs(buckets[order])
            bucketed = {
                "bucket": buckets[order[starts]],
                "cells": to_binary_array(cells[order], lengths),
            }
            yield pa.record_batch(bucketed)

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        addresses = counts = np.empty(0, np.int64)
        cell_arrays = (
            from_binary_array(batch["cells"], _COUNTS_DTYPE) for batch in batches
        )
        for cells in rebatch_arrays(cell_arrays, _PAIRS_PER_BATCH):
            addresses = np.append(addresses, cells["address"])
            counts = np.append(counts, cells["n"])
            order = np.argsort(addresses, kind="stable")
            starts, _ = runs(addresses[order])
            addresses = addresses[order[starts]]
            counts = np.add.reduceat(counts[order], starts)
        is_frequent = counts >= min_count
        yield pa.record_batch({"key": addresses[is_frequent], "n": counts[is_frequent]})

    partial_counts = df.mapInArrow(count_partition, "bucket int, cells binary")
    return partial_counts.repartitionById(n_buckets, "bucket").mapInArrow(
        merge_counts, "key bigint, n bigint"
    )
