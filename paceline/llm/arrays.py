"""Vectorized NumPy and Arrow helpers for variable-length lists stored as flat arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import zstandard

# Constants of the SplitMix64 generator.
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64-bit values with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64) + _GOLDEN_RATIO
    mixed = (mixed ^ (mixed >> 30)) * _MIX_MULTIPLIER_1
    mixed = (mixed ^ (mixed >> 27)) * _MIX_MULTIPLIER_2
    return mixed ^ (mixed >> 31)


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` hashes, indexed by window start."""
    n_windows = max(len(hashes) - window_size + 1, 0)
    combined = hashes[:n_windows].copy()
    for offset in range(1, window_size):
        combined *= _GOLDEN_RATIO
        combined += hashes[offset : offset + n_windows]
    return mix_hash64(combined)


def runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_start = np.ones(len(sorted_values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(sorted_values))


def positions_in_runs(sorted_values: np.ndarray) -> np.ndarray:
    """Return the 0-based position of each element within its run of equal values."""
    return np.arange(len(sorted_values)) - np.repeat(*runs(sorted_values))


def count_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs from two index arrays, and the count of each pair."""
    pairs = first.astype(np.int64)
    pairs <<= 32
    pairs |= second
    pairs.sort()
    starts, counts = runs(pairs)
    pairs = pairs[starts]
    return pairs >> 32, np.bitwise_and(pairs, 0xFFFFFFFF, out=pairs), counts


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the indexes ``start, ..., start + length - 1`` of all given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split values into Arrow lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def flatten_lists(lists: pa.ChunkedArray) -> np.ndarray:
    """Flatten an Arrow list column into a NumPy array, skipping null lists."""
    return lists.combine_chunks().flatten().to_numpy(zero_copy_only=False)


def to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split values into byte strings of ``lengths`` elements each.

    Spark transfers binary values much faster than lists.
    """
    offsets = pa.array(
        lengths_to_offsets(lengths) * values.itemsize, pa.int32()
    ).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, offsets, data])


def from_binary_array(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> np.ndarray:
    """View the concatenated bytes of an Arrow binary or string column as a ``dtype`` array."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty(0, dtype)
    _, offsets_buffer, data = column.buffers()
    is_large = pa.types.is_large_binary(column.type) or pa.types.is_large_string(
        column.type
    )
    offsets = np.frombuffer(offsets_buffer, np.int64 if is_large else np.int32)[
        column.offset :
    ]
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[len(column)]].view(
        dtype
    )


def encode_varints(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Encode non-negative integers as varints, grouped as in :func:`to_binary_array`.

    Each byte holds seven data bits and a continuation bit.
    """
    byte_widths = np.ones(len(values), np.int64)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        byte_widths += values >> shift > 0
    offsets = lengths_to_offsets(byte_widths)
    shifts = 7 * (np.arange(offsets[-1]) - np.repeat(offsets[:-1], byte_widths))
    encoded = (np.repeat(values, byte_widths) >> shifts).astype(np.uint8) | 0x80
    encoded[offsets[1:] - 1] &= 0x7F
    return to_binary_array(encoded, np.diff(offsets[lengths_to_offsets(lengths)]))


def decode_varints(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode the output of :func:`encode_varints` into a flat integer array."""
    encoded = from_binary_array(column, np.uint8)
    positions = np.flatnonzero(encoded < 0x80)
    values = encoded[positions].astype(np.int64)
    active = np.arange(len(positions))
    while len(continued := np.flatnonzero(encoded[positions - 1] >= 0x80)):
        active = active[continued]
        positions = positions[continued] - 1
        values[active] = values[active] << 7 | encoded[positions] & 0x7F
    return values


def pack(values: np.ndarray) -> bytes:
    """Compress integers with zstd, downcasting and byte-shuffling first for a better ratio."""
    min_dtype = np.min_scalar_type(
        min(int(values.min(initial=0)), -int(values.max(initial=0)) - 1)
    )
    byte_planes = (
        values.astype(min_dtype).view(np.uint8).reshape(-1, min_dtype.itemsize).T
    )
    return bytes([min_dtype.itemsize]) + zstandard.compress(byte_planes.tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    """Decompress the output of :func:`pack` into 64-bit integers."""
    itemsize = packed[0]
    byte_planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8)
    values = np.stack(np.split(byte_planes, itemsize), axis=1)
    return values.view(f"i{itemsize}").reshape(-1).astype(np.int64, copy=False)


def stable_argsort(codes: np.ndarray) -> np.ndarray:
    """Return a stable argsort of non-negative integers, downcast so NumPy can use radix sort."""
    return np.argsort(
        codes.astype(np.min_scalar_type(codes.max(initial=0))), kind="stable"
    )


def rebatch_arrays(arrays: Iterable[np.ndarray], min_size: int) -> Iterator[np.ndarray]:
    """Concatenate arrays into batches of at least ``min_size`` elements, then yield the remainder."""
    pending, n_pending = [], 0
    for values in arrays:
        pending.append(values)
        if (n_pending := n_pending + len(values)) >= min_size:
            batch = np.concatenate(pending)
            pending = []
            n_pending = 0
            yield batch
    if n_pending:
        yield np.concatenate(pending)


@contextmanager
def returning_memory() -> Iterator[None]:
    """Release unused Arrow memory after the block; the pool retains it and NumPy cannot reuse it."""
    yield
    pa.default_memory_pool().release_unused()


def release_memory() -> None:
    """Return unused memory to the OS from the Arrow pool and the C allocator that NumPy uses."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def with_memory_release(
    partition_func: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    """Wrap a partition function to release memory before and after it runs.

    An idle worker would otherwise stay at its peak memory usage.
    """

    def wrapper(batches: Iterator) -> Iterator:
        release_memory()
        yield from partition_func(batches)
        release_memory()

    return wrapper
