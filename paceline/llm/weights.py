"""A log-linear weight matrix of any size, sharded into segments and updated from sparse counts.

Tasks emit counts only for the rows they touched, and the counts are aggregated per segment. The
matrix is divided into factors: equal-sized row ranges that a task processes in order. A small
matrix is broadcast. A larger one is streamed to each task in planes (a few columns of one factor),
and the task holds only the rows it needs from one plane at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cache
from itertools import chain, groupby, islice, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from paceline.llm.arrays import with_memory_release, pack, runs, unpack
from paceline.llm.frames import max_broadcast_bytes
from paceline.llm.meetings import lean_transfers, stream_past
from paceline.operators.frames import with_columns
from paceline.sources.scratch import CheckpointSlot, materialize

# Budget of weights per plane. It determines the plane width, with a minimum of two columns.
_PLANE_CELLS = 3 << 22
_SEGMENT_ROWS = 1 << 12
# Fixed-point scale for expected counts, which are stored as integers because those compress well.
COUNT_UNIT = 4096
# Each step divides the gradient by the accumulated curvature. The prior adds a constant curvature,
# which regularizes the weights of rare contexts towards zero.
STEP, PRIOR_CURVATURE = 0.5, 4.0
# ``places`` is null for a stored segment. An update message sets it to the row offsets within the
# segment, and sets ``column`` to the first column it updates.
_SEGMENT_SCHEMA = (
    "segment bigint, column bigint, places binary, first binary, second binary"
)
_PLANE_BLOCK_SCHEMA = "factor bigint, column bigint, start bigint, halves binary"
_PLANE_SORT_KEYS = ("factor", "sweep", "column")


class TaskView(NamedTuple):
    """A task's input chunks and its read access to the weight matrix."""

    chunks: list[pa.StructScalar]
    sweep: Callable[[int, np.ndarray | None], Iterator[tuple[slice, np.ndarray]]]
    """Given a factor and sorted row indices (None for all rows), yields each plane's column slice
    and gains (exponentiated weights). Factors must be swept in order."""
    is_split: bool
    """Whether each factor spans multiple planes, in which case counting sweeps it twice."""


class FeatureCounts(NamedTuple):
    """Observed and expected (scaled by ``COUNT_UNIT``) feature counts for a block of weights."""

    rows: np.ndarray
    columns: slice
    observed: np.ndarray
    expected: np.ndarray


@dataclass(frozen=True)
class WeightMatrix:
    """An ``n_rows`` by ``width`` weight matrix. Missing segments are implicitly zero."""

    n_rows: int
    width: int
    segments: DataFrame
    n_factors: int = 1

    @classmethod
    def zeros(
        cls, spark: SparkSession, n_rows: int, width: int, n_factors: int = 1
    ) -> WeightMatrix:
        """Create an untrained, all-zero matrix."""
        return cls(
            n_rows,
            width,
            spark.createDataFrame([], _SEGMENT_SCHEMA).limit(0),
            n_factors,
        )

    @property
    def is_small(self) -> bool:
        """Whether the matrix is small enough to broadcast."""
        n_bytes = self.n_rows * self.width * np.dtype(np.float16).itemsize
        return n_bytes <= max_broadcast_bytes(self.segments)

    def apply(
        self,
        chunks: DataFrame,
        partition_fn: Callable[[TaskView], Iterator[pa.RecordBatch]],
        schema: str,
        n_sweeps: int = 1,
        store: Callable[[DataFrame], DataFrame] = materialize,
    ) -> DataFrame:
        """Apply a function that reads these weights to each partition, which must fit in memory.

        The function sweeps each factor ``n_sweeps`` times if it spans multiple planes, else once.
        """
        height = self.n_rows // self.n_factors
        width = self.width
        if self.is_small:
            broadcast = chunks.sparkSession.sparkContext.broadcast(self.to_numpy())

            def sweep_broadcast(
                factor: int, rows: np.ndarray | None
            ) -> Iterator[tuple[slice, np.ndarray]]:
                weights_fp16 = broadcast.value[factor * height : (factor + 1) * height]
                yield slice(0, width), _lookup_exp(
                    weights_fp16 if rows is None else weights_fp16[rows]
                )

            def apply_broadcast(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                if local_chunks := list(_iter_rows(batches)):
                    yield from partition_fn(
                        TaskView(local_chunks, sweep_broadcast, False)
                    )

            return chunks.mapInArrow(with_memory_release(apply_broadcast), schema)

        n_columns = min(max(1 << (_PLANE_CELLS // height).bit_length() >> 1, 2), width)
        n_planes = -(-width // n_columns)

        def apply_streamed(
            local_chunks: pa.Table, blocks: Iterator
        ) -> Iterator[pa.RecordBatch]:
            planes = groupby(
                blocks, lambda block: [block[key].as_py() for key in _PLANE_SORT_KEYS]
            )

            def sweep_streamed(
                factor: int, rows: np.ndarray | None
            ) -> Iterator[tuple[slice, np.ndarray]]:
                rows = np.arange(height) if rows is None else rows
                for (*_, first_column), plane_blocks in islice(planes, n_planes):
                    columns = slice(first_column, min(first_column + n_columns, width))
                    yield columns, _gather_gains(
                        rows, plane_blocks, columns.stop - first_column
                    )

            return partition_fn(
                TaskView(
                    list(_iter_rows(local_chunks.to_batches())),
                    sweep_streamed,
                    n_planes > 1,
                )
            )

        sweep_expr = f"explode(sequence(1, {n_sweeps if n_planes > 1 else 1}))"
        blocks = with_columns(store(self._pieces(n_columns)), sweep=sweep_expr)
        return stream_past(chunks, blocks, apply_streamed, schema, *_PLANE_SORT_KEYS)

    def stepped(
        self,
        chunks: DataFrame,
        count_features: Callable[[TaskView], Iterator[FeatureCounts]],
        store: Callable[[DataFrame], DataFrame],
    ) -> WeightMatrix:
        """Return the matrix after one gradient step, using observed minus expected counts."""
        shape = _SEGMENT_ROWS, self.width

        def emit_counts(view: TaskView) -> Iterator[pa.RecordBatch]:
            return chain.from_iterable(map(_serialize_counts, count_features(view)))

        def update_segment(
            segment: int, state: np.ndarray, messages: Iterable
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros((2, *shape), np.int64)
            for message, row_offsets in messages:
                first_column = message["column"].as_py()
                for total, field in zip(counts, ("first", "second")):
                    delta = unpack(message[field].as_py()).reshape(len(row_offsets), -1)
                    total[
                        row_offsets, first_column : first_column + delta.shape[1]
                    ] += delta
            (weights, curvature), observed, expected = (
                state,
                counts[0],
                counts[1] / COUNT_UNIT,
            )
            curvature += (observed + expected) / 2
            weights += STEP * (observed - expected) / (curvature + PRIOR_CURVATURE)
            yield _build_segment_row(
                segment, 0, None, weights.tobytes(), curvature.tobytes()
            )

        planes_checkpoint = CheckpointSlot()
        with lean_transfers(chunks.sparkSession):
            messages = self.apply(
                chunks,
                emit_counts,
                _SEGMENT_SCHEMA,
                n_sweeps=2,
                store=planes_checkpoint.store,
            )
            segments = store(self._deliver(messages, update_segment))
        planes_checkpoint.clear()
        return replace(self, segments=segments)

    def to_numpy(self) -> np.ndarray:
        """Collect the matrix as float16, the precision tasks read. It must fit in driver memory."""
        matrix = np.zeros(
            (-(-self.n_rows // _SEGMENT_ROWS), _SEGMENT_ROWS * self.width), np.float16
        )

        def cast_to_fp16(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in _iter_rows(batches):
                weights_fp16 = np.frombuffer(row["first"].as_py(), np.float32).astype(
                    np.float16
                )
                yield pa.record_batch(
                    {"segment": [row["segment"]], "first": [weights_fp16.tobytes()]}
                )

        weights_df = self.segments.select("segment", "first")
        for segment, weights in weights_df.mapInArrow(
            cast_to_fp16, weights_df.schema
        ).collect():
            matrix[segment] = np.frombuffer(weights, np.float16)
        return matrix.reshape(-1, self.width)[: self.n_rows]

    def _pieces(self, n_columns: int) -> DataFrame:
        """Split the segments into float16 blocks by plane, adding an empty block to every plane."""
        height = self.n_rows // self.n_factors
        width = self.width
        n_factors = self.n_factors

        def split_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in _iter_rows(batches):
                weights = np.frombuffer(row["first"].as_py(), np.float32).reshape(
                    -1, width
                )
                blocks = []
                for factor, column in product(
                    range(n_factors), range(0, width, n_columns)
                ):
                    start = row["segment"].as_py() * _SEGMENT_ROWS - factor * height
                    if -_SEGMENT_ROWS < start < height:
                        weights_fp16 = weights[:, column : column + n_columns].astype(
                            np.float16
                        )
                        position = {"factor": factor, "column": column, "start": start}
                        blocks.append(position | {"halves": weights_fp16.tobytes()})
                yield pa.RecordBatch.from_pylist(blocks)

        empty_blocks = self.segments.sparkSession.range(
            n_factors, numPartitions=1
        ).selectExpr(
            "id", f"explode(sequence(0L, {width - 1}L, {n_columns}L))", "0L", "X''"
        )
        return (
            self.segments.select("segment", "first")
            .mapInArrow(split_segments, _PLANE_BLOCK_SCHEMA)
            .union(empty_blocks)
        )

    def _deliver(self, messages: DataFrame, update_fn: Callable) -> DataFrame:
        """Call ``update_fn`` per segment with its weights, curvature and a stream of messages."""
        shape = _SEGMENT_ROWS, self.width

        def load_state_and_iter_messages(
            rows: Iterable[pa.StructScalar], state: np.ndarray
        ) -> Iterator[tuple]:
            for row in rows:
                if row["places"].is_valid:
                    yield row, np.frombuffer(row["places"].as_py(), np.uint16)
                else:
                    state_bytes = row["first"].as_py() + row["second"].as_py()
                    state[:] = np.frombuffer(state_bytes, np.float32).reshape(
                        state.shape
                    )

        def update_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for segment, rows in groupby(
                _iter_rows(batches), lambda row: row["segment"].as_py()
            ):
                state = np.zeros((2, *shape), np.float32)
                yield from update_fn(
                    segment, state, load_state_and_iter_messages(rows, state)
                )

        partitioned_df = self.segments.union(messages).repartition("segment")
        sorted_df = partitioned_df.sortWithinPartitions(
            "segment", partitioned_df["places"].isNotNull()
        )
        return sorted_df.mapInArrow(
            with_memory_release(update_partition), _SEGMENT_SCHEMA
        )


@cache
def _build_exp_table() -> np.ndarray:
    with np.errstate(all="ignore"):
        return np.exp(
            np.arange(1 << 16, dtype=np.uint16).view(np.float16), dtype=np.float32
        )


def _lookup_exp(halves: np.ndarray) -> np.ndarray:
    """Exponentiate float16 values using a lookup table of all 65,536 bit patterns."""
    return _build_exp_table()[halves.view(np.uint16)]


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    return (row for batch in batches for row in batch.to_struct_array())


def _gather_gains(
    rows: np.ndarray, blocks: Iterable[pa.StructScalar], n_columns: int
) -> np.ndarray:
    """Gather the exponentiated weights for sorted row indices from the blocks of a plane."""
    gains = np.ones((len(rows), n_columns), np.float32)
    for block in blocks:
        start = block["start"].as_py()
        weights_fp16 = np.frombuffer(block["halves"].as_py(), np.float16).reshape(
            -1, n_columns
        )
        row_slice = slice(*np.searchsorted(rows, [start, start + len(weights_fp16)]))
        gains[row_slice] = _lookup_exp(
            weights_fp16.take(rows[row_slice] - start, axis=0)
        )
    return gains


def _serialize_counts(counts: FeatureCounts) -> Iterator[pa.RecordBatch]:
    """Yield one update message per segment, containing only the rows with nonzero counts."""
    for segment, row_offsets, row_slice in _group_by_segment(counts.rows):
        observed, expected = counts.observed[row_slice], counts.expected[row_slice]
        if len(
            nonzero_rows := np.flatnonzero(
                (observed + expected) @ np.ones(expected.shape[1])
            )
        ):
            packed = (
                pack(values.take(nonzero_rows, axis=0))
                for values in (observed, expected)
            )
            yield _build_segment_row(
                segment,
                counts.columns.start,
                row_offsets[nonzero_rows].tobytes(),
                *packed,
            )


def _group_by_segment(rows: np.ndarray) -> Iterator[tuple[int, np.ndarray, slice]]:
    """Group sorted row indices, yielding (segment, offsets within it, slice of ``rows``)."""
    segments, row_offsets = np.divmod(rows, _SEGMENT_ROWS)
    for start, length in zip(*runs(segments)):
        row_slice = slice(start, start + length)
        yield int(segments[start]), row_offsets[row_slice].astype(np.uint16), row_slice


def _build_segment_row(
    segment: int, column: int, *payloads: bytes | None
) -> pa.RecordBatch:
    columns = (
        [segment],
        [column],
        *(pa.array([payload], pa.binary()) for payload in payloads),
    )
    return pa.record_batch(
        dict(zip(("segment", "column", "places", "first", "second"), columns))
    )
