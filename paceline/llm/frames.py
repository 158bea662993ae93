"""DataFrame utilities shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paceline.operators.skew import MAX_BROADCAST_KEYS, BROADCAST_KEYS_CONF
from paceline.sources.scratch import materialize

# monotonically_increasing_id() stores the row's index within its partition in this many low bits.
_ROW_BITS = 33
IS_FIRST_IN_PARTITION = f"monotonically_increasing_id() % {1 << _ROW_BITS} = 0"
_SEGMENT_COLUMNS = 1 << 15
# Estimated sizes of a single key and of a lookup table row.
_KEY_BYTES, _ROW_BYTES = 8, 160
_MAX_PENDING_COUNTS = 2_000_000


def wrap_rows(rows: DataFrame, *columns: Column, **named_columns: Column) -> DataFrame:
    """Nest each input row in a struct and add working columns, avoiding column name collisions."""
    aliased = (column.alias(name) for name, column in named_columns.items())
    return rows.select(F.struct("*").alias("carried"), *columns, *aliased)


def unwrap_rows(rows: DataFrame, *added_columns: str) -> DataFrame:
    """Undo :func:`wrap_rows` and append ``added_columns``, replacing columns of the same name."""
    retained_columns = [
        name
        for name in rows.schema["carried"].dataType.names
        if name.lower() not in added_columns
    ]
    return rows.select(
        *(F.col("carried")[name].alias(name) for name in retained_columns),
        *added_columns,
    )


def row_key() -> Column:
    """Return a hash that distinguishes documents even when ``doc_id`` is null or duplicated."""
    return F.xxhash64(
        F.col("doc_id").cast("long"), F.isnull("text"), F.col("text").cast("string")
    )


def max_broadcast_bytes(rows: DataFrame) -> int:
    """Return the session's size limit for broadcasting an array, in bytes."""
    return (
        int(rows.sparkSession.conf.get(BROADCAST_KEYS_CONF, str(MAX_BROADCAST_KEYS)))
        * _KEY_BYTES
    )


def max_broadcast_rows(rows: DataFrame) -> int:
    """Return the session's row limit for broadcasting a narrow table."""
    return max_broadcast_bytes(rows) // _ROW_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize a narrow table and add a broadcast hint if its row count is below the limit."""
    materialized = materialize(rows)
    return (
        F.broadcast(materialized)
        if materialized.count() < max_broadcast_rows(rows)
        else materialized
    )


def with_global_position(
    rows: DataFrame, *sort_keys: Column | str
) -> tuple[DataFrame, int]:
    """Sort globally and return the rows with a contiguous ``position``, plus the row count."""
    sorted_df = rows.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    # Range boundaries are sampled, so materialize to ensure every later read sees the same order.
    materialized = materialize(
        sorted_df.withColumn("position", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("position", _ROW_BITS).cast("int")
    partition_sizes = dict(materialized.groupBy(partition_id).count().collect())
    ordered_sizes = (
        partition_sizes.get(index, 0)
        for index in range(max(partition_sizes, default=0) + 1)
    )
    cumulative_counts = list(accumulate(ordered_sizes, initial=0))
    offsets = F.expr(f"array({', '.join(f'{count}L' for count in cumulative_counts)})")
    position = F.get(offsets, partition_id) + F.col("position") % (1 << _ROW_BITS)
    return materialized.withColumn("position", position), cumulative_counts[-1]


def sum_counts_in_partition(counts: Iterable[pa.Table]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a task's tables in bounded memory, summing ``n`` grouped by all other columns."""

    def sum_by_key(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        keys = tables[0].drop_columns("n").column_names
        grouped = pa.concat_tables(tables).group_by(keys, use_threads=False)
        return (
            grouped.aggregate([("n", "sum")])
            .rename_columns({"n_sum": "n"})
            .to_batches()
        )

    pending = []
    for table in counts:
        pending.append(table)
        if sum(map(len, pending)) >= _MAX_PENDING_COUNTS:
            yield from sum_by_key(pending)
            pending = []
    if pending:
        yield from sum_by_key(pending)


def aggregate_matrix(
    rows: DataFrame,
    fill: Callable[[np.ndarray, Iterator[pa.RecordBatch]], None],
    merge: Callable[[np.ndarray, np.ndarray], np.ndarray],
    shape: tuple[int, int],
    dtype: type[np.generic],
) -> np.ndarray:
    """Aggregate all rows into a single fixed-shape matrix, such as a filter or a gradient.

    Each partition fills its own zero-initialised matrix. These are split into column segments that
    executors ``merge`` in partition order, so the driver only collects the final matrix.
    """
    height, width = shape
    schema = "start bigint, task int, cells binary"

    def encode_segment(start: int, cells: np.ndarray) -> pa.RecordBatch:
        partition_id = pa.array([TaskContext.get().partitionId()], pa.int32())
        return pa.record_batch(
            {"start": [start], "task": partition_id, "cells": [cells.tobytes()]}
        )

    def decode_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            for start, cells in zip(batch["start"], batch["cells"]):
                yield start.as_py(), np.frombuffer(cells.as_py(), dtype).reshape(
                    height, -1
                )

    def fill_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrix = np.zeros(shape, dtype)
        fill(matrix, batches)
        for start in range(0, width, _SEGMENT_COLUMNS):
            if (cells := matrix[:, start : start + _SEGMENT_COLUMNS]).any():
                yield encode_segment(start, cells)

    def merge_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for start, segments in groupby(
            decode_segments(batches), key=lambda segment: segment[0]
        ):
            yield encode_segment(start, reduce(merge, (cells for _, cells in segments)))

    partial_segments = rows.mapInArrow(fill_partition, schema)
    segment_id = F.expr(f"int(start DIV {_SEGMENT_COLUMNS})")
    n_tasks = min(
        width // _SEGMENT_COLUMNS + 1, rows.sparkSession.sparkContext.defaultParallelism
    )
    repartitioned = partial_segments.repartitionById(
        n_tasks, segment_id
    ).sortWithinPartitions("start", "task")
    result = np.zeros(shape, dtype)
    for start, cells in decode_segments(
        repartitioned.mapInArrow(merge_segments, schema).toArrow().to_batches()
    ):
        result[:, start : start + _SEGMENT_COLUMNS] = cells
    return result
