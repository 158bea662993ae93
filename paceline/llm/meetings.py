"""A block nested-loop join that streams one table through every partition of another.

Replicating a table to all blocks through a shuffle writes one copy to disk per block. A Cartesian
product avoids those copies, because each task reads the table directly from storage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from paceline.llm.arrays import with_memory_release
from paceline.llm.frames import IS_FIRST_IN_PARTITION

_LOW_FOOTPRINT_CONF = {
    # Otherwise shuffle files from every loop iteration stay on disk until garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each batch is copied several times off-heap during transfer to Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
}


@contextmanager
def lean_transfers(spark: SparkSession) -> Iterator[None]:
    """Limit the Arrow batch size and clean up shuffle files for actions run in this context."""
    previous_conf = {name: spark.conf.get(name) for name in _LOW_FOOTPRINT_CONF}
    try:
        for name, value in _LOW_FOOTPRINT_CONF.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_conf.items():
            spark.conf.set(name, value)


def stream_past(
    blocks: DataFrame,
    passing: DataFrame,
    meet: Callable[[pa.Table, Iterator[pa.StructScalar]], Iterator[pa.RecordBatch]],
    schema: str,
    *order: str,
) -> DataFrame:
    """Call ``meet`` with each partition of ``blocks`` and an iterator over the ``passing`` rows.

    Each task holds its block and one batch of streamed rows in memory. ``passing`` should be
    materialized, and is sorted by ``order`` if given. If either side is empty, ``meet`` is not
    called.
    """

    def wrap_and_flag_first(df: DataFrame, name: str) -> DataFrame:
        return df.selectExpr(
            f"struct(*) AS {name}", f"{IS_FIRST_IN_PARTITION} AS first_{name}"
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if block_and_stream := _split_block_and_stream(batches):
            yield from meet(*block_and_stream)

    stream = (
        passing.coalesce(1).sortWithinPartitions(*order)
        if order
        else passing.coalesce(1)
    )
    # The cross join copies the first streamed row for every block row, so prepend a null sentinel.
    with_sentinel = wrap_and_flag_first(stream, "passing").selectExpr(
        "passing",
        "explode(IF(first_passing, array(true, false), array(false))) AS leads",
    )
    with_sentinel = with_sentinel.selectExpr(
        "IF(leads, NULL, passing) AS passing", "leads AS first_passing"
    )
    pairs = with_sentinel.crossJoin(
        wrap_and_flag_first(blocks, "held").hint("shuffle_replicate_nl")
    )
    # Send each row to Python only once, paired with the first row of the other side.
    deduplicated = pairs.filter("first_passing OR first_held").selectExpr(
        "IF(first_passing, held, NULL) AS held",
        "IF(first_held, passing, NULL) AS passing",
    )
    return deduplicated.mapInArrow(with_memory_release(process_partition), schema)


def _split_block_and_stream(
    batches: Iterator[pa.RecordBatch],
) -> tuple[pa.Table, Iterator[pa.StructScalar]] | None:
    """Split the cross join output into the block and an iterator over the streamed rows.

    The join's left side is its outer loop, so the whole block arrives with the first streamed row.
    """
    block_batches, buffered = [], []
    for batch in batches:
        block_batches.append(
            pa.RecordBatch.from_struct_array(batch["held"].drop_null())
        )
        buffered.append(batch["passing"])
        if batch["held"].null_count:
            break

    def iter_stream_arrays() -> Iterator[pa.StructArray]:
        while buffered:
            yield buffered.pop(0)
        for batch in batches:
            if batch["held"].null_count < len(batch):
                raise RuntimeError(
                    "a part of a block arrived after the rows that should meet it"
                )
            yield batch["passing"]

    rows = (row for row in chain.from_iterable(iter_stream_arrays()) if row.is_valid)
    return (pa.Table.from_batches(block_batches), rows) if block_batches else None
