"""Hilbert curve sharding, which enables data skipping for filters on any of several columns.

Each column is quantised into equal-frequency cells, the cells are mapped to a Hilbert index, and
the rows are split into contiguous ranges of that index. Rows that are close on the curve are close
in every column, so each shard has a small bounding box. Only DataFrame and SQL functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.llm.frames import wrap_rows, with_global_position, unwrap_rows
from paceline.operators.frames import with_columns
from paceline.operators.skew import Total, add_sliced_running_totals
from paceline.sources.scratch import materialize


def assign_shards(
    rows: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    ties: Sequence[str] = ("doc_id",),
    bits: int = 8,
) -> DataFrame:
    """Add each row's ``curve_index``, ``shard`` and contiguous ``slot`` within that shard.

    Shards are consecutive ranges of the curve whose row counts differ by at most one, so a skewed
    cell can be split across shards. The rows are shuffled once.

    Nulls are assigned to the lowest cell of their dimension. Rows within a cell are ordered by
    ``ties``, and rows that still tie get consecutive slots. Empty input yields empty output.
    Existing columns with the same name as an output column are overwritten.

    Args:
        rows: input DataFrame. It is scanned three times, so materialize it first if it is expensive.
        dimensions: columns to cluster by, of any orderable type.
        n_shards: number of shards.
        ties: tie-breaker columns for ordering rows within a cell; they should be nearly unique.
        bits: each dimension is quantised into ``2 ** bits`` cells.
    """
    if n_shards < 1 or not 0 < bits <= 16 or not 0 < bits * len(dimensions) < 64:
        raise ValueError(
            "give a shard or more, and 1 to 16 bits a dimension, 63 in all at most"
        )
    axes = {f"axis_{index}": F.col(name) for index, name in enumerate(dimensions)}
    tie_breakers = {f"tie_{index}": F.col(name) for index, name in enumerate(ties)}
    cells = _quantise(wrap_rows(rows, **axes, **tie_breakers), list(axes), bits)
    sorted_df, n_rows = with_global_position(
        with_curve_index(cells, list(axes), bits), "curve_index", *tie_breakers
    )
    sharded = with_columns(
        sorted_df, shard=f"int(position * {n_shards} DIV {max(n_rows, 1)})"
    )
    shard_start_expr = f"(shard * {n_rows}L + {n_shards - 1}) DIV {n_shards}"
    with_slots = with_columns(sharded, slot=f"position - {shard_start_expr}")
    return unwrap_rows(with_slots, "curve_index", "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write new Parquet output partitioned by shard, in curve order for min/max pruning.

    Empty input produces an empty directory.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def compute_shard_bounds(sharded: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return each shard's ``n_rows`` and per-dimension ``min_`` and ``max_`` values for pruning.

    Empty shards are omitted.
    """
    bounds = [
        agg_fn(name).alias(f"{agg_fn.__name__}_{name}")
        for name in dimensions
        for agg_fn in (F.min, F.max)
    ]
    return sharded.groupBy("shard").agg(F.count("*").alias("n_rows"), *bounds)


def with_curve_index(cells: DataFrame, axes: Sequence[str], bits: int) -> DataFrame:
    """Replace integer coordinates below ``2 ** bits`` with their Hilbert ``curve_index``.

    Implements the transform from Skilling, "Programming the Hilbert curve" (2004), using one
    projection per step.
    """
    first_axis = axes[0]
    bit_masks = [1 << bit for bit in range(bits - 1, 0, -1)]
    for mask in bit_masks:
        for axis in axes:
            # If this bit is set, invert the first axis's lower bits; otherwise swap the lower bits
            # of the two axes.
            is_set = f"({axis} & {mask}) <> 0"
            swap_mask = f"({first_axis} ^ {axis}) & {mask - 1}"
            updates = {axis: f"{axis} ^ IF({is_set}, 0, {swap_mask})"}
            updates[first_axis] = (
                f"{first_axis} ^ IF({is_set}, {mask - 1}, {swap_mask})"
            )
            cells = with_columns(cells, **updates)
    gray_coded = with_columns(
        cells,
        **{axis: " ^ ".join(axes[: index + 1]) for index, axis in enumerate(axes)},
    )
    flip_exprs = [
        f"IF(({axes[-1]} & {mask}) <> 0, {mask - 1}, 0)" for mask in bit_masks
    ]
    interleave_expr = " + ".join(
        f"shiftleft(bigint(getbit({axis} ^ flips, {bit})), {bit * len(axes) + index})"
        for bit in range(bits)
        for index, axis in enumerate(reversed(axes))
    )
    with_flips = with_columns(gray_coded, flips=" ^ ".join(flip_exprs) or "0")
    return with_columns(with_flips, curve_index=interleave_expr).drop("flips", *axes)


def _quantise(rows: DataFrame, axes: Sequence[str], bits: int) -> DataFrame:
    """Replace each value with its cell index, using binary search over the cells' lower bounds."""
    boundaries = materialize(_compute_cell_boundaries(rows, axes, 1 << bits))
    for axis in axes:
        lower_bounds = boundaries.filter(f"{axis} IS NOT NULL").selectExpr(
            f"sort_array(collect_list(struct(cell, {axis}))).{axis}"
        )
        rows = rows.withColumns({"floors": lower_bounds.scalar(), "cell": F.lit(0)})
        for step in (1 << bit for bit in reversed(range(bits))):
            rows = with_columns(
                rows, cell=f"cell + IF(get(floors, cell + {step}) <= {axis}, {step}, 0)"
            )
        rows = with_columns(rows, **{axis: "cell"}).drop("floors", "cell")
    return rows


def _compute_cell_boundaries(
    rows: DataFrame, axes: Sequence[str], n_cells: int
) -> DataFrame:
    """Return the minimum value in or after each cell of each axis, based on exact ranks."""
    counts = rows.groupingSets([[axis] for axis in axes], *axes).agg(
        F.grouping_id().alias("dimension"), F.count("*").alias("n")
    )
    window_aggs = {
        "below": Total("sum", "n"),
        "total": Total("sum", "n", whole_group=True),
    }
    ranked = add_sliced_running_totals(counts, ["dimension"], axes, window_aggs)
    # Bin each value by its midpoint rank so that low-cardinality columns also span the axis.
    binned = with_columns(ranked, cell=f"int((below + n DIV 2) * {n_cells} DIV total)")
    min_aggs = [F.min(axis).alias(axis) for axis in axes]
    non_empty_cells = binned.groupBy("dimension", "cell").agg(*min_aggs)
    with_previous_cell = with_columns(
        non_empty_cells,
        after="lag(cell, 1, -1) OVER (PARTITION BY dimension ORDER BY cell)",
    )
    return with_previous_cell.selectExpr(
        "explode(sequence(after + 1, cell)) AS cell", *axes
    )
