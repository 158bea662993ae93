"""Detect position glitches and misclassified sessions by iterative sigma clipping of speeds.

For each activity type, an iteration removes the sessions whose log speed is more than three
standard deviations from the mean of the remaining ones. One type can make up a third of the log,
and convergence takes dozens of iterations, so clipping does not run on the rows. Instead, a scan
aggregates them into a bounded-size histogram with exact moments per cell, and all iterations run
on that.

The result is exact if no bound falls inside a cell. Otherwise the bounds are close approximations,
and the next scan uses progressively finer cells near each bound. Two or three scans suffice.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from paceline.functions.sports import IMPLIED_KMH
from paceline.functions.text import is_finite
from paceline.operators.frames import with_columns, aggregate_by
from paceline.sources.scratch import materialize

CLIP_DEVIATIONS = 3

# Prevents floating-point error from producing outliers when all speeds are equal.
_EPSILON = 1e-9
_CELLS_PER_UNIT = 2**13
_FINE_CELLS_PER_OCTAVE = 64
_TRIM_SCHEMA = (
    "activity_type string, floors array<double>, ceilings array<double>, exact boolean"
)


def find_speed_outliers(
    log: DataFrame, cells_per_unit: int = _CELLS_PER_UNIT
) -> DataFrame:
    """Return the outlier sessions, with the iteration that clipped each and its side (fast or slow).

    ``cells_per_unit`` only changes the number of scans, never the result.
    """
    speeds = log.where(
        "activity_type IS NOT NULL AND distance_km > 0 AND moving_s > 0"
    ).selectExpr(
        "athlete_id",
        "src_order",
        "activity_type",
        f"{IMPLIED_KMH} AS implied_kmh",
        f"ln({IMPLIED_KMH}) AS x",
    )
    bounds = _compute_exact_bounds(speeds.where(is_finite("x")), cells_per_unit)
    outliers = speeds.join(bounds, "activity_type").where(
        "x NOT BETWEEN element_at(floors, -1) AND element_at(ceilings, -1)"
    )
    out_of_bounds_expr = (
        "zip_with(floors, ceilings, (low, high) -> x NOT BETWEEN low AND high)"
    )
    return outliers.selectExpr(
        "athlete_id",
        "src_order",
        "activity_type",
        "implied_kmh",
        f"int(array_position({out_of_bounds_expr}, true)) AS round_no",
        "IF(x > element_at(ceilings, -1), 'fast', 'slow') AS side",
    )


def _compute_exact_bounds(speeds: DataFrame, cells_per_unit: int) -> DataFrame:
    """Compute each type's lower (``floors``) and upper (``ceilings``) bounds after each iteration."""
    binned = with_columns(speeds, cell=f"floor(x * {cells_per_unit})")
    bounds = materialize(_compute_bounds(with_columns(binned, fine_cell="0")))

    boundary_cells_expr = f"""array_distinct(flatten(transform(concat(floors, ceilings), bound ->
        sequence(floor(bound * {cells_per_unit}) - 1, floor(bound * {cells_per_unit}) + 1))))"""
    nearest_bound_expr = "array_min(transform(bounds, bound -> struct(abs(x - bound), bound AS bound))).bound"
    log_distance_expr = f"floor(log2(abs(x - bound)) * {_FINE_CELLS_PER_OCTAVE})"
    fine_cell_expr = (
        f"IF(x = bound, 'on', concat(bound, x > bound, {log_distance_expr}))"
    )
    while not (approx_bounds := bounds.where("NOT exact")).isEmpty():
        boundary_cells = approx_bounds.selectExpr(
            "activity_type",
            f"explode({boundary_cells_expr}) AS cell",
            "concat(floors, ceilings) AS bounds",
        )
        speeds_to_rebin = binned.join(approx_bounds, "activity_type", "left_semi").join(
            boundary_cells, ["activity_type", "cell"], "left"
        )
        refined_bounds = _compute_bounds(
            with_columns(
                with_columns(speeds_to_rebin, bound=nearest_bound_expr),
                fine_cell=fine_cell_expr,
            )
        )
        bounds = materialize(bounds.where("exact").unionByName(refined_bounds))
    return bounds


def _compute_bounds(binned: DataFrame) -> DataFrame:
    cells = aggregate_by(
        binned,
        ["activity_type", "cell", "fine_cell"],
        weight="count(*)",
        low="min(x)",
        high="max(x)",
        centre="avg(x)",
        spread="var_pop(x)",
    )
    return (
        cells.drop("fine_cell")
        .groupBy("activity_type")
        .applyInPandas(_trim_histogram, _TRIM_SCHEMA)
    )


def _trim_histogram(cells: pd.DataFrame) -> pd.DataFrame:
    """Sigma-clip one type's histogram until it converges.

    A cell that straddles a bound is kept only if its mean is within the bounds.
    """
    activity_type = cells.activity_type.iloc[0]
    low, high, is_exact = -np.inf, np.inf, True
    lower_bounds, upper_bounds = [], []
    while True:
        mean = np.average(cells.centre, weights=cells.weight)
        variance = np.average(
            cells.spread + (cells.centre - mean) ** 2, weights=cells.weight
        )
        max_deviation = CLIP_DEVIATIONS * np.sqrt(variance) + _EPSILON
        low = max(low, mean - max_deviation)
        high = min(high, mean + max_deviation)
        lower_bounds.append(low)
        upper_bounds.append(high)
        fully_inside = (cells.low >= low) & (cells.high <= high)
        fully_outside = (cells.high < low) | (cells.low > high)
        is_exact &= (fully_inside | fully_outside).all()
        keep_mask = cells.centre.clip(cells.low, cells.high).between(low, high)
        if keep_mask.all():
            return pd.DataFrame([(activity_type, lower_bounds, upper_bounds, is_exact)])
        cells = cells[keep_mask]
