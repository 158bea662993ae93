"""Common DataFrame transformations shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_columns(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns using SQL expressions."""
    return rows.withColumns({name: F.expr(sql) for name, sql in columns.items()})


def aggregate_by(
    rows: DataFrame, keys: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Group by ``keys`` and compute the named SQL aggregates."""
    agg_exprs = (F.expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    return rows.groupBy(*keys).agg(*agg_exprs)


def sums(*columns: str) -> dict[str, str]:
    """Build aggregates for :func:`aggregate_by` that sum each column and keep its name."""
    return {column: f"sum({column})" for column in columns}


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: str, **aggregates: str
) -> DataFrame:
    """Return the row with the lowest ``order`` for each key, plus any additional aggregates.

    Uses an aggregate rather than a window so that hot keys are reduced before the shuffle.
    """
    non_key_columns = ", ".join(column for column in rows.columns if column not in keys)
    first_rows = aggregate_by(
        rows, keys, _first=f"min_by(struct({non_key_columns}), {order})", **aggregates
    )
    return first_rows.selectExpr(*keys, "_first.*", *aggregates)


def filter_without_pushdown(rows: DataFrame, condition: str) -> DataFrame:
    """Filter on expensive derived columns, such as a parsed date or a category, without pushdown.

    Spark pushes a plain filter below the projection and re-evaluates those columns for every
    reference. A generator that emits zero or one row is not pushed down.
    """
    return rows.selectExpr(
        "*", f"explode(IF({condition}, array(0), NULL)) AS _kept"
    ).drop("_kept")
