"""Deduplicate the log and detect overlapping sessions, such as one recorded on two devices."""

from __future__ import annotations

from pyspark.sql import DataFrame

from paceline.functions.periods import to_local_epoch_seconds, from_local_epoch_seconds
from paceline.functions.sql import fail_on_overflow
from paceline.operators.frames import with_columns, first_per_key, aggregate_by
from paceline.operators.skew import Total, running, splittable_join

# The largest epoch second that a timestamp can represent.
_MAX_EPOCH_SECONDS = (2**63 - 1) // 10**6

_DEDUP_KEYS = ["athlete_id", "identity"]
_IDENTITY_EXPR = """struct(
    activity_id,
    IF(activity_id IS NULL, struct(started_at, activity_type, distance_km, moving_s), NULL),
    IF(activity_id IS NULL AND started_at IS NULL, src_order, NULL))"""
_DEDUP_ORDER = "struct(started_at IS NULL, -coalesce(calories, 0), src_order)"


def deduplicate(log: DataFrame) -> DataFrame:
    """Keep the most complete row for each session and add its row count as ``copies``.

    Rows are duplicates if they share an id or, without one, their start time, type, distance and
    moving time. Prefer a dated row, then the highest calories, then the first in the log.
    """
    keyed = with_columns(log, identity=_IDENTITY_EXPR)
    return first_per_key(keyed, _DEDUP_KEYS, _DEDUP_ORDER, copies="count(*)").drop(
        "identity"
    )


def mark_duplicates(log: DataFrame) -> DataFrame:
    """Add ``repeat_of``: the retained ``src_order`` for each row that :func:`deduplicate` drops."""
    keyed = with_columns(log, identity=_IDENTITY_EXPR)
    groups = aggregate_by(
        keyed, _DEDUP_KEYS, survivor=f"min({_DEDUP_ORDER}).src_order", copies="count(*)"
    )
    marked = splittable_join(keyed, groups.filter("copies > 1"), _DEDUP_KEYS, "left")
    return marked.selectExpr(*log.columns, "nullif(survivor, src_order) AS repeat_of")


def overlapping_sessions(log: DataFrame) -> DataFrame:
    """Merge each athlete's directly or transitively overlapping sessions into blocks.

    ``keep_src_order`` identifies the block's longest session, and ``double_counted_s`` is the time
    overcounted in totals. Sessions that only share an endpoint do not overlap. An end time that
    overflows the timestamp range raises an error identifying the row.
    """
    start = to_local_epoch_seconds("started_at")
    end = f"IF({start} + moving_s <= {_MAX_EPOCH_SECONDS}, {start} + ceil(moving_s), NULL)"
    intervals = log.filter("started_at IS NOT NULL AND moving_s > 0").selectExpr(
        "athlete_id",
        "src_order",
        "moving_s",
        f"{start} AS start_s",
        f"{fail_on_overflow(end, 'moving_s')} AS end_s",
    )
    new_block_flag = "IF(start_s < busy_until, 0, 1)"
    windowed = running(
        intervals,
        ["athlete_id"],
        ["start_s", "src_order"],
        {"busy_until": Total("max", "end_s")},
        {"blocks_before": Total("sum", new_block_flag)},
    )
    blocks = aggregate_by(
        with_columns(windowed, block_no=f"blocks_before + {new_block_flag}"),
        ["athlete_id", "block_no"],
        block_start=from_local_epoch_seconds("min(start_s)"),
        block_end=from_local_epoch_seconds("max(end_s)"),
        sessions="count(*)",
        keep_src_order="min_by(src_order, struct(-moving_s, src_order))",
        double_counted_s="sum(end_s - start_s) - (max(end_s) - min(start_s))",
    )
    return blocks.filter("sessions > 1").drop("block_no")
