"""Resolve overlapping intervals into disjoint spans and run point-in-time lookups against them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.operators.frames import with_columns, aggregate_by
from paceline.operators.skew import ROWS_BEFORE, Total, running, get_slice_rows

# Maximum number of spans that a row is compared with in a single range join.
_SPANS_PER_BUCKET = 1024


def build_disjoint_spans(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split each key's intervals at every endpoint, keeping the greatest ``winner`` in each span.

    Input and output rows have the keys, ``since``, the exclusive ``until``, and ``winner``, which
    must be unique among a key's intervals. Empty and reversed intervals are ignored. The added
    ``span`` index increases with time within a key, and may have gaps.

    A sweep over the endpoints numbers the spans between them, turning each interval into an index
    range. As in a segment tree, a range is covered by at most two aligned blocks of each size
    1, 2, 4..., and only each block's greatest ``winner`` is propagated to its spans. So n intervals
    produce O(n log n) rows however much they overlap. Every step splits hot keys across tasks.
    """
    endpoints = intervals.filter("since < until").selectExpr(
        *keys, "winner", "explode(array(since, until)) AS until"
    )
    # Each endpoint closes the span that starts at the previous endpoint.
    indexed_spans = running(
        endpoints,
        keys,
        ["until", "winner"],
        {"span": ROWS_BEFORE, "since": Total("max", "until")},
    )
    index_ranges = aggregate_by(
        indexed_spans, [*keys, "winner"], first="min(span) + 1", beyond="max(span) + 1"
    )
    block_ranges = with_columns(
        with_columns(
            index_ranges, level="explode(sequence(0, length(bin(beyond - first)) - 1))"
        ),
        lowest="shiftright(first - 1, level) + 1",
        highest="shiftright(beyond, level) - 1",
    )
    blocks = with_columns(
        block_ranges.filter("lowest <= highest"),
        block="explode(array(lowest, highest))",
    )
    span_candidates = aggregate_by(
        blocks, [*keys, "level", "block"], winner="max(winner)"
    ).selectExpr(
        *keys,
        "winner",
        "explode(sequence(shiftleft(block, level), shiftleft(block + 1, level) - 1)) AS span",
    )
    spans = aggregate_by(
        span_candidates.unionByName(
            indexed_spans.drop("winner"), allowMissingColumns=True
        ),
        [*keys, "span"],
        **{column: f"max({column})" for column in ("since", "until", "winner")},
    )
    return spans.filter("winner IS NOT NULL AND since < until")


def lookup_span_winner(
    df: DataFrame, spans: DataFrame, keys: Sequence[str], timestamp_expr: str
) -> DataFrame:
    """Add the ``winner`` of the span containing each row's ``timestamp_expr``, or null if none does.

    ``spans`` comes from :func:`build_disjoint_spans` and is evaluated eagerly, so it should be
    materialized. Unless a key has very many spans, this is a single range join. A range join
    compares a row with every span of its key, in one task that Spark cannot split. Long timelines
    are therefore grouped into buckets, which are spans themselves: each row first looks up its
    bucket recursively, then uses it as an additional join key.
    """
    bucket_size = max(min(get_slice_rows(df), _SPANS_PER_BUCKET), 2)
    overflow_spans = spans.filter(f"span >= {bucket_size}")
    if overflow_spans.isEmpty():
        return _range_join(df, spans, keys, timestamp_expr)
    bucket_expr = f"span DIV {bucket_size}"
    buckets = aggregate_by(
        with_columns(overflow_spans, span=bucket_expr),
        [*keys, "span"],
        since="min(since)",
        until="max(until)",
    )
    bucket_matches = lookup_span_winner(
        df, with_columns(buckets, winner="span"), keys, timestamp_expr
    )
    bucketed = with_columns(bucket_matches, _stretch="coalesce(winner, 0)").drop(
        "winner"
    )
    joined = _range_join(
        bucketed,
        with_columns(spans, _stretch=bucket_expr),
        [*keys, "_stretch"],
        timestamp_expr,
    )
    return joined.drop("_stretch")


def _range_join(
    df: DataFrame, spans: DataFrame, keys: Sequence[str], timestamp_expr: str
) -> DataFrame:
    aliases = {name: f"_span_{name}" for name in (*keys, "since", "until")}
    lookup = spans.select(*aliases, "winner").withColumnsRenamed(aliases)
    key_condition = " AND ".join(f"{key} = {aliases[key]}" for key in keys)
    join_condition = F.expr(
        f"{key_condition} AND _span_since <= {timestamp_expr} AND {timestamp_expr} < _span_until"
    )
    return df.join(lookup, join_condition, "left").drop(*aliases.values())
