"""Skew-resistant joins and running totals for data where one key holds a large share of the rows.

A shared club account can own a third of the log, and a faulty sync can duplicate one session
indefinitely. Aggregations tolerate this skew because they partially aggregate before the
shuffle. Joins and ordered windows do not, so operators use these versions on raw rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paceline.functions.sql import case_when, is_in
from paceline.operators.frames import with_columns, aggregate_by
from paceline.sources.scratch import materialize_and_count, materialize

# Maximum rows per slice of a single key, and the Spark config key that overrides it.
SLICE_ROWS = 50_000
SLICE_ROWS_CONF = "spark.paceline.sliceRows"

# Maximum ids or numeric values to broadcast (about 100 MB), and the config key that overrides it.
MAX_BROADCAST_KEYS = 5_000_000
BROADCAST_KEYS_CONF = "spark.paceline.broadcastKeys"

# Maximum athlete ids to push down as a scan filter; larger sets use a semi join.
MOST_PUSHED_ATHLETES = 10_000

# Any group outside the largest 10,000 holds under 0.01% of the rows, so a plain window is enough.
_MAX_HOT_GROUPS = 10_000
# Enough slices per key for any cluster. Also caps how often a matching row is replicated.
_MAX_SLICES = 1 << 14
# Sampling this many rows of a slice estimates its size to within about 3%.
_TARGET_SAMPLE_ROWS = 1000
_SALTED_KEYS = ["athlete_id", "_salt"]


def salted_join(log: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left-join log rows to a table with one row per athlete, salting long logs across tasks.

    The salt is the row's ``src_order`` range bucket. ``src_order`` is unique per athlete, so
    bucket size is bounded, and lookup rows are only replicated for long logs.
    """
    salted = _add_salt(log)
    salted_lookup = (
        salted.selectExpr(*_SALTED_KEYS).distinct().join(lookup, "athlete_id")
    )
    # A shuffle hash join avoids sorting the much wider log.
    return salted.join(salted_lookup.hint("shuffle_hash"), _SALTED_KEYS, "left").drop(
        "_salt"
    )


def add_athlete_sums(log: DataFrame, **value_exprs: str) -> DataFrame:
    """Add per-athlete sums of the given expressions to every log row.

    The sums are materialized eagerly and counted during the write. If small enough they are
    broadcast, which avoids shuffling the log; otherwise this uses :func:`salted_join`.
    """
    sum_exprs = {name: f"sum({sql})" for name, sql in value_exprs.items()}
    totals, n_athletes = materialize_and_count(
        aggregate_by(log, ["athlete_id"], **sum_exprs)
    )
    if fits_broadcast(totals, n_athletes):
        return log.join(F.broadcast(totals), "athlete_id", "left")
    return salted_join(log, totals)


def splittable_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate so that adaptive query execution (AQE) can split a hot key.

    Spark only splits a skewed join if both sides were shuffled for it. An aggregate on the join
    key is already partitioned, which silently disables the optimization, so it is rebalanced.
    """
    return rows.join(lookup.hint("rebalance"), list(on), how)


class SaltingPlan(NamedTuple):
    """Describes how to salt the hot keys on one side of a :func:`spread_join`."""

    n_slices: Mapping[int, int]
    """Slice count by key hash. The hash depends on the key's values, not its column names."""
    by: str
    """SQL that distinguishes a key's rows. Its hash is the salt, so retries are deterministic."""

    def salt(
        self, rows: DataFrame, other: DataFrame, on: Sequence[str], salt_col: str
    ) -> tuple[DataFrame, DataFrame]:
        """Assign each row one salt value and replicate ``other`` across all salts of its key."""
        hashes_by_count = defaultdict(list)
        for key_hash, n_slices in self.n_slices.items():
            hashes_by_count[n_slices].append(key_hash)
        cases = [
            (is_in(_key_hash_expr(on), hashes), str(n))
            for n, hashes in sorted(hashes_by_count.items())
        ]
        n_slices_expr = f"({case_when(cases, '1')})"
        return (
            with_columns(
                rows, **{salt_col: f"int(pmod(xxhash64({self.by}), {n_slices_expr}))"}
            ),
            with_columns(
                other, **{salt_col: f"explode(sequence(0, {n_slices_expr} - 1))"}
            ),
        )


def plan_salting(
    rows: DataFrame, keys: Sequence[str], salt_by: str, most_rows: int | None = None
) -> SaltingPlan:
    """Eagerly find the hot keys of a materialized table, unless ``most_rows`` rules out skew."""
    return SaltingPlan(_find_hot_groups(rows, keys, most_rows), salt_by)


def plan_salting_from_counts(
    counts: DataFrame, keys: Sequence[str], count_expr: str, salt_by: str
) -> SaltingPlan:
    """Like :func:`plan_salting`, but use precomputed row counts per key."""
    return SaltingPlan(
        _compute_slice_counts(counts.selectExpr(_key_hash_expr(keys), count_expr)),
        salt_by,
    )


def spread_join(
    rows: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    left_plan: SaltingPlan,
    right_plan: SaltingPlan | None = None,
    how: Literal["inner", "left"] = "inner",
) -> DataFrame:
    """Join with hot keys salted, so no task gets much more than one slice per key from each side.

    Each slice of a hot key is joined to every slice of that key on the other side, so only rows
    matching a hot key are replicated. AQE detects skew by compressed size and misses keys with
    near-identical rows; this uses row counts instead. Salting never changes the result.
    """
    if how == "left" and right_plan:
        raise ValueError("a left join can only spread its left side")
    salt_cols = []
    if left_plan.n_slices:
        salt_cols.append("_own_slice")
        rows, other = left_plan.salt(rows, other, on, salt_cols[-1])
    if right_plan and right_plan.n_slices:
        salt_cols.append("_other_slice")
        other, rows = right_plan.salt(other, rows, on, salt_cols[-1])
    return rows.join(other, [*on, *salt_cols], how).drop(*salt_cols)


def filter_join(
    rows: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: Literal["left_semi", "left_anti"],
) -> DataFrame:
    """Semi- or anti-join rows against the keys of ``other``, which should be cheap to read.

    The distinct keys are counted eagerly and broadcast if small enough, which avoids shuffling
    the rows. Spark's own estimate uses file sizes and would stop broadcasting much sooner.
    """
    keys = other.selectExpr(*on).distinct()
    if fits_broadcast(keys, keys.count()):
        return rows.join(F.broadcast(keys), list(on), how)
    return splittable_join(rows, keys, on, how)


def filter_by_athletes(rows: DataFrame, other: DataFrame) -> DataFrame:
    """Keep rows of the athletes in ``other``. Small id sets are pushed down to the scan."""
    athletes = other.select("athlete_id").distinct().take(MOST_PUSHED_ATHLETES + 1)
    if len(athletes) > MOST_PUSHED_ATHLETES:
        return filter_join(rows, other, ["athlete_id"], "left_semi")
    return rows.filter(is_in("athlete_id", (athlete_id for (athlete_id,) in athletes)))


def fits_broadcast(df: DataFrame, n_rows: int) -> bool:
    """Return whether ``n_rows`` rows of ids and numeric values fit the session's broadcast limit."""
    limit = int(df.sparkSession.conf.get(BROADCAST_KEYS_CONF, str(MAX_BROADCAST_KEYS)))
    return n_rows * len(df.columns) <= limit


def apply_join_hint(df: DataFrame, most_rows: int) -> DataFrame:
    """Hint a broadcast join if the table :func:`fits_broadcast`, otherwise a shuffle hash join."""
    return df.hint("broadcast" if fits_broadcast(df, most_rows) else "shuffle_hash")


class Total(NamedTuple):
    """An aggregate for :func:`running`, over either the preceding rows or the whole group."""

    function: Literal["sum", "min", "max"]
    value: str
    whole_group: bool = False

    def over(self, keys: Sequence[str], order_by: Sequence[str]) -> str:
        """Return this aggregate as a SQL window expression. A sum over an empty frame is 0."""
        frame_end = "UNBOUNDED FOLLOWING" if self.whole_group else "1 PRECEDING"
        window_expr = f"""{self.function}({self.value}) OVER (
            PARTITION BY {", ".join(keys)} ORDER BY {", ".join(order_by)}
            ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end})"""
        return f"coalesce({window_expr}, 0)" if self.function == "sum" else window_expr

    def combine(self, offset_expr: str, local_expr: str) -> str:
        """Merge the offset from the group's other slices with the slice-local result."""
        if self.whole_group:
            return offset_expr
        templates = {
            "sum": "{} + {}",
            "min": "least({}, {})",
            "max": "greatest({}, {})",
        }
        return templates[self.function].format(offset_expr, local_expr)


ROWS_BEFORE = Total("sum", "1")


def running(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *steps: Mapping[str, Total],
    most_rows: int | None = None,
) -> DataFrame:
    """Add running totals per group without sending a hot group to a single task.

    An eager counting pass finds the hot groups; all others use a regular window. Hot groups are
    range-partitioned, sorted and split into slices. Each slice is windowed independently and
    combined with the totals of the preceding slices. Both paths give the same result.

    Args:
        rows: the input. It is read several times, so materialize it first if it is expensive.
        keys: the grouping columns.
        order_by: columns that define a total order within a group, each optionally followed
            by `` DESC``.
        steps: mappings of output column to aggregate. A step may use columns from earlier steps.
        most_rows: approximate maximum group size, if known. A low bound skips the counting pass.
    """
    hot_groups = list(_find_hot_groups(rows, keys, most_rows))
    if not hot_groups:
        return _apply_window_aggregates(rows, keys, order_by, steps)
    is_hot = is_in(_key_hash_expr(keys), hot_groups)
    regular_rows = _apply_window_aggregates(
        rows.filter(f"NOT {is_hot}"), keys, order_by, steps
    )
    # Slicing reads its input twice, so materialize the hot rows first.
    hot_rows = materialize(rows.filter(is_hot))
    return regular_rows.unionByName(
        add_sliced_running_totals(hot_rows, keys, order_by, *steps)
    )


def _find_hot_groups(
    rows: DataFrame, keys: Sequence[str], most_rows: int | None
) -> dict[int, int]:
    """Estimate slice counts for the largest groups. They only affect the plan, so sampling is safe."""
    limit = get_slice_rows(rows)
    if most_rows is not None and most_rows <= limit:
        return {}
    fraction = min(_TARGET_SAMPLE_ROWS / limit, 1.0)
    sampled = rows.selectExpr(f"{_key_hash_expr(keys)} AS fingerprint").sample(
        fraction, seed=0
    )
    return _compute_slice_counts(
        aggregate_by(sampled, ["fingerprint"], n=f"bigint(count(*) / {fraction}D)")
    )


def _compute_slice_counts(key_counts: DataFrame) -> dict[int, int]:
    """Map each hot key's hash to a power-of-two slice count, given (hash, row count) rows."""
    limit = get_slice_rows(key_counts)
    hot_keys = (
        key_counts.toDF("fingerprint", "n").filter(f"n > {limit}").orderBy(F.desc("n"))
    )
    return {
        key_hash: min(1 << ((n - 1) // limit).bit_length(), _MAX_SLICES)
        for key_hash, n in hot_keys.take(_MAX_HOT_GROUPS)
    }


def _apply_window_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    steps: Sequence[Mapping[str, Total]],
) -> DataFrame:
    for step in steps:
        rows = with_columns(
            rows, **{name: agg.over(keys, order_by) for name, agg in step.items()}
        )
    return rows


def add_sliced_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *steps: Mapping[str, Total],
) -> DataFrame:
    """Like :func:`running`, but assume every group is large. The input is read twice."""
    sort_cols = [_parse_sort_column(sort_spec) for sort_spec in (*keys, *order_by)]
    ordered = rows.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    # Range bounds are sampled, so materialize the slices to keep them stable across later reads.
    rows = materialize(
        with_columns(
            ordered, _slice=f"monotonically_increasing_id() DIV {get_slice_rows(rows)}"
        )
    )
    # Wrap the keys in a struct to make the join null-safe.
    rows = with_columns(rows, _group=f"struct({', '.join(keys)})")
    slice_keys = ["_group", "_slice"]
    for step in steps:
        slice_aggs = {}
        offset_exprs = {}
        combined_exprs = {}
        for name, agg in step.items():
            slice_aggs[name] = f"{agg.function}({agg.value})"
            offset_exprs[name] = agg._replace(value=name).over(["_group"], ["_slice"])
            combined_exprs[name] = agg.combine(name, agg.over(slice_keys, order_by))
        offsets = with_columns(
            aggregate_by(rows, slice_keys, **slice_aggs), **offset_exprs
        )
        rows = with_columns(rows.join(offsets, slice_keys), **combined_exprs)
    return rows.drop(*slice_keys)


def _add_salt(log: DataFrame) -> DataFrame:
    return with_columns(log, _salt=f"src_order DIV {get_slice_rows(log)}")


def _key_hash_expr(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})"


def _parse_sort_column(sort_spec: str) -> Column:
    return (
        F.desc(sort_spec.removesuffix(" DESC"))
        if sort_spec.endswith(" DESC")
        else F.asc(sort_spec)
    )


def get_slice_rows(rows: DataFrame) -> int:
    """Return the maximum rows per slice configured for the Spark session."""
    return int(rows.sparkSession.conf.get(SLICE_ROWS_CONF, str(SLICE_ROWS)))
