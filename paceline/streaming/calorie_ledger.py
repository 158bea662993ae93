"""Ledger that carries calories forward between fetches, in fetch order.

Each fetch uses the previous fetch's calories as a cache and spends its detail call budget on cache
misses, so a late-arriving fetch affects all subsequent ones. The ledger stores one compact row per
valid fetch, with one array element per session:

* ``starts``: the start time in seconds.
* ``starting_kcal``: the calories in the log before the first fetch, or null.
* ``detail_kcal``: the calories returned by a successful detail call, or null.
* ``limited``: whether the detail call was rate limited.
* ``calories``: the resolved calories.

The computation is inherently sequential. It runs as a single sorted pass that keeps only the
previous fetch in memory, starting from each athlete's earliest new fetch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from paceline.functions.periods import to_local_epoch_seconds
from paceline.operators.calories import add_cached_calories
from paceline.operators.fetch_history import FETCH_ORDER
from paceline.operators.frames import with_columns, aggregate_by
from paceline.operators.skew import splittable_join

_CHAIN_ORDER = ["athlete_id", "fetched_at", "fetch_id"]


def build_new_entries(
    sessions: DataFrame, details: DataFrame, initial_cache: DataFrame
) -> DataFrame:
    """Build ledger entries from the sessions of newly landed fetches, leaving ``calories`` null."""
    joined_df = add_cached_calories(sessions, initial_cache).join(
        details, ["fetch_id", "activity_id"], "left"
    )
    session_struct = f"""struct(
        src_order,
        double({to_local_epoch_seconds("started_at")}) AS starts,
        cached_kcal AS starting_kcal,
        calories AS detail_kcal,
        outcome <=> 'limited' AS limited)"""
    # Even without a history cap, the collected row is smaller than the fetch's source row.
    entries = aggregate_by(
        joined_df, _CHAIN_ORDER, sessions=f"sort_array(collect_list({session_struct}))"
    )
    array_cols = (
        f"sessions.{name}"
        for name in ("starts", "starting_kcal", "detail_kcal", "limited")
    )
    return entries.selectExpr(
        *_CHAIN_ORDER, *array_cols, "CAST(NULL AS array<double>) AS calories"
    )


def replay(new_entries: DataFrame, ledger: DataFrame | None, budget: int) -> DataFrame:
    """Compute ``calories`` for new entries and recompute it for existing entries that follow them.

    The ``role`` column is ``new`` for new entries and ``later`` for recomputed ones.
    """
    entries = with_columns(new_entries, role="'new'")
    if ledger is not None:
        entries = entries.unionByName(_get_affected_entries(ledger, new_entries))
    sorted_df = entries.repartition("athlete_id").sortWithinPartitions(*_CHAIN_ORDER)
    return sorted_df.mapInPandas(
        partial(_replay_fetch_chains, budget=budget), entries.schema
    )


def _get_affected_entries(ledger: DataFrame, new_entries: DataFrame) -> DataFrame:
    """Return the entries after each athlete's first new one, plus the preceding ``seed`` entry."""
    first_new_fetches = aggregate_by(
        new_entries, ["athlete_id"], first_new=f"min({FETCH_ORDER})"
    )
    existing_entries = splittable_join(ledger, first_new_fetches, ["athlete_id"])
    later_entries = existing_entries.where(f"{FETCH_ORDER} > first_new").drop(
        "first_new"
    )
    seeds = aggregate_by(
        existing_entries.where(f"{FETCH_ORDER} < first_new"),
        ["athlete_id"],
        seed=f"max_by(struct({', '.join(ledger.columns)}), {FETCH_ORDER})",
    )
    return with_columns(later_entries, role="'later'").unionByName(
        seeds.selectExpr("seed.*", "'seed' AS role")
    )


def _replay_fetch_chains(
    batches: Iterator[pd.DataFrame], budget: int
) -> Iterator[pd.DataFrame]:
    prev_fetch = calories = None
    for batch in batches:
        results = []
        for fetch in batch.itertuples():
            if prev_fetch and prev_fetch.athlete_id == fetch.athlete_id:
                cached_kcal = _lookup_cached_calories(
                    fetch.starts, prev_fetch.starts, calories
                )
            else:
                cached_kcal = fetch.starting_kcal
            if fetch.role == "seed":
                calories = fetch.calories
            else:
                calories = _apply_call_budget(
                    cached_kcal, fetch.detail_kcal, fetch.limited, budget
                )
            prev_fetch = fetch
            results.append(calories)
        yield batch.assign(calories=pd.Series(results, dtype=object))[
            batch.role != "seed"
        ]


def _lookup_cached_calories(
    starts: np.ndarray, prev_starts: np.ndarray, calories: np.ndarray
) -> np.ndarray:
    """Return the previous fetch's last positive calorie value for each start time, or NaN."""
    # Prepend a sentinel that never matches so that every search returns a valid index.
    keys = np.append(-np.inf, prev_starts[calories > 0])
    sort_order = np.argsort(keys, kind="stable")
    last_idx = sort_order[np.searchsorted(keys, starts, "right", sort_order) - 1]
    return np.where(
        keys[last_idx] == starts,
        np.append(np.nan, calories[calories > 0])[last_idx],
        np.nan,
    )


def _apply_call_budget(
    cached_kcal: np.ndarray,
    detail_kcal: np.ndarray,
    rate_limited: np.ndarray,
    budget: int,
) -> np.ndarray:
    """Apply the logic of :func:`paceline.operators.calories.enrich_calories` to a single fetch."""
    cache_miss = np.isnan(cached_kcal)
    succeeded = cache_miss & ~np.isnan(detail_kcal)
    within_limits = (succeeded.cumsum() <= budget) & (
        (cache_miss & rate_limited).cumsum() == 0
    )
    return np.where(succeeded & within_limits, detail_kcal, np.nan_to_num(cached_kcal))
