"""Approximate nearest-neighbour search for athletes who train at the same times of the week.

A profile counts an athlete's sessions in each of the 168 hours of the week. Sorting by a weighted
MinHash of the profile places athletes with the same peak hours close together. The sorted list is
split into fixed-size blocks, and exact cosine similarity is computed only within each block. The
work per sort is linear in the number of athletes, even if many of them have the same profile.

A single sort misses many close matches, increasingly so as the number of athletes grows. The search
therefore estimates its own recall: a small sample of athletes, the probes, is compared with all
athletes, and independent sorts are added until recall on the probes reaches the target.

Only ids and signatures are sorted. Each packed profile is shuffled to its block once per sort, and
a block only emits matches that are at least as similar as the athlete's current k-th best.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.functions.sql import is_in
from paceline.operators.frames import with_columns, aggregate_by
from paceline.operators.skew import ROWS_BEFORE, running
from paceline.sources.scratch import CheckpointSlot, materialize_and_count

N_SUGGESTIONS = 5
MIN_SESSIONS = 20

_HOURS_PER_WEEK = 7 * 24
_HASHES_PER_SIGNATURE = 8
# Cosine similarity is dominated by an athlete's busiest hours, so hashing weights those heavily.
_PEAK_EMPHASIS = 4
_SEED = 168
# Each pass replicates every profile this many times.
_SORTS_PER_PASS = 8
# Stop early after this many consecutive passes with no improvement in recall.
_MAX_STALLED_PASSES = 3

_log = logging.getLogger(__name__)

_PROFILE_SCHEMA = "athlete_id bigint, profile binary"


def find_similar_athletes(
    sessions: DataFrame,
    top_k: int = N_SUGGESTIONS,
    recall: float = 0.95,
    n_probes: int = 400,
    block_size: int = 512,
) -> DataFrame:
    """For each athlete with enough sessions, find the athletes with the most similar weekly profile.

    ``similarity`` is the exact cosine similarity; only the selection of matches is approximate.

    Args:
        sessions: dated sessions.
        top_k: the number of suggestions per athlete.
        recall: the target fraction of suggestions that are in the true top k. The achieved recall
            is logged, as a warning if it plateaus below the target.
        n_probes: the number of athletes sampled to estimate recall. Their profiles are broadcast.
        block_size: the maximum number of athletes compared with each other in one block.
    """
    if block_size < 2 * (top_k + 1):
        raise ValueError(
            "block_size is too small to give every athlete their suggestions"
        )
    if not 0 < recall <= 1 or n_probes < 1:
        raise ValueError(
            "recall must be above 0 and at most 1, and n_probes at least 1"
        )
    profiles, n_athletes = materialize_and_count(
        _pack_profiles(build_weekly_profiles(sessions))
    )
    if n_athletes <= block_size:
        single_block = with_columns(
            _add_similarity_thresholds(profiles, None, top_k), sort_no="0", block="0"
        )
        return _select_top_matches(_find_candidate_matches(single_block, top_k), top_k)

    probe_thresholds = _compute_probe_thresholds(profiles, n_probes, top_k)
    signature_checkpoint = CheckpointSlot()
    match_checkpoint = CheckpointSlot()
    top_matches = None
    recalls = [0.0]
    while recalls[-1] < recall and recalls.count(recalls[-1]) <= _MAX_STALLED_PASSES:
        signatures = signature_checkpoint.store(
            _add_signatures(profiles, _SEED + len(recalls))
        )
        blocks = _blocks(signatures, n_athletes, block_size)
        new_matches = _find_candidate_matches(
            _left_join_null_safe(
                blocks, _add_similarity_thresholds(profiles, top_matches, top_k)
            ),
            top_k,
        )
        candidates = (
            new_matches
            if top_matches is None
            else new_matches.unionByName(top_matches.drop("place"))
        )
        top_matches = match_checkpoint.store(_select_top_matches(candidates, top_k))
        recalls.append(_estimate_recall(top_matches, probe_thresholds))
    signature_checkpoint.clear()
    level = logging.INFO if recalls[-1] >= recall else logging.WARNING
    _log.log(
        level,
        "recall %.3f after %d sorts",
        recalls[-1],
        _SORTS_PER_PASS * (len(recalls) - 1),
    )
    return top_matches


def build_weekly_profiles(sessions: DataFrame) -> DataFrame:
    """Return the active ``hours`` of the week and their ``counts`` per athlete with enough sessions."""
    hourly_counts = aggregate_by(
        with_columns(sessions, hour="weekday * 24 + hour"),
        ["athlete_id", "hour"],
        sessions="count(*)",
    )
    profiles = aggregate_by(
        hourly_counts,
        ["athlete_id"],
        sessions="sum(sessions)",
        cells="collect_list(struct(hour, sessions))",
    )
    return profiles.where(f"sessions >= {MIN_SESSIONS}").selectExpr(
        "athlete_id", "cells.hour AS hours", "cells.sessions AS counts"
    )


def _pack_profiles(profiles: DataFrame) -> DataFrame:
    """Encode each ``profile`` as a bitmap of active hours followed by the non-zero counts."""

    def encode_profile(hours: np.ndarray, counts: np.ndarray) -> bytes:
        dense = np.zeros(_HOURS_PER_WEEK, np.min_scalar_type(counts.max()))
        dense[hours] = counts
        return np.packbits(dense > 0).tobytes() + dense[dense > 0].tobytes()

    def pack_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            packed = list(map(encode_profile, batch.hours, batch.counts))
            yield batch[["athlete_id"]].assign(profile=packed)

    return profiles.mapInPandas(pack_batches, _PROFILE_SCHEMA)


def _left_join_null_safe(rows: DataFrame, per_athlete: DataFrame) -> DataFrame:
    """Left join on ``athlete_id`` using null-safe equality."""
    lookup = per_athlete.withColumnRenamed("athlete_id", "owner").hint("shuffle_hash")
    return rows.join(lookup, F.expr("athlete_id <=> owner"), "left").drop("owner")


def _add_similarity_thresholds(
    profiles: DataFrame, top_matches: DataFrame | None, top_k: int
) -> DataFrame:
    """Add ``bar``, the minimum similarity needed to enter the top k, or null if there is none yet."""
    if top_matches is None:
        return with_columns(profiles, bar="double(NULL)")
    kth_matches = top_matches.where(f"place = {top_k}")
    return _left_join_null_safe(
        profiles, kth_matches.selectExpr("athlete_id", "similarity AS bar")
    )


def _compute_probe_thresholds(
    profiles: DataFrame, n_probes: int, top_k: int
) -> dict[int, float]:
    """Return the exact k-th highest similarity for each athlete in a hash-based sample."""
    sample = (
        profiles.orderBy(F.xxhash64("athlete_id")).limit(n_probes).toArrow().to_pandas()
    )
    probe_ids = sample.athlete_id.to_numpy()
    probe_matrix = _to_dense_matrix(sample)

    def compute_partition_top_k(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        top_scores = np.full((len(probe_ids), top_k), -np.inf)
        for batch in batches:
            similarities = _compute_cosine_similarities(
                probe_matrix,
                probe_ids,
                _to_dense_matrix(batch),
                batch.athlete_id.to_numpy(),
            )
            top_scores = np.partition(np.hstack([top_scores, similarities]), -top_k)[
                :, -top_k:
            ]
        yield pd.DataFrame(
            {
                "athlete_id": np.repeat(probe_ids, top_k),
                "similarity": top_scores.ravel(),
            }
        )

    candidates = profiles.mapInPandas(
        compute_partition_top_k, "athlete_id bigint, similarity double"
    )
    rank_expr = "row_number() OVER (PARTITION BY athlete_id ORDER BY similarity DESC)"
    return dict(
        with_columns(candidates, place=rank_expr)
        .where(f"place = {top_k}")
        .drop("place")
        .collect()
    )


def _estimate_recall(
    top_matches: DataFrame, probe_thresholds: Mapping[int, float]
) -> float:
    """Return recall on the probes. A match tied with a true top-k match counts as correct."""
    rows = top_matches.where(is_in("athlete_id", probe_thresholds)).collect()
    return sum(
        row.similarity >= probe_thresholds[row.athlete_id] for row in rows
    ) / len(rows)


def _add_signatures(profiles: DataFrame, seed: int) -> DataFrame:
    def hash_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["athlete_id"]].assign(
                signatures=list(_compute_signatures(_to_dense_matrix(batch), seed))
            )

    return profiles.mapInPandas(
        hash_batches, "athlete_id bigint, signatures array<bigint>"
    )


def _blocks(signed: DataFrame, n_athletes: int, block_size: int) -> DataFrame:
    """Return one row per athlete and ``sort_no``, with the athlete's ``block`` in that sort."""
    exploded = signed.selectExpr(
        "athlete_id", "posexplode(signatures) AS (sort_no, signature)"
    )
    order_by = ["signature", "athlete_id"]
    aggregates = {"position": ROWS_BEFORE}
    ranked = running(exploded, ["sort_no"], order_by, aggregates, most_rows=n_athletes)
    block_expr = f"position * {math.ceil(n_athletes / block_size)} DIV {n_athletes}"
    return ranked.selectExpr("athlete_id", "sort_no", f"{block_expr} AS block")


def _find_candidate_matches(blocks: DataFrame, top_k: int) -> DataFrame:
    def find_nearest(block: pd.DataFrame) -> pd.DataFrame:
        return _find_nearest_in_block(block, top_k)

    return blocks.groupBy("sort_no", "block").applyInPandas(
        find_nearest, "athlete_id bigint, other_athlete_id bigint, similarity double"
    )


def _select_top_matches(matches: DataFrame, top_k: int) -> DataFrame:
    rank_expr = "row_number() OVER (PARTITION BY athlete_id ORDER BY similarity DESC, other_athlete_id)"
    ranked = with_columns(matches.repartition("athlete_id").distinct(), place=rank_expr)
    return ranked.where(f"place <= {top_k}").selectExpr(
        "athlete_id", "place", "other_athlete_id", "similarity"
    )


def _to_dense_matrix(profiles: pd.DataFrame) -> np.ndarray:
    matrix = np.zeros((len(profiles), _HOURS_PER_WEEK))
    for row, profile in zip(matrix, profiles.profile):
        bitmap = profile[: _HOURS_PER_WEEK // 8]
        counts = profile[_HOURS_PER_WEEK // 8 :]
        (hours,) = np.unpackbits(np.frombuffer(bitmap, np.uint8)).nonzero()
        row[hours] = np.frombuffer(counts, f"u{len(counts) // len(hours)}")
    return matrix


def _compute_signatures(matrix: np.ndarray, seed: int) -> np.ndarray:
    """Return one signature per profile and sort: several weighted MinHashes packed into an integer."""
    shape = (_SORTS_PER_PASS, _HASHES_PER_SIGNATURE, _HOURS_PER_WEEK)
    variates = np.random.default_rng(seed).exponential(size=shape)
    weights = matrix**_PEAK_EMPHASIS
    signatures = np.zeros((len(matrix), _SORTS_PER_PASS), dtype=np.int64)
    for signature, sort_variates in zip(signatures.T, variates):
        for hash_variates in sort_variates:
            signature[:] = signature * _HOURS_PER_WEEK + (
                weights / hash_variates
            ).argmax(axis=1)
    return signatures


def _compute_cosine_similarities(
    queries: np.ndarray,
    query_ids: np.ndarray,
    others: np.ndarray,
    other_ids: np.ndarray,
) -> np.ndarray:
    """Return the pairwise cosine similarity matrix, with self-matches set to negative infinity."""
    # Products of integer counts are exact, so a pair's similarity is identical wherever computed.
    similarities = (
        queries
        @ others.T
        / np.sqrt(np.outer((queries**2).sum(axis=1), (others**2).sum(axis=1)))
    )
    similarities[query_ids[:, None] == other_ids] = -np.inf
    return similarities


def _find_nearest_in_block(block: pd.DataFrame, top_k: int) -> pd.DataFrame:
    block = block.sort_values("athlete_id")
    matrix = _to_dense_matrix(block)
    ids = block.athlete_id.to_numpy()
    similarities = _compute_cosine_similarities(matrix, ids, matrix, ids)
    n_matches = min(top_k, len(ids) - 1)
    nearest_indices = np.argpartition(-similarities, n_matches, axis=1)[:, :n_matches]
    matches = pd.DataFrame(
        {
            "athlete_id": np.repeat(ids, n_matches),
            "other_athlete_id": ids[nearest_indices].ravel(),
            "similarity": np.take_along_axis(
                similarities, nearest_indices, axis=1
            ).ravel(),
        }
    )
    return matches[~(matches.similarity < np.repeat(block.bar.to_numpy(), n_matches))]
