"""Exact BM25 search over a sharded inverted index, using whole texts (seeds) as queries.

Candidates are indexed once into shards, and seeds are partitioned into blocks. Each task holds one
block and its top-k hits in memory while streaming the stored shards. A large index is processed in
several passes, with each seed's hits carried over between them. Every seed is therefore scored
against all candidates on all its terms, without replicating either side per partition of the other.

Within a shard, the maximum weight of each term gives an upper bound on a seed's score, and seeds
that cannot improve on their current hits are pruned. For the rest, frequent terms are scored with
one matrix multiplication and only rare terms are read from posting lists.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    from_binary_array,
    decode_varints,
    with_memory_release,
    rebatch_arrays,
    pack,
    positions_in_runs,
    concat_ranges,
    release_memory,
    runs,
    unpack,
)
from paceline.llm.meetings import lean_transfers, stream_past
from paceline.llm.terms import WEIGHT_UNIT, Bm25, TermTable, read_terms
from paceline.operators.frames import with_columns
from paceline.sources.scratch import CheckpointSlot, materialize, observed, staged

TILE_POSTINGS = 12 << 20

# Each pass covers this many times ``tile_postings`` candidate postings, which bounds task runtime.
_TILES_PER_PASS = 16
# Maximum texts per index shard, seeds per batch, and postings in either.
_SHARD_TEXTS = 1 << 14
_STRIP_SEEDS = 192
_PART_POSTINGS = 1 << 20
# Computing weights takes many times the memory of the postings, so shards are processed in batches.
_TEXTS_PER_BATCH = 256
# A term is only eligible for a dense weight row if it occurs in at least one in this many texts.
_COMMON_TERM_FACTOR = 32
# Approximate number of cells a matrix multiplication processes in the time it takes for one posting.
_CELLS_PER_POSTING = 200
# Below this many dense rows, unpacking the sums costs more than bit-packing saves.
_MIN_PACKED_ROWS = 96
# A double represents integers of up to this many bits exactly.
_EXACT_BITS = 53
# Posting lists are padded to lines of this width, because NumPy gathers whole array rows quickly.
_LINE_WIDTH = 8
# Small enough for the line indices to stay in the CPU cache.
_LINES_PER_BATCH = 1 << 14
# Memory overhead of a seed's hit lists and of a candidate's row in a tile, measured in postings.
_SEED_POSTINGS, _CANDIDATE_POSTINGS = 128, 16
_HIT_DTYPE = np.dtype(
    [("text_id", np.int64), ("score", np.float32), ("band", np.int32)]
)
_SEEDS_SCHEMA = "text_id bigint, lane bigint, n_terms bigint, terms binary, hits binary"
_MATCHES_SCHEMA = "seed_id bigint, text_id bigint, score double, lift double"


def best_matches(
    term_table: TermTable,
    selected_texts: DataFrame,
    depth: int = 10,
    per_band: int = 0,
    tile_postings: int = TILE_POSTINGS,
) -> DataFrame:
    """Return a materialized table of the top candidates (``text_id``, ``score``) per ``seed_id``.

    Ties are broken by the lower ``text_id``, and texts that share no term with the seed are never
    returned. ``lift`` is a match's score divided by the mean of the top ``depth`` scores in its band.

    Args:
        term_table: the terms of all texts.
        selected_texts: the ``text_id`` of each text to include, an ``is_seed`` flag (false for
            candidates), and each candidate's ``band``, a low-cardinality class label.
        depth: number of top candidates to return per seed.
        per_band: number of top candidates to also return from each band, at most ``depth``.
        tile_postings: number of postings a task holds, either of seeds or of candidates to index.
    """
    spark = term_table.texts.sparkSession
    texts_checkpoint = CheckpointSlot()
    seeds_checkpoint = CheckpointSlot()
    with lean_transfers(spark):
        texts, sizes = observed(
            term_table.texts.where("n_terms > 0").join(selected_texts, "text_id"),
            texts_checkpoint.store,
            seeds=f"coalesce(sum(IF(is_seed, n_terms + {_SEED_POSTINGS}, NULL)), 1)",
            others=f"coalesce(sum(IF(is_seed, NULL, n_terms + {_CANDIDATE_POSTINGS})), 1)",
        )
        parallelism = spark.sparkContext.defaultParallelism
        n_blocks = math.ceil(sizes["seeds"] / tile_postings / parallelism) * parallelism
        n_passes = math.ceil(sizes["others"] / tile_postings / _TILES_PER_PASS)
        n_index_partitions = math.ceil(sizes["others"] / tile_postings / n_passes)

        seeds = texts.where("is_seed").selectExpr(
            "text_id", "lane", "n_terms", "terms", "X'' AS hits"
        )
        for pass_idx in range(n_passes):
            candidates = texts.where(
                f"NOT is_seed AND pmod(xxhash64(text_id), {n_passes}) = {pass_idx}"
            )
            indexed = _repartition_by_text_id(
                candidates, n_index_partitions
            ).mapInArrow(
                with_memory_release(partial(_build_index_shards, bm25=term_table.bm25)),
                "lane bigint, arrays array<binary>",
            )
            # One row per file: Spark reads all rows of a small file at once, however large they are.
            with staged(indexed, maxRecordsPerFile=1) as shards:
                # Seeds search their own lane first, which raises the score thresholds used to prune
                # the other lanes. The order affects only performance, not results.
                shard_scans = with_columns(shards, is_own="true").union(
                    with_columns(shards, is_own="false")
                )
                run_pass = partial(
                    stream_past, _repartition_by_text_id(seeds, n_blocks), shard_scans
                )
                if pass_idx < n_passes - 1:
                    seeds = seeds_checkpoint.store(
                        run_pass(partial(_search_block, depth=depth), _SEEDS_SCHEMA)
                    )
                else:
                    final_search = partial(
                        _search_final_pass, depth=depth, per_band=per_band
                    )
                    matches = materialize(run_pass(final_search, _MATCHES_SCHEMA))
    texts_checkpoint.clear()
    seeds_checkpoint.clear()
    return matches


def _repartition_by_text_id(texts: DataFrame, n_partitions: int) -> DataFrame:
    return texts.repartitionById(
        n_partitions, F.expr(f"int(pmod(text_id, {n_partitions}))")
    )


class _SeedBatch(NamedTuple):
    """A batch of seeds from one lane, with terms encoded as indices into the block's vocabulary."""

    rows: slice
    lane: int
    terms: np.ndarray
    n_terms: np.ndarray


class _IndexShard(NamedTuple):
    """An inverted index over a subset of one lane's candidates, sorted by band and then id."""

    text_ids: np.ndarray
    bands: np.ndarray
    terms: np.ndarray
    n_holders: np.ndarray
    holders: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, texts: pa.Table, bm25: Bm25) -> _IndexShard:
        offsets = lengths_to_offsets(texts["n_terms"].to_numpy())
        # Sorting keys with their positions packed into the low bits is much faster than an argsort.
        sort_keys = np.arange(offsets[-1])
        position_bits = int(offsets[-1]).bit_length()
        posting_texts, weights = np.empty((2, offsets[-1]), np.uint16)
        for rows in _iter_lane_slices(texts, _TEXTS_PER_BATCH):
            batch = texts[rows]
            postings = slice(offsets[rows.start], offsets[rows.stop])
            (ranks, text_idx), term_freqs = read_terms(batch), decode_varints(
                batch["uses"]
            )
            weights[postings] = bm25.weights(
                ranks, term_freqs, batch["length"].to_numpy()[text_idx]
            )
            posting_texts[postings] = rows.start + text_idx
            sort_keys[postings] |= ranks << position_bits
        sort_keys.sort()
        starts, doc_freqs = runs(sort_keys >> position_bits)
        terms = sort_keys[starts] >> position_bits
        order = sort_keys & (1 << position_bits) - 1
        text_ids = texts["text_id"].to_numpy()
        bands = texts["band"].to_numpy()
        return cls(
            text_ids, bands, terms, doc_freqs, posting_texts[order], weights[order]
        )

    def as_row(self, lane: int) -> pa.RecordBatch:
        packed = map(pack, (self.bands, np.diff(self.terms, prepend=0), self.n_holders))
        raw = (
            values.tobytes() for values in (self.text_ids, self.holders, self.weights)
        )
        return pa.record_batch({"lane": [lane], "arrays": [[*packed, *raw]]})

    @classmethod
    def from_row(cls, row: pa.StructScalar) -> _IndexShard:
        arrays = row["arrays"].as_py()
        bands, term_deltas, doc_freqs = map(unpack, arrays[:3])
        text_ids, posting_texts, weights = map(
            np.frombuffer, arrays[3:], ("i8", "u2", "u2")
        )
        return cls(
            text_ids, bands, np.cumsum(term_deltas), doc_freqs, posting_texts, weights
        )


class _DenseTermWeights:
    """Dense weight rows for frequent terms, summed for many seeds in one matrix multiplication.

    Weights are integers, and no sum exceeds its text's total weight. If the totals of three texts
    can be bit-packed into one double, a single multiplication scores all three without rounding.
    """

    def __init__(self, weights: np.ndarray) -> None:
        self._n_texts = weights.shape[1]
        thirds = np.hsplit(np.pad(weights, ((0, 0), (0, -self._n_texts % 3))), 3)
        self._bits = [int(third.sum(axis=0).max()).bit_length() for third in thirds]
        self._is_packed = (
            len(weights) >= _MIN_PACKED_ROWS and sum(self._bits) <= _EXACT_BITS
        )
        if self._is_packed:
            self.cells = np.zeros(thirds[0].shape)
            for third, bits in zip(thirds[::-1], self._bits[::-1]):
                self.cells *= 1 << bits
                self.cells += third
        else:
            self.cells = weights.astype(np.float32)

    def sums(self, rows: np.ndarray, n_rows: np.ndarray) -> np.ndarray:
        """Sum each seed's weight ``rows`` for every text. ``n_rows`` is the row count per seed."""
        query_matrix = np.zeros((len(n_rows), len(self.cells)), self.cells.dtype)
        query_matrix.ravel()[
            np.repeat(np.arange(len(query_matrix)) * len(self.cells), n_rows) + rows
        ] = 1
        if not self._is_packed:
            return query_matrix @ self.cells
        packed = (query_matrix @ self.cells).astype(np.int64)
        sums = np.empty((len(packed), 3 * packed.shape[1]), np.float32)
        for third, bits in zip(np.hsplit(sums, 3), self._bits):
            np.bitwise_and(packed, (1 << bits) - 1, out=third)
            packed >>= bits
        return sums[:, : self._n_texts]


class _ShardScorer:
    """A shard expanded for scoring a set of seeds. Uses several times the memory of the shard."""

    def __init__(
        self, shard: _IndexShard, vocabulary: pd.Index, query_freqs: np.ndarray
    ) -> None:
        vocab_idx = vocabulary.get_indexer(shard.terms)
        doc_freqs = shard.n_holders
        query_freqs = query_freqs[vocab_idx]
        n_texts = len(shard.text_ids)
        is_dense = query_freqs * doc_freqs * _CELLS_PER_POSTING > n_texts
        is_dense &= doc_freqs >= max(n_texts / _COMMON_TERM_FACTOR, 2)
        dense = np.flatnonzero(is_dense)
        sparse = np.flatnonzero(~is_dense & (query_freqs > 0))

        # Reindex the terms, dense ones first. Terms absent from this shard map to the last index.
        terms = np.append(dense, sparse)
        starts = lengths_to_offsets(doc_freqs)[:-1]
        self._term_at = np.full(len(vocabulary), len(terms), np.int32)
        self._term_at[vocab_idx[terms]] = np.arange(len(terms))
        self._ceilings = np.append(np.maximum.reduceat(shard.weights, starts)[terms], 0)

        rows = np.zeros((len(dense), n_texts), np.uint16)
        for row, term_postings in enumerate(
            map(slice, starts[dense], starts[dense] + doc_freqs[dense])
        ):
            rows[row].put(shard.holders[term_postings], shard.weights[term_postings])
        self._rows = _DenseTermWeights(rows)
        del rows

        self._lines = lengths_to_offsets(-(-doc_freqs[sparse] // _LINE_WIDTH))
        # Spread the padding across texts, since repeated additions to one cell would be serialized.
        padding = (np.arange(_LINE_WIDTH) % n_texts).astype(np.uint16)
        self._holders = np.tile(padding, (self._lines[-1], 1))
        self._weights = np.zeros((self._lines[-1], _LINE_WIDTH), np.float32)
        postings = concat_ranges(starts[sparse], doc_freqs[sparse])
        cells = concat_ranges(self._lines[:-1] * _LINE_WIDTH, doc_freqs[sparse])
        self._holders.ravel()[cells] = shard.holders[postings]
        self._weights.ravel()[cells] = shard.weights[postings]

    def scores(
        self, seed_batch: _SeedBatch, thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the seeds whose upper bound meets their threshold, and their scores for all texts."""
        term_idx = self._term_at.take(seed_batch.terms).astype(np.intp)
        n_terms = seed_batch.n_terms
        is_competitive = (
            np.add.reduceat(
                self._ceilings.take(term_idx), lengths_to_offsets(n_terms)[:-1]
            )
            >= thresholds
        )
        if not is_competitive.all():
            term_idx = term_idx[np.repeat(is_competitive, n_terms)]
            n_terms = n_terms[is_competitive]
        n_dense = len(self._rows.cells)
        n_indexed = len(self._ceilings) - 1
        offsets = lengths_to_offsets(n_terms)

        dense = np.flatnonzero(term_idx < n_dense)
        sparse = np.flatnonzero((term_idx >= n_dense) & (term_idx < n_indexed))
        scores = self._rows.sums(
            term_idx.take(dense), np.diff(np.searchsorted(dense, offsets))
        )
        self._add_postings(
            scores, term_idx.take(sparse) - n_dense, np.searchsorted(sparse, offsets)
        )
        return seed_batch.rows.start + np.flatnonzero(is_competitive), scores

    def _add_postings(
        self, scores: np.ndarray, terms: np.ndarray, term_offsets: np.ndarray
    ) -> None:
        """Add the postings of each seed's sparse terms to its score row. Padding has zero weight."""
        starts = self._lines.take(terms)
        n_lines = self._lines[1:].take(terms) - starts
        line_offsets = lengths_to_offsets(n_lines)[term_offsets]
        for first, count in zip(*runs(line_offsets[:-1] // _LINES_PER_BATCH)):
            term_slice = slice(term_offsets[first], term_offsets[first + count])
            lines = concat_ranges(starts[term_slice], n_lines[term_slice])
            offsets = (
                line_offsets[first : first + count + 1] - line_offsets[first]
            ).tolist()
            for row, start, end in zip(scores[first:], offsets, offsets[1:]):
                text_idx = (
                    self._holders.take(lines[start:end], axis=0).ravel().astype(np.intp)
                )
                np.add.at(
                    row, text_idx, self._weights.take(lines[start:end], axis=0).ravel()
                )


class _TopHits:
    """The top-k hits per seed in one band, by descending score. A zero score marks an empty slot."""

    def __init__(self, n_seeds: int, depth: int) -> None:
        self.scores = np.zeros((n_seeds, depth), np.float32)
        self.text_ids = np.zeros((n_seeds, depth), np.int64)

    def bars(self, rows: slice | np.ndarray) -> np.ndarray:
        """Return the minimum score a text needs to enter the top-k of each given seed."""
        return np.maximum(self.scores[rows, -1], 1)

    def enter(self, rows: np.ndarray, scores: np.ndarray, text_ids: np.ndarray) -> None:
        """Merge new scores into the top-k of the given seeds. ``text_ids`` must be ascending."""
        improves = scores.max(axis=1) >= self.bars(rows)
        if not improves.any():
            return
        rows = rows[improves]
        scores = scores[improves]
        depth = self.scores.shape[1]
        row_idx = np.arange(len(rows))
        thresholds = self.bars(rows)
        hit_scores = [self.scores[rows]]
        hit_ids = [self.text_ids[rows]]
        for _ in range(depth):
            best_idx = scores.argmax(axis=1)
            if (scores[row_idx, best_idx] < thresholds).all():
                break
            hit_scores.append(scores[row_idx, best_idx])
            hit_ids.append(text_ids[best_idx])
            scores[row_idx, best_idx] = 0
        hit_scores = np.column_stack(hit_scores)
        hit_ids = np.column_stack(hit_ids)
        top_k = row_idx[:, None], np.lexsort((hit_ids, -hit_scores))[:, :depth]
        self.scores[rows], self.text_ids[rows] = hit_scores[top_k], hit_ids[top_k]


def _build_index_shards(
    batches: Iterator[pa.RecordBatch], bm25: Bm25
) -> Iterator[pa.RecordBatch]:
    """Index a partition's candidates and yield one row per shard."""
    if batches := list(batches):
        texts = pa.Table.from_batches(batches)
        batches.clear()
        texts = texts.sort_by(
            [(key, "ascending") for key in ("lane", "band", "text_id")]
        )
        for rows in _iter_lane_slices(texts, _SHARD_TEXTS):
            release_memory()
            yield _IndexShard.of(texts[rows], bm25).as_row(
                texts["lane"][rows.start].as_py()
            )


def _search_block(
    seeds: pa.Table, shards: Iterable[pa.StructScalar], depth: int
) -> Iterator[pa.RecordBatch]:
    """Yield the seeds with the top ``depth`` hits per band, from prior hits and these shards."""
    seeds = seeds.sort_by("lane")
    row_slices = list(_iter_lane_slices(seeds, _STRIP_SEEDS))
    query_terms = rebatch_arrays(
        (read_terms(seeds[rows])[0] for rows in row_slices), _PART_POSTINGS
    )
    vocabulary = pd.Index(
        np.sort(pd.unique(np.concatenate(list(map(pd.unique, query_terms)))))
    )
    seed_batches = [_build_seed_batch(seeds, rows, vocabulary) for rows in row_slices]
    hits_by_band = defaultdict(partial(_TopHits, len(seeds), depth))
    for rows in row_slices:
        _restore_hits(hits_by_band, seeds[rows], rows.start)

    shard_groups = groupby(
        shards, lambda row: (row["lane"].as_py(), row["is_own"].as_py())
    )
    for (lane, is_own), shard_rows in shard_groups:
        if active_batches := [
            batch for batch in seed_batches if (batch.lane == lane) == is_own
        ]:
            query_freqs = _compute_query_term_frequencies(active_batches, vocabulary)
            for row in shard_rows:
                release_memory()
                _search_shard(
                    active_batches,
                    _IndexShard.from_row(row),
                    vocabulary,
                    query_freqs,
                    hits_by_band,
                )
    for rows in row_slices:
        hits = np.empty((rows.stop - rows.start, len(hits_by_band), depth), _HIT_DTYPE)
        for band_hits, (band, top_hits) in zip(
            hits.swapaxes(0, 1), hits_by_band.items()
        ):
            band_hits["text_id"], band_hits["score"] = (
                top_hits.text_ids[rows],
                top_hits.scores[rows],
            )
            band_hits["band"] = band
        is_hit = hits["score"] > 0
        encoded_hits = to_binary_array(hits[is_hit], is_hit.sum(axis=(1, 2)))
        yield from seeds[rows].drop_columns("hits").append_column(
            "hits", encoded_hits
        ).to_batches()


def _search_final_pass(
    seeds: pa.Table, shards: Iterable[pa.StructScalar], depth: int, per_band: int
) -> Iterator[pa.RecordBatch]:
    """Run the last pass and emit matches directly, which avoids checkpointing the seeds again."""
    return (
        _select_top_matches(batch, depth, per_band)
        for batch in _search_block(seeds, shards, depth)
    )


def _compute_query_term_frequencies(
    seed_batches: list[_SeedBatch], vocabulary: pd.Index
) -> np.ndarray:
    """Return the fraction of seeds containing each term, plus a zero for out-of-vocabulary terms."""
    seed_counts = np.zeros(len(vocabulary) + 1, np.float32)
    for batch in seed_batches:
        np.add.at(seed_counts, batch.terms, np.float32(1))
    return seed_counts / sum(len(batch.n_terms) for batch in seed_batches)


def _search_shard(
    seed_batches: list[_SeedBatch],
    shard: _IndexShard,
    vocabulary: pd.Index,
    query_freqs: np.ndarray,
    hits_by_band: dict[int, _TopHits],
) -> None:
    scorer = _ShardScorer(shard, vocabulary, query_freqs)
    bands = [
        (hits_by_band[shard.bands[start]], slice(start, start + n))
        for start, n in zip(*runs(shard.bands))
    ]
    for batch in seed_batches:
        thresholds = np.min(
            [top_hits.bars(batch.rows) for top_hits, _ in bands], axis=0
        )
        rows, scores = scorer.scores(batch, thresholds)
        for top_hits, band_slice in bands:
            top_hits.enter(rows, scores[:, band_slice], shard.text_ids[band_slice])
        del scores


def _read_hits(seeds: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return each hit's seed row index and the hits, grouped by band in descending score order."""
    n_hits = pc.binary_length(seeds["hits"]).to_numpy() // _HIT_DTYPE.itemsize
    return np.repeat(np.arange(len(seeds)), n_hits), from_binary_array(
        seeds["hits"], _HIT_DTYPE
    )


def _restore_hits(
    hits_by_band: dict[int, _TopHits], seeds: pa.Table, first_row: int
) -> None:
    seed_idx, hits = _read_hits(seeds)
    for band in np.unique(hits["band"]):
        in_band = hits["band"] == band
        slots = first_row + seed_idx[in_band], positions_in_runs(seed_idx[in_band])
        hits_by_band[band].scores[slots], hits_by_band[band].text_ids[slots] = (
            hits["score"][in_band],
            hits["text_id"][in_band],
        )


def _iter_lane_slices(texts: pa.Table, most_rows: int) -> Iterator[slice]:
    """Yield row slices that each stay within one lane, bounded in row count and posting count."""
    offsets = lengths_to_offsets(
        np.maximum(texts["n_terms"].to_numpy(), _PART_POSTINGS // most_rows)
    )
    for start, length in zip(*runs(texts["lane"].to_numpy())):
        lane_offsets = offsets[start : start + length] - offsets[start]
        for first, count in zip(*runs(lane_offsets // _PART_POSTINGS)):
            yield slice(int(start + first), int(start + first + count))


def _build_seed_batch(seeds: pa.Table, rows: slice, vocabulary: pd.Index) -> _SeedBatch:
    terms = vocabulary.get_indexer(read_terms(seeds[rows])[0]).astype(np.int32)
    return _SeedBatch(
        rows,
        seeds["lane"][rows.start].as_py(),
        terms,
        seeds["n_terms"][rows].to_numpy(),
    )


def _select_top_matches(
    seeds: pa.RecordBatch, depth: int, per_band: int
) -> pa.RecordBatch:
    """Return one row per hit in its seed's top ``depth`` overall or top ``per_band`` in its band."""
    seed_ids, (seed_idx, hits) = seeds["text_id"].to_numpy(), _read_hits(seeds)
    order = np.lexsort((hits["text_id"], -hits["score"], seed_idx))
    seed_idx, hits = seed_idx[order], hits[order]
    rank = positions_in_runs(seed_idx)
    seed_band_keys = (seed_idx << 32) + hits["band"]
    order = np.argsort(seed_band_keys, kind="stable")
    seed_idx = seed_idx[order]
    hits = hits[order]
    rank = rank[order]
    seed_band_keys = seed_band_keys[order]

    scores, (starts, lengths) = hits["score"].astype(float), runs(seed_band_keys)
    lifts = scores * depth / np.repeat(np.add.reduceat(scores, starts), lengths)
    matches = {
        "seed_id": seed_ids[seed_idx],
        "text_id": hits["text_id"],
        "score": scores / WEIGHT_UNIT,
    }
    is_selected = (rank < depth) | (positions_in_runs(seed_band_keys) < per_band)
    return pa.record_batch(matches | {"lift": lifts}).filter(is_selected)
