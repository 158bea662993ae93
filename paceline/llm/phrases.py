"""Exact counts of all frequent phrases, by turning pairs of ids into new ids again and again.

Frequent words get ids in the order of their counts, and the texts become streams of those ids.
Neighbours in a stream are counted as cells of a tiled matrix. The frequent pairs are ranked in
turn, and replace the words in the streams. Two neighbouring pairs then spell a phrase of three
words, and so on. A phrase can only be frequent if both its halves are, so the streams shrink fast.

The top of a ranking is broadcast, up to a size that is checked. Whatever a stream does not find
there is looked up in the rest by a join, which no frequent key can skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.llm.arrays import lengths_to_offsets, from_binary_array, pack, unpack
from paceline.llm.frames import (
    max_broadcast_bytes,
    with_global_position,
    sum_counts_in_partition,
)
from paceline.llm.tiles import TiledMatrix, find_frequent_addresses
from paceline.llm.words import iter_slices
from paceline.operators.frames import with_columns, aggregate_by
from paceline.sources.scratch import CheckpointSlot, materialize, observed

# Byte lookup tables for segment and word delimiters. Phrases never cross a segment boundary.
_IS_SEGMENT_DELIMITER = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
_IS_WORD_DELIMITER = _IS_SEGMENT_DELIMITER | np.isin(np.arange(256), list(b" \t"))
_STREAM_BYTES = 4 << 20
# Ids below this value are placeholders for a stream's unresolved keys, numbered downwards.
_RARE_ID = -1


class PhraseCounts(NamedTuple):
    """Frequent words and phrases of a corpus. Ids start at 0 for each phrase length."""

    totals: DataFrame
    """Total word count ``n`` per ``lang``."""
    words: DataFrame
    """One row per frequent word: ``id``, ``lang``, ``word`` and count ``n``."""
    longer: list[DataFrame]
    """Per length from 2: ``id``, ``prefix_id`` (all but the last word), ``word_id`` and ``n``."""


class _PhraseStream(NamedTuple):
    """Phrases of a single length, in text order."""

    ids: np.ndarray
    last_words: np.ndarray | None
    """The id of each phrase's last word; None if the phrases are single words."""
    follows: np.ndarray
    """Whether each phrase starts exactly one word after the previous phrase."""

    def pairs(self, matrix: TiledMatrix) -> _PhraseStream:
        """Return the phrases that are one word longer, using matrix addresses as ids."""
        right_indices = np.flatnonzero(self.follows)
        word_ids = (self.ids if self.last_words is None else self.last_words)[
            right_indices
        ]
        return _PhraseStream(
            matrix.address(self.ids[right_indices - 1], word_ids),
            word_ids,
            self.follows[right_indices - 1],
        )

    def without_rare(self) -> _PhraseStream:
        """Drop rare phrases and any phrases left without an adjacent one."""
        is_frequent = self.ids != _RARE_ID
        follows = self.follows & is_frequent & np.roll(is_frequent, 1)
        has_neighbour = follows | np.roll(follows, -1)
        last_words = None if self.last_words is None else self.last_words[has_neighbour]
        return _PhraseStream(
            self.ids[has_neighbour], last_words, follows[has_neighbour]
        )


# Maps a batch to (keys, stream) pairs, where the stream's ids are indices into the keys.
_KeyedStreams = Callable[[pa.RecordBatch], Iterable[tuple[pa.Array, _PhraseStream]]]


def count_phrases(texts: DataFrame, min_count: int, max_words: int) -> PhraseCounts:
    """Count phrases per ``lang`` in a DataFrame of ``lang`` and ``text``, scanning it twice."""
    partial_counts = texts.mapInArrow(_count_words, "key string, n bigint")
    counts = materialize(aggregate_by(partial_counts, ["key"], n="sum(n)"))
    ranking, n_words = with_global_position(
        counts.filter(f"n >= {min_count}"), F.desc("n"), "key"
    )
    lang_expr = "substr(key, instr(key, ' ') + 1)"
    totals = aggregate_by(with_columns(counts, lang=lang_expr), ["lang"], n="sum(n)")
    words = ranking.selectExpr(
        "position AS id",
        f"{lang_expr} AS lang",
        "substring_index(key, ' ', 1) AS word",
        "n",
    )

    checkpoint, ngram_counts = CheckpointSlot(), []
    streams = texts
    build_streams = _build_word_streams
    n_ranked = n_words
    for _ in range(1, max_words):
        streams, n_pairs = _with_ranks(
            streams, build_streams, ranking, n_ranked, checkpoint
        )
        matrix = TiledMatrix(n_ranked, n_words)
        frequent_pairs = find_frequent_addresses(
            streams, partial(_iter_pair_ids, matrix), n_pairs, min_count
        )
        ranking, n_ranked = with_global_position(
            materialize(frequent_pairs), F.desc("n"), "key"
        )
        prefix_expr, word_expr = matrix.pair("key")
        pairs = with_columns(
            ranking, id="position", prefix_id=prefix_expr, word_id=word_expr
        )
        ngram_counts.append(pairs.select("id", "prefix_id", "word_id", "n"))
        build_streams = partial(_build_pair_streams, matrix)
        if not n_ranked:
            break
    checkpoint.clear()
    return PhraseCounts(totals, words, ngram_counts)


def _build_word_streams(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.Array, _PhraseStream]]:
    """Yield dictionary-encoded word streams, with keys of the form ``"<word> <lang>"``."""
    for row_slice in iter_slices(batch["text"], _STREAM_BYTES):
        terminated_texts = pc.binary_join_element_wise(
            pc.ascii_lower(batch["text"][row_slice]), "", "\n"
        )
        text_bytes = from_binary_array(terminated_texts, np.uint8)
        in_word = ~_IS_WORD_DELIMITER[text_bytes]
        starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
        buffers = pa.py_buffer(
            lengths_to_offsets(ends - starts).astype(np.int32)
        ), pa.py_buffer(text_bytes[in_word])
        words = pa.StringArray.from_buffers(len(starts), *buffers).dictionary_encode()
        follows = np.ones(len(starts) + 1, bool)
        follows[0] = follows[
            np.searchsorted(starts, np.flatnonzero(_IS_SEGMENT_DELIMITER[text_bytes]))
        ] = False

        langs = batch["lang"][row_slice].dictionary_encode()
        n_words = np.diff(
            np.searchsorted(
                starts,
                lengths_to_offsets(pc.binary_length(terminated_texts).to_numpy()),
            )
        )
        word_langs = np.repeat(langs.indices.to_numpy().astype(np.int64), n_words)
        codes = pa.array(
            word_langs << 32 | words.indices.to_numpy()
        ).dictionary_encode()
        lang_indices, word_indices = np.divmod(codes.dictionary.to_numpy(), 1 << 32)
        key_parts = words.dictionary.take(word_indices), langs.dictionary.take(
            lang_indices
        )
        stream = _PhraseStream(codes.indices.to_numpy(), None, follows[:-1])
        yield pc.binary_join_element_wise(*key_parts, " "), stream


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return sum_counts_in_partition(
        pa.table({"key": keys, "n": np.bincount(stream.ids)})
        for batch in batches
        for keys, stream in _build_word_streams(batch)
    )


def _deserialise_streams(batch: pa.RecordBatch) -> Iterator[_PhraseStream]:
    for row in batch.to_struct_array():
        ids = unpack(row["ids"].as_py())
        follows = unpack(row["follows"].as_py()).astype(bool)
        last_words = (
            unpack(row["last_words"].as_py()) if row["last_words"].is_valid else None
        )
        if (is_unresolved := ids < _RARE_ID).any():
            lookup_results = row["found"].values
            result_indices = pc.index_in(
                _RARE_ID - 1 - ids[is_unresolved], lookup_results.field("at")
            )
            ids[is_unresolved] = (
                lookup_results.field("position")
                .take(result_indices)
                .fill_null(_RARE_ID)
                .to_numpy()
            )
        stream = _PhraseStream(ids, last_words, follows)
        yield stream.without_rare() if is_unresolved.any() else stream


def _iter_pair_ids(matrix: TiledMatrix, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    return (stream.pairs(matrix).ids for stream in _deserialise_streams(batch))


def _build_pair_streams(
    matrix: TiledMatrix, batch: pa.RecordBatch
) -> Iterator[tuple[pa.Array, _PhraseStream]]:
    for stream in _deserialise_streams(batch):
        pairs = stream.pairs(matrix)
        codes = pa.array(pairs.ids).dictionary_encode()
        yield codes.dictionary, pairs._replace(ids=codes.indices.to_numpy())


def _with_ranks(
    df: DataFrame,
    build_streams: _KeyedStreams,
    ranking: DataFrame,
    n_ranked: int,
    checkpoint: CheckpointSlot,
) -> tuple[DataFrame, int]:
    """Checkpoint the streams with ranks as ids; return them and an upper bound on their pair count."""
    top_keys = _collect_top_keys(ranking)
    needs_join = len(top_keys) < n_ranked
    broadcast_keys = df.sparkSession.sparkContext.broadcast(top_keys)

    def rank_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, stream in (
            keyed_stream for batch in batches for keyed_stream in build_streams(batch)
        ):
            ranks = (
                pc.index_in(keys, broadcast_keys.value)
                .fill_null(_RARE_ID)
                .to_numpy()
                .astype(np.int64)
            )
            unresolved_indices = np.flatnonzero((ranks == _RARE_ID) & needs_join)
            ranks[unresolved_indices] -= 1 + np.arange(len(unresolved_indices))
            ranked_stream = stream._replace(ids=ranks[stream.ids]).without_rare()
            packed_columns = {
                name: pa.array([None if values is None else pack(values)], pa.binary())
                for name, values in ranked_stream._asdict().items()
            }
            unresolved_keys = pa.ListArray.from_arrays(
                [0, len(unresolved_indices)], keys.take(unresolved_indices)
            )
            yield pa.record_batch(
                packed_columns
                | {"n_pairs": [ranked_stream.follows.sum()], "asked": unresolved_keys}
            )

    schema = f"""ids binary, last_words binary, follows binary, n_pairs bigint,
        asked array<{dict(ranking.dtypes)["key"]}>"""
    ranked_df = with_columns(
        df.mapInArrow(rank_batches, schema), stream="monotonically_increasing_id()"
    )
    streams, metrics = observed(
        ranked_df, checkpoint.store, n_pairs="coalesce(sum(n_pairs), 0)"
    )
    broadcast_keys.destroy()
    if needs_join:
        lookup_keys = streams.selectExpr("stream", "posexplode(asked) AS (at, key)")
        matched_keys = lookup_keys.join(
            ranking.filter(f"position >= {len(top_keys)}"), "key"
        )
        lookup_results = aggregate_by(
            matched_keys, ["stream"], found="collect_list(struct(at, position))"
        )
        resolved_streams = streams.drop("asked").join(lookup_results, "stream", "left")
        streams = checkpoint.store(
            with_columns(resolved_streams, found="coalesce(found, array())")
        )
    return streams, metrics["n_pairs"]


def _collect_top_keys(ranking: DataFrame) -> pa.Array:
    """Collect keys in rank order: all, or the largest power-of-two prefix that fits a broadcast."""
    key_bytes = (
        "8 + octet_length(key)" if dict(ranking.dtypes)["key"] == "string" else "16"
    )
    bucketed = with_columns(ranking, reach="shiftleft(1L, length(bin(position)))")
    remaining_bytes = max_broadcast_bytes(ranking)
    rank_limit = 0
    for bucket in sorted(
        aggregate_by(bucketed, ["reach"], size=f"sum({key_bytes})").collect()
    ):
        if (remaining_bytes := remaining_bytes - bucket.size) >= 0:
            rank_limit = bucket.reach
    top_keys = (
        ranking.filter(f"position < {rank_limit}").select("position", "key").toArrow()
    )
    return top_keys.sort_by("position")["key"].combine_chunks()
