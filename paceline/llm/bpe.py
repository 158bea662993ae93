"""Byte-level BPE encoding by backtracking, and decoding.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible,
meaning that encoding the pair's concatenated bytes yields the same two tokens (Berglund and van der
Merwe, "Formalizing BPE tokenization", 2023). The encoder therefore never runs merges on the text.
An Aho-Corasick automaton finds the longest token at each byte offset; the encoder accepts it if it
is compatible with the previous token, and otherwise tries shorter tokens or backtracks. Each prefix
has exactly one valid encoding, so no offset is reached twice and encoding runs in linear time.

The automaton operates on strings, so bytes are represented as Latin-1 characters.
"""

from __future__ import annotations

import base64
import math
from array import array
from collections.abc import Callable, Mapping, Sized
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from paceline.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    from_binary_array,
)
from paceline.llm.frames import wrap_rows, unwrap_rows
from paceline.llm.words import SPLIT_PATTERN, compute_text_metrics, pretokenize

# A cache is cleared when its key sizes plus a fixed per-entry overhead reach about 60 MB.
_MEMO_ROOM, _MEMO_ENTRY = 60_000_000, 100
_IDS_PER_BATCH = 1 << 20


def encode_documents(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Tokenize each row's full ``text`` into an ``ids`` array column, without a shuffle.

    Each match of :data:`~paceline.llm.words.SPLIT_PATTERN` is encoded independently, producing the
    same ids as ``tiktoken``. Ties between merges go to the leftmost one, and special tokens are
    treated as ordinary text.

    Null or empty text yields no ids, and runtime is linear even for very long texts or words.
    Invalid UTF-8 is replaced with U+FFFD. All rows are preserved, including duplicates, and empty
    input yields empty output. An existing ``ids`` column is overwritten.

    Args:
        docs: DataFrame with a ``text`` column.
        ranks_file: path to a ``.tiktoken`` vocabulary. Only the driver needs access to it.
    """
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_file))
    encoder_cache: list[Encoder] = []

    def encode(texts: pa.Array) -> dict[str, pa.Array]:
        if not encoder_cache:
            encoder_cache.append(Encoder(broadcast_ranks.value))
        return {"ids": encoder_cache[0].encode(texts)}

    text = F.make_valid_utf8(F.col("text").cast("string"))
    return unwrap_rows(
        wrap_rows(docs, compute_text_metrics(text, encode, "ids array<int>")), "ids"
    )


def decode_documents(rows: DataFrame, ranks_file: str) -> DataFrame:
    """Decode each row's ``ids`` into a binary ``decoded`` column, without a shuffle.

    An empty array decodes to empty bytes. The result is null if the array is null or contains a
    null or out-of-vocabulary id. All rows are preserved, and an existing ``decoded`` column is
    overwritten.
    """
    tokens_by_id = {rank: token for token, rank in read_ranks(ranks_file).items()}
    # The extra trailing entry is a null sentinel for unknown ids.
    tokens = pa.array(map(tokens_by_id.get, range(max(tokens_by_id) + 2)), pa.binary())
    broadcast_tokens = rows.sparkSession.sparkContext.broadcast(tokens)

    def decode(id_lists: pa.Array) -> pa.Array:
        chunk_ids = (
            lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())[
                :-1
            ]
            // _IDS_PER_BATCH
        )
        boundaries = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(id_lists)]
        chunks = (id_lists[start:end] for start, end in zip(boundaries, boundaries[1:]))
        return pa.concat_arrays(
            [_decode(chunk, broadcast_tokens.value) for chunk in chunks]
        )

    return rows.withColumn("decoded", F.arrow_udf(decode, "binary")("ids"))


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a token-to-rank mapping from a file with one base64 token and its rank per line."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            f"{path} is no byte-level vocabulary: some single bytes have no rank"
        )
    return ranks


class Encoder:
    """Per-task BPE encoder that caches encoded words and token-pair compatibility checks."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        self._automaton = ahocorasick.Automaton()
        for token in self._ranks:
            self._automaton.add_word(token, (len(token) - 1, token))
        self._automaton.make_automaton()
        self._split_plain = regex.compile(SPLIT_PATTERN).findall
        self._splitter = pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated")
        self._ids, self._compatible = _BoundedCache(
            self._encode_stretch
        ), _BoundedCache(self._stay_apart)
        self._shorter, self._merges = _BoundedCache(
            self._longest_prefix
        ), _BoundedCache(self._merge_steps)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        words = pretokenize(texts, at_marks=True)
        distinct_words = words.vocabulary.to_numpy(zero_copy_only=False)
        encoded_vocabulary = pa.array(
            list(map(self._ids.__getitem__, distinct_words)), pa.binary()
        )
        encoded_words = encoded_vocabulary.take(words.codes)
        byte_offsets = lengths_to_offsets(pc.binary_length(encoded_words).to_numpy())[
            lengths_to_offsets(words.counts)
        ]
        ids = from_binary_array(encoded_words, np.int32)
        return to_list_array(ids, np.diff(byte_offsets) // ids.itemsize)

    def _encode_stretch(self, stretch: str) -> bytes:
        ids = array("i")
        for piece in self._split(stretch):
            latin1_piece = (
                piece if piece.isascii() else piece.encode().decode("latin-1")
            )
            tokens = (
                [latin1_piece]
                if latin1_piece in self._ranks
                else self._backtrack(latin1_piece)
            )
            ids.fromlist([self._ranks[token] for token in tokens])
        return ids.tobytes()

    def _split(self, stretch: str) -> list[str]:
        if stretch.removeprefix(" ").isalpha():
            return [stretch]
        # The regex module may support a newer Unicode version than the tokenizer libraries. Python
        # treats those newer letters as non-printable, so they fall back to the slower splitter.
        if stretch.isascii() or stretch.strip().isprintable():
            return self._split_plain(stretch)
        return [piece for piece, _ in self._splitter.pre_tokenize_str(stretch)]

    def _backtrack(self, piece: str) -> list[str]:
        longest_matches = [""] * (len(piece) + 1)
        for end_index, (offset, token) in self._automaton.iter(piece):
            longest_matches[end_index - offset] = token
        compatible = self._compatible
        longest_prefix = self._shorter
        tokens = [""]
        position = 0
        token = longest_matches[0]
        while token:
            if compatible[tokens[-1], token]:
                tokens.append(token)
                position += len(token)
                token = longest_matches[position]
            else:
                while len(token) == 1:
                    token = tokens.pop()
                    position -= len(token)
                token = longest_prefix[token]
        return tokens[1:]

    def _longest_prefix(self, token: str) -> str:
        prefixes = (token[:length] for length in range(len(token) - 1, 0, -1))
        return next(filter(self._ranks.__contains__, prefixes))

    def _merge_steps(self, token: str) -> list[tuple[float, str, str]] | None:
        """Return the merges that build a token, each as (rank, first part, last part) pre-merge.

        Returns None if merges cannot produce the token, so it can only match an entire piece.
        """
        parts, steps = list(token), []
        while len(parts) > 1:
            pairs = map(str.__add__, parts, parts[1:])
            rank, index = min(
                (self._ranks.get(pair, math.inf), index)
                for index, pair in enumerate(pairs)
            )
            if rank == math.inf:
                return None
            steps.append((rank, parts[0], parts[-1]))
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return [*steps, (math.inf, token, token)]

    def _stay_apart(self, pair: tuple[str, str]) -> bool:
        """Return whether two tokens are compatible: no merge across their boundary takes priority."""
        left_steps, right_steps = map(self._merges.__getitem__, pair)
        if not pair[0] or not right_steps:
            return bool(right_steps)
        left_index = right_index = 0
        while True:
            (left_rank, _, last), (right_rank, first, _) = (
                left_steps[left_index],
                right_steps[right_index],
            )
            boundary_rank = self._ranks.get(last + first, math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == math.inf:
                return True
            left_index += left_rank <= right_rank
            right_index += left_rank > right_rank


class _BoundedCache(dict):
    """Size-bounded memoization cache. Cache hits avoid Python function call overhead."""

    def __init__(self, compute: Callable) -> None:
        self._compute, self._room = compute, _MEMO_ROOM

    def __missing__(self, key: Sized) -> object:
        self._room -= len(key) + _MEMO_ENTRY
        if self._room < 0:
            self.clear()
            self._room = _MEMO_ROOM
        result = self[key] = self._compute(key)
        return result


def _decode(id_lists: pa.Array, tokens: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    unknown_id = len(tokens) - 1
    token_bytes = tokens.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
    row_offsets = lengths_to_offsets(
        pc.list_value_length(id_lists).fill_null(0).to_numpy()
    )
    n_bytes = np.diff(
        lengths_to_offsets(pc.binary_length(token_bytes).fill_null(0).to_numpy())[
            row_offsets
        ]
    )
    n_unknown = np.diff(
        lengths_to_offsets(token_bytes.is_null().to_numpy(zero_copy_only=False))[
            row_offsets
        ]
    )
    decoded = to_binary_array(from_binary_array(token_bytes, np.uint8), n_bytes)
    return pc.if_else(pc.and_(id_lists.is_valid(), n_unknown == 0), decoded, None)
