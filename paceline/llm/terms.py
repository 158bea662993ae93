"""Term extraction and the corpus statistics needed for BM25 weighting.

Texts are tokenized once, in chunks. Each chunk lists its distinct terms, so counting a common term's
document frequency takes one row per chunk rather than one per text. Terms are then ranked by
descending document frequency, so each text can be delta-encoded as a short sequence of small gaps.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.llm.arrays import (
    to_list_array,
    encode_varints,
    lengths_to_offsets,
    count_pairs,
    decode_varints,
    with_memory_release,
    pack,
    concat_ranges,
    stable_argsort,
    unpack,
)
from paceline.llm.frames import with_global_position
from paceline.llm.words import WordBatch, hash_strings
from paceline.operators.frames import with_columns, aggregate_by
from paceline.operators.skew import fits_broadcast
from paceline.sources.scratch import materialize, observed

TERM_FIELDS = "keys array<bigint>, n_holders array<int>, holders binary, uses binary"
# Weights are quantized to multiples of 1 / WEIGHT_UNIT, so sums do not depend on summation order.
WEIGHT_UNIT = 256

_TERM_STRIP_CHARS = " \t\n\v\f\r.,;:!?\"'()[]"
# Standard BM25 parameters for term frequency saturation and length normalisation.
_K1, _B = 1.2, 0.75


class Bm25(NamedTuple):
    """BM25 corpus statistics, with one IDF entry per distinct document frequency.

    Terms with the same document frequency have consecutive ranks, so they share an entry. Distinct
    frequencies sum to at most the posting count, so p postings need fewer than sqrt(2p) entries.
    """

    mean_length: float
    first_ranks: np.ndarray
    rarities: np.ndarray

    def weights(
        self, ranks: np.ndarray, term_freqs: np.ndarray, text_lengths: np.ndarray
    ) -> np.ndarray:
        """Return the BM25 weight of each posting, in integer units of ``1 / WEIGHT_UNIT``."""
        idf = self.rarities[np.searchsorted(self.first_ranks, ranks, "right") - 1]
        length_norm = _K1 * (1 - _B + _B * text_lengths / self.mean_length)
        quantized = np.rint(
            idf * (_K1 + 1) * term_freqs / (term_freqs + length_norm) * WEIGHT_UNIT
        )
        return np.maximum(quantized, 1).astype(np.uint16)


class TermTable(NamedTuple):
    """Materialized ``terms`` and term frequencies (``uses``) per text, plus the BM25 statistics."""

    texts: DataFrame
    bm25: Bm25


def extract_chunk_terms(words: WordBatch) -> dict[str, pa.Array]:
    """Return one row of :data:`TERM_FIELDS`. Terms are lowercased words with punctuation trimmed."""
    normalised = pc.utf8_lower(pc.ascii_trim(words.vocabulary, _TERM_STRIP_CHARS))
    terms = pc.if_else(pc.equal(normalised, ""), None, normalised).dictionary_encode()
    term_codes = terms.indices.fill_null(-1).to_numpy()[words.codes]
    term_idx, text_idx, term_freqs = count_pairs(
        term_codes[term_codes >= 0], words.text_of[term_codes >= 0]
    )
    n_terms = [len(terms.dictionary)]
    return {
        "keys": to_list_array(hash_strings(terms.dictionary).view(np.int64), n_terms),
        "n_holders": to_list_array(np.bincount(term_idx).astype(np.int32), n_terms),
        "holders": pa.array([pack(np.diff(text_idx, prepend=0))]),
        "uses": pa.array([pack(term_freqs)]),
    }


def build_term_table(chunks: DataFrame) -> TermTable:
    """Count and rank the terms of materialized chunks, which also have ``text_ids`` and ``lanes``."""
    chunk_term_counts = chunks.selectExpr(
        "inline(arrays_zip(keys, n_holders)) AS (key, n)"
    )
    # A term that occurs in only one text cannot contribute to any score.
    shared_terms = materialize(
        aggregate_by(chunk_term_counts, ["key"], n="sum(n)").where("n > 1")
    )
    ranking, n_ranked = with_global_position(shared_terms, F.desc("n"), "key")
    texts, corpus_stats = observed(
        _add_term_ranks(chunks, ranking, n_ranked),
        n="count(*)",
        length="coalesce(avg(length), 1)",
    )
    freq_groups = (
        aggregate_by(ranking, ["n"], first="min(position)").toArrow().sort_by("first")
    )
    doc_freqs = freq_groups["n"].to_numpy()
    idf = np.log1p((corpus_stats["n"] - doc_freqs + 0.5) / (doc_freqs + 0.5))
    return TermTable(
        texts, Bm25(corpus_stats["length"], freq_groups["first"].to_numpy(), idf)
    )


def read_terms(texts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Decode the term ranks in the given term table rows, along with the row index of each."""
    n_terms = texts["n_terms"].to_numpy()
    prefix_sums = lengths_to_offsets(decode_varints(texts["terms"]))
    row_idx = np.repeat(np.arange(len(texts)), n_terms)
    return prefix_sums[1:] - prefix_sums[lengths_to_offsets(n_terms)][row_idx], row_idx


def _add_term_ranks(chunks: DataFrame, ranking: DataFrame, n_ranked: int) -> DataFrame:
    """Return one row of term ranks per text. Broadcast the ranking if it fits; otherwise join it."""
    chunks = chunks.select("text_ids", "lanes", "keys", "n_holders", "holders", "uses")
    broadcast_index = None
    if fits_broadcast(ranking.select("key"), n_ranked):
        keys = ranking.select("position", "key").toArrow().sort_by("position")["key"]
        broadcast_index = chunks.sparkSession.sparkContext.broadcast(
            pd.Index(keys.to_numpy())
        )
    else:
        chunks = materialize(
            with_columns(chunks, chunk="monotonically_increasing_id()")
        )
        chunk_keys = chunks.selectExpr("chunk", "posexplode(keys) AS (at, key)")
        ordered_ranks_expr = (
            "sort_array(collect_list(struct(at, coalesce(position, -1) AS rank))).rank"
        )
        chunk_ranks = aggregate_by(
            chunk_keys.join(ranking, "key", "left"), ["chunk"], ranks=ordered_ranks_expr
        )
        chunks = with_columns(
            chunks.join(chunk_ranks, "chunk", "left"), keys="coalesce(ranks, array())"
        )

    def explode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (row for batch in batches for row in batch.to_struct_array()):
            keys = chunk["keys"].values.to_numpy()
            yield _build_text_rows(
                chunk,
                broadcast_index.value.get_indexer(keys) if broadcast_index else keys,
            )

    schema = "text_id bigint, lane bigint, length bigint, n_terms bigint, terms binary, uses binary"
    return chunks.drop("ranks").mapInArrow(with_memory_release(explode_chunks), schema)


def _build_text_rows(chunk: pa.StructScalar, ranks: np.ndarray) -> pa.RecordBatch:
    text_ids = chunk["text_ids"].values
    doc_freqs = chunk["n_holders"].values.to_numpy()
    text_idx = np.cumsum(unpack(chunk["holders"].as_py()))
    term_freqs = unpack(chunk["uses"].as_py())
    lengths = np.bincount(text_idx, term_freqs, len(text_ids)).astype(np.int64)
    rank_order = np.argsort(ranks)[np.count_nonzero(ranks < 0) :]
    postings = concat_ranges(
        lengths_to_offsets(doc_freqs)[rank_order], doc_freqs[rank_order]
    )
    postings = postings[stable_argsort(text_idx[postings])]
    posting_ranks = np.repeat(ranks, doc_freqs)[postings]
    text_idx = text_idx[postings]
    rank_deltas = np.where(
        np.diff(text_idx, prepend=-1), posting_ranks, np.diff(posting_ranks, prepend=0)
    )
    n_terms = np.bincount(text_idx, minlength=len(text_ids))
    return pa.record_batch(
        {
            "text_id": text_ids,
            "lane": chunk["lanes"].values,
            "length": lengths,
            "n_terms": n_terms,
            "terms": encode_varints(rank_deltas, n_terms),
            "uses": encode_varints(term_freqs[postings], n_terms),
        }
    )
