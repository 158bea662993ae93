"""Compact profiles of word shingle sets for an exact similarity join.

Document frequencies are counted exactly for every shingle. Shingles unique to one document cannot
match, so only their count is kept. Shingles that occur in exactly the same documents always match
together, so they are merged into one weighted *bundle*. This reduces a set of thousands of shingles
to a few bundles, ordered rarest first, and prunes mostly unique documents without any comparison.

Counting takes two shuffles. Texts are read in *chunks* of bounded size, and each chunk emits every
distinct shingle to a hash bucket once, with a reference to the texts that contain it. A shingle in
a third of all documents therefore adds only one entry per chunk to its bucket. The second shuffle
returns the bucket counts to the chunks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from paceline.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    count_pairs,
    flatten_lists,
    concat_ranges,
    runs,
    mix_hash64,
    rolling_hashes,
)
from paceline.llm.frames import row_key
from paceline.llm.words import WordBatch, hash_strings, iter_slices

CHUNK_BYTES = 4 << 20
# Bytes of input text per bucket, which corresponds to about 600,000 shingles.
BUCKET_BYTES = 4 << 20
SKETCH_WORDS = 8

# An entry packs the low bits of a shingle hash above a reference; the bucket implies the high bits.
# References below _FIRST_GROUP_ID are text indices in the chunk; the rest identify groups of texts.
_REFERENCE_BITS = 21
_FIRST_GROUP_ID = 1 << 16

_INTS = pa.list_(pa.int32())
_LONGS = pa.list_(pa.int64())
_DOCUMENT_FIELDS = dict.fromkeys(
    ["doc_id", "row_key", "set_id", "n_shingles"], pa.int64()
)
# One metadata row per chunk passes through both shuffles so that its references can be resolved.
_CHUNK_FIELDS = {
    "chunk": pa.int64(),
    "docs": pa.list_(pa.struct(_DOCUMENT_FIELDS)),
    "teams": pa.list_(_INTS),
}
_ENTRIES_SCHEMA = pa.schema(
    _CHUNK_FIELDS | {"bucket": pa.int64(), "entries": _LONGS, "team_sizes": _INTS}
)
_BUCKET_COUNTS_SCHEMA = pa.schema(
    _CHUNK_FIELDS
    | {"references": _INTS, "bundles": _LONGS, "frequencies": _LONGS, "weights": _INTS}
)
_PROFILES_SCHEMA = pa.schema(
    _DOCUMENT_FIELDS
    | {
        "shared": pa.map_(pa.int64(), pa.int64()),
        "prefix": pa.list_(pa.struct({"bundle": pa.int64(), "room": pa.int64()})),
        "sketch": _LONGS,
    }
)


def build_shingle_profiles(
    docs: DataFrame, width: int, threshold_percent: int
) -> DataFrame:
    """Return one row per document with its ``doc_id``, ``row_key`` and the following columns:

    - ``n_shingles``, the size of its shingle set, and ``set_id``, a hash shared by identical sets;
    - ``prefix``, the bundles for prefix filtering: any set at least ``threshold_percent`` similar
      has its first overlap among them. Each has a ``room``, the number of the document's shingles
      from that bundle onward;
    - ``shared``, the weight of each of its bundles, or empty if the prefix is empty;
    - ``sketch``, a bitmap in which each shingle in ``shared`` flips one bit, so the Hamming distance
      of two sketches is a lower bound on the number of shared shingles in which their sets differ.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"),
        row_key().alias("row_key"),
        F.col("text").cast("string"),
    )
    n_bytes = texts.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]
    n_buckets = (
        n_bytes // BUCKET_BYTES + docs.sparkSession.sparkContext.defaultParallelism
    )

    def emit_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[rows]
            for batch in batches
            for rows in iter_slices(batch["text"], CHUNK_BYTES)
        )
        for chunk_id, chunk in enumerate(chunks, TaskContext.get().partitionId() << 32):
            yield from _entries(chunk, chunk_id, width, n_buckets)

    # Sorting makes chunking deterministic, so references stay valid if a task is retried.
    entries = texts.sortWithinPartitions("row_key").mapInArrow(
        emit_entries, from_arrow_schema(_ENTRIES_SCHEMA)
    )
    bucket_counts = entries.groupBy("bucket").applyInArrow(
        _count_shared_shingles, from_arrow_schema(_BUCKET_COUNTS_SCHEMA)
    )
    return bucket_counts.groupBy("chunk").applyInArrow(
        lambda chunk: _profile_chunk(chunk, threshold_percent),
        from_arrow_schema(_PROFILES_SCHEMA),
    )


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each shingle's hash and text index. A non-empty text under ``width`` words is one shingle."""
    words = WordBatch.of(pc.ascii_lower(texts))
    # Trailing zeros pad short texts and keep shingles from spanning two texts.
    offsets = lengths_to_offsets(words.counts + width - 1)
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], words.counts)] = hash_strings(words.vocabulary)[
        words.codes
    ]
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    hashes = rolling_hashes(padded, width)[concat_ranges(offsets[:-1], counts)]
    return hashes, np.repeat(np.arange(len(texts)), counts)


def _entries(
    chunk: pa.RecordBatch, number: int, width: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    hashes, text_idx = _hash_shingles(chunk["text"], width)
    shingles, shingle_idx = np.unique(hashes, return_inverse=True)
    shingle_idx, posting_texts, _ = count_pairs(shingle_idx, text_idx)
    starts, doc_freqs = runs(shingle_idx)

    shared_idx = np.flatnonzero(doc_freqs > 1)
    signatures = np.add.reduceat(
        mix_hash64(np.arange(len(chunk)))[posting_texts], starts
    )[shared_idx]
    _, first_idx, group_idx = np.unique(
        signatures, return_index=True, return_inverse=True
    )
    first_idx = shared_idx[first_idx]
    references = posting_texts[starts]
    references[shared_idx] = _FIRST_GROUP_ID + group_idx
    groups = to_list_array(
        posting_texts[concat_ranges(starts[first_idx], doc_freqs[first_idx])],
        doc_freqs[first_idx],
    )

    set_ids = np.zeros(len(chunk), np.int64)
    np.add.at(set_ids, posting_texts, shingles.view(np.int64)[shingle_idx])
    columns = [
        chunk["doc_id"],
        chunk["row_key"],
        set_ids,
        np.bincount(posting_texts, None, len(chunk)),
    ]
    yield _rows(
        _ENTRIES_SCHEMA,
        chunk=[number],
        bucket=mix_hash64(np.array([number])) % n_buckets,
        docs=to_list_array(
            pa.StructArray.from_arrays(columns, list(_DOCUMENT_FIELDS)), [len(chunk)]
        ),
        teams=to_list_array(groups, [len(groups)]),
    )

    bucket_ids = (shingles >> 32) * n_buckets >> 32
    bucket_starts, lengths = runs(bucket_ids)
    yield _rows(
        _ENTRIES_SCHEMA,
        chunk=np.full(len(bucket_starts), number),
        bucket=bucket_ids[bucket_starts],
        entries=to_list_array(
            shingles.view(np.int64) << _REFERENCE_BITS | references, lengths
        ),
        team_sizes=to_list_array(
            doc_freqs[shared_idx], np.add.reduceat(doc_freqs > 1, bucket_starts)
        ),
    )


def _count_shared_shingles(bucket: pa.Table) -> pa.Table:
    """Bundle a bucket's shared shingles and return, per chunk, the references in each bundle."""
    metadata_rows = bucket.filter(bucket["docs"].is_valid())
    entries = flatten_lists(bucket["entries"])
    lengths = pc.list_value_length(bucket["entries"]).fill_null(0).to_numpy()
    chunk_ids = np.repeat(bucket["chunk"].to_numpy(), lengths)
    references = entries & (1 << _REFERENCE_BITS) - 1
    doc_counts = np.ones(len(entries), np.int64)
    doc_counts[references >= _FIRST_GROUP_ID] = flatten_lists(bucket["team_sizes"])

    order = np.argsort(entries)
    starts, n_entries = runs(entries[order] >> _REFERENCE_BITS)
    frequencies = np.add.reduceat(doc_counts[order], starts)
    is_shared = frequencies > 1
    frequencies = frequencies[is_shared]
    n_entries = n_entries[is_shared]
    order = order[concat_ranges(starts[is_shared], n_entries)]
    starts = lengths_to_offsets(n_entries)[:-1]

    # The same set of documents hashes to the same bundle id in every bucket.
    reference_hashes = mix_hash64(
        mix_hash64(chunk_ids[order]).view(np.int64) + references[order]
    )
    signatures = mix_hash64(np.add.reduceat(reference_hashes, starts)).view(np.int64)
    bundles, first_idx, weights = np.unique(
        signatures, return_index=True, return_counts=True
    )
    entry_idx = order[concat_ranges(starts[first_idx], n_entries[first_idx])]
    chunk_order = np.argsort(entry_idx)
    entry_idx = entry_idx[chunk_order]
    bundle_idx = np.repeat(np.arange(len(bundles)), n_entries[first_idx])[chunk_order]
    chunk_starts, lengths = runs(chunk_ids[entry_idx])
    counts_batch = _rows(
        _BUCKET_COUNTS_SCHEMA,
        chunk=chunk_ids[entry_idx[chunk_starts]],
        references=to_list_array(references[entry_idx], lengths),
        bundles=to_list_array(bundles[bundle_idx], lengths),
        frequencies=to_list_array(frequencies[first_idx][bundle_idx], lengths),
        weights=to_list_array(weights[bundle_idx], lengths),
    )
    metadata_batch = _rows(
        _BUCKET_COUNTS_SCHEMA,
        **{name: metadata_rows[name].combine_chunks() for name in _CHUNK_FIELDS},
    )
    return pa.Table.from_batches([counts_batch, metadata_batch])


def _profile_chunk(bucket_counts: pa.Table, threshold_percent: int) -> pa.Table:
    docs = bucket_counts["docs"].combine_chunks().flatten()
    groups = bucket_counts["teams"].combine_chunks().flatten()

    # Rank bundles by frequency and then id, so the order is consistent across chunks.
    bundles, first_idx, bundle_idx = np.unique(
        flatten_lists(bucket_counts["bundles"]), return_index=True, return_inverse=True
    )
    rarest_first = np.argsort(
        flatten_lists(bucket_counts["frequencies"])[first_idx], kind="stable"
    )
    ranks = np.argsort(rarest_first)[bundle_idx]

    # Treat each text as a group of size one, so both kinds of reference resolve the same way.
    members = np.concatenate([np.arange(_FIRST_GROUP_ID), groups.flatten().to_numpy()])
    sizes = np.concatenate(
        [np.ones(_FIRST_GROUP_ID, int), pc.list_value_length(groups).to_numpy()]
    )
    references = flatten_lists(bucket_counts["references"])
    repeats = sizes[references]
    posting_texts = members[
        concat_ranges(lengths_to_offsets(sizes)[references], repeats)
    ]
    pairs, pair_idx = np.unique(
        posting_texts << 32 | np.repeat(ranks, repeats), return_inverse=True
    )
    weights = np.bincount(
        pair_idx, np.repeat(flatten_lists(bucket_counts["weights"]), repeats)
    ).astype(np.int64)
    text_idx = pairs >> 32
    bundles = bundles[rarest_first][pairs & 0xFFFFFFFF]

    n_bundles = np.bincount(text_idx, minlength=len(docs))
    weight_offsets = lengths_to_offsets(weights)
    suffix_weights = (
        weight_offsets[lengths_to_offsets(n_bundles)[1:]][text_idx]
        - weight_offsets[:-1]
    )
    in_prefix = (
        100 * suffix_weights
        >= threshold_percent * docs.field("n_shingles").to_numpy()[text_idx]
    )
    n_prefix = np.bincount(text_idx[in_prefix], minlength=len(docs))
    has_prefix = n_prefix[text_idx] > 0
    offsets = pa.array(lengths_to_offsets(n_bundles * (n_prefix > 0)), pa.int32())
    prefix = pa.StructArray.from_arrays(
        [bundles[in_prefix], suffix_weights[in_prefix]], ["bundle", "room"]
    )
    profiles = _rows(
        _PROFILES_SCHEMA,
        **dict(zip(_DOCUMENT_FIELDS, docs.flatten())),
        shared=pa.MapArray.from_arrays(
            offsets, bundles[has_prefix], weights[has_prefix]
        ),
        prefix=to_list_array(prefix, n_prefix),
        sketch=_build_sketches(
            text_idx[has_prefix], bundles[has_prefix], weights[has_prefix], len(docs)
        ),
    )
    return pa.Table.from_batches([profiles])


def _build_sketches(
    text_idx: np.ndarray, bundles: np.ndarray, weights: np.ndarray, n_texts: int
) -> pa.ListArray:
    # A shingle is identified by its bundle id and its index within that bundle.
    bits = mix_hash64(concat_ranges(bundles >> 1, weights)) % (64 * SKETCH_WORDS)
    word_idx = np.repeat(text_idx, weights) * SKETCH_WORDS + (bits >> 6).astype(int)
    sketches = np.zeros(n_texts * SKETCH_WORDS, np.uint64)
    np.bitwise_xor.at(sketches, word_idx, 1 << (bits & 63))
    return to_list_array(sketches.view(np.int64), np.full(n_texts, SKETCH_WORDS))


def _rows(schema: pa.Schema, **columns) -> pa.RecordBatch:
    """Build a record batch from the given columns, filling the rest of ``schema`` with nulls."""
    partial_batch = pa.record_batch(columns)
    arrays = [
        partial_batch[name] if name in columns else pa.nulls(len(partial_batch))
        for name in schema.names
    ]
    return pa.record_batch(arrays, schema.names).cast(schema)
