"""Deduplicate lines across documents, using two Bloom filters to reduce the shuffle.

Most lines in a corpus are unique. The first pass records every line's hash in a "seen once" filter
and, if it recurs, in a "seen twice" filter. Only lines that match the second filter are shuffled,
to get exact counts and choose the first occurrence. The filters have no false negatives, so their
size affects the shuffle volume but never the result.

Filter size is capped. If the corpus exceeds a filter's capacity, each hash range gets its own pair
of filters: the lines are written once, partitioned by range without a shuffle, and each range is
then filtered independently.

If there are few enough confirmed duplicates, they are broadcast and the texts are rewritten without
a shuffle. Otherwise the texts are joined to the line numbers to drop, and very common lines are
salted to spread their documents across tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.llm.arrays import to_list_array, runs, mix_hash64
from paceline.llm.frames import (
    wrap_rows,
    aggregate_matrix,
    max_broadcast_rows,
    unwrap_rows,
    row_key,
)
from paceline.llm.words import (
    hash_strings,
    compute_text_metrics,
    iter_slices,
    iter_text_slices,
)
from paceline.operators.frames import with_columns, aggregate_by
from paceline.operators.skew import plan_salting_from_counts, spread_join
from paceline.sources.scratch import materialize, scratch_path

MAX_FILTER_BYTES = 64 << 20

# Together these give a false positive rate of about 1% on unique lines.
_BITS_PER_LINE = 10
_N_BLOOM_HASHES = 5
# Each task that builds filters reads at least this many bytes of text per filter byte.
_TEXT_BYTES_PER_FILTER_BYTE = 20
_LINE_KEY_COLUMNS = ["hash", "digest"]
_CANDIDATES_SCHEMA = (
    "doc_id bigint, row_key bigint, hash bigint, digest binary, numbers array<int>"
)


def drop_repeated_lines(
    docs: DataFrame,
    min_documents: int = 2,
    keep_first: bool = True,
    min_chars: int = 1,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Remove repeated lines from ``text``, adding ``n_lines`` (original count) and ``n_dropped``.

    Texts are split on line feeds. Lines are compared by a normalized key: the line with ASCII
    whitespace trimmed and A-Z lowercased. Retained lines are not modified.

    Each row is one document and is always returned, even if all its lines are dropped or its
    ``doc_id`` is null or duplicated. A null or empty text counts as one empty line and is returned
    unchanged. Long texts and lines are not truncated. Rows with the same id and text are counted
    separately and get the same result. Empty input produces empty output. Existing ``n_lines`` and
    ``n_dropped`` columns are overwritten.

    Args:
        docs: DataFrame with ``doc_id`` and ``text`` columns. It is scanned four times.
        min_documents: number of documents that must contain a key for it to count as repeated;
            at least 2.
        keep_first: keep the first occurrence of each repeated key, by ``doc_id`` with nulls last.
        min_chars: keys with fewer code points than this are never dropped; at least 1.
        max_filter_bytes: maximum size of each Bloom filter, and therefore of each filter broadcast.
    """
    if min_documents < 2 or min_chars < 1:
        raise ValueError("min_documents must be at least 2 and min_chars at least 1")
    keyed_docs = wrap_rows(docs, row_key=row_key(), text=F.col("text").cast("string"))
    texts = keyed_docs.selectExpr("bigint(carried.doc_id) AS doc_id", "row_key", "text")
    candidates = find_duplicate_candidates(texts, min_chars, max_filter_bytes)
    first_row_key_expr = "min(struct(doc_id IS NULL, doc_id, row_key)).row_key"
    key_counts = aggregate_by(
        candidates,
        _LINE_KEY_COLUMNS,
        n_documents="count(*)",
        first_holder=first_row_key_expr,
    )
    duplicates = key_counts.where(f"n_documents >= {min_documents}").selectExpr(
        *_LINE_KEY_COLUMNS,
        "n_documents",
        f"IF({keep_first}, first_holder, NULL) AS spared",
    )
    collected_duplicates = (
        duplicates.drop("n_documents").limit(max_broadcast_rows(docs)).toArrow()
    )
    if len(collected_duplicates) < max_broadcast_rows(docs):
        marked_docs = _mark_dropped_lines_in_place(
            keyed_docs, collected_duplicates, min_chars
        )
    else:
        marked_docs = _mark_dropped_lines_by_join(
            keyed_docs, candidates, materialize(duplicates)
        )
    retained_lines_expr = "transform(array_except(sequence(0, size(lines) - 1), dropped), at -> lines[at])"
    rewritten = with_columns(
        with_columns(marked_docs, lines=r"split(coalesce(text, ''), '\n')"),
        text=rf"IF(dropped IS NULL, text, array_join({retained_lines_expr}, '\n'))",
        n_lines="bigint(size(lines))",
        n_dropped="bigint(coalesce(array_size(dropped), 0))",
    )
    updated_docs = rewritten.withColumn(
        "carried", F.col("carried").withField("text", F.col("text"))
    )
    return unwrap_rows(updated_docs, "n_lines", "n_dropped")


def find_duplicate_candidates(
    docs: DataFrame, min_chars: int, max_filter_bytes: int
) -> DataFrame:
    """Materialize one row per document and candidate key, with its hashes and line ``numbers``."""
    n_bytes, n_lines = docs.selectExpr(
        "coalesce(sum(octet_length(text)), 0)",
        r"coalesce(sum(octet_length(text) - octet_length(replace(text, '\n')) + 1), 0)",
    ).first()
    required_bytes = n_lines * _BITS_PER_LINE // 8 + 1
    n_ranges = -(-required_bytes // max_filter_bytes)
    n_tasks = n_bytes // (required_bytes * _TEXT_BYTES_PER_FILTER_BYTE)
    spark = docs.sparkSession
    output_path = scratch_path(docs.sparkSession, "suspects")
    for texts in (
        _split_by_hash_range(docs, min_chars, n_ranges) if n_ranges > 1 else [docs]
    ):
        coalesced_texts = texts.select("text").coalesce(n_tasks + 1)
        seen_twice = _build_duplicate_bloom_filter(
            coalesced_texts, min_chars, -(-required_bytes // n_ranges)
        )
        broadcast_filter = spark.sparkContext.broadcast(seen_twice)
        _probe_duplicate_candidates(texts, broadcast_filter, min_chars).write.mode(
            "append"
        ).parquet(output_path)
        broadcast_filter.destroy()
    return spark.read.schema(_CANDIDATES_SCHEMA).parquet(output_path)


def _split_by_hash_range(
    docs: DataFrame, min_chars: int, n_ranges: int
) -> Iterator[DataFrame]:
    """Return one DataFrame per hash range, with only its keys and their original line numbers."""

    def split_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys, doc_indices, line_numbers = _extract_line_keys(batch["text"], min_chars)
        group_ids = doc_indices * n_ranges + (
            mix_hash64(~hash_strings(keys)) % n_ranges
        ).astype(np.int64)
        order = np.argsort(group_ids, kind="stable")
        starts, lengths = runs(group_ids[order])
        group_doc_indices, hash_range = np.divmod(group_ids[order[starts]], n_ranges)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(group_doc_indices),
                "row_key": batch["row_key"].take(group_doc_indices),
                "text": pc.binary_join(to_list_array(keys.take(order), lengths), "\n"),
                "numbers": to_list_array(line_numbers[order].astype(np.int32), lengths),
                "hash_range": hash_range,
            }
        )

    schema = "doc_id bigint, row_key bigint, text string, numbers array<int>, hash_range bigint"
    output_path = scratch_path(docs.sparkSession, "lines")
    _map_slices(docs, split_batch, schema).write.partitionBy("hash_range").parquet(
        output_path
    )
    partitioned = docs.sparkSession.read.schema(schema).parquet(output_path)
    return (
        partitioned.where(f"hash_range = {range_id}") for range_id in range(n_ranges)
    )


def _build_duplicate_bloom_filter(
    texts: DataFrame, min_chars: int, size: int
) -> np.ndarray:
    """Build a Bloom filter, as a byte array, containing every key that occurs more than once."""

    def update_filters(filters: np.ndarray, batches: Iterator[pa.RecordBatch]) -> None:
        seen_once, seen_twice = filters
        for text_slice in iter_text_slices(batches):
            positions = np.sort(
                _bloom_bit_positions(
                    hash_strings(_extract_line_keys(text_slice, min_chars)[0]), size
                ),
                axis=None,
            )
            starts, counts = runs(positions)
            bits = positions[starts]
            _set_bits(seen_twice, bits[(counts > 1) | _test_bits(seen_once, bits)])
            _set_bits(seen_once, bits)

    def merge_filters(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.stack([left[0] | right[0], left[1] | right[1] | (left[0] & right[0])])

    return aggregate_matrix(texts, update_filters, merge_filters, (2, size), np.uint8)[
        1
    ]


def _probe_duplicate_candidates(
    docs: DataFrame, seen_twice: Broadcast, min_chars: int
) -> DataFrame:
    def probe_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys, doc_indices, line_numbers = _extract_line_keys(batch["text"], min_chars)
        if "numbers" in batch.column_names:
            line_numbers = batch["numbers"].flatten().to_numpy()
        hashes = hash_strings(keys)
        bloom = seen_twice.value
        is_candidate = _test_bits(bloom, _bloom_bit_positions(hashes, len(bloom))).all(
            axis=0
        )
        digests = _sha256_digests(keys.filter(is_candidate))
        occurrences: dict[tuple[int, bytes], list[int]] = {}
        for doc_index, digest, line_number in zip(
            doc_indices[is_candidate], digests, line_numbers[is_candidate].tolist()
        ):
            occurrences.setdefault((doc_index, digest), []).append(line_number)
        candidate_doc_indices = pa.array(
            [doc_index for doc_index, _ in occurrences], pa.int64()
        )
        hash_by_digest = dict(
            zip(digests, hashes[is_candidate].view(np.int64).tolist())
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(candidate_doc_indices),
                "row_key": batch["row_key"].take(candidate_doc_indices),
                "hash": pa.array(
                    [hash_by_digest[digest] for _, digest in occurrences], pa.int64()
                ),
                "digest": pa.array([digest for _, digest in occurrences], pa.binary()),
                "numbers": pa.array(occurrences.values(), pa.list_(pa.int32())),
            }
        )

    return _map_slices(docs, probe_batch, _CANDIDATES_SCHEMA)


def _map_slices(
    docs: DataFrame, transform: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                transform(batch[row_slice]) for row_slice in iter_slices(batch["text"])
            )

    return docs.mapInArrow(transform_batches, schema)


def _mark_dropped_lines_in_place(
    keyed_docs: DataFrame, duplicates: pa.Table, min_chars: int
) -> DataFrame:
    """Add ``dropped`` line numbers by broadcasting each duplicate key and the row that keeps it."""
    retained_row_by_digest = dict(
        zip(duplicates["digest"].to_pylist(), duplicates["spared"].to_pylist())
    )
    duplicate_hashes = pd.Index(duplicates["hash"].to_numpy()).unique()
    broadcast_lookup = keyed_docs.sparkSession.sparkContext.broadcast(
        (duplicate_hashes, retained_row_by_digest)
    )

    def find_dropped_lines(texts: pa.Array, row_keys: pa.Array) -> dict[str, pa.Array]:
        (duplicate_hashes, retained_row_by_digest), (
            keys,
            doc_indices,
            line_numbers,
        ) = broadcast_lookup.value, _extract_line_keys(texts, min_chars)
        # Compute digests only for lines whose hash matches a known duplicate.
        matches = np.flatnonzero(
            duplicate_hashes.get_indexer(hash_strings(keys).view(np.int64)) >= 0
        )
        lines = zip(
            _sha256_digests(keys.take(matches)),
            doc_indices[matches].tolist(),
            line_numbers[matches].tolist(),
        )
        row_key_values = row_keys.to_pylist()
        dropped_by_doc = [[] for _ in texts]
        retained = set()
        for digest, doc_index, line_number in lines:
            if (
                retained_row_by_digest.get(digest) == row_key_values[doc_index]
                and (doc_index, digest) not in retained
            ):
                retained.add((doc_index, digest))
            elif digest in retained_row_by_digest:
                dropped_by_doc[doc_index].append(line_number)
        return {
            "dropped": pa.array(
                [dropped or None for dropped in dropped_by_doc], pa.list_(pa.int32())
            )
        }

    return keyed_docs.select(
        "*",
        compute_text_metrics(
            F.col("text"), find_dropped_lines, "dropped array<int>", F.col("row_key")
        ),
    )


def _mark_dropped_lines_by_join(
    keyed_docs: DataFrame, candidates: DataFrame, duplicates: DataFrame
) -> DataFrame:
    """Like :func:`_mark_dropped_lines_in_place`, but scales to any number of duplicates."""
    salting_plan = plan_salting_from_counts(
        duplicates, _LINE_KEY_COLUMNS, "n_documents", "row_key"
    )
    matches = spread_join(candidates, duplicates, _LINE_KEY_COLUMNS, salting_plan)
    lines = matches.selectExpr("*", "posexplode(numbers) AS (occurrence, number)")
    dropped_lines = lines.where("occurrence > 0 OR row_key IS DISTINCT FROM spared")
    dropped_by_doc = materialize(
        aggregate_by(dropped_lines, ["row_key"], dropped="collect_set(number)")
    )
    # A shuffle hash join built on the short line number lists avoids sorting the texts.
    return keyed_docs.join(dropped_by_doc.hint("shuffle_hash"), "row_key", "left")


def _sha256_digests(keys: pa.Array) -> list[bytes]:
    key_bytes = keys.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return [hashlib.sha256(key).digest() for key in key_bytes]


def _extract_line_keys(
    texts: pa.Array, min_chars: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return line keys of at least ``min_chars``, with their document indices and line numbers."""
    lines = pc.split_pattern(pc.ascii_lower(texts.fill_null("")), "\n")
    keys = pc.ascii_trim_whitespace(lines.flatten())
    key_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
    doc_indices = pc.list_parent_indices(lines).to_numpy()[key_indices]
    return (
        keys.take(key_indices),
        doc_indices,
        key_indices - lines.offsets.to_numpy()[doc_indices],
    )


def _bloom_bit_positions(first: np.ndarray, filter_bytes: int) -> np.ndarray:
    """Compute Bloom filter bit positions by double hashing, with one column per input hash."""
    offsets = np.arange(_N_BLOOM_HASHES, dtype=np.uint64)[:, None] * mix_hash64(first)
    return ((first + offsets) % (filter_bytes * 8)).astype(np.int64)


def _test_bits(bloom: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return (bloom[bits >> 3] >> (bits & 7) & 1).astype(bool)


def _set_bits(bloom: np.ndarray, bits: np.ndarray) -> None:
    np.bitwise_or.at(bloom, bits >> 3, (1 << (bits & 7)).astype(np.uint8))
