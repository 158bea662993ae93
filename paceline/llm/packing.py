"""Pack lexically similar documents into fixed-length training sequences.

Placing related documents in one context window teaches a model to use its context (Staniszewski et
al., "Structured packing in LLM training improves long context utilization", 2023). Each document
is first split into full windows and a remainder. The remainders of the longest documents become
seeds. Each seed queries all other documents with BM25 and fills its window with unassigned
neighbours, best match first. More seeds are then selected from the unassigned remainders and
queried together with the existing seeds that still have capacity.

Seeds are processed in parallel, so several may match the same document. It is assigned to the seed
with the highest lift. BM25 favours long texts, which would dominate every result list, so each seed
also retrieves the top matches per length band as a fallback for when the long texts are used up.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.functions.sql import literal, is_in
from paceline.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    with_memory_release,
)
from paceline.llm.frames import broadcast_if_small
from paceline.llm.meetings import lean_transfers
from paceline.llm.memory import release_driver_memory
from paceline.llm.search import TILE_POSTINGS, best_matches
from paceline.llm.terms import (
    TERM_FIELDS,
    TermTable,
    extract_chunk_terms,
    build_term_table,
)
from paceline.llm.tokens import encode, broadcast_tokenizer
from paceline.llm.words import iter_slices, pretokenize
from paceline.operators.frames import with_columns, aggregate_by
from paceline.operators.skew import (
    ROWS_BEFORE,
    Total,
    running,
    apply_join_hint,
    add_sliced_running_totals,
)
from paceline.session import run_concurrently
from paceline.sources.scratch import materialize_and_count, materialize, observed

# Matches per seed and length band, in addition to the overall top ten. A band spans 0.5 in log2.
MATCHES_PER_BAND = 4
# Fraction of the remaining windows seeded per search, so that seeds have surplus candidates.
SEED_FRACTION = 0.6
# Number of assignment rounds that reuse the results of one search.
ROUNDS_PER_SEARCH = 2

_CHUNK_BYTES = 4 << 20
# Composite 96-bit key that identifies a distinct text.
_TEXT_KEY_COLUMNS = ["text_id", "checksum"]
# All texts shorter than 1/32 of a window fall into the lowest band.
_MIN_BAND = -11
# Bucket counts for seed selection: by length, then by hash to split texts of equal length.
_LENGTH_CLASSES, _HASH_CLASSES = 256, 64
_REMAINDER_AGGREGATES = {
    "n_ends": "count(*)",
    "room": "coalesce(sum(IF(is_seed, open, 0)), 0)",
    "unused": "coalesce(sum(IF(is_seed, 0, open)), 0)",
}


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    window: int,
    end_id: int,
    alike_by: Sequence[str] = (),
    negligible: float = 0.05,
    tile_postings: int = TILE_POSTINGS,
) -> DataFrame:
    """Tokenise documents and split them into pieces that fill sequences of ``window`` tokens.

    Each output row is a piece with its ``doc_id``, its ``start`` and ``length`` within the
    document's ``doc_tokens``, its ``sequence_id`` and ``offset`` in that sequence, and its token
    ``ids`` as little-endian unsigned 32-bit integers. ``role`` is ``whole`` for a piece that fills
    a window, otherwise ``seed``, ``neighbour``, or ``rest`` if retrieval did not place it. Every
    token belongs to exactly one piece. All sequences are full except for a final few whose lengths
    are powers of two, so no padding is needed.

    A null or empty text yields only ``end_id``, and a very long text spans several sequences. Every
    row is packed, including duplicates and rows with a null id; ``row_id`` distinguishes them.
    Duplicate texts count once in BM25, and the n-th copy of a seed is only matched with n-th
    copies, so retrieval never puts duplicates in the same window. Ties are broken by text hash.
    Empty input gives empty output, and other columns are ignored. The grouping into sequences is
    independent of partitioning and tile size.

    Every seed is scored against every other document, so compute is quadratic in corpus size,
    although disk usage is linear. Split a very large corpus into related subsets, for example by
    topic, and pack them separately.

    Args:
        docs: DataFrame with ``doc_id`` and ``text``. It is scanned three times and tokenised once.
        tokenizer_file: path to a ``tokenizers`` JSON file. Only needed on the submitting machine.
        window: maximum number of tokens per sequence.
        end_id: token id appended to each document.
        alike_by: columns, such as language, that group documents with a shared vocabulary. They
            speed up the search without affecting its results.
        negligible: stopping threshold, as a fraction of the tokens outside full windows. Searching
            stops once the unassigned tokens, or those placed by the last search, are at or below
            it. The unassigned tokens then fill the gaps.
        tile_postings: size of each search task, in postings.
    """
    if min(window, tile_postings) < 1:
        raise ValueError("window and tile_postings must be at least 1")
    rows = docs.select(
        F.col("doc_id").cast("long"),
        F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
            "text"
        ),
        F.xxhash64(F.lit(0), *alike_by).alias("lane"),
    )
    rows = with_columns(rows, text_id="xxhash64(text)", checksum="crc32(binary(text))")
    spark = docs.sparkSession
    release_driver_memory(spark)
    with lean_transfers(spark):
        doc_keys = materialize(rows.select("doc_id", *_TEXT_KEY_COLUMNS))
        chunks = materialize(
            _tokenise_chunks(
                _deduplicate_texts(rows, doc_keys), tokenizer_file, end_id
            ),
            "zstd",
        )
        term_table, parts = run_concurrently(
            spark,
            [
                lambda: build_term_table(chunks),
                lambda: _split_into_parts(doc_keys, chunks, window),
            ],
        )
        placements = _fill_windows(parts, term_table, window, negligible, tile_postings)
        pieces = _pieces(reduce(DataFrame.union, placements), parts, chunks)
    release_driver_memory(spark)
    return pieces


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id`` and list the piece ``lengths`` for attention masks.

    Empty input gives empty output.
    """
    sorted_parts_expr = "sort_array(collect_list(struct(offset, length, ids)))"
    return aggregate_by(pieces, ["sequence_id"], parts=sorted_parts_expr).selectExpr(
        "sequence_id",
        "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        "parts.length AS lengths",
    )


def _deduplicate_texts(rows: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return one row per distinct text, shuffling only the texts that have duplicates."""
    duplicate_ids = broadcast_if_small(
        doc_keys.groupBy("text_id").count().filter("count > 1").select("text_id")
    )
    texts = rows.select(*_TEXT_KEY_COLUMNS, "lane", "text")
    deduplicated = texts.join(duplicate_ids, "text_id", "left_semi").dropDuplicates(
        _TEXT_KEY_COLUMNS
    )
    return texts.join(duplicate_ids, "text_id", "left_anti").unionByName(deduplicated)


def _tokenise_chunks(texts: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Return one row per chunk of a few megabytes, with per-text token ids and the chunk's terms."""
    tokenizer = broadcast_tokenizer(texts.sparkSession, tokenizer_file)

    def tokenise_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        words = pretokenize(chunk["text"])
        ids, lengths = encode(chunk["text"], words, **tokenizer())
        terminated_ids = np.insert(
            ids.astype("<u4", copy=False), lengths_to_offsets(lengths)[1:], end_id
        )
        per_text = {
            "text_ids": chunk["text_id"],
            "checksums": chunk["checksum"],
            "lanes": chunk["lane"],
            "lengths": lengths.astype(np.int64) + 1,
            "ids": to_binary_array(terminated_ids, lengths + 1),
        }
        list_columns = {
            name: to_list_array(values, [len(chunk)])
            for name, values in per_text.items()
        }
        return pa.record_batch(list_columns | extract_chunk_terms(words))

    def tokenise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                tokenise_chunk(batch[row_slice])
                for row_slice in iter_slices(batch["text"], _CHUNK_BYTES)
            )

    bigint_fields = (
        f"{name} array<bigint>"
        for name in ("text_ids", "checksums", "lanes", "lengths")
    )
    schema = f"{', '.join(bigint_fields)}, ids array<binary>, {TERM_FIELDS}"
    return texts.mapInArrow(with_memory_release(tokenise_batches), schema)


def _explode_per_text(chunks: DataFrame, array_column: str, name: str) -> DataFrame:
    inline_expr = f"inline(arrays_zip(text_ids, checksums, {array_column}))"
    return chunks.selectExpr(f"{inline_expr} AS (text_id, checksum, {name})")


def _split_into_parts(doc_keys: DataFrame, chunks: DataFrame, window: int) -> DataFrame:
    """Split each document into full windows and a remainder."""
    numbered_copies = running(doc_keys, ["text_id"], ["doc_id"], {"copy": ROWS_BEFORE})
    doc_lengths = numbered_copies.join(
        _explode_per_text(chunks, "lengths", "doc_tokens"), _TEXT_KEY_COLUMNS
    )
    parts = with_columns(
        with_columns(doc_lengths, row_id="monotonically_increasing_id()"),
        start=f"explode(sequence(0L, doc_tokens - 1, {window}L))",
    )
    length_expr = f"least(doc_tokens - start, {window})"
    return materialize(
        with_columns(parts, part_id="monotonically_increasing_id()", length=length_expr)
    )


def _fill_windows(
    parts: DataFrame,
    term_table: TermTable,
    window: int,
    negligible: float,
    tile_postings: int,
) -> Iterator[DataFrame]:
    """Yield placements for full windows, each search's seeds and neighbours, then leftovers."""
    # `open` is the remaining window capacity for a seed, and the unassigned token count otherwise.
    parts = with_columns(parts, open="length", is_seed="false")
    yield _build_placements(
        parts.filter(f"open = {window}"), "whole", "open", "part_id", "0L"
    )
    length_bucket = f"least(doc_tokens, {window}) * {_LENGTH_CLASSES} DIV {window}"
    remainders = parts.filter(f"open < {window}").selectExpr(
        *("part_id", "text_id", "copy", "is_seed", "open"),
        f"int(greatest(floor(2 * log2(doc_tokens / {window})), {_MIN_BAND})) AS band",
        f"{length_bucket} * {_HASH_CLASSES} + checksum % {_HASH_CLASSES} AS standing",
    )
    remainders, metrics = observed(remainders, **_REMAINDER_AGGREGATES)
    n_placed = metrics["unused"]
    stop_threshold = negligible * metrics["unused"]
    while min(metrics["unused"], n_placed) > stop_threshold:
        release_driver_memory(parts.sparkSession)
        n_seeds = math.ceil(
            (metrics["unused"] - metrics["room"]) // window * SEED_FRACTION
        )
        is_new_seed = _longest_unused_condition(remainders, n_seeds)
        unused_before = metrics["unused"]
        yield _build_placements(
            remainders.filter(is_new_seed), "seed", "open", "part_id", "0L"
        )
        remainders = with_columns(
            remainders,
            is_seed=f"is_seed OR {is_new_seed}",
            open=f"IF({is_new_seed}, {window} - open, open)",
        )
        search_texts = apply_join_hint(
            remainders.select("text_id", "is_seed", "band").distinct(),
            metrics["n_ends"],
        )
        matches = best_matches(
            term_table,
            search_texts,
            per_band=MATCHES_PER_BAND,
            tile_postings=tile_postings,
        )
        for _ in range(ROUNDS_PER_SEARCH):
            yield (
                assignments := materialize(
                    _assign_neighbours(remainders, metrics["n_ends"], matches, window)
                )
            )
            remainders, metrics = observed(
                _get_remaining_parts(remainders, assignments), **_REMAINDER_AGGREGATES
            )
        n_placed = unused_before - metrics["unused"]
    yield _fill_gaps(remainders, metrics["room"], metrics["unused"], window)


def _longest_unused_condition(remainders: DataFrame, limit: int) -> str:
    """Build a SQL predicate for up to ``limit`` unused remainders, in whole buckets, longest first."""
    bucket_counts = (
        remainders.filter("NOT is_seed").groupBy("standing").count().collect()
    )
    min_bucket = math.inf
    skipped_buckets = []
    oversized_buckets = []
    for bucket, size in sorted(bucket_counts, reverse=True):
        if size > limit:
            oversized_buckets.append(bucket)
        else:
            min_bucket = bucket
            limit = limit - size
            skipped_buckets = oversized_buckets.copy()
    is_skipped = is_in("standing", skipped_buckets)
    return f"(NOT is_seed AND standing >= {literal(min_bucket)} AND NOT {is_skipped})"


def _build_placements(
    parts: DataFrame, role: str, length: str, sequence_id: str, offset: str
) -> DataFrame:
    """Assign the first ``length`` of each part's last ``open`` tokens to a sequence."""
    return parts.selectExpr(
        "part_id", "open", literal(role), length, sequence_id, offset
    ).toDF("part_id", "open", "role", "length", "sequence_id", "offset")


def _assign_neighbours(
    parts: DataFrame, n_parts: int, matches: DataFrame, window: int
) -> DataFrame:
    """Match each unused part to one window, then fill by score, splitting the part that overflows."""
    seed_windows = parts.filter("is_seed").selectExpr(
        "text_id AS seed_id", "copy", "part_id AS sequence_id", "open AS room"
    )
    unused_parts = parts.filter("NOT is_seed").select(
        "text_id", "copy", "part_id", "open"
    )
    candidates = matches.join(apply_join_hint(seed_windows, n_parts), "seed_id").join(
        apply_join_hint(unused_parts, n_parts), ["text_id", "copy"]
    )
    best_candidate_expr = "max(struct(lift, score, seed_id, sequence_id, room))"
    best_candidates = aggregate_by(
        candidates, ["part_id", "text_id", "open"], claim=best_candidate_expr
    )
    # The number of rows per sequence is bounded by the size of its seed's match list.
    preceding_tokens = Total("sum", "open").over(
        ["sequence_id"], ["score DESC", "text_id"]
    )
    assigned = with_columns(
        best_candidates.select("*", "claim.*"), room=f"room - {preceding_tokens}"
    ).filter("room > 0")
    return _build_placements(
        assigned, "neighbour", "least(open, room)", "sequence_id", f"{window} - room"
    )


def _get_remaining_parts(parts: DataFrame, assignments: DataFrame) -> DataFrame:
    assigned_lengths = assignments.selectExpr(
        "explode(array(part_id, sequence_id)) AS part_id", "length"
    )
    used_tokens = aggregate_by(assigned_lengths, ["part_id"], used="sum(length)")
    remaining = with_columns(
        parts.join(used_tokens, "part_id", "left"), open="open - coalesce(used, 0)"
    )
    return remaining.filter("open > 0").drop("used")


def _fill_gaps(parts: DataFrame, room: int, n_unused: int, window: int) -> DataFrame:
    """Assign unused tokens to gaps with a range join on their cumulative offsets.

    The total gap size never exceeds the number of unused tokens. Ordering by hash keeps duplicates
    of a text apart.
    """
    hashed_parts = with_columns(parts, turn="xxhash64(text_id, copy)")
    intervals = add_sliced_running_totals(
        hashed_parts, ["is_seed"], ["turn", "part_id"], {"at": Total("sum", "open")}
    )
    gaps = intervals.filter("is_seed").selectExpr(
        "part_id AS sequence_id",
        "at AS gap_start",
        "at + open AS gap_end",
        f"{window}L AS size",
    )
    extra_sequences = _create_extra_sequences(
        parts.sparkSession, room, n_unused, window
    )

    def explode_range_bins(rows: DataFrame, start: str, end: str) -> DataFrame:
        """Emit a row per window-sized bin touched: at most two, as no interval exceeds a window."""
        bins_expr = f"sequence({start} DIV {window}, ({end} - 1) DIV {window})"
        return with_columns(rows, stretch=f"explode({bins_expr})")

    unused_parts = explode_range_bins(
        intervals.filter("NOT is_seed"), "at", "at + open"
    )
    joined = with_columns(
        unused_parts.join(
            explode_range_bins(gaps.union(extra_sequences), "gap_start", "gap_end"),
            "stretch",
        ),
        first="greatest(at, gap_start)",
        beyond="least(at + open, gap_end)",
    )
    overlaps = joined.filter(f"first < beyond AND first DIV {window} = stretch")
    assigned = with_columns(overlaps, open="at + open - first")
    return _build_placements(
        assigned, "rest", "beyond - first", "sequence_id", "size - (gap_end - first)"
    )


def _create_extra_sequences(
    spark: SparkSession, start: int, end: int, window: int
) -> DataFrame:
    """Create empty sequences covering ``start`` to ``end``: full windows, then powers of two."""
    n_full, remainder = divmod(end - start, window)
    bit_mask = f"shiftleft(1L, int(id - {n_full}))"
    sequences = spark.range(n_full + remainder.bit_length()).selectExpr(
        "id",
        f"IF(id < {n_full}, {window}, {remainder} & {bit_mask}) AS size",
        f"{start} + IF(id < {n_full}, id * {window}, {end - start - remainder} + {remainder} % {bit_mask}) AS at",
    )
    # Sequence ids count down from the maximum bigint to avoid colliding with part ids.
    return sequences.filter("size > 0").selectExpr(
        f"{2**63 - 1} - id", "at", "at + size", "size"
    )


def _pieces(placements: DataFrame, parts: DataFrame, chunks: DataFrame) -> DataFrame:
    part_ends = parts.selectExpr(
        "part_id",
        *_TEXT_KEY_COLUMNS,
        "doc_id",
        "row_id",
        "doc_tokens",
        "start + length AS part_end",
    )
    piece_ranges = with_columns(
        placements.join(part_ends, "part_id"), start="part_end - open"
    )
    pieces, n_pieces = materialize_and_count(
        piece_ranges.drop("part_id", "part_end", "open")
    )
    joined = _explode_per_text(chunks, "ids", "ids").join(
        apply_join_hint(pieces, n_pieces), _TEXT_KEY_COLUMNS
    )
    return joined.selectExpr(
        *(
            "doc_id",
            "row_id",
            "start",
            "length",
            "doc_tokens",
            "sequence_id",
            "offset",
            "role",
        ),
        "substring(ids, int(4 * start + 1), int(4 * length)) AS ids",
    )
