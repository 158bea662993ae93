"""Main-text extraction using a per-host suffix array.

A site's template repeats on every page, while each article appears on only a few. The token streams
of a host's pages are concatenated and their suffixes sorted, making identical substrings adjacent.
Long substrings shared by several distinct pages identify boilerplate regardless of markup. Blocks
covered by them are removed, and the article is selected from the remaining runs of unique blocks.

Large hosts are split into parts, and per-part counts are merged before any block is classified.
Since nearly all substrings occur only once, the parts first exchange compact fingerprints (about
twelve bits each). Only substrings whose fingerprint occurs more than once are counted by full hash.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, PandasCogroupedOps

from paceline.llm.arrays import (
    lengths_to_offsets,
    count_pairs,
    pack,
    runs,
    unpack,
    rolling_hashes,
)
from paceline.llm.frames import broadcast_if_small
from paceline.llm.html_blocks import Block, Element, Page, parse_page
from paceline.llm.main_text import UNIQUE, main_text
from paceline.llm.urls import host_expr
from paceline.llm.words import WordBatch, hash_strings
from paceline.operators.frames import with_columns, aggregate_by

# A block counts as covered when at least this fraction of its words is in repeated substrings.
_MIN_COVERAGE_RATIO = 0.7
# Minimum fraction and minimum number of a host's distinct pages for text to count as site-wide.
_SITE_WIDE_SHARE, _SITE_WIDE_PAGES = 0.6, 4
# Sentinel n-gram hash attributed to every page, so its count equals the host's page count.
_ANY_PAGE = 0
_KEY_BITS = 63
# Size of a host's fingerprint space per byte of HTML, giving an n-gram collision rate of about 3%.
_FINGERPRINTS_PER_BYTE = 4
_PARTIAL_COUNTS_SCHEMA = "host string, part bigint, subject string, bucket bigint, steps binary, counts binary"
_PARTIAL_COUNTS_ARROW_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "part": pa.int64(),
        "subject": pa.string(),
        "bucket": pa.int64(),
        "steps": pa.binary(),
        "counts": pa.binary(),
    }
)


def extract_main_text(
    pages: DataFrame, min_run: int = 8, part_pages: int = 768, part_bytes: int = 8 << 20
) -> DataFrame:
    """Return each page's ``page_id``, ``url``, main ``text`` and code point length ``n_chars``.

    The text consists of the retained blocks in page order, joined by single spaces. Outside the
    page's body, any block repeated on another page is removed and marks the end of the text. Inside
    the body, only site-wide blocks other than subheadings are removed, which preserves quotations
    and republished articles. ``n_boilerplate`` is the number of repeated blocks removed.

    Null or empty HTML yields empty text, malformed markup is parsed on a best-effort basis, and long
    pages are not truncated. Pages without a host are not compared with each other. Pages with
    identical visible text are counted once, and ties between equally long bodies go to the first.
    Each input row produces one output row, and empty input yields empty output. Other columns are
    ignored.

    Args:
        pages: DataFrame with ``page_id``, ``url`` and ``html``. It is scanned twice and parsed once.
        min_run: minimum length of a repeated substring, in tokens (words or block-level tags).
        part_pages: hosts with more pages are split into parts of roughly this size, each with its
            own suffix array. This bounds memory; repeats are still counted across the whole host.
        part_bytes: the equivalent threshold for a host's HTML size, in bytes.
    """
    if min(min_run, part_pages, part_bytes) < 1:
        raise ValueError("min_run, part_pages and part_bytes must be at least 1")
    pages_with_host = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        f"make_valid_utf8({host_expr('url')}) AS host",
        "make_valid_utf8(string(html)) AS html",
    )
    size_expr = "sum(coalesce(octet_length(html), 0) + 1)"
    large_hosts = aggregate_by(
        pages_with_host,
        ["host"],
        n_parts=f"ceil(greatest(count(*) / {part_pages}, {size_expr} / {part_bytes}))",
        n_buckets=f"ceil({size_expr} / {part_bytes})",
        n_fingerprints=f"{size_expr} * {_FINGERPRINTS_PER_BYTE}",
    ).where("n_parts > 1")
    parsed = pages_with_host.mapInArrow(
        _parse_html_batches,
        "page_id bigint, url string, host string, page binary, lot bigint",
    )
    with_host_stats = parsed.join(broadcast_if_small(large_hosts), "host", "left")
    parts = (
        with_columns(with_host_stats, part="lot % coalesce(n_parts, 1)")
        .drop("lot")
        .groupBy("host", "part")
    )

    def cogroup_with_totals(partial_counts: DataFrame) -> PandasCogroupedOps:
        totals = partial_counts.groupBy("host", "subject", "bucket").applyInArrow(
            _merge_partial_counts, _PARTIAL_COUNTS_SCHEMA
        )
        return parts.cogroup(totals.groupBy("host", "part"))

    # All three passes reuse the same shuffle output for the parts.
    fingerprint_counts = parts.applyInArrow(
        lambda part: _fingerprint_part(part, min_run), _PARTIAL_COUNTS_SCHEMA
    )
    ngram_counts = cogroup_with_totals(fingerprint_counts).applyInArrow(
        lambda part, totals: _count_part(part, totals, min_run), _PARTIAL_COUNTS_SCHEMA
    )
    extracted = cogroup_with_totals(ngram_counts).applyInArrow(
        lambda part, totals: _extract_part(part, totals, min_run),
        "page_id bigint, url string, text string, n_boilerplate bigint",
    )
    return extracted.selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(char_length(text)) AS n_chars",
        "n_boilerplate",
    )


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort all suffixes by their first ``depth`` tokens using prefix doubling.

    Returns the suffix start offsets in sorted order and an interval id for each. Suffixes in the
    same interval share their first ``depth`` tokens. Longer repeats are chains of these matches, so
    a full sort is unnecessary.
    """
    order = np.argsort(tokens)
    intervals = _assign_interval_ids(tokens[order])
    sorted_depth = 1
    while sorted_depth < depth:
        shift = min(sorted_depth, depth - sorted_depth)
        ranks = np.zeros(len(tokens) + shift, np.int64)
        ranks[order] = intervals + 1
        # The keys are already sorted except within intervals, which speeds up a merge sort.
        keys = intervals << 32 | ranks[order + shift]
        key_order = np.argsort(keys, kind="stable")
        order = order[key_order]
        intervals = _assign_interval_ids(keys[key_order])
        sorted_depth = sorted_depth + shift
    return order, intervals


def classify_block_repetition(pages: Sequence[Page], min_run: int) -> list[list[int]]:
    """Classify each block of a host's pages as ``UNIQUE``, ``REPEATED`` or ``SITE_WIDE``."""
    stream = _TokenStream(pages, min_run)
    starts, intervals = stream.intervals()
    n_pages = np.bincount(count_pairs(intervals, stream.content_of[starts])[0])
    return stream.levels(starts, n_pages[intervals], len(stream.contents))


class _TokenStream:
    """Concatenated tokens of several pages. A run is an n-gram of ``min_run`` tokens in one page.

    Attributes:
        contents: hash key of each distinct visible text.
        content_of: for each token, the index of its page's text in ``contents``.
    """

    def __init__(self, pages: Sequence[Page], min_run: int) -> None:
        blocks = [block for page in pages for block in page.blocks]
        tagged_texts = pa.array(
            [block.markup + block.text for block in blocks], pa.string()
        )
        self._words = WordBatch.of(tagged_texts)
        self._n_tags = np.array([block.markup.count(" ") for block in blocks], int)
        self._min_run = min_run
        self._block_edges = lengths_to_offsets([len(page.blocks) for page in pages])
        page_offsets = lengths_to_offsets(self._words.counts)[self._block_edges]
        self._starts_run = np.arange(page_offsets[-1]) + min_run <= np.repeat(
            page_offsets[1:], np.diff(page_offsets)
        )
        texts = pa.array(
            ["\n".join(block.text for block in page.blocks) for page in pages]
        )
        self.contents, content_ids = np.unique(
            _hashes_to_keys(hash_strings(texts)), return_inverse=True
        )
        self.content_of = np.repeat(content_ids, np.diff(page_offsets))

    def intervals(self) -> tuple[np.ndarray, np.ndarray]:
        """Return n-gram start offsets in suffix order, with interval ids shared by equal n-grams."""
        order, intervals = build_suffix_array(self._words.codes, self._min_run)
        within_page = self._starts_run[order]
        return order[within_page], _assign_interval_ids(intervals[within_page])

    def starts(self) -> np.ndarray:
        """Return the start offsets of all n-grams in document order."""
        return np.flatnonzero(self._starts_run)

    def run_keys(self, starts: np.ndarray) -> np.ndarray:
        """Return hash keys for the n-grams at ``starts``. Keys are consistent across parts."""
        token_hashes = hash_strings(self._words.vocabulary)[self._words.codes]
        return _hashes_to_keys(rolling_hashes(token_hashes, self._min_run)[starts])

    def levels(
        self, starts: np.ndarray, n_pages: np.ndarray, n_host_pages: int
    ) -> list[list[int]]:
        """Return the repetition level of each page's blocks, given each n-gram's page count."""
        ends = lengths_to_offsets(self._words.counts)[1:]
        n_words = self._words.counts - self._n_tags
        levels = np.zeros(len(ends), int)
        for min_pages in (
            2,
            max(_SITE_WIDE_PAGES, math.ceil(_SITE_WIDE_SHARE * n_host_pages)),
        ):
            covered = np.zeros_like(self._starts_run)
            repeat_starts = starts[n_pages >= min_pages]
            for shift in range(self._min_run):
                covered[repeat_starts + shift] = True
            covered_cumsum = lengths_to_offsets(covered)
            levels += (
                covered_cumsum[ends] - covered_cumsum[ends - n_words]
                >= _MIN_COVERAGE_RATIO * n_words
            )
        return [
            page_levels.tolist()
            for page_levels in np.split(levels, self._block_edges[1:-1])
        ]


def _assign_interval_ids(sorted_keys: np.ndarray) -> np.ndarray:
    return np.cumsum(np.diff(sorted_keys, prepend=sorted_keys[:1]) != 0)


def _hashes_to_keys(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 64 - _KEY_BITS).view(np.int64)


def _parse_html_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace ``html`` with the serialised ``page`` and add ``lot``, a salt for assigning parts.

    Pages are compressed with zstd because Spark's default codec compresses prose poorly. The salt
    depends only on the row's content, plus a counter that spreads duplicate rows across parts, so
    assignment is deterministic across task retries.
    """
    compress = zstandard.ZstdCompressor(level=1).compress
    for batch in batches:
        compressed_pages = []
        salts = []
        occurrences = Counter()
        for page_id, html in zip(batch["page_id"].to_pylist(), batch["html"]):
            page_json = json.dumps(
                parse_page(html.as_py()), ensure_ascii=False, separators=(",", ":")
            )
            compressed_pages.append(compress(page_json.encode()))
            occurrences[
                row_key := f"{page_id} {xxhash.xxh3_64_intdigest(compressed_pages[-1])}"
            ] += 1
            salts.append(xxhash.xxh32_intdigest(row_key) + occurrences[row_key])
        yield (
            batch.drop_columns("html")
            .append_column("page", pa.array(compressed_pages, pa.binary()))
            .append_column("lot", pa.array(salts, pa.int64()))
        )


def _deserialise_pages(part: pa.Table) -> list[Page]:
    decompressed = map(
        zstandard.ZstdDecompressor().decompress, part["page"].to_pylist()
    )
    return [
        Page(list(map(Block._make, blocks)), list(map(Element._make, elements)))
        for blocks, elements in map(json.loads, decompressed)
    ]


def _is_multipart_host(part: pa.Table) -> bool:
    return part["n_parts"][0].is_valid and part["host"][0].as_py() != ""


def _fingerprint_part(part: pa.Table, min_run: int) -> pa.Table:
    """Count a part's text hashes and n-gram fingerprints. Single-part hosts need no merging."""
    if not _is_multipart_host(part):
        return _PARTIAL_COUNTS_ARROW_SCHEMA.empty_table()
    stream = _TokenStream(_deserialise_pages(part), min_run)
    n_fingerprints = part["n_fingerprints"][0].as_py()
    fingerprints, counts = np.unique(
        stream.run_keys(stream.starts()) % n_fingerprints, return_counts=True
    )
    partial_counts = [
        *_build_partial_counts(
            part, "texts", stream.contents, np.ones_like(stream.contents)
        ),
        *_build_partial_counts(
            part, "fingerprints", fingerprints, np.minimum(counts, 2), n_fingerprints
        ),
    ]
    return pa.Table.from_pylist(partial_counts, _PARTIAL_COUNTS_ARROW_SCHEMA)


def _count_part(part: pa.Table, totals: pa.Table, min_run: int) -> pa.Table:
    """Count a part's pages per candidate n-gram. Duplicate texts count only in their first part."""
    if not _is_multipart_host(part):
        return _PARTIAL_COUNTS_ARROW_SCHEMA.empty_table()
    stream = _TokenStream(_deserialise_pages(part), min_run)
    n_fingerprints = part["n_fingerprints"][0].as_py()
    is_first_occurrence = _lookup_totals(stream.contents, totals, "texts") == 1
    starts, intervals = stream.intervals()
    interval_ids, content_ids, _ = count_pairs(intervals, stream.content_of[starts])
    keys = stream.run_keys(starts[runs(intervals)[0]])
    candidates = np.flatnonzero(
        _lookup_totals(keys % n_fingerprints, totals, "fingerprints") > 1
    )
    candidates = candidates[np.argsort(keys[candidates])]
    n_pages = np.bincount(
        interval_ids[is_first_occurrence[content_ids]], minlength=len(keys)
    )[candidates]
    keys_and_counts = np.append(_ANY_PAGE, keys[candidates]), np.append(
        is_first_occurrence.sum(), n_pages
    )
    return pa.Table.from_pylist(
        list(_build_partial_counts(part, "runs", *keys_and_counts)),
        _PARTIAL_COUNTS_ARROW_SCHEMA,
    )


def _extract_part(part: pa.Table, totals: pa.Table, min_run: int) -> pa.Table:
    pages = _deserialise_pages(part)
    if not part["host"][0].as_py():
        levels = [[UNIQUE] * len(page.blocks) for page in pages]
    elif _is_multipart_host(part):
        stream = _TokenStream(pages, min_run)
        n_pages = _lookup_totals(
            np.append(_ANY_PAGE, stream.run_keys(stream.starts())), totals, "runs"
        )
        levels = stream.levels(stream.starts(), n_pages[1:], n_pages[0])
    else:
        levels = classify_block_repetition(pages, min_run)
    texts, n_removed = zip(*map(main_text, pages, levels))
    result = {"page_id": part["page_id"], "url": part["url"]}
    return pa.table(result | {"text": texts, "n_boilerplate": n_removed})


def _build_partial_counts(
    part: pa.Table,
    subject: str,
    keys: np.ndarray,
    counts: np.ndarray,
    key_limit: int = 1 << _KEY_BITS,
) -> Iterator[dict]:
    """Yield a part's counts as one row per key range. Keys must be sorted and below ``key_limit``."""
    host, part_id, n_buckets = (
        part[name][0].as_py() for name in ("host", "part", "n_buckets")
    )
    buckets = (keys / key_limit * n_buckets).astype(int)
    for start, length in zip(*runs(buckets)):
        group_key = {
            "host": host,
            "part": part_id,
            "subject": subject,
            "bucket": buckets[start],
        }
        yield group_key | _pack_counts(
            keys[start : start + length], counts[start : start + length]
        )


def _merge_partial_counts(bucket: pa.Table) -> pa.Table:
    """Return host-wide totals for each part's keys, omitting totals of one or less.

    A text's total is set to one in the first part that contains it, so it is counted only there.
    """
    bucket = bucket.sort_by("part")
    keys, counts, lengths = _unpack_counts(bucket)
    order = np.argsort(keys, kind="stable")
    totals = np.empty_like(counts)
    starts, parts_per_key = runs(keys[order])
    totals[order] = np.repeat(np.add.reduceat(counts[order], starts), parts_per_key)
    if bucket["subject"][0].as_py() == "texts":
        totals[order[starts]] = 1
    per_part = (
        np.split(values, lengths_to_offsets(lengths)[1:-1]) for values in (keys, totals)
    )
    group_keys = bucket.drop_columns(["steps", "counts"]).to_pylist()
    merged_rows = [
        group_key
        | _pack_counts(part_keys[part_totals > 1], part_totals[part_totals > 1])
        for group_key, part_keys, part_totals in zip(group_keys, *per_part)
    ]
    return pa.Table.from_pylist(merged_rows, _PARTIAL_COUNTS_ARROW_SCHEMA)


def _lookup_totals(keys: np.ndarray, totals: pa.Table, subject: str) -> np.ndarray:
    repeated_keys, counts, _ = _unpack_counts(
        totals.filter(pc.equal(totals["subject"], subject))
    )
    return np.append(counts, 1)[
        pc.index_in(keys, pa.array(repeated_keys)).fill_null(-1).to_numpy()
    ]


def _pack_counts(keys: np.ndarray, counts: np.ndarray) -> dict[str, bytes]:
    return {"steps": pack(np.diff(keys, prepend=0)), "counts": pack(counts)}


def _unpack_counts(packed_counts: pa.Table) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Return the concatenated keys and counts of all rows, and the number of entries per row."""
    empty = np.empty(0, np.int64)
    counts = list(map(unpack, packed_counts["counts"].to_pylist()))
    keys = [np.cumsum(unpack(deltas)) for deltas in packed_counts["steps"].to_pylist()]
    return (
        np.concatenate([empty, *keys]),
        np.concatenate([empty, *counts]),
        list(map(len, counts)),
    )
