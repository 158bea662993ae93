"""Detect and collapse runs (maximal periodic repetitions of words) in a text.

The suffix array gives the longest common prefix (LCP) of each pair of adjacent suffixes. These
pairs are processed by descending LCP, like edges in Kruskal's algorithm: each merges two components
of suffixes, stored as ordered sets of positions. Two positions that become adjacent in a merge have
exactly that LCP. If their distance is at most the LCP, the words from the first position repeat
with that distance as their smallest period. Each run is found exactly once, from its start position
and the position one period later.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator
from functools import partial
from itertools import chain
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.llm.arrays import to_list_array, lengths_to_offsets, runs
from paceline.llm.frames import wrap_rows, unwrap_rows
from paceline.llm.words import WordBatch, compute_text_metrics
from paceline.operators.frames import with_columns

_RESULT_SCHEMA = (
    "n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, "
    "collapsed string"
)
# An ordered set is a list of sorted blocks of positions. Blocks over this size are split in half.
_BLOCK_POSITIONS = 2048
_OrderedSet = list[list[int]]
_FIRST_ITEM = itemgetter(0)


def detect_runs(
    docs: DataFrame, min_length: int = 6, min_repeats: int = 4
) -> DataFrame:
    """Add ``n_words``, ``runs``, ``strongest`` and ``collapsed`` columns for each text.

    A run has a ``start``, a ``length`` and a smallest ``period``, all measured in words, and cannot
    be extended in either direction. Words are compared exactly. Runs may overlap or be nested, and
    are sorted by start, then period. ``strongest`` is the run with the most repeats, with ties
    going to the first. ``collapsed`` drops every word that lies in a run after its first period and
    joins the remaining words with single spaces.

    A null or empty text has no runs, a null ``strongest`` and an empty ``collapsed``. Long texts
    are searched in full, using memory linear in their length. All rows are preserved, including
    duplicates, and empty input gives empty output. Existing columns with the output names are
    replaced. No shuffle is required.

    Args:
        docs: DataFrame with a ``text`` column.
        min_length: minimum run length in words.
        min_repeats: minimum ratio of run length to period; must be at least 2.
    """
    if min_repeats < 2:
        raise ValueError("min_repeats must be at least 2")
    metrics_fn = partial(describe_runs, min_length=min_length, min_repeats=min_repeats)
    docs_with_runs = with_columns(
        wrap_rows(
            docs, compute_text_metrics(F.col("text"), metrics_fn, _RESULT_SCHEMA)
        ),
        strongest="""aggregate(runs, get(runs, 0), (best, run) ->
            IF(run.length * best.period > best.length * run.period, run, best))""",
    )
    return unwrap_rows(docs_with_runs, "n_words", "runs", "strongest", "collapsed")


def describe_runs(
    texts: pa.Array, min_length: int, min_repeats: int
) -> dict[str, pa.Array]:
    """Compute ``n_words``, ``runs`` and ``collapsed`` for each text in a batch."""
    words = WordBatch.of(texts)
    offsets = lengths_to_offsets(words.counts)
    alphabet_size = len(words.vocabulary) + 1
    # Give each text a disjoint alphabet and its own sentinel, so one suffix array covers the batch.
    tokens = np.insert(words.codes.astype(np.int64), offsets[1:], alphabet_size - 1)
    tokens += np.repeat(np.arange(len(texts)) * alphabet_size, words.counts + 1)
    sorted_runs = sorted(_find_runs(tokens, min_length, min_repeats))
    position, period, length = np.array(sorted_runs, np.int64).reshape(-1, 3).T
    text_index = tokens[position] // alphabet_size

    first_word = position - text_index
    n_words = len(words.codes)
    coverage_deltas = np.bincount(first_word + period, minlength=n_words + 1)
    coverage_deltas -= np.bincount(first_word + length, minlength=n_words + 1)
    is_kept = np.cumsum(coverage_deltas)[:-1] == 0
    kept_words = words.vocabulary.cast(pa.string()).take(words.codes[is_kept])
    start = first_word - offsets[text_index]
    run_records = pa.record_batch({"start": start, "length": length, "period": period})
    return {
        "n_words": pa.array(words.counts),
        "runs": to_list_array(
            run_records.to_struct_array(), np.bincount(text_index, minlength=len(texts))
        ),
        "collapsed": pc.binary_join(
            to_list_array(kept_words, np.diff(lengths_to_offsets(is_kept)[offsets])),
            " ",
        ),
    }


def _find_runs(
    tokens: np.ndarray, min_length: int, min_repeats: int
) -> Iterator[tuple[int, ...]]:
    """Yield ``(start, period, length)`` for every run."""
    # A run's LCP is its length minus its period, so edges below this bound cannot produce a run.
    min_lcp = max(min_length - min_length // min_repeats, min_repeats - 1)
    suffixes, predecessors = _find_adjacent_suffixes(tokens, min_lcp)
    if not len(suffixes):
        return
    words = tokens.tolist()
    lcps = np.fromiter(
        _compute_lcp_lengths(words, suffixes, predecessors), int, len(suffixes)
    )
    edge_order = np.argsort(-lcps, kind="stable")[: np.count_nonzero(lcps >= min_lcp)]

    # Union by size, with every position pointing directly at the root of its component.
    roots = memoryview(np.arange(len(words)))
    sizes = [1] * len(words)
    members: list[_OrderedSet | None] = [None] * len(words)
    edges = zip(
        *(values[edge_order].tolist() for values in (lcps, suffixes, predecessors))
    )
    for lcp, suffix, predecessor in edges:
        small_root = roots[suffix]
        large_root = roots[predecessor]
        if sizes[small_root] > sizes[large_root]:
            small_root, large_root = large_root, small_root
        moved_positions = (
            list(chain(*members[small_root])) if members[small_root] else [small_root]
        )
        members[small_root], members[large_root] = None, members[large_root] or [
            [large_root]
        ]
        sizes[large_root] += len(moved_positions)
        for position in moved_positions:
            roots[position] = large_root
        for start, repeat_start in _insert_positions(
            moved_positions, members[large_root]
        ):
            period = repeat_start - start
            is_long_enough = period + lcp >= max(min_length, min_repeats * period)
            if is_long_enough and words[start - 1] != words[repeat_start - 1]:
                yield start, period, period + lcp


def _find_adjacent_suffixes(
    tokens: np.ndarray, min_lcp: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return suffixes in text order and their suffix array predecessors, pruning low-LCP pairs.

    Prefix doubling re-sorts only the suffixes that are still tied, which quickly become rare in
    prose.
    """
    size = len(tokens)
    suffix_array = np.arange(size)
    ranks = np.empty(size, np.int64)
    tied = np.arange(size)
    keys = tokens
    prefix_length = 1
    candidates = np.empty(0, np.int64)
    while len(tied):
        key_order = np.argsort(keys)
        suffix_array[tied] = suffixes = suffix_array[tied][key_order]
        starts, lengths = runs(keys[key_order])
        ranks[suffixes] = group_ranks = np.repeat(tied[starts], lengths)
        if prefix_length <= min_lcp:
            candidates = tied[tied != group_ranks]
        is_tied = np.repeat(lengths > 1, lengths)
        tied, suffixes = tied[is_tied], suffixes[is_tied]
        keys = ranks[suffixes] * size + ranks[suffixes + prefix_length]
        prefix_length = 2 * prefix_length
    candidates = candidates[np.argsort(suffix_array[candidates])]
    return suffix_array[candidates], suffix_array[candidates - 1]


def _compute_lcp_lengths(
    words: list[int], suffixes: np.ndarray, others: np.ndarray
) -> Iterator[int]:
    """Yield LCP lengths with Kasai's algorithm: advancing one position lowers the LCP by at most 1."""
    match_end = 0
    for suffix, predecessor in zip(suffixes.tolist(), others.tolist()):
        match_end = max(match_end, suffix)
        while words[match_end] == words[match_end - suffix + predecessor]:
            match_end += 1
        yield match_end - suffix


def _insert_positions(
    positions: list[int], blocks: _OrderedSet
) -> list[tuple[int, int]]:
    """Insert sorted positions into an ordered set; return adjacent pairs of a new and an old one.

    Each insertion shifts part of a single block, so the cost is near-linear for any set size.
    """
    adjacent_pairs, previous = [], None
    for position in positions:
        block_index = bisect(blocks, position, 1, key=_FIRST_ITEM) - 1
        block = blocks[block_index]
        insert_index = bisect(block, position)
        if insert_index and block[insert_index - 1] != previous:
            adjacent_pairs.append((block[insert_index - 1], position))
        elif adjacent_pairs and adjacent_pairs[-1][0] == previous:
            # This position separates the previous one from its successor, so drop that pair.
            adjacent_pairs.pop()
        if insert_index < len(block):
            adjacent_pairs.append((position, block[insert_index]))
        elif block_index + 1 < len(blocks):
            adjacent_pairs.append((position, blocks[block_index + 1][0]))
        block.insert(insert_index, previous := position)
        if len(block) > _BLOCK_POSITIONS:
            blocks[block_index : block_index + 1] = (
                block[: len(block) // 2],
                block[len(block) // 2 :],
            )
    return adjacent_pairs
