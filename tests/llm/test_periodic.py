"""Tests for periodic run detection, checked against brute force over all periods and positions."""

from __future__ import annotations

import hashlib
from collections import Counter
from itertools import groupby

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paceline.llm import periodic, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_documents,
    prose,
    with_conflicting_columns,
    words,
)

REPEATS = st.builds(
    str.__mul__, st.text("abc", min_size=1, max_size=5), st.integers(1, 9)
)
NESTED = st.builds(
    str.__mul__, st.lists(REPEATS, max_size=4).map("".join), st.integers(1, 5)
)
TEXTS = st.lists(NESTED, max_size=3).map("".join).map(" ".join)


def reference_runs(
    tokens: list[str], min_length: int = 6, min_repeats: int = 4
) -> list[tuple[int, ...]]:
    """Return each run's (start, length, period), trying periods in ascending order to keep the smallest."""
    periods = {}
    for period in range(1, len(tokens) // min_repeats + 1):
        start = 0
        for is_match, group in groupby(map(str.__eq__, tokens, tokens[period:])):
            size = len(list(group))
            if is_match and size + period >= max(min_length, min_repeats * period):
                periods.setdefault((start, size + period), period)
            start += size
    runs = [(*span, period) for span, period in periods.items()]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def reference_collapsed_text(tokens: list[str], runs: list[tuple[int, ...]]) -> str:
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(tokens) if i not in dropped)


def assert_matches_reference(
    texts: list[str], min_length: int, min_repeats: int
) -> None:
    result = pa.table(periodic.describe_runs(pa.array(texts), min_length, min_repeats))
    for tokens, row in zip(map(words, texts), result.to_pylist(), strict=True):
        expected = reference_runs(tokens, min_length, min_repeats)
        assert [tuple(run.values()) for run in row["runs"]] == expected
        assert (row["n_words"], row["collapsed"]) == (
            len(tokens),
            reference_collapsed_text(tokens, expected),
        )


@pytest.mark.parametrize("block_positions", [2, 2048])
@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(TEXTS, min_size=1, max_size=3), st.integers(0, 12), st.integers(2, 5))
def test_finds_all_nested_and_overlapping_runs(
    block_positions, texts, min_length, min_repeats
):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(periodic, "_BLOCK_POSITIONS", block_positions)
        assert_matches_reference(texts, min_length, min_repeats)


def test_finds_two_long_runs_of_same_word_spanning_many_blocks():
    result = periodic.describe_runs(
        pa.array(["a " * 60_000 + "b " + "a " * 50_000]), 6, 4
    )
    runs = [tuple(run.values()) for run in result["runs"][0].as_py()]
    assert runs == [(0, 60_000, 1), (60_001, 50_000, 1)]
    assert result["collapsed"].to_pylist() == ["a b a"]


def test_finds_runs_at_every_scale_in_fibonacci_word():
    shorter, longer = "a", "a b"
    while len(longer) < 3000:
        shorter, longer = longer, f"{longer} {shorter}"
    assert_matches_reference([longer, longer], 0, 2)


def test_preserves_edge_case_and_duplicate_rows(strained_spark):
    texts = [*EDGE_CASE_TEXTS, *["Go go\tgo\ngo  go go go!"] * 2, "ha " * 6]
    docs = make_documents(strained_spark, texts, [None] * len(texts))
    runs_df = periodic.detect_runs(
        with_conflicting_columns(docs, "runs", "n_words", "collapsed")
    )
    assert to_multiset(
        runs_df, "text", "collapsed", "strongest.length", "carried"
    ) == Counter(
        [(text, " ".join(words(text)), None, "mine") for text in texts[:-1]]
        + [(texts[-1], "ha", 6, "mine")]
    )
    assert periodic.detect_runs(docs.limit(0)).collect() == []


def test_very_long_texts_are_searched_without_truncation(spark):
    passage = f"begin {prose(0, 49_999)} "
    docs = make_documents(spark, [passage * 4 + "so " * 6, "a " * 300_000])
    first, second = periodic.detect_runs(docs).sort("doc_id").collect()
    assert {(0, 200_000, 50_000), (200_000, 6, 1)} <= set(map(tuple, first.runs))
    assert (second.runs, second.collapsed) == ([(0, 300_000, 1)], "a")


def test_digests_report_first_run_when_strongest_runs_tie(spark):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    texts = ["p q r " * 4 + "p " + "a b " * 6 + "c " * 6, "p q r " * 4 + "p", None]
    assert sorted(
        map(tuple, queries.run_digests(make_documents(spark, texts)).collect())
    ) == [
        (
            0,
            3,
            13,
            12,
            2,
            6000,
            sha256_hex("0,13,3\n13,12,2\n25,6,1\n"),
            sha256_hex("p q r a b c"),
        ),
        (1, 1, 0, 13, 3, 4333, sha256_hex("0,13,3\n"), sha256_hex("p q r")),
        (2, 0, None, None, None, None, sha256_hex(""), sha256_hex("")),
    ]
