"""Tests for line-level deduplication and its Bloom filters."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from paceline.llm import lines, queries
from paceline.llm.statements import load_sql
from paceline.operators.skew import spread_join
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_documents,
    lower,
    with_conflicting_columns,
)
from tests.support.compare import assert_tables_equal, run_duckdb


def reference_dedup(
    texts, min_documents: int, keep_first: bool, min_chars: int
) -> Counter:
    def normalize(line: str) -> str:
        return lower(line).strip(" \t\n\x0b\x0c\r")

    lines_by_doc = [(text or "").split("\n") for text in texts]
    doc_freq = Counter(
        key for doc_lines in lines_by_doc for key in set(map(normalize, doc_lines))
    )
    seen, result = set(), Counter()
    for doc_id, (text, doc_lines) in enumerate(zip(texts, lines_by_doc)):
        kept_lines = []
        for line in doc_lines:
            is_duplicate = (
                len(normalize(line)) >= min_chars
                and doc_freq[normalize(line)] >= min_documents
            )
            if not is_duplicate or (keep_first and normalize(line) not in seen):
                kept_lines.append(line)
            seen.add(normalize(line))
        result[
            doc_id,
            text and "\n".join(kept_lines),
            len(doc_lines),
            len(doc_lines) - len(kept_lines),
        ] += 1
    return result


@pytest.mark.parametrize(
    "min_documents, keep_first, min_chars, filter_bytes",
    [
        (2, True, 1, 1 << 20),
        (3, False, 1, 1 << 20),
        (2, False, 8, 1 << 20),
        (2, True, 1, 120),
    ],
)
@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_matches_reference_with_single_or_multiple_bloom_filters(
    request, session, min_documents, keep_first, min_chars, filter_bytes
):
    rng = random.Random(4)
    line_pool = [
        "",
        " ",
        "Menu",
        " menu\r",
        "\tMENU ",
        "É",
        "é",
        *(f"line {i}" for i in range(150)),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "own\nown\nown",
        *("\n".join(rng.choices(line_pool, k=6)) for _ in range(40)),
    ]
    docs = make_documents(request.getfixturevalue(session), texts)
    deduped_df = lines.drop_repeated_lines(
        docs, min_documents, keep_first, min_chars, filter_bytes
    )
    assert to_multiset(deduped_df) == reference_dedup(
        texts, min_documents, keep_first, min_chars
    )


def test_saturated_bloom_filter_does_not_change_result(spark, monkeypatch):
    monkeypatch.setattr(lines, "_BITS_PER_LINE", 0)
    texts = [f"own {i}\npair {i // 2}" for i in range(40)]
    assert to_multiset(
        lines.drop_repeated_lines(make_documents(spark, texts))
    ) == reference_dedup(texts, 2, True, 1)


@pytest.mark.parametrize(
    "filter_bytes", [1 << 20, 2500], ids=["one filter", "ten times its lines"]
)
def test_bloom_filter_false_positive_rate_is_low(spark, filter_bytes):
    texts = [
        "\n".join([*(f"{doc_id} {i}" for i in range(100)), f"pair {doc_id // 2}"])
        for doc_id in range(200)
    ]
    docs = make_documents(spark, texts).selectExpr(
        "doc_id", "doc_id AS row_key", "text"
    )
    candidates_df = lines.find_duplicate_candidates(docs, 1, filter_bytes)
    assert candidates_df.filter("numbers = array(100)").count() == 200
    assert candidates_df.count() < 200 + 0.02 * 20_000


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_handles_duplicate_rows_null_ids_and_conflicting_columns(request, session):
    spark = request.getfixturevalue(session)
    texts = ["ad\nnull id", "ad\ntwice", "ad\ntwice", "first\nad\nad", "ad\nsame id"]
    docs = with_conflicting_columns(
        make_documents(spark, texts, [None, 5, 5, 2, 5]), "lines", "dropped", "n_lines"
    )
    deduped_df = lines.drop_repeated_lines(docs, min_documents=5)
    assert to_multiset(deduped_df, "doc_id", "text", "n_lines", "lines") == {
        (None, "null id", 2, "mine"): 1,
        (5, "twice", 2, "mine"): 2,
        (2, "first\nad", 3, "mine"): 1,
        (5, "same id", 2, "mine"): 1,
    }


def test_skewed_join_on_common_line_is_spread_across_partitions(
    strained_spark, monkeypatch
):
    joined_dfs = []
    monkeypatch.setattr(
        lines,
        "spread_join",
        lambda *args: joined_dfs.append(spread_join(*args)) or joined_dfs[-1],
    )
    texts = [f"menu\nown {i}" for i in range(120)]
    deduped_df = lines.drop_repeated_lines(make_documents(strained_spark, texts))
    assert to_multiset(deduped_df) == reference_dedup(texts, 2, True, 1)
    partition_sizes = to_multiset(joined_dfs[0].selectExpr("spark_partition_id()"))
    assert partition_sizes.total() == 120 and max(partition_sizes.values()) < 70


def test_handles_document_with_many_duplicate_lines(spark):
    deduped_df = lines.drop_repeated_lines(
        make_documents(spark, ["x", "x\n" * 200_000 + "end"])
    )
    assert to_multiset(deduped_df) == {
        (0, "x", 1, 0): 1,
        (1, "end", 200_001, 200_000): 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert lines.drop_repeated_lines(make_documents(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_duckdb(sample_dir, load_sql("repeated_lines"))
    assert_tables_equal(queries.repeated_lines(spark, sample_dir).toArrow(), expected)
