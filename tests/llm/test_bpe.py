"""Tests for the backtracking byte-level BPE encoder, using merge-based tiktoken as a reference."""

from __future__ import annotations

import hashlib
import random
import sys
from collections import Counter

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from paceline.llm import bpe, queries
from paceline.llm.settings import get_ranks_path
from paceline.llm.words import SPLIT_PATTERN
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_documents,
    prose,
    with_conflicting_columns,
)
from tests.support.plans import explain_plan

FRAGMENTS = [
    *" \n\t\r\x00\x0b\x1c\x85\xa0aZé×ß7²'.<-漢😀",
    "  ",
    "\n\n",
    "'s",
    "'ll",
    "the",
    "ing",
]


def make_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def plain() -> tiktoken.Encoding:
    return make_encoding(bpe.read_ranks(get_ranks_path()))


@pytest.fixture(scope="module")
def encoder() -> bpe.Encoder:
    return bpe.Encoder(bpe.read_ranks(get_ranks_path()))


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_encode_matches_tiktoken_on_arbitrary_text(encoder, plain, texts):
    assert encoder.encode(pa.array(texts)).to_pylist() == list(
        map(plain.encode_ordinary, texts)
    )


def test_encode_matches_tiktoken_across_unicode_blocks(encoder, plain):
    code_points = [
        cp for cp in range(0, sys.maxunicode, 61) if not 0xD800 <= cp < 0xE000
    ]
    texts = [f"a {chr(cp)}'s" for cp in code_points]
    assert encoder.encode(pa.array(texts)).to_pylist() == list(
        map(plain.encode_ordinary, texts)
    )


@pytest.mark.parametrize("seed", range(20))
def test_encode_handles_shuffled_ranks_and_unreachable_tokens(seed):
    rng = random.Random(seed)
    tokens = {bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(40)}
    vocab = [bytes([byte]) for byte in range(256)] + rng.sample(
        sorted(tokens), len(tokens)
    )
    ranks = {token: rank for rank, token in enumerate(vocab)}
    texts = ["".join(rng.choices("abc", k=length % 40 + 1)) for length in range(400)]
    expected = list(map(make_encoding(ranks).encode_ordinary, texts))
    assert bpe.Encoder(ranks).encode(pa.array(texts)).to_pylist() == expected


def test_cache_eviction_does_not_change_token_ids(plain, monkeypatch):
    monkeypatch.setattr(bpe, "_MEMO_ROOM", 500)
    text = prose(0, 500)
    small_cache_encoder = bpe.Encoder(bpe.read_ranks(get_ranks_path()))
    assert small_cache_encoder.encode(pa.array([text])).to_pylist() == [
        plain.encode_ordinary(text)
    ]


@pytest.mark.parametrize("which_spark", ["spark", "strained_spark"])
def test_round_trip_preserves_edge_cases_and_duplicate_rows(
    request, plain, which_spark
):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 400_000),
        prose(2, 5000).replace(" ", ""),
        "copy",
        "copy",
    ]
    docs = make_documents(
        request.getfixturevalue(which_spark), texts, [None] * len(texts)
    )
    encoded_df = bpe.encode_documents(
        with_conflicting_columns(docs, "ids", "decoded"), get_ranks_path()
    )
    rows = bpe.decode_documents(encoded_df, get_ranks_path()).collect()
    assert Counter(row.text for row in rows) == Counter(texts)
    for row in rows:
        assert row.ids == plain.encode_ordinary(row.text or "")
        assert (row.decoded, row["a.b c"]) == ((row.text or "").encode(), "mine")


def test_invalid_token_ids_decode_to_null(spark, plain):
    valid_ids = plain.encode_ordinary("é")
    id_lists = [None, [], valid_ids, [*valid_ids, None], [-1], [10**6]]
    df = spark.createDataFrame(
        list(enumerate(id_lists)), "at int, ids array<int>"
    ).coalesce(1)
    decoded = [
        row.decoded
        for row in bpe.decode_documents(df, get_ranks_path()).sort("at").collect()
    ]
    assert decoded == [None, b"", "é".encode(), None, None, None]


def test_empty_input_returns_no_rows(spark):
    encoded_df = bpe.encode_documents(make_documents(spark, []), get_ranks_path())
    assert bpe.decode_documents(encoded_df, get_ranks_path()).collect() == []


def test_read_ranks_rejects_vocabulary_missing_single_bytes(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="single bytes"):
        bpe.read_ranks(str(tmp_path / "ranks"))


def test_query_hashes_every_document_without_shuffle(
    spark, sample_dir, sample_docs, plain
):
    expected = Counter()
    for doc in sample_docs:
        ids = plain.encode_ordinary(doc["text"])
        hash_inputs = (",".join(map(str, ids)), doc["text"])
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs)
        expected[doc["doc_id"], len(ids), *digests] += 1
    result_df = queries.token_round_trips(spark, sample_dir)
    assert to_multiset(result_df) == expected
    assert "Exchange" not in explain_plan(result_df)
