"""Tests for tokenisation, BM25 retrieval and sequence packing."""

from __future__ import annotations

import math
import random
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from paceline.llm import packing, queries, search, tokens
from paceline.llm.search import best_matches
from paceline.llm.settings import get_tokenizer_path
from paceline.llm.words import pretokenize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_documents,
    prose,
    spark_hash,
    with_conflicting_columns,
    words,
)
from tests.support.shuffles import list_shuffle_files

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　aZé×ß7²'.<漢😀",
    "  ",
    "\n\n",
    "'s",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def loaded():
    return tokens.load_tokenizer(get_tokenizer_path())


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def group_contiguous_chunks(chunks, key_col: str, order_col: str) -> list[list]:
    """Group chunks by document or sequence, asserting that each group is contiguous."""
    groups = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk[order_col]):
        group = groups[chunk[key_col]]
        assert chunk[order_col] == (
            group[-1][order_col] + group[-1].length if group else 0
        )
        group.append(chunk)
    return list(groups.values())


def assert_no_padding(chunks, window_size: int) -> None:
    for sequence in group_contiguous_chunks(chunks, "sequence_id", "offset"):
        length = sum(chunk.length for chunk in sequence)
        assert length == window_size or (
            length < window_size and length.bit_count() == 1
        )


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text() | st.none(),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(loaded, tokenizer, texts):
    batch = pa.array(["skipped", *texts], pa.string())[1:]
    ids, lengths = tokens.encode(batch, pretokenize(batch), **loaded)
    expected = [reference_token_ids(tokenizer, text) for text in texts]
    assert "merger" in loaded
    assert (ids.tolist(), lengths.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_bpe_merges_delimited_plain_segments_independently(loaded, tokenizer):
    chars = [
        chr(code)
        for code in (*range(0x21, 0x7F), *range(0xC0, 0x250))
        if chr(code) != "<"
    ]
    segments = [
        f"{prefix}{char}a{char}1{char}'s{char}{suffix}"
        for char in chars
        for prefix in " \t\n\v\f\r"
        for suffix in ("", " ", "\n", " \r\n ")
    ]
    assert loaded["merger"].encode("<".join(segments)) == reference_token_ids(
        tokenizer, "".join(segments)
    )


def test_non_byte_bpe_tokenizer_falls_back_to_full_text_encoding():
    path = get_tokenizer_path().replace("byte_bpe_50k", "word_bpe_49k")
    batch = pa.array(["Two  Words", None])
    ids, lengths = tokens.encode(
        batch, pretokenize(batch), **tokens.load_tokenizer(path)
    )
    assert ids.tolist() == reference_token_ids(Tokenizer.from_file(path), "Two  Words")
    assert lengths.tolist() == [len(ids), 0]


def reference_bm25_weights(texts: list[str]) -> list[dict[str, float]]:
    """Return the BM25 weight of each term in each text."""
    punctuation = ".,;:!?\"'()[]"
    term_lists = (
        [word.strip(punctuation).lower() for word in words(text)] for text in texts
    )
    term_counts = [Counter(filter(None, terms)) for terms in term_lists]
    doc_freqs = Counter(term for counts in term_counts for term in counts)
    idf = {
        term: math.log1p((len(term_counts) - n + 0.5) / (n + 0.5))
        for term, n in doc_freqs.items()
    }
    mean_length = np.mean([counts.total() for counts in term_counts])
    length_norms = (
        1.2 * (0.25 + 0.75 * counts.total() / mean_length) for counts in term_counts
    )
    return [
        {term: idf[term] * 2.2 * tf / (tf + length_norm) for term, tf in counts.items()}
        for counts, length_norm in zip(term_counts, length_norms)
    ]


def test_seeds_retrieve_top_10_matches_across_over_100_index_shards(
    spark, sample_docs, monkeypatch
):
    texts = list(dict.fromkeys(doc["text"] for doc in sample_docs))
    search_calls = []

    def spy_best_matches(table, requests_df, **options):
        search_calls.append(
            (requests_df.collect(), best_matches(table, requests_df, **options))
        )
        return search_calls[-1][1]

    monkeypatch.setattr(packing, "best_matches", spy_best_matches)
    monkeypatch.setattr(search, "_SHARD_TEXTS", 5)
    docs = make_documents(spark, texts)
    packing.pack_documents(
        docs, get_tokenizer_path(), 2048, 1, negligible=0.99, tile_postings=40_000
    )
    ((request_rows, matches),) = search_calls
    weights = dict(
        zip(
            (spark_hash(text.encode()) for text in texts), reference_bm25_weights(texts)
        )
    )
    candidates = [row.text_id for row in request_rows if not row.is_seed]
    assert len(candidates) > 100 * 5
    expected_pairs = set()
    for seed_id in (row.text_id for row in request_rows if row.is_seed):
        shared_terms = {
            text_id: weights[text_id].keys() & weights[seed_id].keys()
            for text_id in candidates
        }
        scores = Counter(
            {
                text_id: sum(map(weights[text_id].get, shared_terms[text_id]))
                for text_id in candidates
            }
        )
        expected_pairs |= {
            (seed_id, text_id) for text_id, _ in (+scores).most_common(10)
        }
    assert len(
        expected_pairs & set(to_multiset(matches, "seed_id", "text_id"))
    ) > 0.99 * len(expected_pairs)


def reference_windows(
    texts: list[str], lengths: list[int], window_size: int
) -> set[tuple]:
    """Greedily fill each seed's window with neighbours until a round makes no progress.

    Return each window as a tuple of (document index, token count) pairs, seed first.
    """
    doc_ids = range(len(texts))
    text_ids = [spark_hash(text.encode()) for text in texts]
    weights = reference_bm25_weights(texts)
    quantised = [
        {term: max(round(256 * weight), 1) for term, weight in doc_weights.items()}
        for doc_weights in weights
    ]
    length_buckets = [
        max(math.floor(2 * math.log2(length / window_size)), -11) for length in lengths
    ]
    remaining = {
        i: lengths[i] % window_size for i in doc_ids if lengths[i] % window_size
    }
    seed_priorities = {
        i: (min(lengths[i], window_size), zlib.crc32(texts[i].encode()) % 64)
        for i in remaining
    }
    windows: dict[int, list[tuple[int, int]]] = {}

    def get_free_space(seed: int) -> int:
        return window_size - sum(length for _, length in windows[seed])

    def find_candidates(seed: int) -> list[tuple]:
        scores = {
            i: sum(quantised[i].get(term, 0) for term in quantised[seed])
            for i in remaining
            if remaining[i]
        }
        ranked = sorted(
            filter(scores.get, scores), key=lambda i: (-scores[i], text_ids[i])
        )
        candidates = []
        for i in ranked:
            bucket_top = [
                other for other in ranked if length_buckets[other] == length_buckets[i]
            ][:10]
            if i in ranked[:10] + bucket_top[:4]:
                lift = scores[i] * 10 / sum(map(scores.get, bucket_top))
                candidates.append((lift, scores[i], text_ids[seed], seed, i))
        return candidates

    prev_unpacked = None
    while (unpacked := sum(remaining.values())) != prev_unpacked:
        seed_quota = math.ceil(
            (unpacked - sum(map(get_free_space, windows))) // window_size * 0.6
        )
        prev_unpacked = unpacked
        for priority in sorted(set(seed_priorities.values()), reverse=True):
            new_seeds = [
                i for i in remaining if remaining[i] and seed_priorities[i] == priority
            ]
            if len(new_seeds) <= seed_quota:
                windows |= {seed: [(seed, remaining.pop(seed))] for seed in new_seeds}
                seed_quota -= len(new_seeds)
        candidates = sorted(
            match
            for seed in filter(get_free_space, windows)
            for match in find_candidates(seed)
        )
        for _ in range(2):
            eligible = (
                match
                for match in candidates
                if get_free_space(match[3]) and remaining[match[4]]
            )
            best_by_doc = {
                i: (-score, text_ids[i], seed, i) for _, score, _, seed, i in eligible
            }
            for *_, seed, i in sorted(best_by_doc.values()):
                if length := min(get_free_space(seed), remaining[i]):
                    windows[seed].append((i, length))
                    remaining[i] -= length
    return set(map(tuple, windows.values()))


@pytest.mark.parametrize(
    "which_spark, tile_postings", [("spark", 10**6), ("strained_spark", 1500)]
)
def test_windows_match_reference_greedy_packing(
    request, tokenizer, which_spark, tile_postings
):
    texts = [prose(i, 3 + i * i % 70) for i in range(120)]
    docs = make_documents(
        request.getfixturevalue(which_spark), texts, lang=["en", "de", None] * 40
    )
    packed_df = packing.pack_documents(
        docs, get_tokenizer_path(), 128, 1, ["lang"], 0, tile_postings
    )
    retrieved = packed_df.filter("role IN ('seed', 'neighbour')").collect()
    actual = {
        tuple((chunk.doc_id, chunk.length) for chunk in sequence)
        for sequence in group_contiguous_chunks(retrieved, "sequence_id", "offset")
    }
    lengths = [len(reference_token_ids(tokenizer, text)) + 1 for text in texts]
    assert actual == reference_windows(texts, lengths, 128)


def test_edge_case_and_duplicate_rows_round_trip(spark, tokenizer):
    texts = [*EDGE_CASE_TEXTS, *map(prose, range(40)), *["copy"] * 6]
    ids = [*range(len(texts) - 6), 99, 99, 99, None, None, 0]
    docs = with_conflicting_columns(
        make_documents(spark, texts, ids, lang=[None, "en", "de", "", None] * 11),
        "shard",
        "lane",
    )
    packed_df = packing.pack_documents(
        docs, get_tokenizer_path(), 100, 1, ["lang"], tile_postings=4000
    )
    chunks, rebuilt = packed_df.collect(), Counter()
    for doc_chunks in group_contiguous_chunks(chunks, "row_id", "start"):
        token_ids = np.frombuffer(
            b"".join(chunk.ids for chunk in doc_chunks), "<u4"
        ).tolist()
        assert {chunk.doc_tokens for chunk in doc_chunks} == {len(token_ids)}
        rebuilt[doc_chunks[0].doc_id, *token_ids] += 1
    assert rebuilt == Counter(
        (doc_id, *reference_token_ids(tokenizer, text), 1)
        for doc_id, text in zip(ids, texts)
    )
    assert_no_padding(chunks, 100)
    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    assert sequences == {
        sequence[0].sequence_id: b"".join(chunk.ids for chunk in sequence)
        for sequence in group_contiguous_chunks(chunks, "sequence_id", "offset")
    }


def test_windows_group_by_topic_and_separate_duplicates(spark):
    rng = random.Random(0)
    texts = [
        " ".join(f"the {'abcdefgh'[i % 8]}{rng.randrange(40)}" for _ in range(12))
        for i in range(240)
    ]
    docs = make_documents(spark, texts * 2, [*range(240)] * 2)
    chunks = packing.pack_documents(docs, get_tokenizer_path(), 128, 1).collect()
    windows = [
        [chunk.doc_id for chunk in sequence]
        for sequence in group_contiguous_chunks(chunks, "sequence_id", "offset")
    ]
    assert (
        np.mean([len({doc_id % 8 for doc_id in window}) == 1 for window in windows])
        > 0.85
    )
    assert np.mean([len(set(window)) == len(window) for window in windows]) > 0.98


def test_texts_sharing_rare_terms_are_packed_together_across_tiles_and_languages(spark):
    rare_terms = [
        " ".join(f"{letter}{pair_id}" for letter in "uvwxyz") for pair_id in range(150)
    ]
    texts = [
        f"{prose(i, 35 if i < 150 else 10)} {terms}"
        for i, terms in enumerate(rare_terms * 2)
    ]
    docs = make_documents(spark, texts, lang=["en"] * 150 + ["de"] * 150)
    packed_df = packing.pack_documents(
        docs, get_tokenizer_path(), 128, 1, ["lang"], tile_postings=4000
    )
    windows = group_contiguous_chunks(packed_df.collect(), "sequence_id", "offset")
    id_offsets = [
        window[1].doc_id - window[0].doc_id
        for window in windows
        if window[0].role == "seed"
    ]
    assert len(id_offsets) > 120 and set(id_offsets) == {150}


def test_identical_rows_are_all_packed(strained_spark):
    docs = make_documents(strained_spark, ["same"] * 3000, [1] * 3000)
    chunks = packing.pack_documents(docs, get_tokenizer_path(), 64, 1).collect()
    assert len(group_contiguous_chunks(chunks, "row_id", "start")) == 3000
    assert_no_padding(chunks, 64)


def test_packing_cleans_up_shuffle_files(spark):
    docs = make_documents(spark, list(map(prose, range(20))))
    files_before = list_shuffle_files(spark)
    packing.pack_documents(docs, get_tokenizer_path(), 256, 1, negligible=0.99)
    # Spark removes the files in the background.
    time.sleep(1)
    assert not list_shuffle_files(spark) - files_before


def test_empty_input_returns_no_rows(spark):
    chunks = packing.pack_documents(
        make_documents(spark, []), get_tokenizer_path(), 64, 1
    )
    assert chunks.count() == packing.assemble_sequences(chunks).count() == 0


def test_query_packs_every_token_exactly_once(
    spark, sample_dir, sample_docs, tokenizer
):
    chunks = queries.packed_pieces(spark, sample_dir).collect()
    token_ids_by_doc = {
        doc["doc_id"]: np.array(
            [*reference_token_ids(tokenizer, doc["text"]), 1], "<u4"
        )
        for doc in sample_docs
    }
    end_offsets = {
        group[-1].doc_id: group[-1].start + group[-1].length
        for group in group_contiguous_chunks(chunks, "doc_id", "start")
    }
    assert end_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    for chunk in chunks:
        token_ids = token_ids_by_doc[chunk.doc_id]
        assert chunk.doc_tokens == len(token_ids)
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.start : chunk.start + chunk.length]
        )
    assert_no_padding(chunks, 2048)
    tokens_by_role = Counter()
    for chunk in chunks:
        tokens_by_role[chunk.role] += chunk.length
    assert tokens_by_role["rest"] < 0.05 * (
        tokens_by_role.total() - tokens_by_role["whole"]
    )
