"""Tests for tiled pair counting and collocation mining."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from paceline.llm import queries
from paceline.llm.collocations import mine_collocations
from paceline.llm.statements import load_sql
from paceline.llm.tiles import TiledMatrix, count_addresses
from paceline.operators.skew import BROADCAST_KEYS_CONF
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_documents,
    lower,
    with_conflicting_columns,
)
from tests.support.compare import assert_tables_equal, run_duckdb

FRAGMENTS = [
    *"abcdefghÉé😀ｚ",
    "x\xa0y",
    "New York",
    "new\tyork city",
    "la la la la la",
]


def reference_collocations(
    texts, langs, min_count: int, max_words: int, top: int
) -> Counter:
    counts, totals, scored = Counter(), Counter(), []
    for text, lang in zip(texts, langs):
        lang = "und" if lang is None else lang
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", segment)
            totals[lang] += len(words)
            for size in range(1, max_words + 1):
                counts.update(
                    (lang, ngram) for ngram in zip(*(words[i:] for i in range(size)))
                )
    candidates = {
        key: freq
        for key, freq in counts.items()
        if len(key[1]) > 1 and freq >= min_count
    }
    for (lang, ngram), freq in candidates.items():
        phrase = " ".join(ngram)
        if not any(
            other_lang == lang
            and other != ngram
            and f" {phrase} " in f" {' '.join(other)} "
            for (other_lang, other), other_freq in candidates.items()
            if 100 * other_freq >= 80 * freq
        ):
            splits = [
                (counts[lang, ngram[:k]], counts[lang, ngram[k:]])
                for k in range(1, len(ngram))
            ]
            part_counts = min(splits, key=lambda split: 2_000_000 * freq // sum(split))
            scored.append(
                (
                    -(2_000_000 * freq // sum(part_counts)),
                    -freq,
                    phrase.encode(),
                    lang,
                    part_counts,
                )
            )
    ranks, rows = Counter(), Counter()
    for score, freq, phrase, lang, part_counts in sorted(scored):
        ranks[lang] += 1
        if ranks[lang] <= top:
            rows[
                lang,
                ranks[lang],
                phrase.decode(),
                -freq,
                *part_counts,
                totals[lang],
                -score,
            ] += 1
    return rows


def test_dense_and_sparse_tile_counts_match_counter(spark):
    rng = np.random.default_rng(0)
    matrix = TiledMatrix(1 << 36, 1 << 25)
    left, right = (rng.zipf(1.3, 100_000) % size for size in (1 << 36, 1 << 25))
    left[:30_000] += 256
    addresses, counts = count_addresses(matrix.address(left, right))
    cells_df = spark.createDataFrame(
        zip(addresses.tolist(), counts.tolist()), "key long, n long"
    )
    expected = Counter(zip(left.tolist(), right.tolist()))
    assert to_multiset(cells_df.selectExpr(*matrix.pair("key"), "n")) == Counter(
        (*pair, count) for pair, count in expected.items()
    )
    with pytest.raises(OverflowError):
        TiledMatrix(1 << 36, 1 << 27)


@pytest.mark.parametrize(
    "broadcast_keys, max_words, top", [(10**6, 4, 2000), (30, 5, 25)]
)
def test_matches_reference_on_edge_cases_and_duplicate_rows(
    spark, broadcast_keys, max_words, top
):
    spark, rng = spark.newSession(), random.Random(1)
    spark.conf.set(BROADCAST_KEYS_CONF, str(broadcast_keys))
    separators = [" "] * 30 + ["  ", *"\t.,;:!?\n\x0b\x0c\r"]
    random_texts = [
        "".join(rng.choice(FRAGMENTS) + rng.choice(separators) for _ in range(40))
        for _ in range(60)
    ]
    texts = [
        *random_texts,
        *EDGE_CASE_TEXTS * 4,
        "on and on " * 100_000,
        *["a tie here", "b tie there"] * 12,
    ]
    langs = [
        *rng.choices(["en", None, "und", "", "x y"], k=60),
        *["en"] * (len(texts) - 60),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, texts, [None] * len(texts), lang=langs), "key", "n"
    )
    expected = reference_collocations(texts, langs, 3, max_words, top)
    assert len(expected) > 60
    assert to_multiset(mine_collocations(docs, 3, max_words, top=top)) == expected


@pytest.mark.parametrize("texts", [[], [None, "", "one. one. two words"]])
def test_returns_no_rows_when_no_phrase_reaches_min_count(spark, texts):
    assert (
        mine_collocations(
            make_documents(spark, texts, lang=["en"] * len(texts)), 2
        ).count()
        == 0
    )


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_duckdb(sample_dir, load_sql("collocations"))
    assert expected.num_rows > 100
    assert_tables_equal(queries.top_collocations(spark, sample_dir).toArrow(), expected)
