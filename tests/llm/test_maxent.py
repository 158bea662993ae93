"""Tests for the maximum-entropy language model."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from paceline.llm import maxent, queries, weights
from paceline.llm.arrays import mix_hash64
from paceline.llm.weights import WeightMatrix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    lower,
    prose,
    spark_hash,
    with_conflicting_columns,
    words,
)
from tests.support.plans import explain_plan

SMALL_MODEL_PARAMS = {"n_classes": 4, "hash_rows": 4096}


def tokenize(text: str | None) -> list[str]:
    return [*words(lower(text)), ""]


def assert_unigram_metrics(
    row, text: str | None, counts: Counter, total: float
) -> None:
    tokens = tokenize(text)
    assert (row.n_tokens, row.n_known) == (
        len(tokens),
        sum(token in counts for token in tokens),
    )
    expected = sum(math.log10((counts[token] + 0.5) / total) for token in tokens)
    assert row.base_score == pytest.approx(expected, rel=1e-9)
    assert -math.inf < row.score < 0


def smoothed_total(counts: Counter) -> float:
    return counts.total() + 0.5 * (len(counts) + 1)


def test_query_has_exact_counts_and_beats_unigram_on_held_out_text(
    spark, sample_dir, sample_docs
):
    texts = {doc["doc_id"]: doc["text"] for doc in sample_docs}
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1}
    counts = Counter(
        token for doc_id in texts.keys() - held_out for token in tokenize(texts[doc_id])
    )
    rows = queries.language_model_scores(spark, sample_dir).collect()
    total = smoothed_total(counts)
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    assert {row.train_tokens for row in rows} == {counts.total()}
    for row in rows:
        assert row.held_out == (row.doc_id in held_out)
        assert_unigram_metrics(row, texts[row.doc_id], counts, total)
    test_rows = [row for row in rows if row.held_out]
    gain = sum(row.score - row.base_score for row in test_rows) / sum(
        row.n_tokens for row in test_rows
    )
    assert gain > 0.1


@pytest.mark.parametrize("most_head_words", [1, 50])
def test_scores_edge_case_rows_and_words_outside_broadcast_vocabulary(
    strained_spark, most_head_words
):
    train_texts = [*EDGE_CASE_TEXTS, *map(prose, range(10)), prose(0)]
    docs = with_conflicting_columns(
        make_documents(strained_spark, train_texts), "step", "chunk", "word", "n"
    )
    model = maxent.train_language_model(
        docs, most_head_words=most_head_words, n_steps=2, **SMALL_MODEL_PARAMS
    )
    assert len(model.lexicon.head) <= most_head_words
    texts = dict(enumerate([*EDGE_CASE_TEXTS, prose("long", 100_000)])) | {
        None: "ONE new one"
    }
    ids = [*texts, None, 4]
    docs = make_documents(strained_spark, [texts[doc_id] for doc_id in ids], ids)
    rows = maxent.score_documents(
        with_conflicting_columns(docs, "score", "row", "word"), model
    ).collect()
    assert Counter(row.doc_id for row in rows) == Counter(ids)
    counts = Counter(token for text in train_texts for token in tokenize(text))
    for row in rows:
        assert_unigram_metrics(row, texts[row.doc_id], counts, smoothed_total(counts))


def test_text_probabilities_sum_to_one(spark):
    train_texts = ["", "", "", "a", "a", "b", "a b"] * 30
    model = maxent.train_language_model(
        make_documents(spark, train_texts), **SMALL_MODEL_PARAMS
    )
    texts, longest = [""], [""]
    for _ in range(8):
        longest = [
            f"{text} {word}" for text in longest for word in ("a", "b", "unknown")
        ]
        texts += longest
    scores = maxent.score_documents(make_documents(spark, texts), model)
    assert scores.selectExpr("sum(pow(10, score))").first()[0] == pytest.approx(
        1, abs=1e-4
    )


def test_skip_gram_features_learn_dependencies_that_bigrams_miss(spark):
    def make_periodic_text(seed: int) -> str:
        """Return text where each word repeats the one three back and is independent of adjacent words."""
        return " ".join(random.Random(seed).choices("abcdefgh", k=3) * 10)

    train_df = make_documents(spark, list(map(make_periodic_text, range(600))))
    test_df = make_documents(spark, list(map(make_periodic_text, range(600, 700))))

    def compute_gain(contexts) -> float:
        model = maxent.train_language_model(train_df, contexts, **SMALL_MODEL_PARAMS)
        scores = maxent.score_documents(test_df, model)
        return scores.selectExpr("sum(score - base_score) / sum(n_tokens)").first()[0]

    assert compute_gain([(1,)]) < 0.02 < 0.3 < compute_gain([(3,)])


def read_model_gains(model: maxent.LanguageModel) -> np.ndarray:
    segments = model.weights.segments.sort("segment").collect()
    return np.exp(np.frombuffer(b"".join(row.first for row in segments), np.float32))


def test_weights_are_independent_of_partitioning_up_to_rounding(spark):
    docs = make_documents(spark, list(map(prose, range(60))))
    first, second = (
        maxent.train_language_model(
            docs.repartition(n), n_classes=2, hash_rows=8, n_steps=2
        )
        for n in (1, 5)
    )
    assert read_model_gains(first) == pytest.approx(read_model_gains(second), rel=1e-4)


def reference_scores(
    texts: list[str], width: int, n_rows: int, n_steps: int
) -> list[float]:
    """Train a naive, token-by-token reference model on the texts and return their scores."""
    counts = Counter(token for text in texts for token in tokenize(text))
    signed_hashes = {word: xxhash.xxh3_64_intdigest(word) ^ 1 << 63 for word in counts}
    ranked = sorted(counts, key=lambda word: (-counts[word], signed_hashes[word]))
    n_dedicated = (width**2 - 1) * 3 // 4
    slots = {}
    symbols = {}
    slot_counts = np.append(np.zeros(width**2 - 1), 0.5)
    for rank, word in enumerate(ranked):
        suffix_hash = xxhash.xxh3_64_intdigest(word[-2:]) % 1024
        slots[word] = (
            rank
            if rank < n_dedicated
            else n_dedicated + suffix_hash % (width**2 - 1 - n_dedicated)
        )
        symbols[word] = mix_hash64(
            np.array([1024 + rank if counts[word] >= 256 else suffix_hash])
        ).item()
        slot_counts[slots[word]] += counts[word] + 0.5
    counts_by_class, weights = slot_counts.reshape(width, width), np.zeros(
        (2, 4, n_rows, width)
    )

    def iter_predictions(text: str):
        """Yield the features, observed outcome and outcome probabilities for each token and factor."""
        history = [0, 0, 0]
        for word in tokenize(text):
            contexts = (
                history[-1],
                3 * history[-1] + history[-2],
                history[-2],
                history[-3],
            )
            hashed = np.array([context % 2**32 for context in contexts])
            word_class, index_in_class = divmod(slots[word], width)
            for factor, rows, outcome, prior in (
                (0, hashed, word_class, counts_by_class.sum(axis=1)),
                (1, hashed + word_class, index_in_class, counts_by_class[word_class]),
            ):
                features = factor, range(4), rows % n_rows
                unnormalised = prior * np.exp(weights[features].sum(axis=0))
                yield features, outcome, unnormalised / unnormalised.sum()
            history.append(symbols[word])

    curvature = 4
    for step in range(n_steps):
        observed, expected = np.zeros((2, *weights.shape))
        for doc_id, text in enumerate(texts):
            if (
                spark_hash(doc_id.to_bytes(8, "little"), bytes(4), text.encode())
                % n_steps
                == step
            ):
                for features, outcome, probs in iter_predictions(text):
                    observed[*features, outcome] += 1
                    expected[features] += probs
        curvature += (observed + expected) / 2
        weights += 0.5 * (observed - expected) / curvature
    return [
        sum(math.log10(probs[outcome]) for _, outcome, probs in iter_predictions(text))
        + sum(
            math.log10((counts[word] + 0.5) / slot_counts[slots[word]])
            for word in tokenize(text)
        )
        for text in texts
    ]


@pytest.mark.parametrize(
    "which_spark", ["spark", "strained_spark"], ids=["broadcast", "joined"]
)
def test_scores_match_reference_model(request, which_spark):
    texts = [f"{prose(i, 30)} {'over and over ' * 4}" for i in range(45)]
    docs = make_documents(request.getfixturevalue(which_spark), texts)
    model = maxent.train_language_model(docs, n_classes=4, hash_rows=1500, n_steps=3)
    scores = [
        row.score
        for row in maxent.score_documents(docs, model).sort("doc_id").collect()
    ]
    assert scores == pytest.approx(reference_scores(texts, 4, 1500, 3), rel=1e-4)


def test_large_weight_matrix_is_loaded_in_column_batches(strained_spark, monkeypatch):
    monkeypatch.setattr(weights, "_PLANE_CELLS", 4 * 6000)
    texts = [f"{prose(i, 30)} {'over and over ' * 4}" for i in range(45)]
    docs = make_documents(strained_spark, texts)
    model = maxent.train_language_model(docs, n_classes=6, hash_rows=1500, n_steps=2)
    scores = [
        row.score
        for row in maxent.score_documents(docs, model).sort("doc_id").collect()
    ]
    assert scores == pytest.approx(reference_scores(texts, 6, 1500, 2), rel=1e-4)

    def iter_shapes(view):
        for _, gains in view.sweep(0, np.array([0, 7, 5999])):
            yield pa.record_batch({"shape": [gains.shape]})

    shapes_df = model.weights.apply(
        strained_spark.range(0, 1, 1, 1), iter_shapes, "shape array<bigint>"
    )
    assert [row.shape for row in shapes_df.collect()] == [[3, 4], [3, 2]]


def test_hash_rows_and_training_steps_scale_with_corpus_size(spark, monkeypatch):
    step_dfs = []
    monkeypatch.setattr(
        WeightMatrix,
        "stepped",
        lambda matrix, step_df, *_: step_dfs.append(step_df) or matrix,
    )
    docs = spark.range(34_000).selectExpr("id AS doc_id", "repeat('a ', 1023) AS text")
    assert maxent.train_language_model(docs).features.hash_rows == 17_000
    assert len(step_dfs) == 6
    assert all(
        "PartitionFilters: [isnotnull(step" in explain_plan(step_df, "formatted")
        for step_df in step_dfs
    )


def test_handles_empty_training_and_scoring_input(spark):
    model = maxent.train_language_model(
        make_documents(spark, []), n_steps=1, **SMALL_MODEL_PARAMS
    )
    assert maxent.score_documents(make_documents(spark, []), model).count() == 0
    (row,) = maxent.score_documents(make_documents(spark, ["a b"]), model).collect()
    assert (model.train_tokens, *row) == (0, 0, 3, 0, 0.0, 0.0)
