"""Tests for quality signals, the label model and the quality filter."""

from __future__ import annotations

import math
import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from paceline.llm import quality, queries
from paceline.llm.tables import DOCUMENTS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_documents,
    prose,
    with_conflicting_columns,
    words,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_counts(text: str | None) -> tuple[int, ...]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    covered = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    return (
        len(tokens),
        len("".join(tokens)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(covered),
    )


def test_signals_match_reference_counts_on_edge_case_texts(spark):
    eight_gram = "a b c d e f g h"
    texts = [
        *EDGE_CASE_TEXTS,
        eight_gram,
        eight_gram,
        f"{eight_gram} x {eight_gram}",
        f"{eight_gram} {eight_gram.upper()}",
        "z " * 8,
        "z " * 9,
        "same\nsame \nsame\n \n \n\nsame\r",
        prose("long", 400_000),
    ]
    actual = to_multiset(
        quality.with_signals(make_documents(spark, texts)), "doc_id", *COUNT_COLUMNS
    )
    assert actual == Counter(
        (doc_id, *reference_counts(text)) for doc_id, text in enumerate(texts)
    )


def test_query_has_exact_counts_and_agrees_with_labels(spark, sample_dir, sample_docs):
    rows = {
        row.doc_id: row for row in queries.quality_verdicts(spark, sample_dir).collect()
    }
    assert len(rows) == len(sample_docs)
    for doc in sample_docs:
        row, counts = rows[doc["doc_id"]], reference_counts(doc["text"])
        assert tuple(row[name] for name in COUNT_COLUMNS) == counts
        assert row.base_failed == (counts[0] < 20 or 100 * counts[4] > 30 * counts[0])
        assert not (row.base_failed and row.kept)
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    labelled_rows = [(rows[label["doc_id"]], label["quality"]) for label in labels]
    assert (
        np.mean(
            [
                row.kept
                for row, is_good in labelled_rows
                if is_good and not row.base_failed
            ]
        )
        > 0.99
    )
    assert np.mean([row.kept for row, is_good in labelled_rows if not is_good]) < 0.05


def test_label_model_recovers_rule_accuracies_without_labels(spark):
    rng = np.random.default_rng(1)
    is_good = rng.random(30_000) < 0.7
    accuracies = [0.95, 0.9, 0.8, 0.7, 0.55]
    votes = {
        f"v{i}": np.where(is_good == (rng.random(is_good.size) < accuracy), 1, -1)
        * (rng.random(is_good.size) < 0.8)
        for i, accuracy in enumerate(accuracies)
    }
    rules = [quality.Rule(name, f"{name} < 0", f"{name} > 0") for name in votes]
    signals = spark.createDataFrame(pa.table(votes | {"good": is_good}))
    model = quality.fit_label_model(signals, rules)
    assert model.share_good == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracies, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracies, abs=0.02)

    model_accuracy = (
        signals.filter((model.posterior() >= 0.5) == signals.good).count()
        / is_good.size
    )
    passes_all_rules = np.all([vote >= 0 for vote in votes.values()], axis=0)
    assert model_accuracy > 0.94 > 0.7 > np.mean(passes_all_rules == is_good)


def test_filter_keeps_prose_and_preserves_columns_and_duplicates(spark):
    clean_texts = [prose(seed) for seed in range(30)]
    # Synthetic texts, deliberately corrupted for this test.
    corrupted_texts = [
        " ".join(f"{word}###" for word in words(prose("symbols"))),
        " ".join(f"{word.upper()}!!" for word in words(prose("shouting"))),
        " | ".join(word for word in words(prose("list")) if len(word) > 3),
        "again and again " * 30,
    ]
    texts = [
        *clean_texts,
        clean_texts[0],
        clean_texts[1],
        *corrupted_texts,
        *EDGE_CASE_TEXTS,
    ]
    ids = [
        *range(30),
        0,
        None,
        *range(100, 100 + len(corrupted_texts) + len(EDGE_CASE_TEXTS)),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, texts, ids), "n_words", "kept", "quality"
    )
    filtered_df = quality.filter_by_quality(docs)
    assert filtered_df.columns == docs.columns
    assert to_multiset(filtered_df, "doc_id", "kept") == Counter(
        (doc_id, "mine") for doc_id in ids[:32]
    )


def test_signals_overwrite_columns_with_same_name(spark):
    docs = with_conflicting_columns(make_documents(spark, ["a b"]), "N_WORDS")
    assert to_multiset(quality.with_signals(docs), "n_words", "carried") == {
        (2, "mine"): 1
    }


def test_empty_input_returns_priors_and_no_rows(spark):
    docs = make_documents(spark, [])
    assert quality.fit_label_model(
        quality.with_signals(docs)
    ).share_good == pytest.approx(0.8)
    assert quality.filter_by_quality(docs).count() == 0


def reference_posteriors(votes: list[list[int]]) -> list[float]:
    """Return each document's posterior from naive expectation-maximisation, with a prior pseudo-count of ten."""
    priors = {-1: 0.5, 1: 0.97}
    share_good, accuracies = 0.8, {
        label: [prior] * len(votes[0]) for label, prior in priors.items()
    }

    def likelihood(doc_votes: list[int], label: int) -> float:
        non_abstaining = (
            (vote, accuracy)
            for vote, accuracy in zip(doc_votes, accuracies[label])
            if vote
        )
        return math.prod(
            accuracy if vote == label else 1 - accuracy
            for vote, accuracy in non_abstaining
        )

    for _ in range(150):
        joint = [
            (
                share_good * likelihood(doc_votes, 1),
                (1 - share_good) * likelihood(doc_votes, -1),
            )
            for doc_votes in votes
        ]
        posteriors = [p_good / (p_good + p_bad) for p_good, p_bad in joint]
        share_good = (sum(posteriors) + 8) / (len(votes) + 10)
        for label, responsibilities in (
            (1, posteriors),
            (-1, [1 - posterior for posterior in posteriors]),
        ):
            accuracies[label] = [
                (
                    np.dot(responsibilities, np.equal(rule_votes, label))
                    + 10 * priors[label]
                )
                / (
                    sum(
                        weight
                        for weight, vote in zip(responsibilities, rule_votes)
                        if vote
                    )
                    + 10
                )
                for rule_votes in zip(*votes)
            ]
    return posteriors


def test_verdicts_match_reference_expectation_maximisation(spark, sample_dir):
    signals = quality.with_signals(DOCUMENTS.load(spark, sample_dir)).toArrow()
    vote_exprs = ", ".join(
        f"if({rule.bad_if}, -1, if({rule.good_if}, 1, 0))" for rule in quality.RULES
    )
    votes = duckdb.from_arrow(signals).order("doc_id").project(vote_exprs).fetchall()
    rows = queries.quality_verdicts(spark, sample_dir).sort("doc_id").collect()
    expected = reference_posteriors(votes)
    assert [row.quality for row in rows] == pytest.approx(expected, abs=1e-4)
    assert [row.kept for row in rows] == [
        posterior >= 0.5 and not row.base_failed
        for posterior, row in zip(expected, rows)
    ]
