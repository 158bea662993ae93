"""Tests for per-source targets and Pareto order sampling."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from paceline.llm import mixing, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_documents,
    spark_hash,
    with_conflicting_columns,
    words,
)


def reference_targets(sizes: Counter, budget: float = 1.5, max_copies: int = 2) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    capped: dict = {}
    while True:
        remaining = budget * sizes.total() - sum(capped.values())
        shares = {source: weights[source] for source in sizes if source not in capped}
        targets = {
            source: remaining * share / sum(shares.values())
            for source, share in shares.items()
        }
        newly_capped = {
            source: max_copies * sizes[source]
            for source in targets
            if targets[source] > max_copies * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def assert_near_targets(rows, texts: dict) -> None:
    by_source, sizes = defaultdict(list), Counter()
    for row in rows:
        assert row.size == len(words(texts[row.doc_id])) and 0 <= row.copies <= 2
        by_source[row.source].append(row)
        sizes[row.source] += row.size
    for source, target in reference_targets(sizes).items():
        source_rows = by_source[source]
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert [row.target for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        sampled_size = sum(row.size * row.copies for row in source_rows)
        assert (
            abs(sampled_size - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )


def test_query_meets_each_target_within_half_a_document(spark, sample_dir, sample_docs):
    rows = queries.source_mix(spark, sample_dir).collect()
    assert len(rows) == len(sample_docs) and all(
        row.taken == row.size * row.copies for row in rows
    )
    assert_near_targets(rows, {doc["doc_id"]: doc["text"] for doc in sample_docs})


def test_handles_edge_case_sources_and_texts_without_broadcast(strained_spark):
    source_names = [None, "", "B", "a", "é", "￮", "😀"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("w " * (1 + i % 9 * (i % 7) ** 2) for i in range(140)),
        None,
    ]
    sources = [*(source_names[i % 7] for i in range(len(texts) - 1)), "wordless"]
    docs = with_conflicting_columns(
        make_documents(strained_spark, texts, source=sources), "size", "rank", "origin"
    )
    rows = mixing.plan_mix(docs, (3, 1, 2), budget=1.5).collect()
    assert len(rows) == len(texts) and {row.rank for row in rows} == {"mine"}
    assert_near_targets(rows, dict(enumerate(texts)))


def test_sample_follows_inclusion_probabilities_and_is_deterministic_per_seed(spark):
    docs = make_documents(spark, ["w", "w w w w"] * 4000, source=["s"] * 8000)

    def sample_doc_ids(df, seed: int) -> set[int]:
        plan = mixing.plan_mix(df, [1], budget=0.68, length_preference=1, seed=seed)
        return {row.doc_id for row in plan.filter("copies = 1").collect()}

    sample = sample_doc_ids(docs, 0)
    # Inclusion probabilities of 0.2 and 0.8 select (0.2 * 1 + 0.8 * 4) / 5 = 0.68 of the words.
    inclusion_rates = np.bincount([doc_id % 2 for doc_id in sample]) / 4000
    assert inclusion_rates == pytest.approx([0.2, 0.8], abs=0.02)
    assert sample_doc_ids(docs.repartition(7), 0) == sample != sample_doc_ids(docs, 1)


def test_mix_upsamples_rows_by_named_source_weights(spark):
    rows = [(1, "a b", "up"), (1, "a b", "up"), (None, "c d", "up"), (2, "", "up")]
    rows += [(3, "e f g h i j", None), (4, "k l m n o p", "unlisted")]
    ids, texts, sources = zip(*rows)
    docs = with_conflicting_columns(
        make_documents(spark, texts, ids, source=sources), "copies", "target"
    )
    mixed_df = mixing.mix_documents(docs, {"up": 2, None: 1})
    assert mixed_df.columns == docs.columns
    assert to_multiset(mixed_df, "doc_id", "copies") == {
        (1, "mine"): 4,
        (None, "mine"): 2,
        (3, "mine"): 1,
    }


def test_budget_above_all_caps_selects_max_copies(spark):
    docs = make_documents(spark, ["a", "b c"], source=["x", "y"])
    assert to_multiset(mixing.plan_mix(docs, [1], budget=9), "target", "copies") == {
        (2, 2): 1,
        (4, 2): 1,
    }


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_input_and_empty_texts(spark, texts):
    plan = mixing.plan_mix(make_documents(spark, texts, source=["s"] * len(texts)), [1])
    assert to_multiset(plan, "target", "copies") == Counter([(0, 0)] * len(texts))


def test_sample_matches_reference_pareto_sampling(spark):
    sizes = np.random.default_rng(2).integers(1, 200, 300).tolist()
    texts = ["w " * size for size in sizes]
    sources = ["abc"[i % 3] for i in range(300)]
    ids_by_source = {source: range(i, 300, 3) for i, source in enumerate("abc")}
    totals = Counter(
        {
            source: sum(sizes[i] for i in ids_by_source[source])
            for source in ids_by_source
        }
    )
    expected = Counter()
    for source, target in reference_targets(totals).items():
        base_copies, remaining = divmod(target, totals[source])
        scale = remaining / sum(
            math.ceil(sizes[i] ** 0.25 * sizes[i]) for i in ids_by_source[source]
        )
        odds_ratios = {}
        for i in ids_by_source[source]:
            row_hash = spark_hash(i.to_bytes(8, "little"), bytes(4), texts[i].encode())
            uniform = (
                spark_hash(row_hash.to_bytes(8, "little", signed=True), bytes(4))
                / 2**64
                % 1
            )
            inclusion_prob = min(scale * sizes[i] ** 0.25, 1)
            odds_ratios[i] = (
                uniform
                / (1 - uniform)
                * (1 - inclusion_prob)
                / (inclusion_prob or math.nan)
            )
        for i in sorted(odds_ratios, key=odds_ratios.get):
            expected[i, base_copies + (sizes[i] / 2 < remaining)] += 1
            remaining -= sizes[i]
    plan = mixing.plan_mix(
        make_documents(spark, texts, source=sources), (3, 1, 2), budget=1.5
    )
    assert to_multiset(plan, "doc_id", "copies") == expected
