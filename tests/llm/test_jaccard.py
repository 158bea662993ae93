"""Tests for the grouped prefix-filter similarity join, using brute force as a reference."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest

from paceline.llm import jaccard, queries, shingles
from paceline.llm.statements import load_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_documents,
    lower,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support.compare import assert_tables_equal, run_duckdb


def brute_force_clusters(texts, percent: int = 75, width: int = 5) -> Counter:
    shingle_sets, shingle_ids = [], {}
    for tokens in (words(lower(text)) for text in texts):
        n_shingles = max(len(tokens) - width + 1, bool(tokens))
        doc_shingles = (tuple(tokens[i : i + width]) for i in range(n_shingles))
        shingle_sets.append(
            {
                shingle_ids.setdefault(shingle, len(shingle_ids))
                for shingle in doc_shingles
            }
        )
    labels = list(range(len(texts)))
    for (id_a, set_a), (id_b, set_b) in itertools.combinations(
        enumerate(shingle_sets), 2
    ):
        overlap = len(set_a & set_b)
        if set_a and 100 * overlap >= percent * (len(set_a) + len(set_b) - overlap):
            low, high = sorted([labels[id_a], labels[id_b]])
            labels = [low if label == high else label for label in labels]
    return Counter(zip(range(len(texts)), map(len, shingle_sets), labels))


def make_near_duplicates(seed: int, n_texts: int) -> list[str]:
    """Generate chains of slightly edited copies, so many pairs are near the Jaccard threshold."""
    rng = random.Random(seed)
    texts = [words(prose((seed, cluster), rng.randint(8, 70))) for cluster in range(8)]
    while len(texts) < n_texts:
        variant = list(rng.choice(texts))
        for _ in range(rng.randint(0, 2)):
            pos = rng.choice([0, len(variant), rng.randrange(len(variant) + 1)])
            variant[pos : pos + rng.randint(0, 3)] = rng.choices(
                "pqr", k=rng.randint(0, 4)
            )
        texts.append(variant)
    rng.shuffle(texts)
    return [" ".join(text) for text in texts]


@pytest.mark.parametrize("seed, percent, width", [(1, 75, 5), (2, 50, 3), (3, 90, 1)])
def test_components_match_brute_force(spark, monkeypatch, seed, percent, width):
    monkeypatch.setattr(shingles, "CHUNK_BYTES", 8000)
    monkeypatch.setattr(jaccard, "BLOCK_GROUPS", 3)
    texts = [
        *make_near_duplicates(seed, 400),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "two words",
        "two",
    ]
    result_df = jaccard.similarity_components(
        make_documents(spark, texts), percent, width
    )
    assert to_multiset(result_df) == brute_force_clusters(texts, percent, width)


def test_components_match_brute_force_under_skew(strained_spark):
    base = prose("base", 80)
    variants = [f"{base} ending{i}" for i in range(40)]
    texts = [
        *make_near_duplicates(4, 120),
        *variants,
        *[variants[0]] * 30,
        *EDGE_CASE_TEXTS,
    ]
    assert to_multiset(
        jaccard.similarity_components(make_documents(strained_spark, texts))
    ) == brute_force_clusters(texts)


def test_threshold_is_inclusive_and_components_are_transitive(spark):
    tokens = [f"w{i}" for i in range(40)]
    # Sets of 12, 16 and 21 shingles connect at Jaccard 12/16 and 16/21; 21/29 is below threshold.
    texts = [" ".join(tokens[: n_shingles + 4]) for n_shingles in (29, 21, 16, 12)]
    result_df = jaccard.similarity_components(make_documents(spark, texts))
    assert sorted(to_multiset(result_df)) == [
        (0, 29, 0),
        (1, 21, 1),
        (2, 16, 1),
        (3, 12, 1),
    ]


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record the number of candidate pairs sent to verification in each pass."""
    counts, original_verify = [], jaccard._verified

    def verify_spy(pairs_df, *args):
        counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard, "_verified", verify_spy)
    return counts


def test_prunes_most_pairs_just_below_threshold_before_verification(spark, compared):
    rng = random.Random(0)
    base = words(prose("base", 200))
    texts = []
    for doc_id in range(1200):
        edit_positions = rng.sample(range(200), 5)
        texts.append(
            " ".join(
                f"e{doc_id}" if i in edit_positions else word
                for i, word in enumerate(base)
            )
        )
    assert to_multiset(
        jaccard.similarity_components(make_documents(spark, texts))
    ) == brute_force_clusters(texts)
    assert sum(compared) < 10 * 1200


def test_large_cluster_needs_linear_number_of_comparisons(spark, compared):
    base = words(prose("base", 150))
    passage = prose("passage", 60)
    variants = [
        " ".join([*base[: i % 150], f"e{i}", *base[i % 150 + 1 :]]) for i in range(3000)
    ]
    shared_passage_texts = [f"{passage} {prose(i, 40)}" for i in range(3000)]
    long_text = prose("long", 200_000)
    result_df = jaccard.similarity_components(
        make_documents(
            spark, [*variants, *shared_passage_texts, long_text, f"{long_text} x"]
        )
    )
    sizes = to_multiset(result_df, "component_id")
    assert sizes[0,] == 3000 and sizes[6000,] == 2 and len(sizes) == 3002
    assert sum(compared) < 5 * 3000


def test_drop_near_duplicates_keeps_one_row_per_component(strained_spark):
    first, second = prose(1), prose(2)
    rows = [(None, first), (4, f"{first} more"), (6, first), (7, second), (7, second)]
    rows += [(8, None), (9, ""), (10, ""), (None, prose(3))]
    ids, texts = zip(*rows)
    docs = with_conflicting_columns(
        make_documents(strained_spark, texts, ids), "component", "n_shingles"
    )
    deduped_df = jaccard.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert to_multiset(deduped_df, "doc_id", "text") == Counter(
        [rows[1], rows[3], *rows[5:]]
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard.similarity_components(make_documents(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_duckdb(sample_dir, load_sql("near_duplicate_components"))
    assert_tables_equal(
        queries.near_duplicate_components(spark, sample_dir).toArrow(), expected
    )
