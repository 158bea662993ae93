"""Tests for the corpus pipeline, per stage and end to end."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from paceline.llm.tables import DOCUMENTS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    prose,
    with_conflicting_columns,
)

STAGES = dict(corpus_pipeline.STAGES)
EDGE_CASE_ROWS = [
    *((doc_id, text, None, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
    *[(20, prose(1), "en", "a", 1)] * 2,
    (None, prose(2), "en", "a", 1),
    (21, prose(3, 100_000), "en", "b", 1),
]
EDGE_CASE_IDS = [row[0] for row in EDGE_CASE_ROWS]
# Expected output ids per stage for the edge-case rows. Small sources are capped at two copies.
EDGE_CASE_RESULTS = {
    "quality_rules": [20, 20, None, 21],
    "line_dedup": EDGE_CASE_IDS,
    "ngram_jaccard_join": set(EDGE_CASE_IDS),
    "source_mixing": [*EDGE_CASE_IDS[4:-1] * 2, 21],
    "packing": EDGE_CASE_IDS,
}


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows_and_conflicting_columns(spark, name):
    docs = with_conflicting_columns(
        spark.createDataFrame(EDGE_CASE_ROWS, DOCUMENTS.ddl), "size", "kept", "n_lines"
    )
    result = STAGES[name](spark, docs, "unused")
    if name == "packing":
        result = result.filter("start = 0")
    else:
        assert result.dtypes == list(DOCUMENTS.columns.items())
    assert to_multiset(result, "doc_id") == Counter(
        (doc_id,) for doc_id in EDGE_CASE_RESULTS[name]
    )


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_empty_input(spark, name):
    assert STAGES[name](spark, DOCUMENTS.empty(spark), "unused").count() == 0


def test_line_dedup_drops_boilerplate_only_documents_except_first(spark):
    texts = [*["Menu\n "] * 9, "menu\nown text", " "]
    rows = [(doc_id, text, "en", "a", 99) for doc_id, text in enumerate(texts)]
    deduped_df = STAGES["line_dedup"](
        spark, spark.createDataFrame(rows, DOCUMENTS.ddl), "unused"
    )
    assert to_multiset(deduped_df, "text", "n_chars") == {
        ("Menu\n ", 6): 1,
        ("own text", 8): 1,
        (" ", 1): 1,
    }


def test_packed_sequences_reflect_every_stage(spark, tmp_path, tokenizer):
    clean_texts = {doc_id: prose(doc_id, 100) for doc_id in range(30)}
    texts = {
        doc_id: f"{text}\nAll rights reserved" for doc_id, text in clean_texts.items()
    }
    # A too-short text, a deliberately corrupted one, an exact duplicate and a near duplicate.
    texts |= {
        40: "hi",
        41: prose(41).replace(" ", "### "),
        42: clean_texts[2],
        43: f"{clean_texts[1]} extra",
    }
    texts |= dict.fromkeys(range(50, 62), clean_texts[3])
    # Line deduplication keeps the boilerplate line only in the first document.
    clean_texts[0] = texts[0] = f"{prose(0, 97)}\nAll rights reserved"
    rows = [
        (doc_id, text, "en", "abc"[doc_id % 3], len(text))
        for doc_id, text in texts.items()
    ]
    spark.createDataFrame(rows, DOCUMENTS.ddl).write.parquet(
        DOCUMENTS.path_in(str(tmp_path))
    )

    token_ids_by_row: dict[tuple[int, int], list[int]] = {}
    for chunk in corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect():
        token_ids = np.frombuffer(chunk.ids, "<u4").tolist()
        token_ids_by_row.setdefault((chunk.doc_id, chunk.row_id), []).extend(token_ids)
    for (doc_id, _), token_ids in token_ids_by_row.items():
        assert (
            token_ids[-1] == 1
            and tokenizer.decode(token_ids[:-1]) == clean_texts[doc_id]
        )
    # The first source is capped at 2,000 of the 4,500-word budget; the others split the rest 1:2.
    assert Counter(doc_id % 3 for doc_id, _ in token_ids_by_row) == {0: 20, 1: 8, 2: 17}
