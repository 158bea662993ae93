"""Collocation mining: find phrases whose words rarely occur apart."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.llm.frames import broadcast_if_small, with_global_position
from paceline.llm.phrases import PhraseCounts, count_phrases
from paceline.operators.frames import with_columns, aggregate_by
from paceline.sources.scratch import materialize

SCORE_SCALE = 1_000_000


def mine_collocations(
    docs: DataFrame,
    min_count: int = 30,
    max_words: int = 4,
    absorbed_percent: int = 80,
    top: int = 2000,
) -> DataFrame:
    """Return the top-scoring phrases per ``lang``, with their ``rank``, counts and ``score``.

    Text is lowercased (A-Z only), split into segments on ``.,;:!?`` and line breaks, then split into
    words on spaces and tabs. ``a`` is the phrase's occurrence count within segments, including
    overlaps, and ``n`` is the language's total word count. The score is the minimum Dice coefficient
    over all two-way splits of the phrase, in millionths and rounded down. ``l`` and ``r`` are the
    counts of that split's left and right parts; ties go to the earliest split. Phrases are ranked
    by score, then ``a``, then byte order. All counts are exact.

    Null or empty text contributes no words, long text is not truncated, and duplicate rows are
    counted each time. A null ``lang`` defaults to ``und``. Empty input yields empty output. Other
    columns are ignored.

    Args:
        docs: DataFrame with ``text`` and ``lang`` columns. It is scanned twice.
        min_count: minimum number of occurrences of a phrase.
        max_words: maximum number of words per phrase; must be at least 2.
        absorbed_percent: a phrase is dropped if a longer phrase containing it accounts for at
            least this percentage of its occurrences.
        top: number of phrases to return per language.
    """
    if max_words < 2 or min(min_count, top) < 1:
        raise ValueError(
            "max_words must be at least 2, and min_count and top at least 1"
        )
    texts = docs.selectExpr(
        "coalesce(string(lang), 'und') AS lang", "coalesce(string(text), '') AS text"
    )
    counts = count_phrases(texts, min_count, max_words)
    candidates = _build_candidates(counts)
    dice_expr = f"({2 * SCORE_SCALE} * {_widen_count('a')}) DIV ({_widen_count('l')} + rests[cut])"
    splits_expr = f"transform(firsts, (l, cut) -> struct({dice_expr} AS score, cut, l, rests[cut] AS r))"
    scored = with_columns(
        _drop_subsumed_phrases(candidates, absorbed_percent),
        weakest=f"array_min({splits_expr})",
    )
    # A single global sort ranks all languages, even when the data is skewed toward one of them.
    sort_keys = ("lang", F.desc("score"), F.desc("a"), "phrase")
    ranked, _ = with_global_position(
        materialize(scored.select("lang", "phrase", "a", "weakest.*")), *sort_keys
    )
    lang_stats = aggregate_by(ranked, ["lang"], first="min(position)").join(
        counts.totals, "lang"
    )
    ranked_by_lang = with_columns(
        ranked.join(broadcast_if_small(lang_stats), "lang"), rank="position - first + 1"
    )
    columns = ("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    return ranked_by_lang.filter(f"rank <= {top}").select(*columns)


def _build_candidates(counts: PhraseCounts) -> DataFrame:
    """Return the frequent phrases with the left and right counts of every two-way split.

    Left counts (``firsts``) come from the phrase's prefix, right counts (``rests``) from its suffix.
    """
    ngrams = counts.words.selectExpr(
        *("id", "0L AS prefix_id", "0L AS suffix_id", "id AS word_id", "1 AS size"),
        *("lang", "word AS phrase", "n AS a"),
        "CAST(array() AS array<bigint>) AS firsts",
        "CAST(array() AS array<bigint>) AS rests",
    )
    ngram_dfs = []
    for ngram_counts in counts.longer:
        prefixes = ngrams.selectExpr(
            "id AS prefix_id",
            "suffix_id AS middle_id",
            "struct(size, lang, phrase, a, firsts) AS p",
        )
        suffixes = ngrams.selectExpr(
            "prefix_id AS middle_id",
            "word_id",
            "struct(id, substring_index(phrase, ' ', -1) AS word, a, rests) AS s",
        )
        joined = ngram_counts.join(prefixes, "prefix_id").join(
            suffixes, ["middle_id", "word_id"]
        )
        ngrams = materialize(
            joined.selectExpr(
                *(
                    "id",
                    "prefix_id",
                    "s.id AS suffix_id",
                    "word_id",
                    "p.size + 1 AS size",
                ),
                *("p.lang", "concat(p.phrase, ' ', s.word) AS phrase", "n AS a"),
                "array_append(p.firsts, p.a) AS firsts",
                "array_prepend(s.rests, s.a) AS rests",
            )
        )
        ngram_dfs.append(ngrams)
    return reduce(DataFrame.union, ngram_dfs)


def _drop_subsumed_phrases(candidates: DataFrame, threshold_percent: int) -> DataFrame:
    """Drop phrases for which a longer phrase accounts for ``threshold_percent`` of occurrences.

    Counts never increase with phrase length, so checking one-word extensions is sufficient.
    """
    subphrases = candidates.selectExpr(
        "a",
        "size - 1 AS size",
        "stack(2, prefix_id, element_at(firsts, -1), suffix_id, rests[0]) AS (id, part_count)",
    )
    subsumed = subphrases.filter(
        f"100 * {_widen_count('a')} >= {threshold_percent} * {_widen_count('part_count')}"
    )
    return candidates.join(subsumed, ["size", "id"], "left_anti")


def _widen_count(count_expr: str) -> str:
    """Return SQL that casts a count to a decimal so that multiplication cannot overflow."""
    return f"CAST({count_expr} AS DECIMAL(20, 0))"
