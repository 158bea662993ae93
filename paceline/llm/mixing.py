"""Mix sources to target weights using Pareto order sampling.

Each source gets a target word count and is replicated in full as many times as fit within it. The
remainder is a weighted sample without replacement: documents are ranked by random odds divided by
their inclusion odds (Rosén, "On sampling with probability proportional to size", 1997), and the
sample is cut off where its word count is closest to the target.

Sources are never collected to the driver, so they can be as numerous as web hosts. If there are too
many to broadcast, the join is salted to spread each large source over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.functions.sql import case_when, literal, literal_list
from paceline.llm.frames import (
    wrap_rows,
    max_broadcast_rows,
    with_global_position,
    unwrap_rows,
    row_key,
)
from paceline.llm.words import compute_text_metrics
from paceline.operators.frames import with_columns, aggregate_by
from paceline.operators.skew import Total, plan_salting, spread_join
from paceline.sources.scratch import materialize_and_count, materialize

Weights = Mapping[str | None, float] | Sequence[float]

# Histogram bins used to locate each source's sample cutoff, so only the cutoff bin needs sorting.
_RANK_BINS = 1 << 14
_CUMULATIVE_WORDS = Total("sum", "size")


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 2,
    length_preference: float = 0.25,
    seed: int = 0,
) -> DataFrame:
    """Add ``size`` (in words), ``source_size``, ``target`` and ``copies`` to each document.

    Each source's sampled word count is within half a document of its target. The result depends
    only on the rows and the seed, not on row order or partitioning. Texts are not shuffled unless
    there are too many sources to broadcast.

    A null source is treated as a separate source. Null or empty texts have size 0 and get no
    copies, and long texts are never truncated. Rows with the same ``doc_id``, ``text`` and
    ``source`` are sampled as one document of their combined size, and a null id is treated like any
    other id. Empty input gives an empty result. Existing columns with the same names as the added
    ones are overwritten.

    Args:
        docs: rows with ``doc_id``, ``text`` and ``source``, scanned twice.
        weights: a mapping from source to weight, where unlisted sources get 0; or a sequence that
            is cycled over the sources in code point order, nulls last.
        budget: the size of the mix, as a multiple of the total input size.
        max_copies: the maximum number of copies per document. Any shortfall from a capped source
            is redistributed among the others by weight.
        length_preference: inclusion probability is proportional to document size to this power.
        seed: the random seed for sampling.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(weight_values) < 0 or budget < 0 or max_copies < 1:
        raise ValueError(
            "give weights and a budget that are not negative, and max_copies above 0"
        )
    sized_docs = wrap_rows(
        docs,
        compute_text_metrics(F.col("text"), _count_words, "size bigint"),
        # A struct makes the join key null-safe: unlike plain columns, null fields compare equal.
        origin=F.expr("struct(source IS NULL AS unnamed, string(source) AS source)"),
        draw=F.xxhash64(row_key(), F.lit(seed)),
    )
    sized_docs = with_columns(
        sized_docs,
        appeal=f"pow(greatest(size, 1), {literal(float(length_preference))})",
    )
    doc_stats = materialize(sized_docs.drop("carried"))
    sources = aggregate_by(
        doc_stats,
        ["origin"],
        source_size="sum(size)",
        appeal_sum="sum(bigint(ceil(appeal * size)))",
    )
    sources = _with_targets(_with_weights(sources, weights), budget, max_copies)
    sources = with_columns(
        sources, certain="bigint(coalesce(try_divide(target, source_size), 0))"
    )
    sources, n_sources = materialize_and_count(
        with_columns(sources, remainder="target - certain * source_size")
    )
    join_on_source = _choose_source_join(doc_stats, n_sources)
    ranked = _with_rank(join_on_source(doc_stats, sources)).filter(
        "size > 0 AND rank IS NOT NULL"
    )
    cutoff_bins = materialize(_find_cutoff_bins(ranked))
    cutoff_ranks = _find_cutoff_ranks(
        join_on_source(ranked, cutoff_bins).filter("bin = edge")
    )
    cutoffs = materialize(
        sources.join(cutoff_bins, "origin", "left").join(cutoff_ranks, "origin", "left")
    )
    is_sampled = f"bin < coalesce(edge, {_RANK_BINS + 1}) OR rank <= last_drawn"
    copies_expr = f"IF(size = 0, 0, certain + IF({is_sampled}, 1, 0))"
    planned = with_columns(
        _with_rank(join_on_source(sized_docs, cutoffs)), copies=copies_expr
    )
    return unwrap_rows(planned, "size", "source_size", "target", "copies")


def mix_documents(docs: DataFrame, weights: Weights, **options: float) -> DataFrame:
    """Repeat each row, unchanged, by the number of copies that :func:`plan_mix` assigns it."""
    input_columns = {name: F.col(name) for name in ("doc_id", "text", "source")}
    planned = plan_mix(wrap_rows(docs, **input_columns), weights, **options)
    return unwrap_rows(
        planned.selectExpr("carried", "explode(array_repeat(0, int(copies)))")
    )


def _choose_source_join(
    doc_stats: DataFrame, n_sources: int
) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Choose a broadcast or salted join from documents to a table that is unique by source."""
    if n_sources < max_broadcast_rows(doc_stats):
        return lambda df, per_source: df.join(F.broadcast(per_source), "origin")
    salting_plan = plan_salting(doc_stats, ["origin"], "draw")
    return lambda df, per_source: spread_join(df, per_source, ["origin"], salting_plan)


def _count_words(texts: pa.Array) -> dict[str, np.ndarray]:
    trimmed = pc.ascii_trim_whitespace(texts.fill_null(""))
    word_counts = pc.list_value_length(pc.ascii_split_whitespace(trimmed)).cast(
        pa.int64()
    )
    return {"size": pc.if_else(pc.equal(trimmed, ""), 0, word_counts).to_numpy()}


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = [
            (f"origin.source <=> {literal(name)}", literal(float(weight)))
            for name, weight in weights.items()
        ]
        return with_columns(materialize(sources), weight=case_when(cases, "0"))
    weights_array = f"array({literal_list(map(float, weights))})"
    return with_columns(
        with_global_position(sources, "origin")[0],
        weight=f"{weights_array}[position % {len(weights)}]",
    )


def _with_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Add each source's ``target`` by water-filling until the budget is met or all are capped."""
    capacity = f"{max_copies} * source_size"
    words_per_weight, n_capped = 0.0, None
    while True:
        is_capped = f"weight > 0 AND weight * {literal(words_per_weight)} >= {capacity}"
        totals = sources.selectExpr(
            f"count_if({is_capped}) AS n_full",
            f"sum(IF({is_capped}, {capacity}, 0)) AS spent",
            f"sum(IF({is_capped}, 0, CAST(weight AS decimal(38, 18)))) AS open_weight",
            "sum(source_size) AS size",
        ).first()
        if totals.n_full == n_capped or not totals.open_weight:
            return with_columns(
                sources,
                target=f"least(weight * {literal(words_per_weight)}, double({capacity}))",
            )
        n_capped = totals.n_full
        words_per_weight = max(
            words_per_weight,
            (budget * totals.size - totals.spent) / float(totals.open_weight),
        )


def _with_rank(df: DataFrame) -> DataFrame:
    """Add the Pareto ``rank`` and its histogram ``bin``.

    The lowest ranks are sampled first. Documents with inclusion probability 1 have rank odds of 0.
    """
    with_probabilities = with_columns(
        df,
        uniform="(shiftrightunsigned(draw, 12) + 0.5D) / pow(2, 52)",
        inclusion="least(1, coalesce(try_divide(remainder * appeal, appeal_sum), 0))",
    )
    odds_ratio = "uniform / (1 - uniform) * (1 - inclusion) / inclusion"
    ranked = with_columns(
        with_probabilities,
        rank=f"IF(inclusion > 0, struct({odds_ratio} AS odds, draw), NULL)",
    )
    return with_columns(
        ranked, bin=f"floor({_RANK_BINS} - {_RANK_BINS} / (1 + rank.odds))"
    )


def _find_cutoff_bins(ranked: DataFrame) -> DataFrame:
    """Find each source's first bin not sampled in full, and the word budget (``room``) left."""
    bins = aggregate_by(ranked, ["origin", "remainder", "bin"], size="sum(size)")
    with_budget = with_columns(
        bins, room=f"remainder - {_CUMULATIVE_WORDS.over(['origin'], ['bin'])}"
    )
    return with_budget.filter("room >= 0 AND room < size").selectExpr(
        "origin", "bin AS edge", "room"
    )


def _find_cutoff_ranks(cutoff_bin_docs: DataFrame) -> DataFrame:
    """Find the rank at which each source's sample is closest to its target."""
    rank_sizes = aggregate_by(
        cutoff_bin_docs, ["origin", "room", "rank"], size="sum(size)"
    )
    cumulative = with_columns(
        rank_sizes, before=_CUMULATIVE_WORDS.over(["origin"], ["rank"])
    )
    return aggregate_by(
        cumulative.filter("before + size / 2 < room"),
        ["origin"],
        last_drawn="max(rank)",
    )
