"""Exact Jaccard similarity self-join on word shingles, using grouped prefix filtering.

Two sets can only be similar if their prefixes (their rarest shingles) overlap. Sets with the same
prefix and size get the same result from every filter, so they are collapsed into a group. Pairs of
groups are filtered first, then expanded to their members and verified (Bouros, Ge and Mamoulis,
"Spatio-textual similarity joins", 2012).

The output is the connected components, so pairs that are already connected skip verification. This
keeps the cost linear for very large clusters of near-duplicates: the first pass compares each group
with one pivot per prefix bundle, and an exhaustive second pass covers all pairs of groups that are
still disconnected. A large cluster is a hot key in every join here (by bundle, pivot, group or
component), so those keys are counted first and salted to spread their rows across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.llm.frames import broadcast_if_small, wrap_rows, unwrap_rows, row_key
from paceline.llm.shingles import SKETCH_WORDS, build_shingle_profiles
from paceline.operators.frames import with_columns, aggregate_by
from paceline.operators.graphs import link_to_roots
from paceline.operators.skew import (
    SaltingPlan,
    plan_salting,
    get_slice_rows,
    spread_join,
)
from paceline.sources.scratch import materialize_and_count, materialize

# Approximate number of groups per block when comparing groups that share a bundle.
BLOCK_GROUPS = 512

_MEMBER_STRUCT = "struct(set_id, component, n_shingles, shared)"
_POSTING_STRUCT = "struct(cell, component, size, room, n_shared, ones, zeros)"


def similarity_components(
    docs: DataFrame, percent: int = 75, width: int = 5
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each document.

    Each document is represented by its set of distinct ``width``-word shingles, with A-Z
    lowercased; a shorter text is a single shingle. Two documents are linked when their Jaccard
    similarity is at least ``percent`` percent, and ``component_id`` is the lowest id in the
    connected component. There are no false negatives. Sets are identified by 64-bit hashes, and
    shingles by their bucket plus 43 more hash bits.

    Null texts and texts without words have no shingles and are never linked. Long texts are not
    truncated. Every input row produces one output row, including duplicates. Null ids are ignored
    when choosing the lowest id. Empty input produces empty output, and other columns are ignored.
    """
    profiles, n_rows = _build_profiles(docs, percent, width)
    clustered = _with_component_representatives(profiles, n_rows, percent).selectExpr(
        "doc_id", "n_shingles", "first.doc_id AS component_id"
    )
    return clustered.union(
        profiles.filter("size(prefix) = 0").select("doc_id", "n_shingles", "doc_id")
    )


def drop_near_duplicates(
    docs: DataFrame, percent: int = 75, width: int = 5
) -> DataFrame:
    """Keep exactly one row per component of :func:`similarity_components`, with columns unchanged.

    The row with the lowest ``doc_id`` (nulls last) is kept; if it has exact duplicates, only one
    copy is kept. Rows without words are never linked, so they are all retained.
    """
    # Join on a struct because, unlike plain columns, it still matches when the id is null.
    join_key_expr = "struct(doc_id, row_key)"
    members = with_columns(
        _with_component_representatives(
            *_build_profiles(docs, percent, width), percent
        ),
        row=join_key_expr,
    )
    row_counts = aggregate_by(
        members, ["row"], n="count(*)", is_first="any(row_key = first.row_key)"
    )
    duplicates = broadcast_if_small(row_counts.filter("n > 1 OR NOT is_first"))
    keyed_docs = wrap_rows(docs, doc_id=F.col("doc_id").cast("long"), row_key=row_key())
    flagged = with_columns(keyed_docs, row=join_key_expr).join(
        duplicates, "row", "left"
    )
    deduplicated = flagged.filter("is_first IS NULL")
    if not duplicates.filter("is_first").isEmpty():
        deduplicated = deduplicated.union(
            flagged.filter("is_first").dropDuplicates(["row"])
        )
    return unwrap_rows(deduplicated)


def _build_profiles(docs: DataFrame, percent: int, width: int) -> tuple[DataFrame, int]:
    if not 0 < percent <= 100 or width < 1:
        raise ValueError("percent must be from 1 to 100, and width at least 1")
    return materialize_and_count(build_shingle_profiles(docs, width, percent))


def _with_component_representatives(
    profiles: DataFrame, n_rows: int, percent: int
) -> DataFrame:
    """Return each document that has a prefix, with its component's representative in ``first``."""
    linkable = profiles.filter("size(prefix) > 0")
    distinct_sets = linkable.drop("doc_id", "row_key").dropDuplicates(["set_id"])
    sets, n_sets = materialize_and_count(
        with_columns(
            distinct_sets, group_id="xxhash64(n_shingles, prefix)", component="set_id"
        )
    )
    bundle_salting = plan_salting(
        sets.selectExpr("explode(prefix.bundle) AS b"), ["b"], "set_id", n_sets
    )

    pairs = _build_pivot_pairs(sets, bundle_salting, percent)
    pivot_links = link_to_roots(
        _verified(pairs, sets, n_sets, ("group_id", "set_id"), percent)
    )
    # A cell is the subset of a group that belongs to one component.
    sets_with_merges = sets.join(_build_merge_mapping(pivot_links), "component", "left")
    cells = materialize(
        with_columns(
            _apply_component_merges(sets_with_merges),
            cell="xxhash64(group_id, component)",
        )
    )
    pairs = _build_candidate_pairs(cells, bundle_salting, percent)
    remaining_links = link_to_roots(
        _verified(pairs, cells, n_sets, ("cell", "cell"), percent)
    )

    assignments = cells.select("set_id", "component")
    assignment_salting = plan_salting(assignments, ["component"], "set_id", n_sets)
    assignments = _apply_component_merges(
        spread_join(
            assignments,
            _build_merge_mapping(remaining_links),
            ["component"],
            assignment_salting,
            how="left",
        )
    )
    rows = linkable.select("doc_id", "row_key", "n_shingles", "set_id")
    set_salting = plan_salting(rows, ["set_id"], "row_key", n_rows)
    members = materialize(
        spread_join(rows, assignments, ["set_id"], set_salting).drop("set_id")
    )
    representatives = aggregate_by(
        members, ["component"], first="min(struct(doc_id IS NULL, doc_id, row_key))"
    )
    component_salting = plan_salting(members, ["component"], "row_key", n_rows)
    return spread_join(members, representatives, ["component"], component_salting)


def _build_pivot_pairs(
    sets: DataFrame, bundles: SaltingPlan, percent: int
) -> DataFrame:
    """Pair each group with its own leader and with each bundle pivot that passes the filters."""
    groups = aggregate_by(
        sets,
        ["group_id"],
        members="count(*)",
        leader="min(set_id)",
        size="first(n_shingles)",
        prefix="first(prefix)",
    )
    postings = groups.selectExpr(
        "group_id", "members", "leader", "size", "inline(prefix)"
    )
    # The group with the smallest share of unique shingles is the most likely to match the others.
    pivots = aggregate_by(
        sets.selectExpr("set_id", "n_shingles AS size", "inline(prefix)"),
        ["bundle"],
        pivot="min(struct(1 - room / size AS own_share, set_id AS leader, size, room))",
    )
    is_candidate = _meets_jaccard_threshold(
        "least(room, pivot.room)", "size + pivot.size", percent
    )
    targets_expr = (
        f"explode(array(leader, IF({is_candidate}, pivot.leader, leader))) AS b"
    )
    joined = spread_join(postings, pivots, ["bundle"], bundles._replace(by="group_id"))
    pairs = joined.selectExpr("group_id AS a", "*", targets_expr)
    return pairs.filter("members > 1 OR b <> leader").select("a", "b").distinct()


def _build_candidate_pairs(
    cells: DataFrame, bundles: SaltingPlan, percent: int
) -> DataFrame:
    """Return pairs of cells in different components that pass the prefix and later filters."""
    distinct_cells = aggregate_by(
        cells, ["cell", "component"], size="first(n_shingles)", prefix="first(prefix)"
    )
    # In a similar pair, the smaller set must match within an even shorter prefix, flagged `early`.
    postings = with_columns(
        distinct_cells.selectExpr("cell", "component", "size", "inline(prefix)"),
        early=_meets_jaccard_threshold("room", "2 * size", percent),
    )
    component_counts = aggregate_by(
        postings, ["bundle", "component"], n="count(*)", early="bool_or(early)"
    )
    candidate_bundles = aggregate_by(
        component_counts,
        ["bundle"],
        is_open="count(*) > 1 AND bool_or(early)",
        largest="max(struct(n, component)).component",
        n_blocks=f"sum(n) DIV {BLOCK_GROUPS} + 1",
    ).filter("is_open")
    postings = spread_join(
        postings, candidate_bundles, ["bundle"], bundles._replace(by="cell")
    )
    postings = materialize(postings.join(_build_cell_sketches(cells), "cell"))

    # The probe side excludes each bundle's largest component. Early postings probe all targets.
    # Late postings only probe the largest component's early postings, because the early postings
    # of other components already find them.
    probes = postings.filter("component <> largest").selectExpr(
        "bundle",
        "early AS wide",
        "explode(sequence(0, n_blocks - 1)) AS block",
        f"{_POSTING_STRUCT} AS x",
    )
    targets = postings.selectExpr(
        "bundle",
        "explode(IF(early AND component = largest, array(true, false), array(true))) AS wide",
        "pmod(cell, n_blocks) AS block",
        f"{_POSTING_STRUCT} AS y",
    )
    joined = probes.join(targets, ["bundle", "wide", "block"]).filter(
        "x.component <> y.component"
    )
    # Only the sketch bound prunes variants of one text that are too heavily edited to be similar.
    sketch_distance = " + ".join(
        f"bit_count(x.ones[{i}] & y.zeros[{i}] | x.zeros[{i}] & y.ones[{i}])"
        for i in range(SKETCH_WORDS)
    )
    max_overlap = (
        f"least(x.room, y.room, (x.n_shared + y.n_shared - ({sketch_distance})) DIV 2)"
    )
    candidates = joined.filter(
        _meets_jaccard_threshold(max_overlap, "x.size + y.size", percent)
    )
    pairs = candidates.selectExpr(
        "least(x.cell, y.cell) AS a", "greatest(x.cell, y.cell) AS b"
    )
    return pairs.distinct()


def _build_cell_sketches(cells: DataFrame) -> DataFrame:
    """Return each cell's shared shingle count and the sketch bits on which all its sets agree."""
    words = [f"sketch[{i}]" for i in range(SKETCH_WORDS)]
    return aggregate_by(
        cells,
        ["cell"],
        n_shared="max(prefix[0].room)",
        ones=f"array({', '.join(f'bit_and({word})' for word in words)})",
        zeros=f"array({', '.join(f'~bit_or({word})' for word in words)})",
    )


def _verified(
    pairs: DataFrame, sets: DataFrame, n_sets: int, keys: tuple[str, str], percent: int
) -> DataFrame:
    """Expand key pairs ``(a, b)`` to their sets and return component edges for the similar ones."""
    left, right = (
        sets.selectExpr(f"{key} AS {key_alias}", f"{_MEMBER_STRUCT} AS {struct_alias}")
        for key, key_alias, struct_alias in zip(keys, "ab", "xy")
    )
    if n_sets <= get_slice_rows(sets):
        # A key matches at most n_sets sets, so there are no hot keys to salt.
        pairs = pairs.join(left, "a").join(right, "b")
    else:
        pairs = materialize(pairs)
        salting_plans = plan_salting(pairs, ["a"], "b"), plan_salting(
            left, ["a"], "x.set_id"
        )
        # Counting these rows only needs their ids, so it does not read the shingles.
        left_expanded = spread_join(pairs, left, ["a"], *salting_plans)
        salting_plans = plan_salting(left_expanded, ["b"], "x.set_id"), plan_salting(
            right, ["b"], "y.set_id"
        )
        pairs = spread_join(left_expanded, right, ["b"], *salting_plans)
    intersection = "map_zip_with(x.shared, y.shared, (bundle, own, other) -> IF(own = other, own, 0))"
    overlap = (
        f"aggregate(map_values({intersection}), 0L, (total, weight) -> total + weight)"
    )
    similar_pairs = pairs.filter(
        _meets_jaccard_threshold(overlap, "x.n_shingles + y.n_shingles", percent)
    )
    return similar_pairs.selectExpr("x.component AS a", "y.component AS b")


def _build_merge_mapping(links: DataFrame) -> DataFrame:
    return links.selectExpr("node AS component", "component AS merged")


def _apply_component_merges(rows: DataFrame) -> DataFrame:
    """Reassign rows already joined to :func:`_build_merge_mapping` to their merged components."""
    return with_columns(rows, component="coalesce(merged, component)").drop("merged")


def _meets_jaccard_threshold(overlap: str, size_sum: str, percent: int) -> str:
    """Build a SQL predicate for the Jaccard threshold from two sets' overlap and summed sizes."""
    return f"{100 + percent} * {overlap} >= {percent} * ({size_sum})"
