"""URL filtering with a tree of path templates per host.

Numbers and ids in path segments are first normalized to placeholders, giving each path a ``shape``.
The tree is then grown level by level: a branch keeps its literal segment only if it has enough URLs
and their labels differ significantly from those of its siblings. All other branches collapse into
``*``. Named siblings that are statistically indistinguishable are merged too, e.g. ``{casino+2}``
for a group of three. Merged branches pool their counts at deeper levels. A template is blocked when
its smoothed bad-label rate is high, which also classifies unlabelled URLs. Trees are stored as
tables of counts, so no task has to hold an entire host in memory.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paceline.functions.sql import case_when, literal, map_lookup
from paceline.llm.frames import wrap_rows, unwrap_rows
from paceline.operators.frames import with_columns, aggregate_by, sums
from paceline.operators.skew import (
    plan_salting,
    plan_salting_from_counts,
    splittable_join,
    spread_join,
)
from paceline.sources.scratch import CheckpointSlot, materialize_and_count

_HOST_AND_PATH_PATTERN = literal("://([^/?#]*)([^?#]*)")
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Matches hexadecimal ids and UUIDs, or otherwise any number.
_VARIABLE_PART_PATTERN = literal(
    r"(?i)\b(?=[a-f]*\d)[0-9a-f]{8,}(?:-[0-9a-f]{4,}){0,4}\b|\d+"
)
# Chi-squared critical value for comparing two proportions at the 1% significance level.
_CHI_SQUARED_THRESHOLD = 6.63
# Number of bad-label rate bands used to compare named siblings.
_N_BANDS = 20
_SPLIT_KEYS = ["host", "node", "level"]
_COUNT_COLUMNS = ("n_urls", "n_labelled", "n_bad")


def host_expr(url: str) -> str:
    """Return SQL for the host after the first ``://``, with A-Z lower-cased; empty if absent."""
    host = f"coalesce(regexp_extract(string({url}), {_HOST_AND_PATH_PATTERN}, 1), '')"
    return f"translate({host}, '{_UPPER_CASE}', '{_UPPER_CASE.lower()}')"


def path_expr(url: str) -> str:
    """Return SQL for the URL path, excluding the query and fragment; empty if absent."""
    return f"coalesce(regexp_extract(string({url}), {_HOST_AND_PATH_PATTERN}, 2), '')"


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Mapping[str, str] | None = None,
    block_threshold: float = 0.7,
    smoothing: float = 4.0,
    min_support: int = 5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``template`` and its ``purity`` to each row.

    The verdict is ``allow`` or ``block``. A null URL or one without ``://`` gets an empty host and
    path, and is classified like any other. Path depth is unlimited. Rows are not deduplicated. If
    there are no labels, every URL not blocked by a rule is allowed. Empty input gives empty output.
    Input columns with the same names as the added columns are overwritten.

    Args:
        pages: rows with a ``url``. They are scanned twice and shuffled once, so drop the HTML.
        is_bad: the label of each row; null for unlabelled rows.
        rules: verdicts keyed by ``host/path`` prefix. A rule matches its host and all subdomains.
            The longest match wins, with ties broken by sort order. A matching rule also labels
            the URL, overriding ``is_bad``.
        block_threshold: the minimum purity (smoothed bad-label rate) that blocks a template.
        smoothing: the prior weight, as a number of labels, used to shrink a template's rate
            towards its host's rate, and the host's rate towards the global rate.
        min_support: the minimum number of URLs a segment needs to avoid becoming a wildcard.
    """
    rules = rules or {}
    if not set(rules.values()) <= {"allow", "block"} or smoothing <= 0:
        raise ValueError("a rule must allow or block, and smoothing must be positive")
    urls = wrap_rows(
        pages,
        host=F.expr(host_expr("url")),
        path=F.expr(path_expr("url")),
        is_bad=is_bad,
    )
    urls = with_columns(
        urls,
        rule=_longest_rule_expr(rules),
        shape=f"regexp_replace(path, {_VARIABLE_PART_PATTERN}, '#')",
    )
    urls = with_columns(urls, ruled=f"string({map_lookup('rule', rules)})")
    label = "coalesce(ruled = 'block', is_bad)"
    count_exprs = dict(
        zip(_COUNT_COLUMNS, ["count(*)", f"count({label})", f"count_if({label})"])
    )
    shapes, n_shapes = _add_templates(
        aggregate_by(urls, ["host", "shape"], **count_exprs), min_support
    )
    salting_plan = plan_salting_from_counts(
        shapes, ["host", "shape"], "n_urls", "string(carried.url)"
    )
    classified = with_columns(
        spread_join(
            urls,
            _add_purity(shapes, n_shapes, smoothing),
            ["host", "shape"],
            salting_plan,
        ),
        verdict=f"coalesce(ruled, IF(purity >= {literal(float(block_threshold))}, 'block', 'allow'))",
    )
    return unwrap_rows(
        classified, "host", "path", "rule", "verdict", "template", "purity"
    )


def _longest_rule_expr(rules: Mapping[str, str]) -> str:
    cases = []
    for rule in sorted(rules, key=lambda rule: (-len(rule), rule)):
        host, slash, path = rule.partition("/")
        matches_host = f"endswith('.' || host, {literal('.' + host.lower())})"
        cases.append(
            (
                f"{matches_host} AND startswith(path, {literal(slash + path)})",
                literal(rule),
            )
        )
    return f"string({case_when(cases)})"


def _add_templates(shapes: DataFrame, min_support: int) -> tuple[DataFrame, int]:
    """Add a ``template`` to each shape and return the result with its row count.

    All segments start as ``*``. Each iteration tests all deeper levels of every node at once, and
    splits the node at the first level with a significantly different branch. The iteration count
    therefore depends on the number of named levels, not on path length.
    """
    shapes = with_columns(shapes, segments="slice(split(shape, '/'), 2, length(shape))")
    # A node is identified by its path prefix. Levels before ``settled`` are final.
    tree_checkpoint = CheckpointSlot()
    splits_checkpoint = CheckpointSlot()
    roots = with_columns(shapes, node="CAST(array() AS array<string>)", settled="0")
    shapes, n_shapes = materialize_and_count(roots, tree_checkpoint.store)
    while True:
        splits, n_splits = materialize_and_count(
            _find_splits(shapes, min_support), splits_checkpoint.store
        )
        if not n_splits:
            break
        split_levels = aggregate_by(splits, ["host", "node"], level="min(level)")
        salting_plan = plan_salting(shapes, ["host", "node"], "shape", n_shapes)
        with_segment = with_columns(
            spread_join(
                shapes, split_levels, ["host", "node"], salting_plan, how="left"
            ),
            segment="get(segments, level)",
        )
        with_branch = with_segment.join(
            _merge_similar_splits(splits), [*_SPLIT_KEYS, "segment"], "left"
        )
        child_node = "concat(node, array_repeat('*', level - size(node)), array(name))"
        updated = with_columns(
            with_branch,
            node=f"IF(name IS NULL, node, {child_node})",
            settled="level + 1",
        )
        shapes = tree_checkpoint.store(updated.select(*shapes.columns))
    wildcards = "array_repeat('*', size(segments) - size(node))"
    template = f"array_join(concat(array(''), node, {wildcards}), '/')"
    return with_columns(shapes, template=template), n_shapes


def _find_splits(shapes: DataFrame, min_support: int) -> DataFrame:
    """Return segments whose bad-label rate differs significantly from the rest of their node."""
    active_shapes = shapes.filter("settled IS NOT NULL")
    exploded = active_shapes.selectExpr("*", "posexplode(segments) AS (level, segment)")
    branches = aggregate_by(
        exploded.filter("level >= settled"),
        ["host", "node", "level", "segment"],
        **sums(*_COUNT_COLUMNS),
    )
    node_totals = aggregate_by(
        active_shapes,
        ["host", "node"],
        all_labelled="double(sum(n_labelled))",
        all_bad="double(sum(n_bad))",
    )
    candidates = splittable_join(
        branches.filter(f"n_urls >= {min_support}"), node_totals, ["host", "node"]
    )
    is_significant = _significant_difference_expr(
        "n_bad", "n_labelled", "(all_bad - n_bad)", "(all_labelled - n_labelled)"
    )
    return candidates.filter(is_significant).selectExpr(
        *(*_SPLIT_KEYS, "segment", "n_labelled", "n_bad"),
        "n_bad * all_labelled > all_bad * n_labelled AS is_worse",
        f"n_bad * {_N_BANDS} DIV n_labelled AS band",
    )


def _merge_similar_splits(splits: DataFrame) -> DataFrame:
    """Assign each segment a branch ``name``, shared by siblings with similar bad-label rates.

    Siblings above and below the node's rate are binned separately into bands, which bounds the rows
    per node regardless of fan-out. A band merges with the one below unless their rates differ
    significantly.
    """
    partition_keys = [*_SPLIT_KEYS, "is_worse"]
    segment_aggs = {"first": "min(segment)", "size": "count(*)"}
    bands = aggregate_by(
        splits, [*partition_keys, "band"], **segment_aggs, **sums("n_labelled", "n_bad")
    )
    band_window = f"OVER (PARTITION BY {', '.join(partition_keys)} ORDER BY band)"
    bands = with_columns(
        bands,
        bad_below=f"lag(n_bad) {band_window}",
        below=f"lag(n_labelled) {band_window}",
    )
    is_new_branch = _significant_difference_expr(
        "n_bad", "n_labelled", "bad_below", "below"
    )
    branch_window = f"OVER (PARTITION BY {', '.join(partition_keys)}, branch)"
    branches = with_columns(
        with_columns(bands, branch=f"count_if({is_new_branch}) {band_window}"),
        first=f"min(first) {branch_window}",
        size=f"sum(size) {branch_window}",
    )
    name_expr = "IF(size = 1, first, concat('{', first, '+', size - 1, '}')) AS name"
    branch_names = branches.selectExpr(*partition_keys, "band", name_expr)
    return splittable_join(splits, branch_names, [*partition_keys, "band"]).select(
        *_SPLIT_KEYS, "segment", "name"
    )


def _significant_difference_expr(
    bad: str, labelled: str, other_bad: str, other_labelled: str
) -> str:
    """Return a SQL predicate for a chi-squared test of whether two bad-label rates differ."""
    total = f"double({labelled} + {other_labelled})"
    total_bad = f"double({bad} + {other_bad})"
    cross_diff = f"double({bad}) * {other_labelled} - double({other_bad}) * {labelled}"
    denominator = (
        f"{total_bad} * ({total} - {total_bad}) * {labelled} * {other_labelled}"
    )
    return f"try_divide({total} * pow({cross_diff}, 2), {denominator}) >= {_CHI_SQUARED_THRESHOLD}"


def _add_purity(shapes: DataFrame, n_shapes: int, smoothing: float) -> DataFrame:
    def smoothed_rate_expr(prior: str) -> str:
        return f"(n_bad + {float(smoothing)}D * {prior}) / (n_labelled + {float(smoothing)}D)"

    global_rate = shapes.selectExpr(
        "coalesce(sum(n_bad) / (sum(n_labelled) + 1), 0D)"
    ).first()[0]
    hosts = aggregate_by(shapes, ["host"], **sums(*_COUNT_COLUMNS)).selectExpr(
        "host", f"{smoothed_rate_expr(literal(global_rate))} AS host_purity"
    )
    templates = aggregate_by(shapes, ["host", "template"], **sums(*_COUNT_COLUMNS))
    purities = splittable_join(templates, hosts, ["host"]).selectExpr(
        "host", "template", f"{smoothed_rate_expr('host_purity')} AS purity"
    )
    join_keys = ["host", "template"]
    salting_plan = plan_salting(shapes, join_keys, "shape", n_shapes)
    return spread_join(
        shapes.select(*join_keys, "shape"), purities, join_keys, salting_plan
    )
