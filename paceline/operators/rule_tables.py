"""Classify sessions with a user-supplied table of keyword rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row

from paceline.functions.sql import case_when, literal
from paceline.operators.cleaning import classify_sessions
from paceline.operators.frames import with_columns, aggregate_by
from paceline.operators.skew import splittable_join
from paceline.rules import DEFAULT_RULES, OTHER, Rules

MAX_INLINED_RULES = 200

_MATCHED_COLUMNS = {"type": "activity_type", "name": "activity_name"}
_KEYWORD_PREFIX_LENGTH = 4


def reclassify(
    log: DataFrame,
    rule_table: DataFrame,
    rules: Rules = DEFAULT_RULES,
    most_inlined: int = MAX_INLINED_RULES,
) -> DataFrame:
    """Add the built-in ``category``, plus ``rule_id`` and ``new_category`` from the rule table.

    Keywords match as case-insensitive literal substrings. The lowest ``rule_order`` takes priority,
    with ties broken by the lowest ``rule_id``. ``changed`` is true if the two categories differ.

    Up to ``most_inlined`` rules are inlined as a single expression, which avoids a shuffle. A larger
    table is joined to the distinct text values instead, with the same result.
    """
    valid_rules = rule_table.filter(
        "keyword <> '' AND match_on IN ('type', 'name')"
    ).selectExpr(
        "match_on",
        "lower(keyword) AS keyword",
        "struct(rule_order, rule_id, category) AS rule",
    )
    rule_rows = valid_rules.take(most_inlined + 1)
    can_inline = len(rule_rows) <= most_inlined
    matched = (
        _match_inline(log, rule_rows) if can_inline else _match_join(log, valid_rules)
    )
    new_category = f"coalesce(rule.category, {literal(OTHER)})"
    return with_columns(
        classify_sessions(matched, rules),
        rule_id="rule.rule_id",
        new_category=new_category,
        changed=f"{new_category} <> category",
    ).drop("rule")


def _match_inline(log: DataFrame, rule_rows: list[Row]) -> DataFrame:
    branches = [
        (
            f"contains(lower({_MATCHED_COLUMNS[match_on]}), {literal(keyword)})",
            f"named_struct('rule_id', {rule.rule_id}L, 'category', {literal(rule.category)})",
        )
        for match_on, keyword, rule in sorted(rule_rows, key=lambda row: row.rule)
    ]
    null_rule = "CAST(NULL AS struct<rule_id: bigint, category: string>)"
    return with_columns(log, rule=case_when(branches, null_rule))


def _match_join(log: DataFrame, valid_rules: DataFrame) -> DataFrame:
    for match_on, column in _MATCHED_COLUMNS.items():
        best_rules = _find_best_rule_per_text(
            log, column, valid_rules.filter(f"match_on = '{match_on}'")
        )
        best_rules = best_rules.withColumnRenamed("rule", f"by_{match_on}")
        log = splittable_join(log, best_rules, [column], "left")
    return with_columns(log, rule="least(by_type, by_name)").drop("by_type", "by_name")


def _find_best_rule_per_text(
    log: DataFrame, column: str, valid_rules: DataFrame
) -> DataFrame:
    """Return the highest-priority matching rule for each distinct value of ``column``.

    A text that contains a keyword must also contain its prefix, so the prefix is the join key.
    """
    texts = with_columns(
        log.select(column).filter(f"{column} <> ''").distinct(), text=f"lower({column})"
    )
    ngrams = f"""transform(sequence(1, length(text)), start ->
        transform(sequence(1, {_KEYWORD_PREFIX_LENGTH}), width -> substring(text, start, width)))"""
    keyed_texts = with_columns(
        texts, anchor=f"explode(array_distinct(flatten({ngrams})))"
    )
    keyed_rules = with_columns(
        valid_rules, anchor=f"left(keyword, {_KEYWORD_PREFIX_LENGTH})"
    )
    matches = keyed_texts.join(keyed_rules, "anchor").filter("contains(text, keyword)")
    return aggregate_by(matches, [column], rule="min(rule)")
