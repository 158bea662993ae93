"""Tests for SQL literal and text formatting helpers."""

from __future__ import annotations

from datetime import date, datetime
from random import Random

import pytest
from paceline.functions.sql import literal, literal_list, map_lookup, is_in
from paceline.functions.text import strip


def evaluate_expression(spark, expression, inputs):
    df = spark.sql(f"SELECT explode(array({literal_list(inputs)})) AS x").selectExpr(
        expression
    )
    return [row[0] for row in df.collect()]


def test_string_literals_preserve_special_characters(spark):
    strings = [
        "",
        "it's",
        "back\\slash\\",
        "${env:HOME}",
        "100%_",
        "line\nbreak",
        "\\u0041",
        "朝",
    ]
    assert evaluate_expression(spark, "x", strings) == strings


@pytest.mark.parametrize(
    "value", [True, -7, 0.1, -1e-300, date(2024, 2, 29), datetime(2024, 3, 31, 2, 30)]
)
def test_literals_preserve_type_and_value(spark, value):
    assert evaluate_expression(spark, "x", [value]) == [value]


def test_literal_rejects_unsupported_types():
    with pytest.raises(TypeError):
        literal(object())


def test_empty_lookups_match_nothing(spark):
    assert evaluate_expression(
        spark, f"{map_lookup('x', {}, 'x')} || {is_in('x', [])}", ["a"]
    ) == ["afalse"]


def test_strip_removes_non_breaking_spaces_only_in_unicode_mode(spark):
    padded = ["\t\u00a0a  b\u00a0 \n"]
    assert evaluate_expression(spark, strip("x"), padded) == ["\u00a0a  b\u00a0"]
    assert evaluate_expression(spark, strip("x", unicode=True), padded) == ["a  b"]
