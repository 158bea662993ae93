"""Fitting linear models on SQL feature expressions, and turning them back into expressions.

A fitted model is a short formula, so scoring any number of rows is an ordinary projection.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.functions.sql import literal

# Just enough to keep the fit defined when features are constant or repeat one another.
_RIDGE_PENALTY = 1e-4


def clamp(value: str, low: float, high: float) -> str:
    """The value limited to a range, so that a glitch cannot dominate; null becomes ``low``."""
    return f"least(greatest({value}, {literal(low)}), {literal(high)})"


def quantize(value: str, low: float, high: float, step: float) -> str:
    """The value limited like :func:`clamp` and rounded to a multiple of ``step``.

    Sessions with the same features on a grid can be summed into one weighted example, so that
    a model is fitted on a table of bounded size and still learns from every row.
    """
    return f"(rint({clamp(value, low, high)} / {literal(step)}) * {literal(step)})"


def time_split_expr(is_labelled: str, test_from: date) -> str:
    """Labelled rows are ``train`` before ``test_from`` and ``test`` after; others ``unknown``."""
    period = f"IF(date(started_at) < {literal(test_from)}, 'train', 'test')"
    return f"IF({is_labelled}, {period}, 'unknown')"


def assemble_features(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the vector ``features``. The expressions must never be null."""
    values = F.expr(f"array({', '.join(f'double({feature})' for feature in features)})")
    # Stating the size saves MLlib a job to look it up.
    size = {"ml_attr": {"num_attrs": len(features)}}
    return rows.select("*", array_to_vector(values).alias("features", metadata=size))


def fit_linear(
    examples: DataFrame,
    features: Sequence[str],
    label: str,
    *,
    fallback: str,
    weight: str = "1",
    intercept: bool = True,
) -> str:
    """The least-squares formula for ``label``, or ``fallback`` if it never varies."""
    labelled = examples.selectExpr(
        "*", f"double({label}) AS label", f"double({weight}) AS weight"
    )
    if not _has_label_variance(labelled):
        return fallback
    regression = LinearRegression(
        solver="normal",
        regParam=_RIDGE_PENALTY,
        weightCol="weight",
        fitIntercept=intercept,
    )
    return _linear_predictor_expr(
        regression.fit(assemble_features(labelled, features)), features
    )


def fit_logistic(
    examples: DataFrame, features: Sequence[str], outcome: str, *, fallback: str
) -> str:
    """The logistic formula for the chance of ``outcome``, or ``fallback`` if it never varies."""
    labelled = examples.selectExpr("*", f"double({outcome}) AS label")
    if not _has_label_variance(labelled):
        return fallback
    regression = LogisticRegression(
        family="binomial", regParam=_RIDGE_PENALTY, tol=1e-4
    )
    model = regression.fit(assemble_features(labelled, features))
    return f"1 / (1 + exp(-{_linear_predictor_expr(model, features)}))"


def _has_label_variance(labelled: DataFrame) -> bool:
    return bool(labelled.selectExpr("min(label) < max(label)").first()[0])


def _linear_predictor_expr(
    model: LinearRegressionModel | LogisticRegressionModel, features: Sequence[str]
) -> str:
    terms = (
        f"{literal(coefficient)} * double({feature})"
        for coefficient, feature in zip(model.coefficients.toArray().tolist(), features)
    )
    return f"({literal(model.intercept)} + {' + '.join(terms)})"
