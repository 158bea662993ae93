"""Predict a session's activity type from its measures alone."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from paceline.functions.sports import IMPLIED_KMH
from paceline.functions.sql import literal_list, is_in
from paceline.models.fitting import quantize, time_split_expr, assemble_features
from paceline.operators.frames import with_columns, aggregate_by
from paceline.rules import SESSION_TYPES
from paceline.sources.scratch import materialize

SUSPECT_CONFIDENCE = 0.9

# Missing readings are imputed with the lowest value, so the tree can isolate them with a split.
_FEATURES = {
    "pace": quantize(f"log1p({IMPLIED_KMH})", -0.1, 4.5, 0.1),
    "length": quantize("ln(moving_s)", 6, 11, 0.25),
    "pulse": quantize("heart_rate", 60, 200, 5),
    "climbs": "coalesce(elevation_m <> 0, false)",
    "has_power": "coalesce(watts > 0, false)",
}
_TYPES_ARRAY_EXPR = f"array({literal_list(SESSION_TYPES)})"


def predict_types(sessions: DataFrame, test_from: date) -> DataFrame:
    """Return ``predicted_type`` and ``confidence`` for timed sessions with a standard or no type.

    A session is flagged ``suspect`` if a high-confidence prediction differs from its label.
    """
    is_labelled = is_in("activity_type", SESSION_TYPES)
    eligible = sessions.filter(
        f"moving_s > 0 AND ({is_labelled} OR nvl(activity_type, '') = '')"
    )
    features = with_columns(
        eligible, **_FEATURES, split=time_split_expr(is_labelled, test_from)
    )
    predictions = with_columns(
        _add_class_probabilities(features),
        predicted_type=f"{_TYPES_ARRAY_EXPR}[array_position(chances, array_max(chances)) - 1]",
        confidence="array_max(chances)",
    )
    return predictions.selectExpr(
        "athlete_id",
        "src_order",
        "split",
        "activity_type",
        "predicted_type",
        "confidence",
        f"""split <> 'unknown' AND predicted_type <> activity_type
            AND confidence >= {SUSPECT_CONFIDENCE} AS suspect""",
    )


def _add_class_probabilities(features: DataFrame) -> DataFrame:
    """Add class probabilities as ``chances``; they are uniform if the training set is empty."""
    label = f"double(array_position({_TYPES_ARRAY_EXPR}, activity_type) - 1)"
    labelled = with_columns(features.filter("split = 'train'"), label=label)
    bin_counts = materialize(
        aggregate_by(labelled, [*_FEATURES, "label"], sessions="count(*)")
    )
    if bin_counts.isEmpty():
        return with_columns(
            features,
            chances=f"array_repeat(1 / {len(SESSION_TYPES)}, {len(SESSION_TYPES)})",
        )
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(SESSION_TYPES)}}
    examples = assemble_features(
        bin_counts.withMetadata("label", label_metadata), list(_FEATURES)
    )
    # Sports separate by speed and heart-rate ranges, which a single tree learns in a few passes.
    tree = DecisionTreeClassifier(
        maxDepth=7,
        maxBins=64,
        minWeightFractionPerNode=5e-4,
        weightCol="sessions",
        seed=1,
    )
    scored = tree.fit(examples).transform(assemble_features(features, list(_FEATURES)))
    return scored.withColumn("chances", vector_to_array("probability"))
