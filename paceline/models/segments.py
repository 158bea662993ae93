"""Cluster athletes into segments with a similar mix of sports and training times."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.functions.sql import any_of, literal
from paceline.models.fitting import assemble_features
from paceline.operators.frames import with_columns, aggregate_by
from paceline.rules import CATEGORIES
from paceline.sources.scratch import materialize

N_SEGMENTS = 5
MIN_SESSIONS = 10

# Maps each profile feature to the predicate that selects the sessions it counts.
_SHARE_CONDITIONS = {
    **{f"{name.lower()}_share": f"category = {literal(name)}" for name in CATEGORIES},
    "weekend_share": "weekday >= 5",
    "morning_share": "hour < 12",
}


def build_athlete_profiles(sessions: DataFrame) -> DataFrame:
    """Compute sport, weekend and morning shares for athletes with at least ``MIN_SESSIONS``."""
    shares = {
        name: f"avg(int({condition}))" for name, condition in _SHARE_CONDITIONS.items()
    }
    profiles = aggregate_by(sessions, ["athlete_id"], sessions="count(*)", **shares)
    return profiles.filter(f"sessions >= {MIN_SESSIONS}").drop("sessions")


def segment_athletes(sessions: DataFrame, n_segments: int = N_SEGMENTS) -> DataFrame:
    """Return athlete profiles with their k-means ``segment`` and distance to its centroid."""
    clustered = _cluster_profiles(
        materialize(build_athlete_profiles(sessions)), n_segments
    )
    centroids = aggregate_by(
        clustered,
        ["segment"],
        **{f"mean_{name}": f"avg({name})" for name in _SHARE_CONDITIONS},
    )
    squared_distance = " + ".join(
        f"pow({name} - mean_{name}, 2)" for name in _SHARE_CONDITIONS
    )
    # The centroids are small enough to broadcast: one row per segment.
    return clustered.join(F.broadcast(centroids), "segment").selectExpr(
        "athlete_id",
        *_SHARE_CONDITIONS,
        "segment",
        f"sqrt({squared_distance}) AS centre_distance",
    )


def _cluster_profiles(profiles: DataFrame, n_segments: int) -> DataFrame:
    # MLlib's k-means fails with fewer than two distinct points.
    if not profiles.selectExpr(
        any_of(f"min({name}) < max({name})" for name in _SHARE_CONDITIONS)
    ).first()[0]:
        return with_columns(profiles, segment="0")
    features = assemble_features(profiles, list(_SHARE_CONDITIONS))
    k_means = KMeans(
        k=n_segments, predictionCol="segment", maxIter=100, tol=1e-3, seed=1
    )
    return k_means.fit(features).transform(features)
