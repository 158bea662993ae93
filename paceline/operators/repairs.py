"""Repairs for audit findings in the stored log: duplicates, undated rows, outliers, speed units."""

from __future__ import annotations

from pyspark.sql import DataFrame

from paceline.functions.sql import case_when
from paceline.operators.duplicates import mark_duplicates
from paceline.operators.frames import with_columns
from paceline.operators.outliers import find_speed_outliers
from paceline.operators.skew import salted_join
from paceline.operators.speeds import speed_unit_audit
from paceline.rules import KMH_PER_MS
from paceline.sources.scratch import materialize

_ROW_KEYS = ["athlete_id", "src_order"]


def assign_repair_actions(log: DataFrame) -> DataFrame:
    """Add an ``action`` column: the first match of ``repeat``, ``undated``, ``outlier``, ``kept``.

    Outlier detection excludes duplicate and undated rows. Duplicates have ``repeat_of`` set.
    """
    cases = [("repeat_of IS NOT NULL", "'repeat'"), ("started_at IS NULL", "'undated'")]
    labeled = materialize(with_columns(mark_duplicates(log), action=case_when(cases)))
    outliers = find_speed_outliers(labeled.filter("action IS NULL")).select(
        *_ROW_KEYS, "side"
    )
    flagged = labeled.join(materialize(outliers), _ROW_KEYS, "left")
    classified = with_columns(
        flagged, action="coalesce(action, IF(side IS NULL, 'kept', 'outlier'))"
    )
    return classified.drop("side")


def convert_by_measured_unit(sessions: DataFrame) -> DataFrame:
    """Convert speeds to km/h for athletes whose distances and times imply m/s; add ``converted``."""
    ms_athletes = (
        speed_unit_audit(sessions).filter("unit = 'ms'").select("athlete_id", "unit")
    )
    flagged = with_columns(
        salted_join(sessions, ms_athletes), converted="unit IS NOT NULL"
    ).drop("unit")
    return with_columns(
        flagged, speed_kmh=f"IF(converted, speed_kmh * {KMH_PER_MS}, speed_kmh)"
    )
