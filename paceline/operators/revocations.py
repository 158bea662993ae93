"""Detect athletes who have revoked access and report on the erasure of their data."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from paceline.functions.bodies import HTTP_OK
from paceline.functions.sql import literal
from paceline.operators.frames import aggregate_by, sums
from paceline.operators.skew import splittable_join

HTTP_UNAUTHORIZED = 401


def find_revocations(responses: DataFrame, landed: DataFrame) -> DataFrame:
    """Return the athletes whose listing requests are unauthorized, with ``revoked_at``.

    ``revoked_at`` is the fetch time of the first 401 page strictly after the athlete's last 200
    page, if any. A later success therefore clears a revocation. All other statuses are ignored.
    """
    landed_pages = landed.selectExpr(
        "athlete_id", "fetched_at", "explode(page_list.http_status) AS http_status"
    )
    pages = responses.select(*landed_pages.columns).unionByName(landed_pages)
    successful = pages.filter(f"http_status = {HTTP_OK}")
    unauthorized = pages.filter(f"http_status = {HTTP_UNAUTHORIZED}").distinct()
    last_success = aggregate_by(
        successful, ["athlete_id"], last_answer="max(fetched_at)"
    )
    unresolved = splittable_join(
        unauthorized, last_success, ["athlete_id"], "left"
    ).filter("last_answer IS NULL OR fetched_at > last_answer")
    return aggregate_by(unresolved, ["athlete_id"], revoked_at="min(fetched_at)")


def erasure_receipt(
    before: Mapping[str, DataFrame], after: Mapping[str, DataFrame], revoked: DataFrame
) -> DataFrame:
    """Return ``revoked_at``, ``rows_before`` and ``rows_after`` per table and athlete."""
    tagged_tables = (
        table.selectExpr(
            f"{literal(name)} AS table_name",
            "bigint(athlete_id) AS athlete_id",
            f"{int(tables is before)} AS rows_before",
            f"{int(tables is after)} AS rows_after",
        )
        for tables in (before, after)
        for name, table in tables.items()
    )
    group_keys = ["table_name", "athlete_id"]
    counts = aggregate_by(
        reduce(DataFrame.union, tagged_tables),
        group_keys,
        **sums("rows_before", "rows_after"),
    )
    return counts.join(revoked, "athlete_id", "left").select(
        *group_keys, "revoked_at", "rows_before", "rows_after"
    )
