"""Merge, backfill and diff operations on the stored log."""

from __future__ import annotations

from pyspark.sql import DataFrame

from paceline.operators.fetches import EDITABLE_FIELDS, RunFetches
from paceline.operators.frames import (
    with_columns,
    first_per_key,
    aggregate_by,
    filter_without_pushdown,
)
from paceline.operators.skew import (
    ROWS_BEFORE,
    filter_join,
    running,
    salted_join,
    splittable_join,
)
from paceline.rules import DEFAULT_RULES, Rules
from paceline.sources.scratch import materialize
from paceline.sources.tables import ACTIVITIES

_SESSION_KEYS = ["athlete_id", "activity_id"]
_NUMBER_TOLERANCE = 1e-6

# Exports have no ids and Dutch dates lose their time, so sessions match on this natural key.
_MATCH_KEY_EXPR = """struct(
    date(started_at) AS day, activity_type, coalesce(moving_s, 0D) AS moving_s)"""


def snapshot_changes(log: DataFrame, fetched: DataFrame) -> DataFrame:
    """Return the sessions that a refresh would have ``inserted``, ``updated`` or ``removed``.

    Only fetched athletes and rows with an id are compared. For duplicate ids the first row is used.
    """

    def deduplicate_by_id(df: DataFrame, alias: str) -> DataFrame:
        first_record = f"min_by(struct({', '.join(EDITABLE_FIELDS)}), src_order)"
        return aggregate_by(
            df.filter("activity_id IS NOT NULL"), _SESSION_KEYS, **{alias: first_record}
        )

    def changed_field_expr(field: str) -> str:
        is_changed = f"old.{field} IS DISTINCT FROM new.{field}"
        if ACTIVITIES.columns[field] == "double":
            is_changed = f"coalesce(abs(old.{field} - new.{field}) > {_NUMBER_TOLERANCE}, {is_changed})"
        return f"IF({is_changed}, '{field}', NULL)"

    fetched = materialize(fetched)
    stored = filter_join(log, fetched, ["athlete_id"], "left_semi")
    changed_fields = (
        f"concat_ws(',', {', '.join(map(changed_field_expr, EDITABLE_FIELDS))})"
    )
    joined = deduplicate_by_id(stored, "old").join(
        deduplicate_by_id(fetched, "new"), _SESSION_KEYS, "full"
    )
    return joined.selectExpr(
        *_SESSION_KEYS,
        """CASE
            WHEN old IS NULL THEN 'inserted'
            WHEN new IS NULL THEN 'removed'
            ELSE 'updated' END AS change_type""",
        f"IF(old IS NULL OR new IS NULL, NULL, {changed_fields}) AS changed_fields",
    ).filter("changed_fields IS DISTINCT FROM ''")


def merge_sessions(
    log: DataFrame, source: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Upsert fetched log rows by id without deleting any. ``action`` records each row's outcome.

    Missing calories never overwrite known values. A new id is not inserted if the athlete has a
    row with no id and the same start time, because that is the same session imported from a file.
    """
    source = materialize(first_per_key(source, _SESSION_KEYS, "src_order"))
    # Limit the merge joins to the rows of fetched athletes.
    affected = filter_join(log, source, ["athlete_id"], "left_semi")
    unaffected = filter_join(log, source, ["athlete_id"], "left_anti")
    merged = _apply_updates(affected, source).unionByName(
        _build_inserts(affected, source, rules)
    )
    return with_columns(unaffected, action="'kept'").unionByName(merged)


def match_imports(typed_imports: DataFrame, log: DataFrame) -> DataFrame:
    """Add the ``action`` for each typed import row: undated, known, repeat or inserted."""
    join_keys = ["athlete_id", "session"]
    keyed = with_columns(typed_imports, session=_MATCH_KEY_EXPR)
    has_date = "started_at IS NOT NULL"
    imported = filter_without_pushdown(keyed, has_date).selectExpr(
        *join_keys, "src_order", "false AS is_stored"
    )
    stored = log.filter(has_date).selectExpr(
        "athlete_id",
        f"{_MATCH_KEY_EXPR} AS session",
        "NULL AS src_order",
        "true AS is_stored",
    )
    sessions = aggregate_by(
        imported.unionByName(stored),
        join_keys,
        first_import="min(src_order)",
        is_stored="bool_or(is_stored)",
    ).filter("first_import IS NOT NULL")
    action_expr = """CASE
        WHEN started_at IS NULL THEN 'undated'
        WHEN is_stored THEN 'known'
        WHEN src_order > first_import THEN 'repeat'
        ELSE 'inserted' END"""
    matched = with_columns(
        splittable_join(keyed, sessions, join_keys, "left"), action=action_expr
    )
    return matched.drop("session", "first_import", "is_stored")


def fill_dates_from_log(typed_imports: DataFrame, log: DataFrame) -> DataFrame:
    """Look up start times for undated import rows from matching stored sessions.

    Athlete, type, moving time and distance must match, and all matches must share one start time.
    """
    join_keys = ["athlete_id", "activity_type", "moving_s", "metres"]
    metres_expr = "rint(coalesce(distance_km, 0) * 1000)"
    candidates = filter_join(
        log.filter("moving_s > 0"), typed_imports, ["athlete_id"], "left_semi"
    )
    start_times = aggregate_by(
        with_columns(candidates, metres=metres_expr),
        join_keys,
        started_at="min(started_at)",
        last_start="max(started_at)",
    )
    undated = with_columns(
        filter_without_pushdown(typed_imports, "started_at IS NULL"), metres=metres_expr
    ).drop("started_at")
    backfilled = splittable_join(
        undated, start_times.filter("started_at = last_start"), join_keys
    )
    return backfilled.selectExpr("athlete_id", "src_order", "date_text", "started_at")


def link_to_fetched(records: DataFrame, fetches: RunFetches) -> DataFrame:
    """Set the id and exact start time of typed CSV records that match exactly one fetched session.

    Date, type and moving time must match. ``link`` is ``linked`` or the failure reason:
    ``undated``, ``not_fetched``, ``unmatched`` or ``ambiguous``.
    """
    join_keys = ["athlete_id", "day", "activity_type", "moving_s"]
    deduplicated = first_per_key(fetches.sessions, _SESSION_KEYS, "src_order")
    candidates = aggregate_by(
        with_columns(deduplicated, day="date(started_at)"),
        join_keys,
        candidates="count(*)",
        found_id="min(activity_id)",
        found_start="min(started_at)",
    )
    with_verdict = salted_join(
        records, fetches.accepted.select("athlete_id", "verdict")
    )
    link_expr = """CASE
        WHEN started_at IS NULL THEN 'undated'
        WHEN verdict IS NULL THEN 'not_fetched'
        WHEN candidates IS NULL THEN 'unmatched'
        ELSE IF(candidates > 1, 'ambiguous', 'linked') END"""
    return with_columns(
        splittable_join(
            with_columns(with_verdict, day="date(started_at)"),
            candidates,
            join_keys,
            "left",
        ),
        link=link_expr,
        activity_id="IF(candidates = 1, found_id, NULL)",
        started_at="IF(candidates = 1, found_start, started_at)",
    ).selectExpr(*ACTIVITIES.columns, "link")


def number_inserts(matched: DataFrame, log: DataFrame) -> DataFrame:
    """Add ``new_src_order``, numbering inserted rows in order after the athlete's last stored row."""
    inserted = matched.filter("action = 'inserted'")
    ranked = running(
        inserted, ["athlete_id"], ["src_order"], {"inserted_before": ROWS_BEFORE}
    )
    numbered = with_columns(
        _add_last_position(ranked, log),
        new_src_order="last_position + inserted_before + 1",
    ).drop("last_position", "inserted_before")
    return numbered.unionByName(
        matched.filter("action <> 'inserted'"), allowMissingColumns=True
    )


def _apply_updates(log: DataFrame, source: DataFrame) -> DataFrame:
    value_cols = [
        name for name in ACTIVITIES.columns if name not in (*_SESSION_KEYS, "src_order")
    ]
    incoming = source.selectExpr(
        *_SESSION_KEYS, f"struct({', '.join(value_cols)}) AS new"
    )
    updates = {name: f"IF(new IS NULL, {name}, new.{name})" for name in value_cols}
    updates["calories"] = "IF(new.calories <> 0, new.calories, calories)"
    matched = splittable_join(log, incoming, _SESSION_KEYS, "left")
    return with_columns(
        matched, **updates, action="IF(new IS NULL, 'kept', 'updated')"
    ).drop("new")


def _build_inserts(log: DataFrame, source: DataFrame, rules: Rules) -> DataFrame:
    start_keys = ["athlete_id", "started_at"]
    existing_ids = log.selectExpr(*_SESSION_KEYS).distinct()
    starts_without_id = (
        log.filter("activity_id IS NULL").selectExpr(*start_keys).distinct()
    )
    unmatched = source.join(existing_ids, _SESSION_KEYS, "left_anti")
    inserts = unmatched.join(starts_without_id, start_keys, "left_anti")
    ranked = running(
        inserts,
        ["athlete_id"],
        ["src_order"],
        {"ahead": ROWS_BEFORE},
        most_rows=rules.history_cap,
    )
    return with_columns(
        _add_last_position(ranked, log),
        src_order="last_position + ahead + 1",
        action="'inserted'",
    ).drop("last_position", "ahead")


def _add_last_position(df: DataFrame, log: DataFrame) -> DataFrame:
    last_positions = aggregate_by(log, ["athlete_id"], last_position="max(src_order)")
    joined = salted_join(df, last_positions)
    return with_columns(joined, last_position="coalesce(last_position, 0)")
