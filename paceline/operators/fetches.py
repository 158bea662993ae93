"""Validate raw listing pages, assign a verdict to each fetch and extract the accepted sessions.

A *fetch* is one paginated attempt to list an athlete's history. Pagination stops at an empty page,
at the first error, or with the page that reaches the history cap. The verdict for a run's fetch
depends only on each page's number, outcome and record count, so the records stay in their page row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from paceline.functions import bodies
from paceline.functions.bodies import ALL_FIELDS, HTTP_OK, ID_ONLY, SESSION_FIELDS
from paceline.functions.sql import map_lookup, is_in
from paceline.operators.frames import with_columns, aggregate_by
from paceline.operators.skew import Total, running, apply_join_hint, get_slice_rows
from paceline.rules import DEFAULT_RULES, KMH_PER_MS, Rules
from paceline.sources.scratch import observed

AUDIT_COLUMNS = ("verdict", "pages_read", "n_records", "failed_page")

# Session fields that are compared to detect edits.
EDITABLE_FIELDS = (
    "started_at",
    "activity_name",
    "activity_type",
    "distance_km",
    "moving_s",
)

# Maps each API field to the SQL expression for its log column.
_LOG_COLUMNS = {
    "id": "record.id AS activity_id",
    # The API returns local time with a Z suffix.
    "start_date_local": "try_cast(rtrim('Z', record.start_date_local) AS TIMESTAMP_NTZ) started_at",
    "name": "record.name AS activity_name",
    "type": "record.type AS activity_type",
    "distance": "record.distance / 1000 AS distance_km",
    "total_elevation_gain": "coalesce(record.total_elevation_gain, 0D) AS elevation_m",
    "moving_time": "record.moving_time AS moving_s",
    "average_speed": f"record.average_speed * {KMH_PER_MS} AS speed_kmh",
    "average_heartrate": "record.average_heartrate AS heart_rate",
    "average_watts": "record.average_watts AS watts",
    "gear_id": "nullif(record.gear_id, '') AS gear_id",
}
_PAGE_KEYS = ["athlete_id", "page_no"]


class RunFetches(NamedTuple):
    """A run's verdicts and the sessions from its accepted fetches.

    See :func:`audit_run` and :func:`extract_fetched_sessions` for the columns.
    """

    verdicts: DataFrame
    sessions: DataFrame
    n_accepted: int

    @property
    def accepted(self) -> DataFrame:
        """The verdict rows whose verdict is ``ok``."""
        return self.verdicts.filter("verdict = 'ok'")

    def of_accepted(self, df: DataFrame) -> DataFrame:
        """Filter to athletes with an accepted fetch, to avoid parsing or shuffling other rows."""
        return self._join(df, "left_semi")

    def of_others(self, df: DataFrame) -> DataFrame:
        """Return the rows that :meth:`of_accepted` excludes."""
        return self._join(df, "left_anti")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        accepted_athletes = apply_join_hint(
            self.accepted.select("athlete_id"), self.n_accepted
        )
        return df.join(accepted_athletes, "athlete_id", how)


def parse_pages(responses: DataFrame, fields: Sequence[str] = ALL_FIELDS) -> DataFrame:
    """Parse each raw page response into ``records`` and an ``outcome``.

    The outcome is ``rows``, ``end``, ``http_error``, ``api_error`` or ``bad_body``.
    """
    parsed = with_columns(
        responses, records=_page_records_expr("http_status", "body", fields)
    )
    outcome_expr = bodies.classify_page_response("http_status", "body", "records")
    return with_columns(parsed, outcome=outcome_expr).drop("http_status", "body")


def resolve_pagination(responses: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Deduplicate pages, adding each page's record offset and whether pagination reaches it."""
    return _mark_read_pages(_parse_pages_with_counts(responses, ID_ONLY), rules)


def audit_run(responses: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the :data:`AUDIT_COLUMNS` for each athlete in a refresh run's responses.

    The verdict is ``ok``, ``empty``, ``incomplete`` (a page is missing) or the outcome of the
    page that failed.
    """
    return _extract_verdicts(
        _audit_pages(_parse_pages_with_counts(responses, ID_ONLY), rules)
    )


def read_run(
    responses: DataFrame,
    rules: Rules = DEFAULT_RULES,
    fields: Sequence[str] = ALL_FIELDS,
) -> RunFetches:
    """Return a refresh run's verdicts and sessions, parsing and auditing its pages eagerly, once.

    The audit uses only page metadata and selects one copy of each usable page. The records are
    joined to that small table, which avoids shuffling them as long as it can be broadcast.
    """
    pages_with_ids = with_columns(
        _parse_pages_with_counts(responses, fields),
        page_id="monotonically_increasing_id()",
    )
    pages, page_metrics = observed(
        pages_with_ids,
        n_pages="count(*)",
        longest="coalesce(1L + max(page_no) - min(page_no), 0)",
    )
    # If the page metadata fits in one slice, use a single partition to avoid a shuffle.
    audit_input = (
        pages if page_metrics["n_pages"] > get_slice_rows(pages) else pages.coalesce(1)
    )
    is_used = "is_read AND verdict = 'ok'"
    audited_pages, audit_metrics = observed(
        _audit_pages(audit_input, rules, page_metrics["longest"]),
        used=f"count_if({is_used})",
        accepted=f"count_if({is_used} AND page_no = 1)",
    )
    offsets = audited_pages.filter(is_used).select("page_id", "records_before")
    used_pages = pages.join(apply_join_hint(offsets, audit_metrics["used"]), "page_id")
    sessions = extract_fetched_sessions(used_pages, rules, offset="records_before")
    return RunFetches(
        _extract_verdicts(audited_pages), sessions, audit_metrics["accepted"]
    )


def audit_landed(
    fetches: DataFrame, rules: Rules = DEFAULT_RULES, fields: Sequence[str] = ALL_FIELDS
) -> DataFrame:
    """Like :func:`audit_run`, for rows that each hold an entire fetch in ``page_list``.

    Each row is processed independently, so streaming input is supported. For duplicate pages, the
    last entry is used. Only ``ok`` fetches have ``records``.
    """
    records_expr = _page_records_expr("page.http_status", "page.body", fields)
    parsed = with_columns(
        fetches, listings=f"transform(page_list, page -> {records_expr})"
    )
    pages_expr = f"""transform(page_list, (page, position) -> named_struct(
        'page_no', page.page_no,
        'last_entry_first', -position,
        'outcome', {bodies.classify_page_response("page.http_status", "page.body", "listings[position]")},
        'records', listings[position]))"""
    with_sorted_pages = with_columns(
        parsed, pages=f"coalesce(sort_array({pages_expr}), array())"
    )
    return _paginate_fetches(
        with_sorted_pages.drop("page_list", "listings"), rules, fields
    )


def extract_fetched_sessions(
    fetches: DataFrame,
    rules: Rules = DEFAULT_RULES,
    keep: Sequence[str] = (),
    offset: str = "0",
) -> DataFrame:
    """Explode the records of audited fetches into log rows, converting units and activity types.

    ``src_order`` is ``offset`` plus the record's 1-based position. Sessions are not deduplicated.
    The output has a column for each parsed field, plus the input columns listed in ``keep``.
    """
    # With a plain explode Spark would infer a filter that parses the pages a second time.
    records = fetches.selectExpr(
        "athlete_id",
        *keep,
        f"{offset} AS before",
        "posexplode_outer(records) AS (position, record)",
    ).filter("position IS NOT NULL")
    parsed_fields = records.schema["record"].dataType.names
    column_exprs = (
        expr for field, expr in _LOG_COLUMNS.items() if field in parsed_fields
    )
    sessions = records.selectExpr(
        "athlete_id", *keep, "before + position + 1L AS src_order", *column_exprs
    )
    return translate_types(sessions, rules) if "type" in parsed_fields else sessions


def translate_types(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Map API activity types to the names used in the log, leaving unknown types unchanged."""
    return with_columns(
        log,
        activity_type=map_lookup("activity_type", rules.type_names, "activity_type"),
    )


def profile_fields(responses: DataFrame) -> DataFrame:
    """Profile the top-level fields of listed records by JSON type and frequency.

    No schema is assumed, so unexpected fields and types are reported too.
    """
    pages = responses.selectExpr("athlete_id", "page_no", "body").dropDuplicates(
        ["athlete_id", "page_no"]
    )
    records_expr = bodies.parse_json_strict("body", "array<map<string, variant>>")
    field_values = pages.selectExpr(
        "athlete_id", f"explode({records_expr}) AS record"
    ).selectExpr("athlete_id", "explode(record) AS (field_name, value)")
    # Keyed by the first two letters of the Spark type name; all other types are numeric.
    json_types = {
        "VO": "null",
        "BO": "boolean",
        "ST": "string",
        "AR": "array",
        "OB": "object",
    }
    type_prefix_expr = "left(coalesce(schema_of_variant(value), 'VOID'), 2)"
    field_counts = aggregate_by(
        with_columns(
            field_values, json_type=map_lookup(type_prefix_expr, json_types, "'number'")
        ),
        ["field_name", "json_type"],
        records="count(*)",
        athletes="count(DISTINCT athlete_id)",
    )
    id_records_expr = bodies.parse_json_strict("body", bodies.listing_schema(ID_ONLY))
    total_records = pages.selectExpr(f"sum(array_size({id_records_expr}))").scalar()
    field_shares = field_counts.withColumn(
        "share", field_counts["records"] / total_records
    )
    return with_columns(field_shares, is_used=is_in("field_name", SESSION_FIELDS))


def _page_records_expr(status: str, body: str, fields: Sequence[str]) -> str:
    records_expr = bodies.parse_json_strict(body, bodies.listing_schema(fields))
    return f"IF({status} = {HTTP_OK}, {records_expr}, NULL)"


def _reaches_cap_expr(n_records: str, rules: Rules) -> str:
    return (
        "false"
        if rules.history_cap is None
        else f"({n_records} >= {rules.history_cap})"
    )


def _parse_pages_with_counts(responses: DataFrame, fields: Sequence[str]) -> DataFrame:
    parsed = parse_pages(responses, fields)
    return parsed.selectExpr(
        *_PAGE_KEYS, "outcome", "bigint(array_size(records)) AS n_records", "records"
    )


def _mark_read_pages(
    pages: DataFrame,
    rules: Rules,
    *extra_aggregates: Mapping[str, Total],
    most_pages: int | None = None,
) -> DataFrame:
    running_aggregates = {
        "records_before": Total("sum", "IF(page_no >= 1, n_records, 0)"),
        "full_pages_before": Total(
            "sum", "IF(page_no >= 1 AND outcome = 'rows', 1, 0)"
        ),
    }
    deduplicated = pages.drop("records").dropDuplicates(_PAGE_KEYS)
    with_totals = running(
        deduplicated,
        ["athlete_id"],
        ["page_no"],
        running_aggregates,
        *extra_aggregates,
        most_rows=most_pages,
    )
    return with_columns(with_totals, is_read=_is_read_expr(rules)).drop(
        "full_pages_before"
    )


def _is_read_expr(rules: Rules) -> str:
    return f"(page_no = full_pages_before + 1 AND NOT {_reaches_cap_expr('records_before', rules)})"


def _audit_pages(
    pages: DataFrame, rules: Rules, most_pages: int | None = None
) -> DataFrame:
    """Resolve pagination and add the fetch's verdict to each page, using a single sort."""

    def aggregate_read_pages(function: str, value_expr: str) -> Total:
        return Total(
            function,
            f"IF({_is_read_expr(rules)}, {value_expr}, NULL)",
            whole_group=True,
        )

    fetch_aggregates = {
        "first_page": Total("min", "page_no", whole_group=True),
        "pages_read": aggregate_read_pages("sum", "1"),
        "records_read": aggregate_read_pages("sum", "n_records"),
        # Pagination stops at the first page without rows, so at most one such page is read.
        "last_outcome": aggregate_read_pages("max", "nullif(outcome, 'rows')"),
    }
    marked_pages = _mark_read_pages(
        pages, rules, fetch_aggregates, most_pages=most_pages
    )
    return _add_verdict(with_columns(marked_pages, n_records="records_read"), rules)


def _extract_verdicts(audited_pages: DataFrame) -> DataFrame:
    return audited_pages.filter("page_no <=> first_page").select(
        "athlete_id", *AUDIT_COLUMNS
    )


def _add_verdict(df: DataFrame, rules: Rules) -> DataFrame:
    """Derive ``verdict`` and ``failed_page`` from ``pages_read``, ``n_records`` and ``last_outcome``."""
    verdict_expr = f"""CASE
        WHEN last_outcome = 'end' THEN IF(n_records > 0, 'ok', 'empty')
        WHEN last_outcome <> 'rows' THEN last_outcome
        WHEN {_reaches_cap_expr("n_records", rules)} THEN 'ok'
        ELSE 'incomplete' END"""
    failed_page_expr = """int(CASE
        WHEN verdict = 'incomplete' THEN pages_read + 1
        WHEN verdict NOT IN ('ok', 'empty') THEN pages_read END)"""
    return with_columns(
        with_columns(df, verdict=verdict_expr), failed_page=failed_page_expr
    ).drop("last_outcome")


def _paginate_fetches(
    fetches: DataFrame, rules: Rules, fields: Sequence[str]
) -> DataFrame:
    """Fold over each fetch's sorted ``pages``, skipping duplicate and out-of-sequence pages."""
    initial_state = f"""named_struct(
        'outcome', 'rows',
        'pages_read', 0L,
        'records', CAST(array() AS {bodies.listing_schema(fields)}))"""
    next_state = """named_struct(
        'outcome', page.outcome,
        'pages_read', walk.pages_read + 1,
        'records', IF(page.outcome = 'rows', concat(walk.records, page.records), walk.records))"""
    is_read = f"""walk.outcome = 'rows' AND page.page_no = walk.pages_read + 1
        AND NOT {_reaches_cap_expr("array_size(walk.records)", rules)}"""
    fold_expr = f"aggregate(pages, {initial_state}, (walk, page) -> IF({is_read}, {next_state}, walk))"
    paginated = with_columns(
        with_columns(fetches, walked=fold_expr),
        last_outcome="walked.outcome",
        pages_read="walked.pages_read",
        n_records="bigint(array_size(walked.records))",
    )
    audited = with_columns(
        _add_verdict(paginated, rules),
        records="IF(verdict = 'ok', walked.records, NULL)",
    )
    return audited.drop("pages", "walked")
