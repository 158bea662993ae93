"""Parsing of the tracking service's response bodies against declared schemas."""

from __future__ import annotations

from collections.abc import Iterable

from paceline.functions.sql import let, literal

HTTP_OK = 200
HTTP_RATE_LIMITED = 429

# Session fields that the log reads from a listing page, with their Spark types.
SESSION_FIELDS = {
    "id": "bigint",
    "name": "string",
    "type": "string",
    "start_date_local": "string",
    "distance": "double",
    "moving_time": "double",
    "average_speed": "double",
    "total_elevation_gain": "double",
    "average_heartrate": "double",
    "average_watts": "double",
    "gear_id": "string",
}
# Spark cannot prune fields from a parsed page, so jobs request only the fields they need.
ALL_FIELDS = tuple(SESSION_FIELDS)
ID_ONLY = ("id",)
ID_AND_START = ("id", "start_date_local")
CORE_FIELDS = (*ID_AND_START, "name", "type", "distance", "moving_time")


def listing_schema(fields: Iterable[str]) -> str:
    """Return the DDL schema of a listing page with the given fields."""
    return f"array<struct<{', '.join(f'{name}: {SESSION_FIELDS[name]}' for name in fields)}>>"


def parse_json_strict(body: str, data_type: str) -> str:
    """Parse the body as ``data_type``, returning null on malformed JSON or a schema mismatch.

    At the top level, ``from_json`` ignores trailing text and reads an object as a one-element
    array, which would turn an error message into a session. Wrapping the body in an envelope with
    a trailing sentinel field prevents both. Trailing text could still be parsed as extra envelope
    fields, so the body must also parse as the only element of a JSON array.
    """
    envelope = f"""from_json(
        concat('{{"body":', {body}, ',"closed":true}}'),
        {literal(f"body {data_type}, closed boolean")},
        map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'))"""
    is_single_value = f"json_array_length(concat('[', {body}, ']')) = 1"
    return let(
        "envelope",
        envelope,
        f"IF(envelope.closed AND {is_single_value}, envelope.body, NULL)",
    )


def classify_page_response(status: str, body: str, records: str) -> str:
    """Classify a listing page response, given its ``records`` from :func:`parse_json_strict`."""
    return f"""CASE
        WHEN {status} IS DISTINCT FROM {HTTP_OK} THEN 'http_error'
        WHEN {records} IS NOT NULL THEN IF(array_size({records}) > 0, 'rows', 'end')
        WHEN array_contains(json_object_keys({body}), 'message')
            AND {parse_json_strict(body, "struct<message: string>")} IS NOT NULL THEN 'api_error'
        ELSE 'bad_body' END"""


def parse_detail_calories(status: str, body: str) -> str:
    """Extract calories from a detail response: 0 if absent, null if it failed or is malformed."""
    detail = parse_json_strict(body, "struct<calories: double>")
    calories = let(
        "detail", detail, "IF(detail IS NULL, NULL, coalesce(detail.calories, 0D))"
    )
    return f"IF({status} = {HTTP_OK}, {calories}, NULL)"


def classify_detail_response(status: str, calories: str) -> str:
    """Classify a detail response, given its ``calories`` from :func:`parse_detail_calories`."""
    return f"""CASE
        WHEN {calories} IS NOT NULL THEN 'success'
        WHEN {status} = {HTTP_RATE_LIMITED} THEN 'limited'
        ELSE 'failed' END"""
