"""Validate, parse and serialise the CSV exchange format.

``files`` has ``athlete_id``, ``csv_text`` and ``records_before``. Each row is a whole file, or a
chunk of a large file with the header prepended. All operations are per row and need no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from paceline.functions import csv_text
from paceline.functions.periods import format_local_timestamp
from paceline.functions.sql import literal_list
from paceline.operators.frames import with_columns

# A double outside the bigint range is already integral; write it without scientific notation.
_WHOLE_SECONDS_EXPR = """IF(moving_s IS NULL, NULL,
    coalesce(string(try_cast(moving_s AS BIGINT)), format_string('%.0f', moving_s)))"""

# Maps each header of the exchange format, in file order, to the expression for its value.
_EXPORT_EXPRS = {
    "Datum van activiteit": format_local_timestamp("started_at"),
    "Naam activiteit": csv_text.quote_field("activity_name"),
    "Activiteitstype": csv_text.quote_field("activity_type"),
    "Afstand": "distance_km",
    "Hoogtemeters": "elevation_m",
    "Beweegtijd": _WHOLE_SECONDS_EXPR,
    "Gemiddelde snelheid": "speed_kmh",
    "Gemiddelde hartslag": "heart_rate",
    "Gemiddeld wattage": "watts",
    "Uitrusting voor activiteit": csv_text.quote_field("gear"),
    "Calorieën": "calories",
}
HEADER_LINE = ",".join(_EXPORT_EXPRS) + "\n"

# Source headers for each text field, in priority order; the first non-empty value is used.
_HEADERS_BY_FIELD = {
    "date_text": ("Datum van activiteit",),
    "activity_name": ("Naam activiteit",),
    "activity_type": ("Activiteitstype",),
    "distance_text": ("Afstand",),
    "elevation_text": ("Hoogtemeters", "Hoogteverschil", "Elevatiewinst"),
    "moving_text": ("Beweegtijd",),
    "speed_text": ("Gemiddelde snelheid",),
    "heart_rate_text": ("Gemiddelde hartslag",),
    "watts_text": ("Wattage", "Gemiddeld wattage"),
    "gear": ("Uitrusting voor activiteit",),
    "calories_text": ("Calorieën",),
}
_OPTIONAL_FIELDS = ("elevation_text", "watts_text", "gear", "calories_text")
_REQUIRED_HEADERS = [
    names[0]
    for field, names in _HEADERS_BY_FIELD.items()
    if field not in _OPTIONAL_FIELDS
]
_KNOWN_HEADERS = [name for names in _HEADERS_BY_FIELD.values() for name in names]


def assemble_files(files: DataFrame) -> DataFrame:
    """Convert a table holding each athlete's complete ``csv_text`` to the ``files`` schema."""
    return files.selectExpr("athlete_id", "0L AS records_before", "csv_text")


def audit_files(files: DataFrame) -> DataFrame:
    """Assign each file a ``verdict``: ``empty``, ``missing_column``, ``malformed`` or ``ok``.

    A file is malformed if it has an unclosed quote or a record with more fields than the header.
    ``first_missing`` names the first missing column; ``n_records`` counts a valid file's records.
    """
    return validate_files(files).selectExpr(
        *files.drop("csv_text", "records_before").columns,
        "verdict",
        "IF(verdict = 'ok', array_size(records) - 1L, NULL) AS n_records",
        "first_missing",
    )


def read_records(files: DataFrame) -> DataFrame:
    """Parse the records of all valid files into string columns, mapped by header name.

    ``src_order`` is the position in the athlete's log. Empty and missing fields are null.
    """
    # Resolve header positions once per file, before exploding its records into rows.
    positions = f"""transform(array({literal_list(_KNOWN_HEADERS)}),
        name -> nullif(int(array_position(header, name)), 0))"""
    records = with_columns(validate_files(files), positions=positions).selectExpr(
        "athlete_id",
        "records_before",
        "positions",
        "posexplode(IF(verdict = 'ok', records, NULL)) AS (record_no, record)",
    )
    with_fields = with_columns(
        records.filter("record_no > 0"), fields=csv_text.fields("record")
    )
    return with_fields.selectExpr(
        "athlete_id",
        "records_before + record_no AS src_order",
        *(
            f"{_first_non_empty_expr(headers)} AS {field}"
            for field, headers in _HEADERS_BY_FIELD.items()
        ),
    )


def csv_line_expr() -> str:
    """Return an expression that serialises a log row as a newline-terminated CSV record."""
    fields = ", ".join(
        f"coalesce(string({value}), '')" for value in _EXPORT_EXPRS.values()
    )
    return f"concat(concat_ws(',', {fields}), '\\n')"


def first_missing(header: str) -> str:
    """Return an expression for the first required column not in the ``header`` array, or null."""
    return f"get(array_except(array({literal_list(_REQUIRED_HEADERS)}), {header}), 0)"


def validate_files(files: DataFrame) -> DataFrame:
    """Add each file's ``records``, ``header``, ``first_missing`` column and ``verdict``."""
    with_records = with_columns(files, records=csv_text.records("csv_text"))
    with_header = with_columns(with_records, header=csv_text.fields("get(records, 0)"))
    checked = with_columns(with_header, first_missing=first_missing("header"))
    # An unclosed quote consumes the rest of the file, so only the last record needs that check.
    verdict_expr = f"""CASE
        WHEN header IS NULL THEN 'empty'
        WHEN first_missing IS NOT NULL THEN 'missing_column'
        WHEN NOT {csv_text.quotes_are_closed("try_element_at(records, -1)")} THEN 'malformed'
        WHEN exists(records, record -> {csv_text.has_more_fields("record", "array_size(header)")})
            THEN 'malformed'
        ELSE 'ok' END"""
    return with_columns(checked, verdict=verdict_expr)


def _first_non_empty_expr(headers: tuple[str, ...]) -> str:
    indices = map(_KNOWN_HEADERS.index, headers)
    value_exprs = (
        f"nullif(try_element_at(fields, positions[{index}]), '')" for index in indices
    )
    return f"coalesce({', '.join(value_exprs)})"
