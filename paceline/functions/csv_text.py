"""Parsing and formatting of CSV text stored in a column.

Spark's file reader applies one header to every file and cannot detect truncated files, and
``from_csv`` parses only a single record. Logs have different headers and must be validated
individually, so they are split with regular expressions. All quantifiers are possessive, which
keeps matching linear and avoids stack overflows on long fields.
"""

from __future__ import annotations

from paceline.functions.sql import let, literal
from paceline.functions.text import regex_extract, regex_matches, regex_replace

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_HEADER_PREFIX_PATTERN = r"^\uFEFF?+(?:\r?\n)*+"


def records(text: str, separator: str = ",") -> str:
    """Split CSV text into records, dropping the byte-order mark, line endings and empty lines."""
    pattern = rf"(?:^\uFEFF)?+{_record_pattern(separator)}"
    return f"array_remove(regexp_extract_all({text}, {literal(pattern)}), '')"


def strip_header(text: str) -> str:
    """Remove the header record from CSV text."""
    return regex_replace(text, _HEADER_PREFIX_PATTERN + _record_pattern(","), "")


def is_semicolon_delimited(text: str) -> str:
    """Check whether the first non-empty line contains more semicolons than commas."""
    first_line = regex_extract(text, rf"{_HEADER_PREFIX_PATTERN}([^\n]*+)")
    return let(
        "line", first_line, f"{_count_char('line', ';')} > {_count_char('line', ',')}"
    )


def fields(record: str, separator: str = ",") -> str:
    """Split a record into an array of unquoted field values."""
    pattern_literal = literal(f"{separator}({_field_pattern(separator)})")
    raw_fields = (
        f"regexp_extract_all(concat('{separator}', {record}), {pattern_literal})"
    )
    content = regex_replace("field", f'^"({_QUOTED_CONTENT_PATTERN})"', "$1")
    value = f"""IF(startswith(field, '"'), replace({content}, '""', '"'), field)"""
    unquoted_fields = f"transform({raw_fields}, field -> {value})"
    return f"""IF(contains({record}, '"'), {unquoted_fields}, split({record}, '{separator}'))"""


def has_more_fields(record: str, count: str) -> str:
    """Check for more than ``count`` fields, splitting the record only if it has enough commas."""
    return f"({_count_char(record, ',')} >= {count} AND array_size({fields(record)}) > {count})"


def quotes_are_closed(record: str, separator: str = ",") -> str:
    """Check whether every quoted field in the record has a closing quote."""
    valid_field = (
        rf'(?>"{_QUOTED_CONTENT_PATTERN}"|(?!")){_unquoted_field_pattern(separator)}'
    )
    return regex_matches(record, rf"^{valid_field}(?:{separator}{valid_field})*+\z")


def quote_field(value: str) -> str:
    """Format a string as a CSV field, quoting it only when necessary."""
    needs_quotes = regex_matches(value, r'[",\r\n]')
    return f"""IF({needs_quotes}, concat('"', replace({value}, '"', '""'), '"'), {value})"""


def format_csv_line(values: str) -> str:
    """Format a string array as a newline-terminated record, quoting a lone empty field."""
    record = f"array_join(transform({values}, value -> {quote_field('value')}), ',')"
    return f"""concat(IF({values} = array(''), '""', {record}), '\\n')"""


def _unquoted_field_pattern(separator: str) -> str:
    return rf"(?:[^{separator}\r\n]++|\r(?!\n))*+"


def _field_pattern(separator: str) -> str:
    """Build the regex for one field. An unterminated quote consumes the rest of the text."""
    return (
        rf'(?:"{_QUOTED_CONTENT_PATTERN}(?:"|\z))?+{_unquoted_field_pattern(separator)}'
    )


def _record_pattern(separator: str) -> str:
    """Build the regex for one record, with a fast path for the common case of no quotes."""
    field_pattern = _field_pattern(separator)
    return rf'([^"\r\n]*+|{field_pattern}(?:{separator}{field_pattern})*+)(?:\r?\n|\z)'


def _count_char(text: str, character: str) -> str:
    return f"(octet_length({text}) - octet_length(replace({text}, '{character}')))"
