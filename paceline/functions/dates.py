"""Parsers for export date formats. Each returns a local timestamp, or null if parsing fails."""

from __future__ import annotations

from collections.abc import Mapping

from paceline.functions.sql import literal, map_lookup
from paceline.functions.text import (
    with_regex_groups,
    regex_matches,
    normalise_whitespace,
    regex_replace,
    strip,
)


def _build_month_map(names: str) -> dict[str, int]:
    return {name: number for number, name in enumerate(names.split(), start=1)}


# Month abbreviations, January to December.
DUTCH_MONTHS = _build_month_map("jan feb mrt apr mei jun jul aug sep okt nov dec")
ENGLISH_MONTHS = _build_month_map("jan feb mar apr may jun jul aug sep oct nov dec")
# The first three letters of any Dutch or English month name; "maart" does not start with "mrt".
KNOWN_MONTHS = {**DUTCH_MONTHS, **ENGLISH_MONTHS, "maa": 3}

YEAR_PATTERN = r"(?!0000)\d{4}"
# Any amount of Unicode whitespace, including non-breaking spaces.
PADDING_PATTERN = r"\p{IsWhite_Space}*+"
_ISO_DATE_PATTERN = rf"^{PADDING_PATTERN}{YEAR_PATTERN}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\dZ?)?{PADDING_PATTERN}\z"
_DUTCH_DATE_PATTERN = (
    rf"(?s)^\s*+0*(?<day>\d\d?)\s++(?<month>\S{{1,3}})\S*+\s++(?<year>{YEAR_PATTERN})"
    r"(?:\s++(?<clock>(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d))?(?!\S).*+"
)
_ENGLISH_DATE_PATTERN = (
    rf"(?i)^{PADDING_PATTERN}(?<month>[a-z]{{3}}) (?<day>\d\d?), (?<year>{YEAR_PATTERN}), "
    rf"(?<hour>0?[1-9]|1[0-2])(?<rest>:\d\d:\d\d) (?<half>[ap])m{PADDING_PATTERN}\z"
)
_NUMERIC_DATE_PATTERN = (
    rf"^{PADDING_PATTERN}(?<first>\d\d?)[-/](?<second>\d\d?)[-/](?<year>{YEAR_PATTERN})"
    rf"(?: (?<clock>\d\d:\d\d(?::\d\d)?))?{PADDING_PATTERN}\z"
)

_NOON = "'12:00:00'"


def make_local_timestamp(year: str, month: str, day: str, time_of_day: str) -> str:
    """Build a local timestamp, or null if invalid. An empty ``time_of_day`` means midnight."""
    text = f"concat({year}, '-', {month}, '-', {day}, ' ', {time_of_day})"
    return f"try_cast({text} AS TIMESTAMP_NTZ)"


def clean_date_text(text: str) -> str:
    """Lowercase the text, normalise whitespace and keep only a-z, digits, colons and spaces."""
    return regex_replace(normalise_whitespace(f"lower({text})"), "[^a-z0-9 :]", "")


def parse_dutch_date(
    cleaned_text: str,
    default_month: int | None,
    months: Mapping[str, int] = DUTCH_MONTHS,
    *,
    keep_time: bool = False,
) -> str:
    """Parse a date such as ``7 okt 2023`` from the output of :func:`clean_date_text`.

    The time is noon, unless ``keep_time`` is set and a time follows the year.
    """
    month = map_lookup("found.month", months, literal(default_month))
    time_of_day = f"IF(found.clock = '', {_NOON}, found.clock)" if keep_time else _NOON
    return with_regex_groups(
        cleaned_text,
        _DUTCH_DATE_PATTERN,
        make_local_timestamp("found.year", month, "found.day", time_of_day),
    )


def parse_iso_date(text: str) -> str:
    """Parse a date such as ``2024-03-05``, with an optional time. A trailing ``Z`` is ignored."""
    stripped = strip(text, unicode=True)
    return f"IF({regex_matches(text, _ISO_DATE_PATTERN)}, try_cast(rtrim('Z', {stripped}) AS TIMESTAMP_NTZ), NULL)"


def parse_english_date(text: str) -> str:
    """``Mar 5, 2024, 7:30:00 PM``."""
    month = map_lookup("lower(found.month)", ENGLISH_MONTHS)
    time_of_day = (
        "concat(int(found.hour) % 12 + IF(found.half IN ('p', 'P'), 12, 0), found.rest)"
    )
    return with_regex_groups(
        text,
        _ENGLISH_DATE_PATTERN,
        make_local_timestamp("found.year", month, "found.day", time_of_day),
    )


def parse_numeric_date(text: str, *, day_first: bool = False) -> str:
    """Parse a date such as ``3-5-2024`` or ``3/5/2024``, with an optional time.

    A number above 12 can only be the day; ``day_first`` resolves ambiguous dates.
    """
    is_day_first = "int(found.second) <= 12" if day_first else "int(found.first) > 12"
    month = f"IF({is_day_first}, found.second, found.first)"
    day = f"IF({is_day_first}, found.first, found.second)"
    return with_regex_groups(
        text,
        _NUMERIC_DATE_PATTERN,
        make_local_timestamp("found.year", month, day, "found.clock"),
    )


def day_first_vote(text: str) -> str:
    """Score a numeric date: 1 if it must be day-first, -1 if it must be month-first, else 0."""
    return with_regex_groups(
        text,
        _NUMERIC_DATE_PATTERN,
        "int(int(found.first) > 12) - int(int(found.second) > 12)",
    )
