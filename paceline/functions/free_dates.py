"""Lenient parsing of free-form dates written by users and other tools.

The text is split into a time part and a date part, and the date part is matched against a list of
formats. Missing date parts are never inferred: text without a complete, valid date yields null.
"""

from __future__ import annotations

from paceline.functions.dates import KNOWN_MONTHS, YEAR_PATTERN, make_local_timestamp
from paceline.functions.periods import from_local_epoch_seconds
from paceline.functions.sql import map_lookup
from paceline.functions.text import (
    with_regex_groups,
    regex_matches,
    normalise_whitespace,
    regex_replace,
)

# Dutch and English month names, in full or abbreviated.
_MONTH_NAME_PATTERN = (
    r"(?<month>jan(?:uar[iy])?|feb(?:ruar[iy])?|mrt|maart|mar(?:ch)?|apr(?:il)?|mei|may|jun[ie]?"
    r"|jul[iy]?|aug(?:ust(?:us)?)?|sep(?:t(?:ember)?)?|o[ck]t(?:ober)?|nov(?:ember)?|dec(?:ember)?)"
)
# Filler words to ignore: weekdays, prepositions and ordinal suffixes.
_FILLER_PATTERN = (
    r"\b(?:(?:maan|dins|woens|donder|vrij|zater|zon)dag|ma|di|wo|do|vr|za|zo"
    r"|(?:mon|tues|wednes|thurs|fri|satur|sun)day|mon|tue|wed|thu|fri|sat|sun"
    r"|om|op|uur|at|on|of|the)\b|(?<=\d)(?:ste|de|e|st|nd|rd|th)\b"
)
# Fractional seconds and time zones are dropped because start times are whole seconds in local time.
_TIME_PATTERN = (
    r"(?:(?<=\d)t|(?<![\d:+]))(?<hour>\d\d?)(?=[:uh]\d\d|\s*[ap]\.?m\b)(?:[:uh](?<minute>\d\d))?"
    r"(?::(?<second>\d\d)(?:[.,]\d+)?)?(?:\s*(?<half>[ap])\.?m\b\.?)?"
    r"(?:\s*(?:z|utc|gmt|ces?t)\b)?(?:\s*[+-]\d\d?(?::?\d\d)?\b)?"
)
_COMPACT_TIME_PATTERN = r"^\s*(\d{8})[t _]?(\d\d)(\d\d)(\d\d)"
# Unix epoch seconds or milliseconds, for the years 2001 to 2033.
_EPOCH_PATTERN = r"^\s*(?<seconds>1\d{9})(?:\d{3}|\.\d+)?\s*\z"
_TWO_DIGIT_YEAR_PIVOT = 69

_DAY = r"(?<day>\d\d?)"
_MONTH = r"(?<month>\d\d?)"
_FULL_YEAR = f"(?<year>{YEAR_PATTERN})"
_ANY_YEAR = rf"(?<year>{YEAR_PATTERN}|\d\d)"
# As in the fixed-format parsers, numeric dates are month-first unless only day-first is valid.
_DATE_FORMAT_PATTERNS = {
    "year_first": f"{_FULL_YEAR} {_MONTH} {_DAY}",
    "compact": r"(?<year>(?:19|20)\d\d)(?<month>\d\d)(?<day>\d\d)",
    "day_month_name": f"{_DAY} ?{_MONTH_NAME_PATTERN} ?{_ANY_YEAR}",
    "month_name_day": f"{_MONTH_NAME_PATTERN} ?{_DAY} {_ANY_YEAR}",
    "year_month_name": f"{_FULL_YEAR} ?{_MONTH_NAME_PATTERN} ?{_DAY}",
    "month_first": f"{_MONTH} {_DAY} {_ANY_YEAR}",
    "day_first": f"{_DAY} {_MONTH} {_ANY_YEAR}",
}
_ENGLISH_MONTH_PATTERN = "(?:january|february|march|april|may|june|july|august|september|october|november|december)"
# Formats commonly written by spreadsheets, calendars and other services, after normalisation.
_COMMON_FORMAT_PATTERNS = (
    rf"{YEAR_PATTERN}-\d\d-\d\d \d\d:\d\d",
    rf"{YEAR_PATTERN}-\d\d-\d\dt\d\d:\d\d:\d\d[+-]\d\d:\d\d",
    rf"{YEAR_PATTERN}/\d\d/\d\d \d\d:\d\d:\d\d",
    rf"\d\d?\.\d\d?\.{YEAR_PATTERN} \d\d?:\d\d",
    rf"{_ENGLISH_MONTH_PATTERN} \d\d?, {YEAR_PATTERN}",
    rf"[a-z]+day, \d\d?(?:st|nd|rd|th) {_ENGLISH_MONTH_PATTERN} {YEAR_PATTERN} \d\d?:\d\d [ap]m",
)


def normalise_date_text(text: str) -> str:
    """Lowercase the text, normalise whitespace and insert colons into a compact time."""
    return regex_replace(
        normalise_whitespace(f"lower({text})"), _COMPACT_TIME_PATTERN, "$1 $2:$3:$4"
    )


def is_common_format(normalised: str) -> str:
    """Check whether the text matches a common date format, such as ``March 5, 2024``."""
    return regex_matches(normalised, rf"^ ?(?:{'|'.join(_COMMON_FORMAT_PATTERNS)}) ?\z")


def extract_time_part(normalised: str) -> str:
    """Extract the time as ``H:mm:ss``. The result is empty if absent and unparseable if invalid."""
    hour = """CASE
        WHEN found.half = '' THEN found.hour
        WHEN int(found.hour) NOT BETWEEN 1 AND 12 THEN 'impossible'
        ELSE string(int(found.hour) % 12 + IF(found.half = 'p', 12, 0)) END"""
    time_of_day = f"concat_ws(':', {hour}, lpad(found.minute, 2, '0'), lpad(found.second, 2, '0'))"
    return f"coalesce({with_regex_groups(normalised, f'^.*?{_TIME_PATTERN}.*', time_of_day)}, '')"


def extract_date_part(normalised: str) -> str:
    """Remove the time and filler words, and return the remaining tokens separated by spaces."""
    date_text = regex_replace(
        regex_replace(normalised, _TIME_PATTERN, " "), _FILLER_PATTERN, " "
    )
    tokens = regex_replace(date_text, r"[^\p{L}\d]+", " ")
    return f"trim({tokens})"


def parse_timestamp_candidates(
    normalised: str, date_part: str, time_part: str
) -> dict[str, str]:
    """Return a timestamp expression per format in priority order, each null if it does not match."""
    year = f"""CASE
        WHEN length(found.year) = 4 THEN found.year
        WHEN int(found.year) >= {_TWO_DIGIT_YEAR_PIVOT} THEN concat('19', found.year)
        ELSE concat('20', found.year) END"""
    month = map_lookup("left(found.month, 3)", KNOWN_MONTHS, "int(found.month)")
    timestamp = make_local_timestamp(year, month, "found.day", time_part)
    return {
        **{
            name: with_regex_groups(date_part, rf"^{pattern}\z", timestamp)
            for name, pattern in _DATE_FORMAT_PATTERNS.items()
        },
        "epoch": with_regex_groups(
            normalised,
            _EPOCH_PATTERN,
            from_local_epoch_seconds("bigint(found.seconds)"),
        ),
    }
