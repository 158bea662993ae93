"""Calendar arithmetic on local times. Nothing here depends on the session's time zone."""

from __future__ import annotations

from datetime import date

SECONDS_PER_HOUR = 3600


def week_start(day: str, first_weekday: int) -> str:
    """The latest date on or before ``day`` that falls on ``first_weekday`` (0 is Monday)."""
    return f"date_sub({day}, pmod(weekday({day}) - {first_weekday}, 7))"


def seconds_between(start: str, end: str) -> str:
    """The exact seconds between two local times, as a decimal.

    ``timestampdiff`` would take a detour through the session's zone and its summer time.
    """
    return f"CAST({end} - {start} AS DECIMAL(20, 6))"


def to_local_epoch_seconds(time: str) -> str:
    """A local time as whole seconds since the start of 1970 on the same clock."""
    return f"CAST({time} - TIMESTAMP_NTZ '1970-01-01 00:00:00' AS BIGINT)"


def from_local_epoch_seconds(seconds: str) -> str:
    """The inverse of :func:`clock_seconds`."""
    return f"(TIMESTAMP_NTZ '1970-01-01 00:00:00' + INTERVAL 1 SECOND * ({seconds}))"


def format_local_timestamp(time: str) -> str:
    """A local time written as ``yyyy-MM-dd HH:mm:ss``."""
    return f"substring_index(CAST({time} AS STRING), '.', 1)"


def day_of_year(day: date) -> int:
    """The day of the year, from 1."""
    return day.timetuple().tm_yday
