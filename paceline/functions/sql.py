"""Helpers for safely embedding Python values in Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from itertools import chain

LiteralValue = str | int | float | date | None

# A dollar sign is escaped because Spark would otherwise expand ${...} as a variable.
_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\u0024"})


def literal(value: LiteralValue) -> str:
    """Convert a Python value to a SQL literal. Datetimes become ``TIMESTAMP_NTZ``."""
    match value:
        case None:
            return "NULL"
        case str():
            return f"'{value.translate(_ESCAPES)}'"
        case datetime():
            return f"TIMESTAMP_NTZ '{value}'"
        case date():
            return f"DATE '{value}'"
        case float():
            return f"double('{value}')"
        case int():
            return str(value)
    raise TypeError(f"no SQL literal for {value!r}")


def literal_list(values: Iterable[LiteralValue]) -> str:
    """Format values as a comma-separated list of SQL literals."""
    return ", ".join(map(literal, values))


def is_in(value: str, options: Iterable[LiteralValue]) -> str:
    """Build an ``IN`` predicate for ``value``, or ``false`` if there are no options."""
    literals = literal_list(options)
    return f"({value} IN ({literals}))" if literals else "false"


def any_of(conditions: Iterable[str]) -> str:
    """Combine conditions with ``OR``, or return ``false`` if there are none."""
    return f"({' OR '.join(conditions) or 'false'})"


def case_when(branches: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a ``CASE WHEN`` expression from ``(condition, result)`` pairs; the first match wins."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in branches
    )
    return f"CASE {when_clauses} ELSE {otherwise} END" if when_clauses else otherwise


def map_lookup(
    key: str, mapping: Mapping[str, LiteralValue], otherwise: str = "NULL"
) -> str:
    """Look up ``key`` in a small literal map, falling back to ``otherwise``."""
    if not mapping:
        return otherwise
    return f"coalesce(try_element_at(map({literal_list(chain(*mapping.items()))}), {key}), {otherwise})"


def let(name: str, value: str, result: str) -> str:
    """Bind an expensive ``value`` to ``name`` within ``result``, so it is evaluated only once."""
    return f"transform(array({value}), {name} -> {result})[0]"


def fail_on_overflow(value: str, column: str) -> str:
    """Return ``value``, or, if null, raise an error naming the row whose ``column`` overflowed."""
    row_context = "' of athlete ', athlete_id, ' at src_order ', src_order"
    return f"coalesce({value}, raise_error(concat('{column} ', {column}, {row_context}, ' is too large')))"
