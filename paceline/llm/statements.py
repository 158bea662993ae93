"""Reference DuckDB SQL for the exact queries, used by the tests to verify their results."""

from __future__ import annotations

from importlib.resources import files


def load_sql(name: str) -> str:
    """Return the contents of ``sql/<name>.sql``, which references the input tables by name."""
    return (files("paceline.llm") / "sql" / f"{name}.sql").read_text(encoding="utf-8")
