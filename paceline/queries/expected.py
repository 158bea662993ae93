"""DuckDB reference SQL that defines each exact query's expected result over the same tables.

The statements in ``sql/`` are written for clarity, not scale, and the tests compare the Spark
queries against them. A ``-- uses: a, b`` directive includes other statements as CTEs. An entry
such as ``log=c`` substitutes statement ``c`` for ``log`` throughout the query.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files("paceline.queries") / "sql"
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_expected_sql(name: str) -> bool:
    """Return whether the query has a reference SQL file."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def get_expected_sql(name: str) -> str:
    """Return the query's reference SQL with all dependencies included as CTEs."""
    return compose_sql(_read_sql(name))


def compose_sql(statement: str, **overrides: str) -> str:
    """Include a statement's dependencies as CTEs; ``overrides`` replaces dependencies by name."""
    ctes = dict(overrides)

    def add_dependencies(sql: str) -> None:
        for directive in _USES_PATTERN.findall(sql):
            for dependency in directive.split(", "):
                alias, _, source = dependency.partition("=")
                if alias not in ctes:
                    add_dependencies(definition := _read_sql(source or alias))
                    ctes[alias] = definition

    add_dependencies(statement)
    definitions = (
        f"{alias} AS (\n{sql})" for alias, sql in {**ctes, "result": statement}.items()
    )
    return "WITH " + ",\n".join(definitions) + "\nSELECT * FROM result"


def _read_sql(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
