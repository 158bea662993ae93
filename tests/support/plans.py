"""Physical plans as text."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

from pyspark.sql import DataFrame


def explain_plan(rows: DataFrame, mode: str = "simple") -> str:
    """What ``explain`` prints."""
    with redirect_stdout(io.StringIO()) as printed:
        rows.explain(mode=mode)
    return printed.getvalue()


def explain_final_plan(rows: DataFrame) -> str:
    """The plan after adaptive execution has run it."""
    rows.collect()
    return explain_plan(rows).partition("== Initial Plan ==")[0]
