"""Registry of built-in queries by name, and a job that publishes a query's result."""

from __future__ import annotations

import inspect

from pyspark.sql import SparkSession

from paceline.queries import (
    estimates,
    ingest,
    insights,
    jobs,
    preparation,
    reports,
    streams,
)
from paceline.sources.store import Version, publish

QUERIES = {
    name: function
    for module in (preparation, reports, ingest, insights, jobs, streams, estimates)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def publish_query(
    spark: SparkSession, name: str, data_dir: str, output: str
) -> Version:
    """Run a built-in query and publish its result as a table of the same name."""
    if name not in QUERIES:
        raise ValueError(f"there is no query named {name!r}")
    result = QUERIES[name](spark, data_dir)
    with publish(spark, output) as draft:
        draft.replace(name, result)
    return draft
