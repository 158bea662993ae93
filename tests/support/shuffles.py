"""Helpers for inspecting a local Spark session's shuffle files."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import SparkSession


def list_shuffle_files(spark: SparkSession) -> set[Path]:
    """Return the shuffle map output files that are still on disk."""
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir).glob("*/shuffle_*.data")
    }
