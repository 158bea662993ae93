"""Scratch storage in the cluster's shared checkpoint folder, which survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from paceline.sources.filesystem import Location, TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], str] = {}


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's scratch folder, which is deleted on exit."""
    return f"{_get_application_folder(spark)}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage by writing it to shared storage.

    Unlike a checkpoint, a Parquet table supports column pruning and gives the planner accurate
    size statistics, so it is broadcast only when it is actually small.
    """
    return _materialize_at(
        rows, scratch_path(rows.sparkSession, "step"), compression=compression
    )


def observed(
    rows: DataFrame,
    store: Callable[[DataFrame], DataFrame] = materialize,
    /,
    **aggregates: str,
) -> tuple[DataFrame, dict[str, Any]]:
    """Store a DataFrame and collect aggregate metrics during the write, avoiding a separate job."""
    observation = Observation()
    metric_exprs = (F.expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    return store(rows.observe(observation, *metric_exprs)), observation.get


def materialize_and_count(
    rows: DataFrame, store: Callable[[DataFrame], DataFrame] = materialize
) -> tuple[DataFrame, int]:
    """Store a DataFrame and return it with its row count, collected by :func:`observed`."""
    stored_df, metrics = observed(rows, store, n_rows="count(*)")
    return stored_df, metrics["n_rows"]


class CheckpointSlot:
    """A checkpoint for an iteratively updated table that keeps only the latest version on disk."""

    def __init__(self) -> None:
        self._folder: TemporaryFolder | None = None

    def store(self, rows: DataFrame, **write_options: Any) -> DataFrame:
        """:func:`materialize` ``rows``, replacing the previous table, which they may depend on."""
        spark = rows.sparkSession
        folder = Location(spark, _get_application_folder(spark)).make_temporary_folder(
            "state"
        )
        try:
            stored_df = _materialize_at(rows, f"{folder.uri}/rows", **write_options)
        except BaseException:
            folder.remove()
            raise
        self.clear()
        self._folder = folder
        return stored_df

    def clear(self) -> None:
        """Delete the stored table. DataFrames derived from it can no longer be computed."""
        if self._folder:
            self._folder.remove()
        self._folder = None


@contextmanager
def staged(rows: DataFrame, **write_options: Any) -> Iterator[DataFrame]:
    """:func:`materialize` ``rows`` for one ``with`` block, so streams do not leak scratch files."""
    slot = CheckpointSlot()
    try:
        yield slot.store(rows, **write_options)
    finally:
        slot.clear()


def _materialize_at(
    rows: DataFrame, path: str, compression: str | None = None, **write_options: Any
) -> DataFrame:
    rows.write.options(**write_options).parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_application_folder(spark: SparkSession) -> str:
    shared_folder = _get_shared_folder(spark)
    key = (spark.sparkContext.applicationId, shared_folder)
    if key not in _application_folders:
        _application_folders[key] = (
            Location(spark, shared_folder).make_temporary_folder("paceline").uri
        )
    return _application_folders[key]


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return _create_local_temp_folder()


@cache
def _create_local_temp_folder() -> str:
    return f"file://{tempfile.mkdtemp(prefix='paceline-')}"
