"""Atomic, versioned publishing of a job's Parquet tables.

Each run writes to its own directory and then commits a small manifest that lists the directories
of every table. Readers resolve tables through the latest manifest, so they never see a partial
run, a failed run leaves the previous version readable, and a job can read the table it is
replacing::

    output/_versions/0000000002.json
    output/v1-5f0c.../activities/part-....parquet
    output/v2-91ab.../activities/part-....parquet

Tables that are upserted by key have one directory per bucket. An upsert rewrites only the affected
buckets and the manifest carries the others forward, so every read is a plain Parquet scan.
Files are never overwritten or deleted. An output directory supports only one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from paceline.operators.frames import with_columns
from paceline.operators.skew import filter_join, filter_by_athletes
from paceline.session import run_concurrently
from paceline.sources import buckets
from paceline.sources.filesystem import Location
from paceline.sources.scratch import staged

_MANIFEST_DIR = "_versions"
_MANIFEST_PATH_TEMPLATE = _MANIFEST_DIR + "/{:010d}.json"

TableSource = DataFrame | Callable[[], DataFrame]


@dataclass
class _ManifestEntry:
    """A table's schema and directories. Bucketed tables list one per bucket, or None if empty."""

    schema: dict | None = None
    folders: list[str | None] = field(default_factory=list)
    bucketed_by: str | None = None
    bucket_bytes: list[int] = field(default_factory=list)


class Version:
    """A snapshot of the tables in an output directory, as committed by one run.

    Attributes:
        number: the version number; 0 if nothing has been published yet.
        marks: progress markers by writer, which let a rerun skip work that is already committed.
    """

    def __init__(self, spark: SparkSession, root: str, manifest: str | None) -> None:
        metadata = json.loads(manifest or "{}")
        self.number: int = metadata.get("number", 0)
        self.marks: dict[str, str | int] = metadata.get("marks", {})
        self._entries = {
            name: _ManifestEntry(**entry)
            for name, entry in metadata.get("tables", {}).items()
        }
        self._spark = spark
        self._root = root

    def __contains__(self, name: str) -> bool:
        return name in self._entries

    def __iter__(self) -> Iterator[str]:
        return iter(sorted(self._entries))

    def folders(self, name: str) -> list[str]:
        """Return the paths of the table's data directories."""
        return self._paths(self._entry(name).folders)

    def is_parquet(self, name: str) -> bool:
        """Return whether the entry is a Parquet table rather than raw files such as CSV logs."""
        return self._entry(name).schema is not None

    def is_appended(self, name: str) -> bool:
        """Return whether the entry is a table that spans multiple directories due to appends."""
        entry = self._entry(name)
        return (
            self.is_parquet(name) and not entry.bucketed_by and len(entry.folders) > 1
        )

    def read(self, name: str, only: DataFrame | None = None) -> DataFrame:
        """Read a table, optionally filtered to the athletes in ``only``.

        If the table is bucketed by athlete, the scan is pruned to those athletes' buckets.
        """
        entry = self._entry(name)
        folder_indices = range(len(entry.folders))
        if only is None:
            return self._scan(entry, folder_indices)
        if entry.bucketed_by == "athlete_id":
            folder_indices = buckets.get_bucket_ids(
                only, "athlete_id", len(folder_indices)
            )
        return filter_by_athletes(self._scan(entry, folder_indices), only)

    def _entry(self, name: str) -> _ManifestEntry:
        if name not in self._entries:
            raise FileNotFoundError(
                f"no table {name!r} has been published in {self._root}"
            )
        return self._entries[name]

    def _scan(self, entry: _ManifestEntry, folder_indices: Iterable[int]) -> DataFrame:
        schema = StructType.fromJson(entry.schema)
        paths = self._paths(entry.folders[index] for index in folder_indices)
        # Spark puts partition columns last on read, so restore the schema's column order.
        df = self._spark.read.schema(schema).parquet(*paths)
        return df if df.columns == schema.names else df.select(*schema.names)

    def _paths(self, folders: Iterable[str | None]) -> list[str]:
        return [f"{self._root}/{folder}" for folder in folders if folder]


class DraftVersion(Version):
    """The next, uncommitted version, initialised with the tables of the current one."""

    def __init__(self, spark: SparkSession, root: str, manifest: str | None) -> None:
        super().__init__(spark, root, manifest)
        self.number += 1
        self._folder = f"v{self.number}-{uuid4().hex}"

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Replace the table's contents with ``df``."""
        folder = self._write(name, df, partition_by)
        self._entries[name] = _ManifestEntry(df.schema.jsonValue(), [folder])

    def replace_bucketed(
        self,
        name: str,
        df: DataFrame,
        bucket_col: str = "athlete_id",
        about_rows: int = 0,
    ) -> None:
        """Replace the table with ``df``, bucketed by ``bucket_col`` to make small upserts cheap.

        The initial bucket count is based on the row count estimate ``about_rows``. Buckets are
        then split if the written size requires more, so a good estimate avoids a second write.
        """
        schema = df.schema.jsonValue()
        n_buckets = buckets.get_bucket_count(
            self._spark, about_rows * len(df.columns) * buckets.VALUE_BYTES
        )
        if n_buckets > 1:
            self._entries[name] = _ManifestEntry(
                schema, [None] * n_buckets, bucket_col, [0] * n_buckets
            )
            self._write_buckets(name, df, range(n_buckets))
        else:
            folder = self._write(name, df)
            size_bytes = sum(self._folder_bytes(folder).values())
            self._entries[name] = _ManifestEntry(
                schema, [folder], bucket_col, [size_bytes]
            )
        self._split_to_size(name)

    def replace_all(self, tables: Mapping[str, TableSource]) -> None:
        """Replace several tables, computing and writing them concurrently."""

        def write_table(name: str, source: TableSource) -> None:
            self.replace(name, source if isinstance(source, DataFrame) else source())

        run_concurrently(
            self._spark, (partial(write_table, *table) for table in tables.items())
        )

    def append(self, name: str, df: DataFrame) -> None:
        """Append ``df`` to a table as a new directory."""
        existing_folders = self._entries[name].folders if name in self else []
        self._entries[name] = _ManifestEntry(
            df.schema.jsonValue(), [*existing_folders, self._write(name, df)]
        )

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key_cols: Sequence[str],
        cleared: DataFrame | None = None,
    ) -> None:
        """Upsert ``df``, replacing all rows with a matching key and rewriting only their buckets.

        The table is bucketed by the first key column. Existing rows whose keys appear in
        ``cleared`` are deleted even if ``df`` has no replacement for them.
        """
        if name not in self:
            self.replace_bucketed(name, df, key_cols[0])
            return
        entry = self._entries[name]
        with staged(df) as updates:
            keys_df = (
                updates
                if cleared is None
                else updates.select(*key_cols).union(cleared.select(*key_cols))
            )

            def merge_updates(existing_df: DataFrame) -> DataFrame:
                return filter_join(
                    existing_df, keys_df, key_cols, "left_anti"
                ).unionByName(updates)

            folder_indices = range(len(entry.folders))
            if entry.bucketed_by != key_cols[0] or len(folder_indices) == 1:
                self.replace_bucketed(
                    name, merge_updates(self._scan(entry, folder_indices)), key_cols[0]
                )
            elif affected_buckets := buckets.get_bucket_ids(
                keys_df, key_cols[0], len(folder_indices)
            ):
                self._write_buckets(
                    name,
                    merge_updates(self._scan(entry, affected_buckets)),
                    affected_buckets,
                )
                self._split_to_size(name)

    def add_folder(self, name: str, *, keep_earlier: bool = False) -> str:
        """Create an empty directory for files to publish with this version and return its path."""
        existing_folders = (
            self._entries[name].folders if keep_earlier and name in self else []
        )
        folder = f"{self._folder}/{name}"
        Location(self._spark, self._root).make_folder(folder)
        self._entries[name] = _ManifestEntry(folders=[*existing_folders, folder])
        return f"{self._root}/{folder}"

    def manifest(self) -> str:
        """Serialise this version's manifest to JSON."""
        tables = {name: asdict(self._entries[name]) for name in self}
        return json.dumps(
            {"number": self.number, "marks": self.marks, "tables": tables}
        )

    def _write(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        folder = f"{self._folder}/{name}"
        df.write.parquet(
            f"{self._root}/{folder}", partitionBy=list(partition_by) or None
        )
        return folder

    def _write_buckets(
        self, name: str, df: DataFrame, bucket_ids: Iterable[int]
    ) -> None:
        """Replace the given buckets with ``df``. Large buckets are written by multiple tasks."""
        entry = self._entries[name]
        bucket_col = entry.bucketed_by
        n_buckets = len(entry.folders)
        bucketed_df = with_columns(
            df, _bucket=buckets.bucket_expr(bucket_col, n_buckets)
        )
        sorted_df = bucketed_df.hint("rebalance", "_bucket").sortWithinPartitions(
            "_bucket", bucket_col
        )
        folder = self._write(f"{name}-in-{n_buckets}", sorted_df, ["_bucket"])
        partition_bytes = self._folder_bytes(folder)
        for bucket_id in bucket_ids:
            partition = f"_bucket={bucket_id}"
            entry.folders[bucket_id] = (
                f"{folder}/{partition}" if partition in partition_bytes else None
            )
            entry.bucket_bytes[bucket_id] = partition_bytes.get(partition, 0)

    def _split_to_size(self, name: str) -> None:
        entry = self._entries[name]
        new_buckets = range(
            len(entry.folders),
            buckets.get_bucket_count(self._spark, sum(entry.bucket_bytes)),
        )
        if new_buckets:
            buckets_to_split = buckets.get_buckets_to_split(
                new_buckets.start, new_buckets.stop
            )
            entry.folders += [None] * len(new_buckets)
            entry.bucket_bytes += [0] * len(new_buckets)
            self._write_buckets(
                name,
                self._scan(entry, buckets_to_split),
                [*buckets_to_split, *new_buckets],
            )

    def _folder_bytes(self, folder: str) -> Mapping[str, int]:
        return Location(self._spark, f"{self._root}/{folder}").bytes_by_folder()


def get_latest_version(spark: SparkSession, output: str) -> Version:
    """Return the latest committed version in ``output``, or an empty version if there is none."""
    location = Location(spark, output)
    return Version(spark, location.uri, location.read_last(_MANIFEST_PATH_TEMPLATE))


def is_job_output(spark: SparkSession, path: str) -> bool:
    """Return whether a job has published, or started publishing, to this directory."""
    return Location(spark, f"{path}/{_MANIFEST_DIR}").exists()


def has_data(spark: SparkSession, path: str | None) -> bool:
    """Return False if the path is None, missing, empty, or holds only output from failed runs."""
    if path is None:
        return False
    if is_job_output(spark, path):
        return get_latest_version(spark, path).number > 0
    return Location(spark, path).has_files()


def read_all_versions(
    spark: SparkSession, output: str, table_names: Sequence[str], schema: str
) -> DataFrame | None:
    """Read the ``schema`` columns of the given tables across all versions and aborted runs.

    Returns None if none of the tables has been written.
    """
    table_glob = f"v*/{{{','.join(table_names)}}}{{,-in-*}}"
    if not Location(spark, output).holds(table_glob):
        return None
    # An aborted write leaves the output of its completed tasks in _temporary, which scans skip.
    patterns = (table_glob, f"{table_glob}/_temporary/*/task_*")
    paths = [
        f"{output}/{pattern}"
        for pattern in patterns
        if Location(spark, output).holds(pattern)
    ]
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*paths)


@contextmanager
def publish(spark: SparkSession, output: str) -> Iterator[DraftVersion]:
    """Yield a draft of the next version and commit it atomically if the block succeeds."""
    location = Location(spark, output)
    if location.has_files() and not is_job_output(spark, output):
        raise FileExistsError(
            f"{output} holds other files, which publishing there would hide"
        )
    location.make_folder(_MANIFEST_DIR)
    draft = DraftVersion(
        spark, location.uri, location.read_last(_MANIFEST_PATH_TEMPLATE)
    )
    yield draft
    location.write_new(_MANIFEST_PATH_TEMPLATE.format(draft.number), draft.manifest())


def compact(spark: SparkSession, output: str) -> Version:
    """Compact each table that has been appended to into a single directory to keep reads fast."""
    with publish(spark, output) as draft:
        for name in filter(draft.is_appended, draft):
            draft.replace(name, draft.read(name).hint("rebalance"))
    return draft
