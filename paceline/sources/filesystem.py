"""File operations that the DataFrame API lacks, built on Spark's Hadoop FileSystem."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession


def hash_file_listing(spark: SparkSession, *locations: str) -> int | None:
    """Hash the paths, sizes and modification times of all files under the locations."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load([*locations])
    )
    return files_df.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]


class TemporaryFolder(NamedTuple):
    """A temporary folder created by this application, with a callback to delete it before exit."""

    uri: str
    remove: Callable[[], None]


class Location:
    """A file or folder path, resolved the same way as in ``spark.read``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        raw_path = self._hadoop_path(path)
        self._fs = raw_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(raw_path)
        self.uri: str = self._path.toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._fs.isFile(self._path)

    def has_files(self) -> bool:
        """Return whether the path is a file, a non-empty folder, or a glob that matches either."""
        statuses = self._fs.globStatus(self._path)
        return bool(statuses) and (statuses[0].isFile() or self.holds("*"))

    def holds(self, pattern: str) -> bool:
        """Return whether any entry in this folder matches the glob pattern."""
        return bool(self._fs.globStatus(self._child(pattern)))

    def make_folder(self, name: str = ".") -> None:
        """Create this folder, or the named subfolder."""
        self._fs.mkdirs(self._child(name))

    def bytes_by_folder(self) -> Counter[str]:
        """Sum file sizes recursively, grouped by parent folder name."""
        sizes = Counter()
        files = self._fs.listFiles(self._path, True)
        while files.hasNext():
            file = files.next()
            sizes[file.getPath().getParent().getName()] += file.getLen()
        return sizes

    def make_temporary_folder(self, prefix: str) -> TemporaryFolder:
        """Create a temporary subfolder that is deleted when the application exits."""
        folder = self._child(f"{prefix}-{uuid4().hex}")
        self._fs.mkdirs(folder)
        self._fs.deleteOnExit(folder)

        def remove() -> None:
            self._fs.cancelDeleteOnExit(folder)
            self._fs.delete(folder, True)

        return TemporaryFolder(folder.toString(), remove)

    @contextmanager
    def short_lived_folder(self, prefix: str) -> Iterator[str]:
        """Create a temporary subfolder that is deleted when the ``with`` block exits."""
        folder = self.make_temporary_folder(prefix)
        try:
            yield folder.uri
        finally:
            folder.remove()

    def read_last(self, template: str) -> str | None:
        """Read the last of the small files in this folder that ``template`` numbers 1, 2, 3...

        Uses binary search, because a stream writes too many files to list on every micro-batch.
        """

        def is_missing(number: int) -> bool:
            return not self._fs.exists(self._child(template.format(number)))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        last_number = (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )
        if not last_number:
            return None
        stream = self._fs.open(self._child(template.format(last_number)))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_new(self, name: str, text: str) -> None:
        """Atomically create a small file in this folder, failing if it already exists."""
        target_path = self._child(name)
        temp_path = self._child(f".{uuid4().hex}.pending")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(target_path.toString())

    def _child(self, name: str):
        return self._hadoop_path(self._path, name)
