"""Read and write CSV logs: exactly one ``<athlete_id>.csv`` per athlete, regardless of size."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from paceline.functions.text import regex_extract, concat_ordered, regex_matches
from paceline.operators.csv_records import (
    HEADER_LINE,
    audit_files,
    csv_line_expr,
    assemble_files,
)
from paceline.operators.frames import with_columns, aggregate_by
from paceline.operators.skew import Total, splittable_join
from paceline.sources.filesystem import Location
from paceline.sources.scratch import materialize
from paceline.sources.store import get_latest_version
from paceline.sources.tables import CSV_FILES
from paceline.sources.text_files import (
    PIECE_BYTES,
    read_text_files,
    split_after,
    write_text_files,
)

LOGS = "logs"
LOG_INDEX = "log_index"

# Maximum number of records that a task serializes into one row. Does not affect the output files.
RECORDS_PER_CHUNK = 10_000

_FILE_NAME_PATTERN = r"/(-?\d+)\.csv\z"
_BYTE_ORDER_MARK = rb"(?:\xef\xbb\xbf)?+"
_HEADER_PREFIX_PATTERN = _BYTE_ORDER_MARK + rb"(?:\r?\n)*+"
_CHUNK_KEY = ["athlete_id", "part_no"]


def write_log_files(log_df: DataFrame, folder: str) -> DataFrame:
    """Write each athlete's rows as a CSV log and return the file index.

    ``src_order`` must start at 1 and have no gaps.
    """
    chunks_df = aggregate_by(
        log_df.selectExpr(
            "athlete_id",
            f"(src_order - 1) DIV {RECORDS_PER_CHUNK} AS piece_order",
            "src_order",
            f"{csv_line_expr()} AS line",
        ),
        ["athlete_id", "piece_order"],
        is_whole=f"max(src_order) < {RECORDS_PER_CHUNK}",
        text=concat_ordered("line", "src_order"),
    )
    return write_log_pieces(chunks_df, folder, head=HEADER_LINE)


def write_log_pieces(pieces: DataFrame, folder: str, head: str = "") -> DataFrame:
    """Concatenate each athlete's ``text`` chunks into one log file and return the file index."""
    named_chunks_df = with_columns(pieces, file_name="concat(athlete_id, '.csv')")
    return write_text_files(named_chunks_df, folder, head=head)


def read_log_files(spark: SparkSession, *locations: str) -> DataFrame:
    """Read logs as input for :mod:`paceline.operators.csv_records`; large files span several rows.

    A location is a folder of CSV logs, the output folder of a job that writes them, or a
    Parquet table of whole files. If several locations have a log for an athlete, the last is used.
    """
    source_dfs = [
        _to_file_rows(*_read_log_texts(spark, location)) for location in locations
    ]
    if len(source_dfs) <= 1:
        return source_dfs[0] if source_dfs else assemble_files(CSV_FILES.empty(spark))
    numbered_dfs = (
        with_columns(df, layer_no=str(i)) for i, df in enumerate(source_dfs)
    )
    files_df = reduce(DataFrame.unionByName, numbered_dfs)
    last_source_df = aggregate_by(files_df, ["athlete_id"], layer_no="max(layer_no)")
    return splittable_join(
        files_df, last_source_df, ["athlete_id", "layer_no"], "left_semi"
    ).drop("layer_no")


def read_log_chunks(spark: SparkSession, location: str) -> DataFrame:
    """Read the full text of all logs in one location, including malformed ones.

    Each row is a whole file (``is_whole``) or chunk ``part_no`` of a large file, with the header
    prepended. ``is_damaged_elsewhere`` is set on a chunk if any chunk of its file fails the audit.
    """
    small_files_df, large_chunks_df = _read_log_texts(spark, location)
    whole_files_df = with_columns(
        small_files_df, part_no="0L", is_whole="true", is_damaged_elsewhere="false"
    )
    if large_chunks_df is None:
        return whole_files_df
    chunks_df = with_columns(
        large_chunks_df, is_whole="false", is_damaged_elsewhere="first_bad IS NOT NULL"
    )
    return whole_files_df.unionByName(chunks_df.select(*whole_files_df.columns))


def _to_file_rows(
    small_files_df: DataFrame, large_chunks_df: DataFrame | None
) -> DataFrame:
    """Union small files and large-file chunks, reducing a malformed file to its first bad chunk."""
    files_df = assemble_files(small_files_df)
    if large_chunks_df is None:
        return files_df
    filtered_chunks_df = large_chunks_df.filter("coalesce(first_bad = part_no, true)")
    return files_df.unionByName(filtered_chunks_df.select(*files_df.columns))


def _read_log_texts(
    spark: SparkSession, location: str
) -> tuple[DataFrame, DataFrame | None]:
    """Return the files that fit in one row, and the chunks of larger files (None if absent)."""
    version = get_latest_version(spark, location)
    is_small = f"size_bytes <= {PIECE_BYTES}"
    if LOG_INDEX in version:
        index_df = version.read(LOG_INDEX)
        small_files_df = read_text_files(index_df.filter(is_small))
    elif Location(spark, location).holds("*.csv"):
        files_df = _list_log_files(spark, location)
        index_df = files_df.drop("text")
        small_files_df = files_df.filter(is_small)
    else:
        return CSV_FILES.read(spark, location), None
    large_index_df = index_df.filter(f"NOT {is_small}")
    return small_files_df.selectExpr(
        "athlete_id", "text AS csv_text"
    ), _read_large_file_chunks(large_index_df)


def _list_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the logs in one folder, ignoring files not named ``<athlete_id>.csv``."""
    files_df = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(folder)
    )
    return files_df.filter(regex_matches("path", _FILE_NAME_PATTERN)).selectExpr(
        f"bigint({regex_extract('path', _FILE_NAME_PATTERN)}) AS athlete_id",
        "path",
        "length AS size_bytes",
        "string(content) AS text",
    )


def _read_large_file_chunks(index_df: DataFrame) -> DataFrame | None:
    """Read large files in chunks, with record offsets and the first bad chunk of each file."""
    if index_df.isEmpty():
        return None
    raw_chunks_df = read_text_files(index_df, _split_records).withColumnRenamed(
        "text", "csv_text"
    )
    chunks_df = materialize(raw_chunks_df.repartition(*_CHUNK_KEY))
    window_aggs = {
        "records_before": Total("sum", "n_records"),
        "first_bad": Total(
            "min", "IF(verdict = 'ok', NULL, part_no)", whole_group=True
        ),
    }
    chunk_stats_df = with_columns(
        audit_files(chunks_df),
        **{
            name: agg.over(["athlete_id"], ["part_no"])
            for name, agg in window_aggs.items()
        },
    )
    return chunks_df.join(chunk_stats_df, _CHUNK_KEY)


def _split_records(file: pa.NativeFile) -> Iterator[bytes]:
    """Split a file at record boundaries, repeating the header in each chunk.

    The delimiter is inferred from the header.
    """
    first_line = re.match(
        _HEADER_PREFIX_PATTERN + rb"([^\n]*+)", file.read(PIECE_BYTES)
    )[1]
    file.seek(0)
    delimiter = max(b",", b";", key=first_line.count)
    field_pattern = rb'(?:"(?:[^"]++|"")*+"|(?!"))[^%s\n]*+' % delimiter
    record_pattern = rb'(?:[^"\n]*+|%s(?:%s%s)*+)\n' % (
        field_pattern,
        delimiter,
        field_pattern,
    )
    chunks = split_after(
        file, re.compile(_BYTE_ORDER_MARK + rb"(?:%s)*+" % record_pattern)
    )
    yield (first_chunk := next(chunks))
    header = re.match(
        _HEADER_PREFIX_PATTERN + rb"(?:%s)?" % record_pattern, first_chunk
    )[0]
    yield from (header + chunk for chunk in chunks if chunk)
