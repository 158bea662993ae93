"""Synthetic test documents and pure Python reference implementations of shared text functions."""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_FUNCTION_WORDS = "the of and to in a is it on was".split()
_SYLLABLES = "ka lo mi ren tas vu bel dor en pha sti quo".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "Two  WORDS\r\n",
    "no break  em \x1cseparator \x85next \x00nul",
    "ÀÉÎ àéî İ ß 漢字 😀😀 <|endoftext|> $1 \\n ${x}",
    "x" * 300_000,
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def spark_hash(*fields: bytes) -> int:
    """Compute Spark's ``xxhash64`` for values encoded as little-endian or UTF-8 bytes."""
    digest = 42
    for field in fields:
        digest = xxhash.xxh64_intdigest(field, digest)
    return digest - (digest >> 63 << 64)


def prose(seed: object, n_words: int = 80) -> str:
    """Generate deterministic synthetic text with word statistics resembling natural language."""
    rng = random.Random(str(seed))
    return " ".join(
        (
            rng.choice(_FUNCTION_WORDS)
            if rng.random() < 0.35
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))
        )
        for _ in range(n_words)
    )


def make_documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
    **columns: Sequence[str | None],
) -> DataFrame:
    """Build a documents DataFrame with three partitions. IDs default to a sequence from 0."""
    doc_ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    extra_columns = {
        name: pa.array(values, pa.string()) for name, values in columns.items()
    }
    table = pa.table(
        {"doc_id": doc_ids, "text": pa.array(texts, pa.string()), **extra_columns}
    )
    return spark.createDataFrame(table).repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with internal and output columns, plus one that needs quoting."""
    extra_columns = {
        name: F.lit("mine") for name in ("carried", "row_key", "a.b c", *names)
    }
    return df.withColumns(extra_columns)


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows into a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, df.select(*columns or ["*"]).collect()))
