"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All but the last return the ``documents`` schema. Each operator documents how it handles nulls,
empty text, duplicate rows and empty tables. Extra columns are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.functions.text import is_blank
from paceline.llm import jaccard, lines, mixing, packing, quality, settings
from paceline.llm.tables import DOCUMENTS
from paceline.operators.frames import filter_without_pushdown
from paceline.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return quality.filter_by_quality(DOCUMENTS.conform(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove boilerplate lines and drop any document that becomes blank as a result.

    The first occurrence of each line is kept, so a text with many exact duplicates is not lost.
    """
    min_documents = settings.LINE_DEDUP_OPTIONS["min_documents"]
    cleaned_df = lines.drop_repeated_lines(
        DOCUMENTS.conform(docs), min_documents, keep_first=True
    )
    filtered_df = filter_without_pushdown(
        cleaned_df, f"n_dropped = 0 OR NOT {is_blank('text')}"
    )
    return DOCUMENTS.conform(filtered_df.withColumn("n_chars", F.char_length("text")))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    return jaccard.drop_near_duplicates(DOCUMENTS.conform(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target. A document sampled twice yields two identical rows."""
    return mixing.mix_documents(DOCUMENTS.conform(docs), **settings.MIX_OPTIONS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row into training sequence segments, with their token ids and a checksum."""
    tokenizer_path = settings.get_tokenizer_path()
    segments_df = packing.pack_documents(
        DOCUMENTS.conform(docs), tokenizer_path, **settings.PACKING_PARAMS
    )
    return segments_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to shared storage."""
    docs = DOCUMENTS.load(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
