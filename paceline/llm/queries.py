"""Queries that run each operator with its production settings on a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.functions.sql import literal
from paceline.llm import (
    bpe,
    collocations,
    extraction,
    hilbert,
    jaccard,
    lines,
    maxent,
    mixing,
    neighbours,
    packing,
    periodic,
    quality,
    settings,
    urls,
)
from paceline.llm.tables import DOCUMENTS, EMBEDDINGS, PAGES
from paceline.sources.scratch import materialize

_MARKUP_PATTERN = literal(r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<[^<>]*>")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality signals, keep/drop decision and quality probability."""
    docs = DOCUMENTS.load(spark, data_dir)
    signals = materialize(quality.with_signals(docs).select("doc_id", *quality.SIGNALS))
    return quality.with_verdicts(signals, quality.fit_label_model(signals)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality",
    )


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot along a Hilbert curve over source, language and size.

    Shards are balanced by row count (``law`` is ``rows``), so adding a shard would move rows across
    all shards and ``grown_shard`` is null. Identical texts in the same curve cell are adjacent.
    """
    doc_features = DOCUMENTS.load(spark, data_dir).selectExpr(
        "doc_id",
        "source",
        "lang",
        "coalesce(octet_length(text), 0) + 1L AS size",
        "crc32(binary(coalesce(text, ''))) AS text_crc32",
    )
    sharded = hilbert.assign_shards(
        materialize(doc_features),
        dimensions=["source", "lang", "size"],
        n_shards=settings.N_SHARDS,
        ties=["text_crc32", "doc_id"],
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "curve_index",
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of dropped boilerplate lines and a hash of the remaining text."""
    cleaned = lines.drop_repeated_lines(
        DOCUMENTS.load(spark, data_dir), **settings.LINE_DEDUP_OPTIONS
    )
    return cleaned.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, along with its source's target."""
    mix_plan = mixing.plan_mix(DOCUMENTS.load(spark, data_dir), **settings.MIX_OPTIONS)
    return mix_plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.75 on five-word shingles."""
    return jaccard.similarity_components(DOCUMENTS.load(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained with a 20% holdout."""
    docs = DOCUMENTS.load(spark, data_dir)
    model = maxent.train_language_model(docs.filter(f"NOT ({settings.IS_HELD_OUT})"))
    return maxent.score_documents(docs, model).selectExpr(
        "doc_id",
        f"{settings.IS_HELD_OUT} AS held_out",
        "n_tokens",
        "n_known",
        f"{model.train_tokens}L AS train_tokens",
        "base_score",
        "score",
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing site boilerplate."""
    return extraction.extract_main_text(PAGES.load(spark, data_dir))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th embedding."""
    vectors = EMBEDDINGS.load(spark, data_dir)
    queries = vectors.filter(settings.IS_SEARCH_QUERY)
    return neighbours.nearest_neighbours(queries, vectors, settings.N_NEIGHBOURS)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using the curated rules, falling back to its path template.

    Templates are trained on the rule decisions and, where no rule matches, on whether the quality
    filter rejects the page's text. Pages with no words provide no label.
    """
    pages = PAGES.load(spark, data_dir)
    texts = pages.selectExpr(
        "page_id", "url", f"regexp_replace(html, {_MARKUP_PATTERN}, ' ') AS text"
    )
    signals = materialize(quality.with_signals(texts).drop("text"))
    scored = quality.with_verdicts(signals, quality.fit_label_model(signals))
    labelled = scored.selectExpr(
        "page_id", "url", "IF(n_words > 0, NOT kept, NULL) AS rejected"
    )
    return urls.classify_urls(labelled, F.col("rejected"), settings.URL_RULES).drop(
        "rejected"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed sequences and a token id checksum."""
    pieces = packing.pack_documents(
        DOCUMENTS.load(spark, data_dir),
        settings.get_tokenizer_path(),
        **settings.PACKING_PARAMS,
    )
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "role",
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2,000 strongest collocations of two to four words for each language."""
    return collocations.mine_collocations(
        DOCUMENTS.load(spark, data_dir), **settings.COLLOCATION_PARAMS
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with hashes of the token ids and the decoded text."""
    encoded = bpe.encode_documents(
        DOCUMENTS.load(spark, data_dir), settings.get_ranks_path()
    )
    return bpe.decode_documents(encoded, settings.get_ranks_path()).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """Return each document's strongest periodic run, with hashes of all runs and the collapsed text."""
    run_lines_expr = r"transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || '\n')"
    return periodic.detect_runs(docs, **settings.REPEATED_RUN_PARAMS).selectExpr(
        "doc_id",
        "bigint(size(runs)) AS n_runs",
        "strongest.*",
        "1000 * strongest.length DIV strongest.period AS exponent_milli",
        f"sha2(array_join({run_lines_expr}, ''), 256) AS runs_sha256",
        "sha2(collapsed, 256) AS collapsed_sha256",
    )
