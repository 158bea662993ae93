"""Streaming jobs that monitor individual API responses while a refresh run is in progress."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paceline.functions.bodies import HTTP_OK, HTTP_RATE_LIMITED, ID_ONLY
from paceline.functions.periods import to_local_epoch_seconds, seconds_between
from paceline.operators.calories import parse_details
from paceline.operators.fetches import parse_pages
from paceline.operators.frames import (
    with_columns,
    aggregate_by,
    filter_without_pushdown,
)
from paceline.sources.tables import DETAIL_RESPONSES, PAGE_RESPONSES
from paceline.streaming.runner import Feed

CALL_WINDOWS = "call_windows"
DETAIL_PAIRS = "detail_pairs"

MAX_WAIT_S = 900


def rate_limit_windows(
    spark: SparkSession,
    feed: Feed,
    length: str = "15 minutes",
    slide: str = "5 minutes",
) -> StreamingQuery:
    """Maintain sliding-window counts of detail calls by outcome and of rate-limited athletes."""
    calls = feed.read(spark, DETAIL_RESPONSES).drop("activity_id", "body")

    def assign_windows(df: DataFrame, column: str) -> DataFrame:
        window = F.window("fetched_at", length, slide)
        return df.select(window.start.alias("window_start"), column)

    statuses = assign_windows(calls.dropDuplicates(["response_id"]), "http_status")
    # Streaming aggregations do not support distinct counts, so deduplicate and then count.
    limited_athletes = assign_windows(
        calls.filter(f"http_status = {HTTP_RATE_LIMITED}"), "athlete_id"
    )
    counts = aggregate_by(
        statuses.unionByName(
            limited_athletes.dropDuplicates(), allowMissingColumns=True
        ),
        ["window_start"],
        calls="count(http_status)",
        ok_calls=f"count_if(http_status = {HTTP_OK})",
        limited_calls=f"count_if(http_status = {HTTP_RATE_LIMITED})",
        failed_calls=f"count_if(http_status NOT IN ({HTTP_OK}, {HTTP_RATE_LIMITED}))",
        limited_athletes="count(athlete_id)",
    )
    return feed.keep_current(counts, CALL_WINDOWS, ["window_start"])


def pair_details(spark: SparkSession, feed: Feed, details: str) -> StreamingQuery:
    """Join listed sessions to successful detail responses fetched up to ``MAX_WAIT_S`` later.

    Matches are appended to the output table. Pages land in ``feed.landing`` and detail responses
    in ``details``; either side may arrive first.
    """
    listings = _explode_listings_by_hour(feed.read(spark, PAGE_RESPONSES))
    responses = _prepare_responses(
        DETAIL_RESPONSES.stream(spark, details, feed.files_per_batch)
    )
    wait_expr = seconds_between("listed_at", "fetched_at")
    pairs = (
        listings.join(responses, ["athlete_id", "activity_id", "hour"])
        .filter(f"{wait_expr} BETWEEN 0 AND {MAX_WAIT_S}")
        .selectExpr(
            "athlete_id",
            "page_no",
            "item_no",
            "response_id",
            "activity_id",
            "calories",
            f"double({wait_expr}) AS wait_s",
        )
    )
    return feed.publish_batches(
        pairs, lambda batch_df, draft: draft.append(DETAIL_PAIRS, batch_df)
    )


def _explode_listings_by_hour(pages: DataFrame) -> DataFrame:
    """Return one row per listed session and hour bucket that could contain its response.

    Including the hour in the join key limits skew from sessions that are polled repeatedly.
    """
    parsed_pages = parse_pages(pages, ID_ONLY).dropDuplicates(["athlete_id", "page_no"])
    items = parsed_pages.selectExpr(
        "*", "posexplode(records.id) AS (position, activity_id)"
    )
    hours_expr = f"sequence({_hour_bucket_expr('fetched_at')}, {_hour_bucket_expr('fetched_at', MAX_WAIT_S)})"
    return items.selectExpr(
        "athlete_id",
        "page_no",
        "position + 1 AS item_no",
        "activity_id",
        "fetched_at AS listed_at",
        f"explode({hours_expr}) AS hour",
    )


def _prepare_responses(responses: DataFrame) -> DataFrame:
    successful_df = filter_without_pushdown(
        parse_details(responses), "outcome = 'success'"
    )
    deduped_df = successful_df.drop("http_status", "outcome").dropDuplicates(
        ["response_id"]
    )
    return with_columns(deduped_df, hour=_hour_bucket_expr("fetched_at"))


def _hour_bucket_expr(timestamp_col: str, offset_s: int = 0) -> str:
    return f"({to_local_epoch_seconds(timestamp_col)} + {offset_s}) DIV 3600"
