"""Shared configuration and exactly-once micro-batch publishing for streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from paceline.sources.store import DraftVersion, publish, get_latest_version
from paceline.sources.tables import Table

_QUERY_ID_PROPERTY = "sql.streaming.queryId"
# PySpark initialises its callback server lazily, so streams that start concurrently would race.
_START_LOCK = Lock()


@dataclass(frozen=True)
class Feed:
    """Paths and trigger settings for a streaming job.

    Attributes:
        landing: the source directory in which Parquet files arrive.
        output: the directory in which the job publishes its tables.
        progress: the checkpoint directory, where Spark stores offsets and state for restarts.
        interval: the processing-time trigger interval, such as ``"5 minutes"``. If unset, the job
            processes all available files and stops.
        files_per_batch: the maximum number of files per micro-batch.
    """

    landing: str
    output: str
    progress: str
    interval: str | None = None
    files_per_batch: int | None = None

    def read(self, spark: SparkSession, table: Table) -> DataFrame:
        """Read the landing directory as a stream with the table's schema."""
        return table.stream(spark, self.landing, self.files_per_batch)

    def publish_batches(
        self,
        df: DataFrame,
        write_batch: Callable[[DataFrame, DraftVersion], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start the stream, publishing one version per micro-batch via ``write_batch``.

        The batch ID is committed with each version to make writes idempotent: if Spark replays
        the last batch after a restart and it has already been published, it is skipped.
        """

        def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
            spark = batch_df.sparkSession
            marker_key = (
                f"stream {spark.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY)}"
            )
            if (
                get_latest_version(spark, self.output).marks.get(marker_key, -1)
                >= batch_id
            ):
                # The batch must still be evaluated so that Spark commits its state store updates.
                batch_df.write.format("noop").mode("append").save()
                return
            with publish(spark, self.output) as draft:
                write_batch(batch_df, draft)
                draft.marks[marker_key] = batch_id

        trigger_options = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = df.writeStream.outputMode(mode).option(
            "checkpointLocation", self.progress
        )
        with _START_LOCK:
            return writer.foreachBatch(publish_batch).trigger(**trigger_options).start()

    def keep_current(
        self, aggregated_df: DataFrame, name: str, key_cols: Sequence[str]
    ) -> StreamingQuery:
        """Start a streaming aggregation in update mode, upserting each micro-batch's changed rows."""
        return self.publish_batches(
            aggregated_df,
            lambda batch_df, draft: draft.upsert(name, batch_df, key_cols),
            "update",
        )
