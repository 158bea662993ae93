"""Spark session and sample data fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from paceline.operators.skew import BROADCAST_KEYS_CONF, SLICE_ROWS_CONF
from paceline.session import build_session

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            # Thousands of small jobs accumulate a lot of generated code and job history.
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.sql.ui.explainMode": "simple",
            "spark.log.level": "ERROR",
            "spark.sql.shuffle.partitions": "4",
            # Use a time zone with DST to expose unintended dependencies on the session time zone.
            "spark.sql.session.timeZone": "Europe/Brussels",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained_spark(spark: SparkSession) -> SparkSession:
    """Session that forces skew handling: five rows make a hot key, and broadcasts are disabled."""
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_CONF, "4")
    session.conf.set(BROADCAST_KEYS_CONF, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])
