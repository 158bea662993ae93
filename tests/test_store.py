"""Tests for versioned table publishing and scratch storage."""

from __future__ import annotations

import re
from itertools import combinations
from pathlib import Path

import pytest

from paceline.sources import buckets
from paceline.sources.scratch import (
    CHECKPOINT_SETTING,
    CheckpointSlot,
    materialize_and_count,
    materialize,
    staged,
)
from paceline.sources.store import (
    compact,
    read_all_versions,
    publish,
    get_latest_version,
)
from tests.support.plans import explain_plan


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out put")


def pairs(spark, *rows):
    return spark.createDataFrame(rows, "key int, value string")


def read_published_rows(spark, output):
    return sorted(map(tuple, get_latest_version(spark, output).read("t").collect()))


def test_writes_are_not_visible_until_publish_succeeds(spark, output):
    with publish(spark, output) as draft:
        draft.replace("t", pairs(spark, (1, "old")), partition_by=["key"])
        assert "t" not in get_latest_version(spark, output)
    with pytest.raises(RuntimeError), publish(spark, output) as draft:
        draft.replace("t", pairs(spark, (2, "new")))
        raise RuntimeError("stopped")
    assert read_published_rows(spark, output) == [(1, "old")]


def test_previous_version_remains_readable_after_overwrite(spark, output):
    with publish(spark, output) as first_version:
        first_version.replace("t", pairs(spark, (1, "a")))
    with publish(spark, output) as second_version:
        second_version.replace(
            "t", second_version.read("t").selectExpr("key + 1 AS key", "value")
        )
    assert first_version.read("t").first().key == 1
    assert read_published_rows(spark, output) == [(2, "a")]


@pytest.fixture
def small_buckets(spark):
    spark_session = spark.newSession()
    spark_session.conf.set(buckets.BUCKET_BYTES_SETTING, "16000")
    return spark_session


def make_logs_df(spark, athlete_ids, rows_per_athlete=80, salt=0):
    ids_df = spark.range(
        athlete_ids.start * rows_per_athlete,
        athlete_ids.stop * rows_per_athlete,
        numPartitions=1,
    )
    return ids_df.selectExpr(
        f"id DIV {rows_per_athlete} AS athlete_id", f"xxhash64(id, {salt}) AS value"
    )


@pytest.mark.parametrize("bucket_bytes", [buckets.BUCKET_BYTES, 700])
def test_upsert_replaces_all_rows_for_key_regardless_of_bucket_count(
    spark, output, bucket_bytes
):
    spark = spark.newSession()
    spark.conf.set(buckets.BUCKET_BYTES_SETTING, str(bucket_bytes))
    with publish(spark, output) as draft:
        draft.replace("t", pairs(spark, (1, "a"), (1, "b"), (2, "c"), (3, "d")))
    with publish(spark, output) as draft:
        draft.upsert("t", pairs(spark, (1, "e"), (4, "f"), (5, "g")), ["key"])
    with publish(spark, output) as draft:
        delete_keys_df = pairs(spark, (3, None), (4, None), (5, None))
        draft.upsert("t", pairs(spark, (4, "h"), (4, "i")), ["key"], delete_keys_df)
    with publish(spark, output) as draft:
        draft.upsert("t", delete_keys_df.limit(0), ["key"])
    assert read_published_rows(spark, output) == [
        (1, "e"),
        (2, "c"),
        (4, "h"),
        (4, "i"),
    ]
    assert not re.search("Exchange|Join|Union", explain_plan(draft.read("t")))
    assert compact(spark, output).folders("t") == draft.folders("t")


def test_adding_buckets_moves_keys_only_from_split_buckets(spark):
    bucket_counts = [1, 2, 3, 4, 5, 11, 12, 16, 17, 70]
    bucket_exprs = (f"{buckets.bucket_expr('id', n)} AS of_{n}" for n in bucket_counts)
    assignments = spark.range(5000).selectExpr(*bucket_exprs).toPandas()
    for old_count, new_count in combinations(bucket_counts, 2):
        before = assignments[f"of_{old_count}"]
        after = assignments[f"of_{new_count}"]
        assert (
            set(after) == set(range(new_count))
            and (after[before != after] >= old_count).all()
        )
        assert sorted(set(before[before != after])) == buckets.get_buckets_to_split(
            old_count, new_count
        )


@pytest.mark.parametrize("about_rows, times_written", [(0, 2), (2500, 2), (12_000, 1)])
def test_close_row_estimate_avoids_rewriting_initial_load(
    small_buckets, output, about_rows, times_written
):
    spark = small_buckets
    with publish(spark, output) as draft:
        draft.replace_bucketed(
            "t", make_logs_df(spark, range(100)), about_rows=about_rows
        )
    assert len(draft.folders("t")) >= 5
    assert (
        read_all_versions(spark, output, ["t"], "value bigint").count()
        == times_written * 8000
    )
    updates_df = make_logs_df(spark, range(99, 101), salt=1)
    with publish(spark, output) as draft:
        draft.upsert("t", updates_df, ["athlete_id"])
    expected_df = make_logs_df(spark, range(99)).union(updates_df)
    assert read_published_rows(spark, output) == sorted(
        map(tuple, expected_df.collect())
    )


def test_single_athlete_upserts_avoid_full_rewrite_as_table_grows(
    small_buckets, output
):
    spark, folder_counts = small_buckets, []
    expected_df = make_logs_df(spark, range(150))
    with publish(spark, output) as draft:
        draft.replace_bucketed("t", make_logs_df(spark, range(200)))
    for athlete in range(150, 250):
        previous_folders = set(draft.folders("t"))
        with publish(spark, output) as draft:
            draft.upsert(
                "t",
                make_logs_df(spark, range(athlete, athlete + 1), salt=1),
                ["athlete_id"],
            )
        # Each upsert writes the athlete's bucket, plus two more if it triggers a bucket split.
        assert 1 <= len(set(draft.folders("t")) - previous_folders) <= 3
        folder_counts.append(len(draft.folders("t")))
    assert 8 <= folder_counts[0] < folder_counts[-1]
    expected_df = expected_df.union(make_logs_df(spark, range(150, 250), salt=1))
    assert read_published_rows(spark, output) == sorted(
        map(tuple, expected_df.collect())
    )


@pytest.mark.parametrize(
    "most_pushed, picking", [(0, "BroadcastHashJoin"), (1, "EqualTo(athlete_id,7)")]
)
def test_read_prunes_buckets_by_athlete(
    small_buckets, output, monkeypatch, most_pushed, picking
):
    monkeypatch.setattr("paceline.operators.skew.MOST_PUSHED_ATHLETES", most_pushed)
    logs_df = make_logs_df(small_buckets, range(100))
    with publish(small_buckets, output) as draft:
        draft.replace_bucketed("t", logs_df)
        draft.replace_bucketed("empty", logs_df.limit(0))
    filtered_df = draft.read("t", only=logs_df.where("athlete_id = 7"))
    assert [row.athlete_id for row in filtered_df.collect()] == [7] * 80
    assert (
        len({Path(file).parent for file in filtered_df.inputFiles()})
        == 1
        < len(draft.folders("t"))
    )
    assert picking in explain_plan(filtered_df, "formatted")
    assert draft.read("t", only=logs_df).count() == draft.read("t").count() == 8000
    assert draft.read("empty", only=logs_df).count() == 0


def test_append_preserves_existing_files_until_compaction(spark, output):
    for key in range(3):
        with publish(spark, output) as draft:
            previous_folders = draft.folders("t") if key else []
            draft.append("t", pairs(spark, (key, "a")))
        assert draft.folders("t")[:-1] == previous_folders
    assert len(compact(spark, output).folders("t")) == 1
    assert read_published_rows(spark, output) == [(key, "a") for key in range(3)]


def test_concurrent_writer_that_commits_last_fails(spark, output):
    with pytest.raises(FileExistsError), publish(spark, output) as slow_draft:
        slow_draft.replace("t", pairs(spark, (1, "slow")))
        with publish(spark, output) as fast_draft:
            fast_draft.replace("t", pairs(spark, (1, "quick")))
    assert read_published_rows(spark, output) == [(1, "quick")]


def test_publish_rejects_directory_with_unmanaged_files(spark, output):
    pairs(spark, (1, "a")).write.parquet(output)
    with pytest.raises(FileExistsError), publish(spark, output):
        pass
    assert spark.read.parquet(output).count() == 1


def test_missing_table_error_includes_table_name(spark, output):
    with pytest.raises(FileNotFoundError, match="no table 't'"):
        read_published_rows(spark, output)


def test_materialize_uses_configured_checkpoint_directory(spark, tmp_path):
    spark_session = spark.newSession()
    spark_session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    spark_session.conf.set(CHECKPOINT_SETTING, str(tmp_path))
    files = materialize(spark_session.range(3)).inputFiles()
    assert files and all(file.startswith(tmp_path.as_uri()) for file in files)


def test_staged_files_are_deleted_on_context_exit(spark):
    with staged(spark.range(3)) as staged_df:
        files = [Path(file.removeprefix("file:")) for file in staged_df.inputFiles()]
        assert staged_df.count() == 3 and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


def test_checkpoint_slot_retains_only_latest_checkpoint(spark):
    slot = CheckpointSlot()
    first_df = slot.store(spark.range(3))
    files = [Path(file.removeprefix("file:")) for file in first_df.inputFiles()]
    with pytest.raises(Exception, match="stopped"):
        slot.store(first_df.selectExpr("bigint(raise_error('stopped')) AS id"))
    second_df = slot.store(first_df.selectExpr("id + 1 AS id"))
    assert not any(file.exists() for file in files)
    assert sorted(row.id for row in second_df.collect()) == [1, 2, 3]


@pytest.mark.parametrize(
    "condition, n_rows", [("true", 5), ("id > 9", 0), ("false", 0)]
)
def test_materialize_and_count_runs_single_job(spark, condition, n_rows):
    sc = spark.sparkContext
    sc.setJobGroup(condition, "counting")
    materialized_df, count = materialize_and_count(spark.range(5).where(condition))
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert count == materialized_df.count() == n_rows
    assert len(sc.statusTracker().getJobIdsForGroup(condition)) == 1
