"""Tests for data skew handling, checked against brute-force results."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, timedelta
from random import Random

import numpy as np
import pytest

from paceline.operators.frames import aggregate_by
from paceline.operators.graphs import connected_components
from paceline.operators.outliers import find_speed_outliers
from paceline.operators.partners import training_groups
from paceline.operators.skew import (
    ROWS_BEFORE,
    SLICE_ROWS_CONF,
    Total,
    filter_join,
    plan_salting,
    plan_salting_from_counts,
    running,
    splittable_join,
    spread_join,
    add_athlete_sums,
)
from paceline.sources.tables import ACTIVITIES
from tests.support.compare import assert_tables_equal, expected
from tests.support.plans import explain_final_plan
from tests.support.rows import write_input_file, make_log_df, session, values


def test_running_aggregates_on_skewed_keys_match_brute_force(strained_spark):
    rng = Random(0)
    keys = ["hot"] * 60 + [None] * 20 + ["a", "a", "b"]
    amounts = [None, *range(9)]
    rows = [
        (key, rng.randrange(3), n, rng.choice(amounts)) for n, key in enumerate(keys)
    ]
    aggregates = {
        "position": ROWS_BEFORE,
        "lowest": Total("min", "value"),
        "overall": Total("sum", "value", whole_group=True),
    }
    result_df = running(
        strained_spark.createDataFrame(rows, "key string, tied int, n int, value int"),
        ["key"],
        ["tied DESC", "n"],
        aggregates,
        {"last_position": Total("max", "position")},
    )

    expected_rows = []
    for key, sort_key, n, _ in rows:
        group = [row for row in rows if row[0] == key]
        preceding = [row[3] for row in group if (-row[1], row[2]) < (-sort_key, n)]
        running_min = min(
            (value for value in preceding if value is not None), default=None
        )
        group_sum = sum(row[3] or 0 for row in group)
        expected_rows.append(
            (
                len(preceding),
                running_min,
                group_sum,
                len(preceding) - 1 if preceding else None,
            )
        )
    assert values(result_df, *aggregates, "last_position", by="n") == expected_rows
    assert "_slice" in explain_final_plan(result_df)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(strained_spark, how):
    left_keys = (
        ["both"] * 30 + ["left"] * 20 + ["unmatched", None] * 9 + ["right", "cold"]
    )
    right_keys = (
        ["both"] * 11 + ["right"] * 20 + [None] * 9 + ["left", "cold", "unasked"]
    )
    left_df = strained_spark.createDataFrame(
        [*enumerate(left_keys), (0, "both")], "n int, key string"
    )
    right_df = strained_spark.createDataFrame(
        list(enumerate(right_keys)), "m int, key string"
    )
    left_salting = plan_salting(left_df, ["key"], "n")
    right_salting = plan_salting(right_df, ["key"], "m") if how == "inner" else None
    assert sorted(left_salting.n_slices.values()) == [4, 4, 8, 8]
    assert left_salting == plan_salting_from_counts(
        left_df.groupBy("key").count(), ["key"], "count", "n"
    )
    joined_df = spread_join(
        left_df, right_df, ["key"], left_salting, right_salting, how
    )
    assert joined_df.columns == ["key", "n", "m"]
    assert Counter(joined_df.collect()) == Counter(
        left_df.join(right_df, "key", how).collect()
    )


def test_salted_join_balances_partitions_without_aqe(spark):
    no_aqe_spark = spark.newSession()
    no_aqe_spark.conf.set(SLICE_ROWS_CONF, "500")
    no_aqe_spark.conf.set("spark.sql.adaptive.enabled", "false")
    no_aqe_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    no_aqe_spark.conf.set("spark.sql.shuffle.partitions", "20")
    skewed_df = no_aqe_spark.range(120_000).selectExpr(
        "id", "IF(id % 3 = 0, 0, id % 3000) AS key"
    )
    lookup_df = no_aqe_spark.range(3000).toDF("key")

    def get_max_partition_rows(joined_df) -> int:
        partition_counts_df = (
            joined_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
        return max(n_rows for _, n_rows in partition_counts_df.collect())

    salting = plan_salting(skewed_df, ["key"], "id")
    assert get_max_partition_rows(skewed_df.join(lookup_df, "key")) > 40_000
    assert (
        get_max_partition_rows(spread_join(skewed_df, lookup_df, ["key"], salting))
        < 10_000
    )
    assert not plan_salting(skewed_df, ["key"], "id", most_rows=500).n_slices
    with pytest.raises(ValueError, match="left side"):
        spread_join(skewed_df, lookup_df, ["key"], salting, salting, "left")


def test_splittable_join_enables_aqe_skew_join_with_aggregate(spark):
    skew_spark = spark.newSession()
    skew_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skew_spark.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    skew_spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    skewed_df = skew_spark.range(0, 20_000, 1, 8).selectExpr(
        "id", "IF(id % 100 = 0, id, 0) AS key"
    )
    counts_df = aggregate_by(skewed_df, ["key"], size="count(*)")
    assert "skew=true" not in explain_final_plan(skewed_df.join(counts_df, "key"))
    assert "skew=true" in explain_final_plan(
        splittable_join(skewed_df, counts_df, ["key"])
    )


def test_filter_join_broadcasts_keys_only_within_threshold(spark, strained_spark):
    for spark_session, is_broadcast in [(spark, True), (strained_spark, False)]:
        filtered_df = filter_join(
            spark_session.range(5), spark_session.range(3), ["id"], "left_anti"
        )
        assert values(filtered_df, "id", by="id") == [3, 4]
        assert ("Broadcast" in explain_final_plan(filtered_df)) == is_broadcast


def test_athlete_sums_are_broadcast_only_within_threshold(spark, strained_spark):
    for spark_session, is_broadcast in [(spark, True), (strained_spark, False)]:
        sums_df = add_athlete_sums(
            make_log_df(spark_session, *[session()] * 9), rows="1"
        )
        assert values(sums_df, "rows") == [9] * 9
        assert (
            "Exchange hashpartitioning" not in explain_final_plan(sums_df)
        ) == is_broadcast


def test_connected_components_converges_on_long_chains(strained_spark):
    nodes = list(range(80))
    Random(0).shuffle(nodes)
    chains = [nodes[:60], nodes[60:]]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])]
    components_df = connected_components(
        strained_spark.createDataFrame(edges, "a long, b long")
    )
    expected_rows = sorted((node, min(chain)) for chain in chains for node in chain)
    assert values(components_df, "node", "component", by="node") == expected_rows


@pytest.mark.parametrize("largest_small", [0, 3, 100])
def test_training_groups_are_independent_of_large_event_threshold(
    spark, tmp_path, largest_small
):
    rng = Random(largest_small)
    rows = [
        session(
            f"2024-06-0{random_day} 10:00",
            athlete_id=athlete,
            activity_name=f"Tocht {n}",
        )
        for n, size in enumerate([25, 12, 9, 9, 6, *[3] * 25, *[2] * 25])
        for random_day in [rng.randint(1, 3)]
        for athlete in rng.choices(range(45), k=size)
    ]
    log_df = spark.read.parquet(write_input_file(tmp_path, ACTIVITIES, rows))
    groups = training_groups(log_df, largest_small, block_seats=7).toArrow()
    assert groups.num_rows > 20
    assert_tables_equal(groups, expected(tmp_path, "training_groups"))


def test_large_event_partners_are_counted_without_enumerating_pairs(spark):
    n_athletes = 30_000
    rows = [
        session(
            str(date(2024, 6, 1) + timedelta(day)),
            athlete_id=athlete,
            activity_name="Clubrit",
        )
        for athlete in range(n_athletes)
        for day in range(2)
    ]
    groups_df = training_groups(make_log_df(spark, *rows)).drop("athlete_id").distinct()
    assert [tuple(group) for group in groups_df.collect()] == [
        (0, n_athletes, n_athletes - 1)
    ]


def random_attendance(spark, n_athletes: int, n_events: int, probability: float):
    """Return a random athlete-by-event attendance matrix and its log, with two events per date."""
    attendance = np.random.default_rng(0).random((n_athletes, n_events)) < probability
    rows = (
        session(
            f"2024-06-{event // 2 + 1:02d}",
            athlete_id=1000 * athlete,
            activity_name=str(event),
        )
        for athlete, event in np.argwhere(attendance).tolist()
    )
    return attendance, make_log_df(spark, *rows)


def get_expected_partners(attendance: np.ndarray, athlete: int) -> set[int]:
    shared_date_counts = (
        (attendance & attendance[athlete])
        .reshape(len(attendance), -1, 2)
        .any(axis=2)
        .sum(axis=1)
    )
    return set(np.flatnonzero(shared_date_counts >= 2).tolist()) - {athlete}


def test_training_groups_with_random_attendance_match_brute_force(spark):
    attendance, log_df = random_attendance(spark, 900, 60, 0.04)
    partners = {
        athlete: get_expected_partners(attendance, athlete) for athlete in range(900)
    }
    expected_rows = []
    for athlete in filter(partners.get, partners):
        group, frontier = set(), {athlete}
        while frontier:
            group |= frontier
            frontier = set().union(*map(partners.get, frontier)) - group
        expected_rows.append(
            (1000 * athlete, 1000 * min(group), len(group), len(partners[athlete]))
        )
    assert len({row[1] for row in expected_rows}) == 8
    assert (
        sorted(map(tuple, training_groups(log_df, block_seats=128).collect()))
        == expected_rows
    )


def test_partner_counts_with_random_attendance_are_exact_at_scale(spark):
    attendance, log_df = random_attendance(spark, 20_000, 20, 0.5)
    partner_counts = dict(
        training_groups(log_df).select("athlete_id", "partners").collect()
    )
    for athlete in range(0, 20_000, 100):
        assert partner_counts.get(1000 * athlete, 0) == len(
            get_expected_partners(attendance, athlete)
        )


@pytest.mark.parametrize("cells_per_unit", [2, 2**14])
def test_outliers_are_independent_of_histogram_resolution(
    spark, tmp_path, cells_per_unit
):
    rng = Random(3)
    speeds = [math.exp(rng.gauss(0, 0.1 if n % 9 else 0.6)) for n in range(400)]
    rows = [
        session(kind=rng.choice("AB"), distance_km=kmh, moving_s=3600) for kmh in speeds
    ]
    rows += [session(kind="Steady", distance_km=0.1, moving_s=7)] * 20
    log_df = spark.read.parquet(write_input_file(tmp_path, ACTIVITIES, rows))
    outliers = find_speed_outliers(log_df, cells_per_unit).toArrow()
    assert max(outliers["round_no"].to_pylist()) > 2
    assert_tables_equal(outliers, expected(tmp_path, "speed_outlier_clipping"))
