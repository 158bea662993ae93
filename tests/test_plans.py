"""Tests for the physical plan properties that queries need in order to scale."""

from __future__ import annotations

import re

import pytest

from paceline.operators.skew import BROADCAST_KEYS_CONF
from paceline.queries import ingest, insights, preparation, reports
from paceline.queries.catalog import QUERIES
from paceline.sources.scratch import observed
from tests.support.plans import explain_final_plan, explain_plan

_MODULES = [module.__name__ for module in (ingest, insights, preparation, reports)]
READ_ONLY_QUERIES = [
    name for name, query_fn in QUERIES.items() if query_fn.__module__ in _MODULES
]


@pytest.fixture(scope="module")
def query(spark, data_root):
    """Return a query builder with broadcast joins disabled to simulate large tables."""
    no_broadcast_spark = spark.newSession()
    no_broadcast_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    no_broadcast_spark.conf.set(BROADCAST_KEYS_CONF, "0")
    return lambda name: QUERIES[name](no_broadcast_spark, str(data_root / "sf0.001"))


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_no_cross_join_forced_broadcast_row_udf_or_global_window(query, name):
    plan = explain_plan(query(name))
    assert not re.search("Cartesian|Broadcast|BatchEvalPython", plan)
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("read_csv_logs", 0),
        ("parse_import_dates", 0),
        ("reclassify_with_rules", 0),
        ("clean_gear", 0),
        ("logbook", 1),
        ("overlapping_sessions", 1),
        ("speed_unit_audit", 1),
        ("year_over_year", 2),
        ("cumulative_distance", 2),
        ("monthly_year_over_year", 2),
        ("longest_streaks", 2),
    ],
)
def test_number_of_shuffles(query, name, shuffles):
    assert explain_plan(query(name)).count("Exchange") == shuffles


def test_scan_uses_predicate_pushdown_and_column_pruning(query):
    plan = explain_plan(query("streak_runs"), "formatted")
    assert "PushedFilters: [IsNotNull(started_at)]" in plan
    assert "ReadSchema: struct<athlete_id:bigint,started_at:timestamp_ntz>" in plan


def test_personal_records_reduces_rows_before_first_shuffle(query):
    """Each scan is followed by a partial group limit or aggregation before its first shuffle."""
    branches = explain_plan(query("personal_records")).split("FileScan")[:-1]
    scan_stages = [branch.rpartition("Exchange")[2] for branch in branches]
    assert len(scan_stages) == 2
    assert (
        re.search(r"WindowGroupLimit.*Partial", scan_stages[0])
        and "partial_sum" in scan_stages[1]
    )


def test_fetch_audit_does_not_shuffle_payloads(query):
    plan = explain_plan(query("fetch_audit"), "formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", plan)
    assert shuffle_inputs and not re.search(
        r"\b(records|body)#|collect_", " ".join(shuffle_inputs)
    )


@pytest.mark.parametrize(
    "name", ["fetched_activities", "assign_gear_by_date", "enrich_calories"]
)
def test_page_parsing_pagination_and_record_scan_run_once(query, name, monkeypatch):
    plans = []
    monkeypatch.setattr(
        "paceline.operators.fetches.observed",
        lambda df, **metrics: plans.append(explain_plan(df)) or observed(df, **metrics),
    )
    plans.append(explain_plan(query(name)))
    plan_text = " ".join(plans)
    assert len(re.findall(r"from_json\(StructField\(body,ArrayType", plan_text)) == 1
    assert (
        len(
            re.findall(
                r"Window .*page_no#\d+ ASC.*unboundedpreceding\$\(\), -1\)", plan_text
            )
        )
        == 1
    )
    assert len(re.findall(r"FileScan parquet \[[^]]*\brecords#", plan_text)) == 1


@pytest.mark.parametrize("name", ["fetched_activities", "normalize_speed"])
def test_small_lookups_use_broadcast_join_without_shuffle(spark, data_root, name):
    plan = explain_final_plan(QUERIES[name](spark, str(data_root / "sf0.001")))
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
