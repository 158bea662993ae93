"""Validate sketches and approximate similarity search against exact results."""

from __future__ import annotations

import logging

import numpy as np
import pandas as pd
import pytest

from paceline.operators import similarity
from paceline.operators.cleaning import get_dated_sessions
from paceline.operators.similarity import find_similar_athletes
from paceline.operators.sketches import find_frequent_names
from paceline.operators.skew import running
from paceline.queries import estimates, inputs
from tests.support.compare import expected
from tests.support.rows import make_log_df, session


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def exact(data_dir) -> pd.DataFrame:
    return expected(data_dir, "cleaned").to_pandas()


def test_active_athlete_counts_are_within_five_percent(spark, data_dir, exact):
    athletes_by_day = exact.groupby("activity_date").athlete_id.agg(list).to_dict()
    result = estimates.approx_active_athletes(spark, data_dir).collect()
    assert len(result) == 3 * len(athletes_by_day)
    for row in result:
        days = pd.date_range(end=row.activity_date, periods=row.window_days).date
        athlete_ids = [
            athlete_id for day in days for athlete_id in athletes_by_day.get(day, [])
        ]
        assert row.sessions == len(athlete_ids)
        assert row.athletes == pytest.approx(len(set(athlete_ids)), rel=0.05, abs=2)


def test_percentile_rank_error_is_within_half_a_percent(spark, data_dir, exact):
    groups = dict(list(exact.groupby(["year", "category"])))
    result = estimates.approx_measure_percentiles(spark, data_dir).collect()
    measures = ["distance_km", "moving_s", "heart_rate"]
    assert len(result) == 6 * sum(
        (group[measures] > 0).any().sum() for group in groups.values()
    )
    for row in result:
        column = groups[row.year, row.category][row.measure]
        positive_values = column[column > 0]
        assert row.n_values == len(positive_values)
        assert 100 * (positive_values < row.estimate).mean() <= row.percentile + 0.5
        assert 100 * (positive_values <= row.estimate).mean() >= row.percentile - 0.5


def test_standings_are_within_one_percent_and_monotonic(spark, data_dir, exact):
    result = estimates.approx_distance_standing(spark, data_dir).toPandas()
    assert len(result) == exact.groupby(["athlete_id", "year"]).ngroups
    for _, year_pdf in result.groupby("year"):
        exact_standing = year_pdf.distance_km.rank(method="max") / len(year_pdf)
        assert (year_pdf.athletes == len(year_pdf)).all()
        assert (year_pdf.standing - exact_standing).abs().max() <= 0.01
        assert year_pdf.sort_values("distance_km").standing.is_monotonic_increasing


def test_finds_frequent_names_in_long_tailed_data(spark):
    name_expr = """CASE
        WHEN id % 1000 < 5 THEN ' Just Enough\t'
        WHEN id % 10000 BETWEEN 10 AND 48 THEN 'too rare'
        WHEN id % 1000 >= 700 THEN 'common'
        ELSE string(id) END"""
    sessions_df = spark.range(0, 300_000, 1, 6).selectExpr(
        "2024 AS year", f"{name_expr} AS activity_name"
    )
    name_counts = {
        row.name_key: row.sessions for row in find_frequent_names(sessions_df).collect()
    }
    assert name_counts == pytest.approx(
        {"just enough": 1500, "common": 90_000}, abs=300
    )


def test_similarity_search_has_high_recall_with_small_blocks(spark, data_dir, exact):
    counts = pd.crosstab(exact.athlete_id, exact.weekday * 24 + exact.hour)
    counts = counts[counts.sum(axis=1) >= 20]
    unit_vectors = counts.to_numpy() / np.linalg.norm(counts, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    np.fill_diagonal(cosines, -1)

    result = find_similar_athletes(
        inputs.load_dated_sessions(spark, data_dir), block_size=48
    ).toPandas()
    athlete_idx, neighbor_idx = (
        counts.index.get_indexer(result[column])
        for column in ("athlete_id", "other_athlete_id")
    )
    assert len(result) == len(set(zip(athlete_idx, neighbor_idx))) == 5 * len(counts)
    assert np.allclose(
        result.similarity, cosines[athlete_idx, neighbor_idx], rtol=0, atol=1e-9
    )
    optimal_similarity = -np.sort(-cosines, axis=1)[athlete_idx, result.place - 1]
    assert (result.similarity >= optimal_similarity - 0.05).mean() >= 0.9
    assert (
        result.similarity >= np.sort(cosines, axis=1)[athlete_idx, -5] - 1e-9
    ).mean() >= 0.93


def test_sort_passes_are_added_until_target_recall_is_reached(spark, caplog):
    counts = np.random.default_rng(0).multinomial(24, [1 / 12] * 12, 1500)
    unit_vectors = counts / np.linalg.norm(counts, axis=1, keepdims=True)
    top_k_thresholds = np.sort(unit_vectors @ unit_vectors.T, axis=1)[:, -6] - 1e-9
    athlete_ids, hours = np.divmod(
        np.repeat(np.arange(counts.size), counts.ravel()), 12
    )
    log_df = spark.createDataFrame(
        pd.DataFrame({"athlete_id": athlete_ids, "weekday": 0, "hour": hours})
    )

    sort_counts = []
    for target_recall in (0.2, 0.9):
        with caplog.at_level(logging.INFO, "paceline.operators.similarity"):
            result = find_similar_athletes(
                log_df, recall=target_recall, block_size=64
            ).toPandas()
        measured_recall, n_sorts = caplog.records[-1].args
        true_recall = (result.similarity >= top_k_thresholds[result.athlete_id]).mean()
        assert measured_recall >= target_recall and true_recall == pytest.approx(
            measured_recall, abs=0.04
        )
        sort_counts.append(n_sorts)
    assert sort_counts[0] < sort_counts[1]


def test_sorts_exclude_profile_columns_and_large_counts_stay_exact(spark, monkeypatch):
    sorted_columns = set()

    def running_spy(df, *args, **kwargs):
        sorted_columns.update(df.columns)
        return running(df, *args, **kwargs)

    monkeypatch.setattr(similarity, "running", running_spy)
    counts = np.random.default_rng(0).integers(20, 400, (30, 3))
    athlete_ids, weekdays = np.divmod(
        np.repeat(np.arange(counts.size), counts.ravel()), 3
    )
    log_df = spark.createDataFrame(
        pd.DataFrame({"athlete_id": athlete_ids, "weekday": weekdays, "hour": 23})
    )
    result = find_similar_athletes(log_df, block_size=20).toPandas()
    unit_vectors = counts / np.linalg.norm(counts, axis=1, keepdims=True)
    cosines = (unit_vectors @ unit_vectors.T)[
        result.athlete_id, result.other_athlete_id
    ]
    assert len(result) == 5 * 30 and np.allclose(
        result.similarity, cosines, rtol=0, atol=1e-9
    )
    assert sorted_columns == {"athlete_id", "sort_no", "signature"}


@pytest.mark.parametrize(("athletes", "each"), [(1, 0), (3, 2), (40, 5)])
def test_identical_athletes_get_maximum_number_of_neighbors(spark, athletes, each):
    log_df = make_log_df(
        spark, *(session(athlete_id=n % athletes) for n in range(20 * athletes))
    )
    result = find_similar_athletes(get_dated_sessions(log_df), block_size=12).collect()
    assert (
        len({(row.athlete_id, row.other_athlete_id) for row in result})
        == athletes * each
    )
    assert all(
        row.similarity == 1 and row.athlete_id != row.other_athlete_id for row in result
    )
