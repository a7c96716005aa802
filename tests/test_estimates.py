"""Test that approximate aggregates match the exact results within their error bounds."""

from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from matside.queries import archive_sql, reports
from tests.compare import load, run_sql


@pytest.fixture(params=["odd rows", "large"])
def folder(request, data_dir, data_root):
    return data_dir if request.param == "odd rows" else f"{data_root}/sf0.1"


def test_distinct_opponents(spark, folder):
    sql = """SELECT season, wrestler_school, count(*) AS n, count(DISTINCT opponent_id) AS opponents
             FROM raw_matches GROUP BY CUBE (1, 2)"""
    exact = {
        (row["season"], row["wrestler_school"]): row for row in run_sql(folder, sql)
    }
    levels = {
        (False, False): "team_season",
        (True, False): "team",
        (False, True): "season",
        (True, True): "all",
    }
    estimates = reports.approx_distinct_opponents(spark, folder).collect()
    assert len(estimates) == len(exact)
    for level, season, school, match_count, opponent_count in estimates:
        assert (
            level == levels[season is None, school is None]
            and match_count == exact[season, school]["n"]
        )
        assert opponent_count == pytest.approx(
            exact[season, school]["opponents"], rel=0.05, abs=3
        )


def test_rest_day_quantiles(spark, folder):
    match_days = run_sql(
        folder,
        f"SELECT DISTINCT season, wrestler_id, match_date FROM ({archive_sql.DATED}) ORDER BY ALL",
    )
    gaps = defaultdict(list)
    for previous, current in pairwise(match_days):
        if (previous["season"], previous["wrestler_id"]) == (
            current["season"],
            current["wrestler_id"],
        ):
            gaps[current["season"]].append(
                (current["match_date"] - previous["match_date"]).days
            )
    estimates = reports.approx_rest_day_quantiles(spark, folder).collect()
    assert len(estimates) == 5 * len(gaps)
    for season, percentile, count, rest_days in estimates:
        assert count == len(gaps[season]) and rest_days in gaps[season]
        assert (
            sum(gap < rest_days for gap in gaps[season])
            <= count * (percentile + 1) / 100 + 1
        )
        assert (
            sum(gap <= rest_days for gap in gaps[season])
            >= count * (percentile - 1) / 100 - 1
        )


def test_frequent_values(spark, folder):
    rows = load(folder, "raw_matches")
    columns = ("opponent_id", "event", "opponent_school")
    exact = Counter(
        (column, str(row[column]))
        for row in rows
        for column in columns
        if row[column] is not None
    )
    estimates = reports.approx_frequent_values(spark, folder).collect()
    assert {key for key, count in exact.items() if count >= 0.005 * len(rows)} <= {
        row[:2] for row in estimates
    }
    for column, value, frequency, total_rows in estimates:
        assert total_rows == len(rows) and exact[column, value] >= 0.0025 * len(rows)
        assert abs(frequency - exact[column, value]) <= 0.0025 * len(rows)
