"""Test metrics and features on match histories small enough to verify by hand."""

import math
import random
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from matside.operators import history, metrics
from matside.operators.features import match_features, compute_pairing_features
from matside.operators.prepare import filter_season
from matside.queries import archive, wrestlers
from matside.schemas import FEATURE_COLUMNS
from matside.session import session_settings
from tests.compare import assert_same_rows, get_executed_plan, collect_rows
from tests.samples import (
    LOW_HOT_KEY_THRESHOLD_SETTINGS,
    make_dated_matches_df,
    make_match,
)

# (season, date, wrestler, opponent, result, result type). Each bout also gets a mirror row, except for wrestler 9.
BOUTS = [
    (2024, "11/05", 1, 2, "W", "DEC"),
    (2024, "11/05", 1, 3, "W", "FALL"),
    (2024, "11/05", 2, 3, "W", "MD"),
    (2024, "12/10", 1, 2, "L", "FALL"),
    (2024, "01/14", 1, 9, "W", "TF5"),
    (2024, "02/29", 1, 3, "W", "DEC"),
    (2024, "02/29", 1, 2, "W", "MD"),
    (2024, "07/31", 1, 3, "L", "TF4"),
    (2025, "08/01", 1, 2, "NC", "NC"),
    (2025, "11/09", 1, 2, "W", "DEC"),
]

# Expected feature values for wrestler 1 before each of their nine bouts.
EXPECTED = {
    "win_streak": [0, 0, 2, 0, 1, 1, 3, 0, 0],
    "loss_streak": [0, 0, 0, 1, 0, 0, 0, 1, 0],
    "recent_win_rate_5": [0.5, 0.5, 1, 2 / 3, 0.75, 0.75, 0.8, 0.6, 0.6],
    "recent_win_rate_10": [0.5, 0.5, 1, 2 / 3, 0.75, 0.75, 5 / 6, 5 / 7, 0.625],
    "recent_bonus_rate": [0, 0, 0.5, 2 / 3, 0.75, 0.75, 0.8, 0.6, 0.4],
    "weighted_recent_performance": [
        0.5,
        0.5,
        1,
        0.49352,
        0.724181,
        0.724181,
        0.857639,
        0.662593,
        0.53943,
    ],
    "days_since_last_match": [None, None, 35, 35, 46, 46, 153, 1, 100],
    "matches_this_season": [0, 0, 2, 3, 4, 4, 6, 0, 1],
    "season_win_rate": [0.5, 0.5, 1, 2 / 3, 0.75, 0.75, 5 / 6, 0.5, 0],
    "career_win_rate": [0.5, 0.5, 1, 2 / 3, 0.75, 0.75, 5 / 6, 5 / 7, 0.625],
    "opponent_avg_win_rate": [0.5, 0.5, 0.25, 4 / 9, 4 / 9, 4 / 9, 0.25, 0.375, 0.325],
    "strength_of_schedule": [0.5, 0.5, 0.25, 4 / 9, 4 / 9, 4 / 9, 0.3, 0.375, 0.335714],
    "performance_vs_strong": [0.5, 0.5, 0.5, 0, 0, 0, 0.5, 0.5, 1 / 3],
    "opponent_recent_win_rate": [0.5, 0.5, 0.5, 0.5, 0, 2 / 3, 0, 0.5, 0.4],
    "form_differential": [0, 0, 0.5, 1 / 6, 0.75, 1 / 12, 0.8, 0.1, 0.2],
    "h2h_matches": [0, 0, 1, 0, 1, 2, 2, 3, 4],
    "h2h_win_rate": [0.5, 0.5, 1, 0.5, 1, 0.5, 1, 2 / 3, 0.5],
    "h2h_last_result": [0.5, 0.5, 1, 0.5, 1, 0, 1, 1, 0],
    "recent_momentum": [0, 0, 0, 0, 0, 0, -1 / 30, -0.114286, -0.025],
}


@pytest.fixture(scope="module")
def matches(spark):
    rows = []
    for season, date_text, wrestler_id, opponent_id, result, result_type in BOUTS:
        bout = make_match(season=season, date_text=date_text, result_type=result_type)
        rows.append(
            bout
            | {"wrestler_id": wrestler_id, "opponent_id": opponent_id, "result": result}
        )
        opponent_result = {"W": "L", "L": "W"}.get(result, result)
        rows.append(
            bout
            | {
                "wrestler_id": opponent_id,
                "opponent_id": wrestler_id,
                "result": opponent_result,
            }
        )
    return make_dated_matches_df(
        spark, [row for row in rows if row["wrestler_id"] != 9]
    )


def make_careers_df(spark, *careers):
    rows = [
        make_match(wrestler_id=i, result=result)
        for i, career in enumerate(careers)
        for result in career
    ]
    return make_dated_matches_df(spark, rows)


def collect_by_wrestler(df, column):
    return [row[column] for row in sorted(df.collect())]


def test_features_match_hand_computed_values(matches):
    rows = sorted(
        match_features(matches.repartition(5)).filter("wrestler_id = 1").collect()
    )
    assert tuple(EXPECTED) == FEATURE_COLUMNS
    for name, expected in EXPECTED.items():
        assert [row[name] for row in rows] == pytest.approx(expected, abs=1e-6), name


def test_pairing_features_ignore_results_on_or_after_bout_date(matches):
    modified_df = matches.withColumn(
        "result", F.expr("if(match_date >= DATE '2024-02-29', 'L', result)")
    )
    pairing_df = matches.sparkSession.sql(
        "SELECT DATE '2024-02-29' AS bout_date, 1L AS wrestler_id, 2L AS opponent_id"
    )
    (row,) = compute_pairing_features(pairing_df, modified_df).collect()
    assert [row[name] for name in EXPECTED] == pytest.approx(
        [values[5] for values in EXPECTED.values()], abs=1e-6
    )


def test_snapshot_at_cutoff_matches_features(matches):
    snapshot_df = metrics.wrestler_snapshot(
        matches, date(2024, 7, 31), recent_bouts=10, strong_rate=0.4
    )
    row = snapshot_df.filter("wrestler_id = 1").first()
    column_map = {
        "win_streak": "win_streak",
        "recent_win_rate": "recent_win_rate_10",
        "weighted_win_rate": "weighted_recent_performance",
        "strength_of_schedule": "strength_of_schedule",
        "performance_vs_strong": "performance_vs_strong",
    }
    assert [row[name] for name in column_map] == pytest.approx(
        [EXPECTED[name][6] for name in column_map.values()], abs=1e-6
    )


def test_streaks_and_win_rates_for_short_histories(spark):
    df = make_careers_df(spark, "W", "LW", "WL", "WWL", ["W", "W", "NC"])
    assert sorted(metrics.compute_streaks(df).collect()) == [
        (0, 1, 0),
        (1, 1, 0),
        (2, 0, 1),
        (3, 0, 1),
        (4, 0, 0),
    ]
    assert collect_by_wrestler(metrics.win_rate(df), "win_rate") == [
        1,
        0.5,
        0.5,
        2 / 3,
        2 / 3,
    ]
    assert collect_by_wrestler(
        metrics.compute_recent_performance(df, n=1), "recent_win_rate"
    ) == [1, 1, 0, 0, 0]
    weighted_rates = collect_by_wrestler(
        metrics.weighted_win_rate(df), "weighted_win_rate"
    )
    assert weighted_rates == pytest.approx(
        [1, 0.731059, 0.268941, 0.49352, 0.49352], abs=1e-6
    )


def test_empty_history_returns_defaults(spark):
    df = make_careers_df(spark, "WW")
    cutoff = date(2023, 11, 5)
    assert metrics.bonus_rate(df, cutoff).collect() == [(0, 0.0)]
    assert metrics.compute_recent_performance(df, cutoff).collect() == [
        (0, 0.5, 0.0, 0)
    ]
    assert metrics.weighted_win_rate(df, cutoff, F.lit(0)).collect() == [(0, 0.5, 0.5)]
    assert metrics.weighted_win_rate(df, None, F.lit(0)).collect() == [(0, 1.0, None)]


def test_long_history_preserves_precision(spark):
    results = random.Random(1).choices("WL", k=30_000)
    weights = [
        math.exp(position / (len(results) - 1)) for position in range(len(results))
    ]
    expected = math.fsum(
        weight for weight, result in zip(weights, results) if result == "W"
    ) / math.fsum(weights)
    df = make_careers_df(spark, results)
    assert metrics.weighted_win_rate(df).first().weighted_win_rate == pytest.approx(
        expected, rel=1e-12
    )
    assert (
        metrics.compute_recent_performance(df, n=40).first().recent_win_rate
        == results[-40:].count("W") / 40
    )


def test_literal_performance_vs_strong_counts_every_bout_as_loss(matches):
    cutoffs_df = matches.sparkSession.sql(
        "SELECT 1L AS wrestler_id, DATE '2024-11-09' AS cutoff"
    )
    result_df = metrics.performance_vs_strong(matches, cutoffs_df, (0.4, 0.99)).drop(
        "wrestler_id", "cutoff"
    )
    assert sorted(result_df.collect()) == [(0.4, 3, 1 / 3, 0.0), (0.99, 0, 0.5, 0.5)]


def test_filters_by_wrestler_date_and_season(matches):
    assert history.select_wrestler(matches, wrestler_id=3).count() == 4
    assert history.select_wrestler(matches, name="ann ash").count() == 0
    assert history.filter_history_before(matches, date(2023, 12, 10)).count() == 6
    assert filter_season(matches, 2025).count() == 4


def test_wrestler_id_filter_is_pushed_down(spark, data_dir):
    plan = get_executed_plan(
        history.select_wrestler(archive.read_raw(spark, data_dir), wrestler_id=1)
    )
    assert "EqualTo(wrestler_id,1)" in plan


def test_recent_performance_plan_does_not_grow_with_window_size(matches):
    cutoffs_df = matches.sparkSession.sql(
        "SELECT 1 AS wrestler_id, DATE '2024-07-31' AS cutoff"
    )
    for cutoff in (date(2024, 7, 31), cutoffs_df):
        results = {
            n: metrics.compute_recent_performance(matches, cutoff, n).filter(
                "wrestler_id = 1"
            )
            for n in (2, 17, 1000)
        }
        assert (
            len(get_executed_plan(results[1000]))
            < 1.1 * len(get_executed_plan(results[17]))
            and results[2].dtypes == results[1000].dtypes
        )
        assert (results[2].first()[-3:], results[1000].first()[-3:]) == (
            (1, 0.5, 2),
            (5 / 6, 4 / 6, 6),
        )


@pytest.mark.parametrize(
    "settings", [{}, LOW_HOT_KEY_THRESHOLD_SETTINGS], ids=["whole", "split"]
)
def test_recent_form_uses_per_request_window_size(spark, many_files, settings):
    rng = random.Random(2)
    outcomes = [
        {"result": result, "result_type": result_type}
        for result in ("W", "L", None)
        for result_type in ("DEC", "FALL")
    ]
    # November 31 is an invalid date, so some rows are undated.
    match_days = [
        (wrestler_id, rng.randint(24, 31)) for wrestler_id in [1] * 200 + [2] * 3
    ]
    rows = [
        make_match(
            wrestler_id=wrestler_id, date_text=f"11/{day}", **rng.choice(outcomes)
        )
        for wrestler_id, day in match_days
    ]
    cutoff_dates = (None, date(2023, 11, 24), date(2023, 11, 27), date(2024, 1, 1))
    window_sizes = (None, -1, 0, 1, 7, 7, 60, 10**9)
    requests = [
        (wrestler_id, cutoff, n)
        for wrestler_id in (1, 2, 3, None)
        for cutoff in cutoff_dates
        for n in window_sizes
    ]

    def compute_expected(wrestler_id, cutoff, n):
        wrestler_rows = [
            row
            for row in rows
            if row["wrestler_id"] == wrestler_id and row["date_text"] != "11/31"
        ]
        prior_rows = [
            row
            for row in wrestler_rows
            if cutoff and date(2023, 11, int(row["date_text"][3:])) < cutoff
        ]
        window = (
            sorted(prior_rows, key=lambda row: row["date_text"])[-n:]
            if (n or 0) > 0
            else []
        )
        wins = sum(row["result"] == "W" for row in window)
        bonuses = sum(row["result_type"] == "FALL" for row in window)
        return (
            wrestler_id,
            cutoff,
            n,
            *((wins / len(window), bonuses / len(window)) if window else (0.5, 0.0)),
            len(window),
        )

    cutoffs_df = spark.createDataFrame(
        requests, "wrestler_id long, cutoff date, bouts int"
    ).coalesce(1)
    with session_settings(spark, settings):
        result_df = metrics.compute_recent_form_by_window(
            make_dated_matches_df(spark, rows), cutoffs_df, "bouts"
        )
        # Rows should only be exploded for hot key salting.
        assert all(
            "_piece" in line
            for line in get_executed_plan(result_df).splitlines()
            if "Generate" in line
        )
        assert Counter(map(tuple, result_df.collect())) == Counter(
            compute_expected(*request) for request in requests
        )


def test_recent_performance_scans_history_once(spark, data_dir, stored_row_counts):
    plan = get_executed_plan(wrestlers.recent_performance(spark, data_dir))
    assert (
        sum("FileScan" in line and "date_text" in line for line in plan.splitlines())
        == 1
        and not stored_row_counts
    )


def test_snapshot_at_cutoffs_materializes_only_requested_history(
    matches, stored_row_counts
):
    cutoffs_df = matches.sparkSession.sql(
        "SELECT 3L AS wrestler_id, DATE '2024-07-31' AS cutoff"
    )
    snapshot_df = metrics.wrestler_snapshot(matches, cutoffs_df)
    # The first table holds the three prior bouts; the second adds the two opponents as of the cutoff.
    assert stored_row_counts == [3, 3 + 2]
    assert_same_rows(
        metrics.wrestler_snapshot(matches, cutoffs_df, recent_bouts=1000), snapshot_df
    )


def test_snapshot_plan_does_not_grow_with_window_size(spark):
    results = [{"result": "L", "result_type": "FALL"}] * 15 + [
        {"result": "W", "result_type": "DEC"}
    ] * 11
    df = make_dated_matches_df(
        spark,
        [
            make_match(date_text=f"11/{day}", **result)
            for day, result in enumerate(results, 1)
        ],
    )
    snapshots = {
        n: metrics.wrestler_snapshot(df, recent_bouts=n) for n in (16, 17, 1000)
    }
    assert len(get_executed_plan(snapshots[1000])) < 1.1 * len(
        get_executed_plan(snapshots[17])
    )
    for n, snapshot_df in snapshots.items():
        recent_stats = snapshot_df.select(
            "recent_win_rate", "recent_bonus_rate", "recent_match_count"
        ).first()
        num_bouts = min(n, 25)
        assert (
            recent_stats == (10 / num_bouts, (num_bouts - 10) / num_bouts, num_bouts)
            and snapshot_df.dtypes == snapshots[16].dtypes
        )


def test_metrics_are_consistent_across_cutoff_types(matches):
    cutoff_date = date(2024, 7, 31)
    future_date = date(2030, 1, 1)
    requests = [
        ("a", 1, cutoff_date),
        ("b", 1, cutoff_date),
        ("c", 2, cutoff_date),
        ("unknown", 77, cutoff_date),
        ("undated", 1, None),
    ]
    cutoffs_df = matches.sparkSession.createDataFrame(
        requests, "note string, wrestler_id long, cutoff date"
    ).coalesce(1)
    snapshot_by_id = {
        row["wrestler_id"]: row
        for row in collect_rows(metrics.wrestler_snapshot(matches, cutoff_date))
    }
    defaults = collect_rows(metrics.wrestler_snapshot(matches, date(2000, 1, 1)))[0]
    expected = [
        (snapshot_by_id.get(wrestler_id, defaults) if cutoff else defaults)
        | {"note": note, "wrestler_id": wrestler_id, "cutoff": cutoff}
        for note, wrestler_id, cutoff in requests
    ]
    assert_same_rows(metrics.wrestler_snapshot(matches, cutoffs_df), expected)
    assert_same_rows(
        metrics.strength_of_schedule(matches),
        metrics.strength_of_schedule(matches, future_date),
    )
    result_df = metrics.compute_opponent_average_strength(
        matches, matches, cutoffs_df.filter("note = 'c'")
    ).drop("note", "cutoff")
    assert_same_rows(
        result_df,
        metrics.compute_opponent_average_strength(matches, matches, cutoff_date).filter(
            "wrestler_id = 2"
        ),
    )


@pytest.mark.parametrize("operator", [match_features, metrics.wrestler_snapshot])
def test_materializes_only_hot_key_rows(spark, stored_row_counts, operator):
    rng = random.Random(1)
    id_pairs = [(i, j) for i in range(40) for j in (1000, (i + 1) % 40)] + [
        (1000, i) for i in range(20)
    ]
    overrides = [
        {"date_text": f"11/{rng.randint(1, 9)}", "result": rng.choice("WL")}
        for _ in id_pairs
    ]
    rows = [
        make_match(wrestler_id=i, opponent_id=j, **fields)
        for (i, j), fields in zip(id_pairs, overrides)
    ]
    df = make_dated_matches_df(spark, rows)
    with session_settings(spark, LOW_HOT_KEY_THRESHOLD_SETTINGS):
        actual = collect_rows(operator(df))
    assert max(stored_row_counts) == 20
    assert_same_rows(actual, operator(df))
