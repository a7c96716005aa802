"""Test rating and graph jobs against pure Python reference implementations."""

import math
import random
from collections import Counter
from itertools import pairwise

import pytest

from matside.models import graph, ratings
from matside.operators.rivalries import deduplicate_decided_bouts
from matside.queries import models, wrestlers, wrestlers_sql
from matside.sources.scratch import checkpoint
from tests import brute_force
from tests.compare import (
    assert_same_rows,
    load,
    get_executed_plan,
    collect_rows,
    run_sql,
)
from tests.samples import (
    make_dated_matches_df,
    make_match,
    with_seq,
    make_edge_case_matches,
    write_tables,
)


@pytest.fixture(scope="module")
def bouts(data_dir):
    return run_sql(data_dir, wrestlers_sql.DECIDED_BOUTS)


def assert_optimal_fit(fitted_rows, bouts):
    strengths = {row.wrestler_id: row.strength for row in fitted_rows}
    expected_wins = Counter()
    for bout in bouts:
        win_probability = 1 / (
            1 + math.exp(strengths[bout["loser_id"]] - strengths[bout["winner_id"]])
        )
        expected_wins.update(
            {bout["winner_id"]: win_probability, bout["loser_id"]: 1 - win_probability}
        )
    wins, losses = (
        Counter(bout[column] for bout in bouts) for column in ("winner_id", "loser_id")
    )
    assert len(fitted_rows) == len(expected_wins)
    for row in fitted_rows:
        assert (row.wins, row.losses) == (
            wins[row.wrestler_id],
            losses[row.wrestler_id],
        )
        assert row.expected_wins == pytest.approx(expected_wins[row.wrestler_id])
        assert abs(row.wins - row.expected_wins - row.strength) <= 0.005 * (
            row.wins + row.losses
        )


@pytest.mark.parametrize("name", ["schedule_adjusted_ratings", "win_graph_rank"])
def test_ratings_match_reference(spark, data_dir, bouts, name):
    assert_same_rows(
        getattr(models, name)(spark, data_dir), getattr(brute_force, name)(bouts)
    )


def test_elo_ratings_carry_over_idle_months_and_seasons(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, raw_matches=with_seq(make_edge_case_matches(random.Random(2), 600))
    )
    expected = brute_force.compute_elo_ratings(
        run_sql(input_dir, wrestlers_sql.DECIDED_BOUTS)
    )
    assert_same_rows(models.elo_ratings(spark, input_dir), expected)


@pytest.mark.parametrize(
    "rate",
    [ratings.elo_ratings, ratings.schedule_adjusted_ratings, graph.win_graph_rank],
)
def test_ratings_match_reference_with_hot_keys(spark, data_dir, hot_keys, rate):
    season_df = wrestlers.decided_bouts(spark, data_dir).filter("season = 2024")
    assert_same_rows(
        rate(season_df), getattr(brute_force, rate.__name__)(collect_rows(season_df))
    )


@pytest.mark.parametrize("name", ["opponent_components", "win_chains"])
def test_graph_searches_match_reference(spark, data_dir, hot_keys, name):
    assert_same_rows(
        getattr(models, name)(spark, data_dir),
        getattr(brute_force, name)(load(data_dir, "raw_matches")),
    )


def test_long_path_forms_one_connected_component(spark):
    rows = [
        make_match(wrestler_id=a, opponent_id=b)
        for pair in pairwise(range(600))
        for a, b in (pair, pair[::-1])
    ]
    components_df = graph.opponent_components(
        make_dated_matches_df(spark, rows)
    ).select("component_id", "component_size")
    assert components_df.collect() == [(0, 600)] * 600


def test_pairwise_strengths_converge(spark, data_dir, bouts, hot_keys):
    assert_optimal_fit(models.pairwise_strengths(spark, data_dir).collect(), bouts)


def test_unbeaten_wrestler_has_finite_strength(spark):
    dates = [f"{month}/{day}" for month in range(1, 8) for day in range(1, 29)]
    bouts_df = deduplicate_decided_bouts(
        make_dated_matches_df(
            spark, [make_match(date_text=date_text) for date_text in dates]
        )
    )
    assert_optimal_fit(
        ratings.fit_pairwise_strengths(bouts_df).collect(), collect_rows(bouts_df)
    )


def test_long_win_chain_materializes_each_wrestler_at_most_twice(
    spark, stored_row_counts
):
    chain_df = make_dated_matches_df(
        spark, [make_match(wrestler_id=i, opponent_id=(i + 1) % 20) for i in range(20)]
    )
    assert sorted(
        graph.win_chains(chain_df).select("wrestler_id", "hops").collect()
    ) == [(i, i) for i in range(20)]
    assert sum(stored_row_counts) <= chain_df.count() + 2 * 20


def test_elo_iteration_checkpoints_only_active_wrestlers(spark, monkeypatch):
    row_counts = []

    def checkpoint_and_count(df):
        row_counts.append((df := checkpoint(df)).count())
        return df

    monkeypatch.setattr(ratings, "lineage_cutter", lambda: checkpoint_and_count)
    rows = [
        make_match(season=2020 + i // 2, wrestler_id=i, opponent_id=i + 1)
        for i in range(0, 6, 2)
    ]
    assert ratings.elo_ratings(
        deduplicate_decided_bouts(make_dated_matches_df(spark, rows))
    ).count() == 6 and set(row_counts) == {2}


def test_strength_iteration_avoids_sort_merge_join_on_wrestler_id(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(
        ratings,
        "lineage_cutter",
        lambda: lambda df: plans.append(get_executed_plan(df)) or checkpoint(df),
    )
    bouts_df = deduplicate_decided_bouts(
        make_dated_matches_df(spark, [make_match(), make_match(opponent_id=3)])
    )
    assert_optimal_fit(
        ratings.fit_pairwise_strengths(bouts_df).collect(), collect_rows(bouts_df)
    )
    assert len(plans) > 1 and not any(
        "SortMergeJoin [wrestler_id" in plan for plan in plans
    )
