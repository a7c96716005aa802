"""Test shuffles in the feature plan, and strength of schedule for careers of varying size."""

import random
import re
from statistics import fmean

import pytest

from matside.operators import features
from matside.operators.features import match_features, compute_pairing_features
from matside.session import session_settings
from tests.compare import assert_same_rows, collect_rows, get_shuffled_columns
from tests.samples import (
    LOW_HOT_KEY_THRESHOLD_SETTINGS,
    make_dated_matches_df,
    make_match,
)
from tests.shuffles import count_shuffled_rows


def test_match_rows_are_shuffled_once_without_feature_columns(spark):
    shuffles = get_shuffled_columns(
        match_features(
            make_dated_matches_df(spark, [make_match(), make_match(date_text="11/06")])
        )
    )
    assert sum("payload" in columns for columns in shuffles) == 1
    assert not any(re.search("win_streak|day_rates", columns) for columns in shuffles)


@pytest.mark.parametrize("settings", [{}, LOW_HOT_KEY_THRESHOLD_SETTINGS])
def test_strength_of_schedule_with_skewed_and_long_careers(spark, settings):
    rng = random.Random(5)

    def make_bout(wrestler_id, season):
        date_text = f"11/{rng.randint(1, 9)}"
        result = rng.choice("WL")
        return make_match(
            wrestler_id=wrestler_id,
            opponent_id=rng.randrange(7),
            season=season,
            date_text=date_text,
            result=result,
        )

    careers = {
        0: [2024] * 530,
        1: [1950, 1969, 2024] * 3,
        2: [1969, 1971] * 4,
        3: [2023, 2024] * 5,
        4: [2024] * 9,
    }
    matches_df = make_dated_matches_df(
        spark,
        [
            make_bout(wrestler_id, season)
            for wrestler_id, seasons in careers.items()
            for season in seasons
        ],
    )
    rows = sorted(
        collect_rows(matches_df), key=lambda row: (row["match_date"], row["seq"])
    )
    expected = []
    for row in rows:
        prior_bouts = [bout for bout in rows if bout["match_date"] < row["match_date"]]
        results = {
            wrestler_id: [
                bout["result"] == "W"
                for bout in prior_bouts
                if bout["wrestler_id"] == wrestler_id
            ]
            for wrestler_id in careers
        }
        win_rates = {
            wrestler_id: fmean(win_flags)
            for wrestler_id, win_flags in results.items()
            if win_flags
        }
        opponent_ids = [
            bout["opponent_id"]
            for bout in prior_bouts
            if bout["wrestler_id"] == row["wrestler_id"]
        ]
        overall, recent = (
            fmean(
                [
                    win_rates[opponent_id]
                    for opponent_id in ids
                    if opponent_id in win_rates
                ]
                or [0.5]
            )
            for ids in (opponent_ids, opponent_ids[-5:])
        )
        expected.append(
            {
                "seq": row["seq"],
                "strength_of_schedule": overall,
                "opponent_avg_win_rate": recent,
            }
        )
    with session_settings(spark, settings):
        features_df = match_features(
            matches_df, ["strength_of_schedule", "opponent_avg_win_rate"], keep=["seq"]
        )
        assert_same_rows(features_df, expected)


def test_pairings_do_not_shuffle_unrelated_careers(spark):
    related = [
        make_match(wrestler_id=1, opponent_id=3),
        make_match(wrestler_id=2, opponent_id=4),
        make_match(wrestler_id=3),
    ]
    unrelated = [make_match(wrestler_id=100 + i, opponent_id=99) for i in range(500)]
    pairings_df = spark.sql(
        "SELECT 1L AS wrestler_id, 2L AS opponent_id, DATE '2030-01-01' AS bout_date"
    )
    features_df = compute_pairing_features(
        pairings_df, make_dated_matches_df(spark, related + unrelated)
    )
    assert count_shuffled_rows(features_df) < len(unrelated)
    assert_same_rows(
        features_df,
        compute_pairing_features(pairings_df, make_dated_matches_df(spark, related)),
    )


def test_opponent_rates_are_derived_from_counts_after_shuffle(spark, monkeypatch):
    original_attach = features.attach_answers
    lookup_dtypes = set()

    def record_dtypes(df, lookup_dfs, keys):
        lookup_dtypes.update(
            dtype for lookup_df in lookup_dfs for _, dtype in lookup_df.dtypes
        )
        return original_attach(df, lookup_dfs, keys)

    monkeypatch.setattr(features, "attach_answers", record_dtypes)
    results = [("W", "FALL")] * 4 + [("L", "DEC")] * 3 + [("W", "DEC")]
    career = [
        make_match(wrestler_id=2, season=2020, result=result, result_type=result_type)
        for result, result_type in results
    ]
    bouts = [
        make_match(wrestler_id=1, opponent_id=opponent_id, season=2021)
        for opponent_id in (2, 3)
    ]
    feature_names = [
        "opponent_recent_win_rate",
        "opponent_career_win_rate",
        "opponent_career_bonus_rate",
    ]
    features_df = match_features(
        make_dated_matches_df(spark, career + bouts), feature_names
    ).filter("wrestler_id = 1")
    assert sorted(features_df.select("opponent_id", *feature_names).collect()) == [
        (2, 0.4, 0.625, 0.5),
        (3, 0.5, 0.5, 0.0),
    ]
    assert lookup_dtypes == {"bigint", "date"}


def test_keys_are_not_duplicated_in_shuffle_payload(spark):
    key_columns = ["opponent_id", "seq", "match_date", "wrestler_id"]
    matches_df = make_dated_matches_df(
        spark, [make_match(), make_match(date_text=None)]
    )
    features_df = match_features(matches_df, ["form_differential"], keep=key_columns)
    assert not any(
        "payload" in columns for columns in get_shuffled_columns(features_df)
    )
    assert features_df.columns == [*key_columns, "form_differential"]
    assert_same_rows(features_df.select(*key_columns), matches_df.select(*key_columns))


def test_strength_of_schedule_is_not_shuffled_after_computation(spark):
    features_df = match_features(
        make_dated_matches_df(spark, [make_match(), make_match(date_text="11/06")]),
        ["strength_of_schedule"],
    )
    assert not any(
        re.search("_answer|_days|_strength", columns)
        for columns in get_shuffled_columns(features_df)
    )
