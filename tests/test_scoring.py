"""Test score, dual meet and weight class reports against hand-computed results."""

from datetime import date

from matside.queries import reports
from tests.samples import make_match, with_seq, write_tables

DUAL_MEET_EVENT = "Lake State vs Hill Tech"


def bouts(folder, *outcomes, **overrides):
    rows = [
        make_match(
            opponent_id=100 + i,
            result=result,
            result_type=result_type,
            score=score,
            **overrides
        )
        for i, (result, result_type, score) in enumerate(outcomes)
    ]
    return write_tables(folder, raw_matches=with_seq([*rows, rows[0]]))


def test_score_margins_include_only_bouts_decided_on_points(spark, tmp_path):
    awarded_outcomes = [
        ("W", "FOR", "0-0"),
        ("W", "MFOR", ""),
        ("L", "DQ", "4-2"),
        ("W", "INJ", "1:00"),
        ("W", None, "0-0"),
    ]
    falls = [("W", "FALL", "2:34"), ("W", "Fall", "2-1")]
    input_dir = bouts(
        tmp_path, ("W", "MD", "10-0"), ("L", "DEC", "3-1"), *falls, *awarded_outcomes
    )
    assert reports.score_margins(spark, input_dir).collect() == [
        (1, 2024, 2, 11, 3, 4.0, 1, 154)
    ]


def test_forfeits_and_disqualifications_earn_six_team_points(spark, tmp_path):
    wins = [
        ("W", "MD", "10-0"),
        ("W", "FOR", ""),
        ("W", "MFOR", None),
        ("W", "FOR", "0-0"),
    ]
    input_dir = bouts(
        tmp_path,
        *wins,
        ("L", "DQ", ""),
        ("L", "DEC", "3-1"),
        ("NC", "NC", "0-0"),
        event=DUAL_MEET_EVENT
    )
    meets_df = reports.dual_meet_scores(spark, input_dir)
    assert meets_df.collect() == [
        (2024, date(2023, 11, 5), DUAL_MEET_EVENT, "Lake State", 6, 22, 9)
    ]


def test_weight_class_moves_ignore_alternate_spellings(spark, tmp_path):
    weights_by_wrestler = {
        1: ["285", "HWT"],
        2: ["157", "157 lbs"],
        3: ["149 lbs", "Extra", "157"],
        4: ["197", None],
    }
    rows = [
        make_match(
            wrestler_id=wrestler_id, season=season, weight_class=weight, score=""
        )
        for wrestler_id, weights in weights_by_wrestler.items()
        for season, weight in enumerate(weights, 2020)
    ]
    moves_df = reports.weight_class_moves(
        spark, write_tables(tmp_path, raw_matches=with_seq(rows))
    )
    assert moves_df.collect() == [(3, 2022, "157", 1, 1.0, 2020, "149", 1.0)]
