"""Test that forecasts deduplicate past meet bouts, comparing full rows only for candidate duplicates."""

from matside.plans import prediction
from tests.samples import make_input_df, make_match, with_seq


def test_compares_full_rows_only_for_candidate_duplicates(spark, monkeypatch):
    dual_meet = {"event": "Lake State vs Hill Tech"}
    # Hashing skips nulls, so these two distinct rows collide.
    colliding_rows = [
        make_match(**dual_meet, score=None, opponent="x"),
        make_match(**dual_meet, score="x", opponent=None),
    ]
    rows = [
        make_match(**dual_meet),
        make_match(**dual_meet),
        *colliding_rows,
        *(make_match(**dual_meet, opponent_id=100 + n) for n in range(20)),
    ]
    original_dedup = prediction.dedup_matches
    dedup_input_counts = []
    monkeypatch.setattr(
        prediction,
        "dedup_matches",
        lambda df: dedup_input_counts.append(df.count()) or original_dedup(df),
    )
    meets_df = prediction._compute_past_meet_scores(
        make_input_df(spark, "raw_matches", with_seq([*rows, make_match(event=None)]))
    )
    assert [meet.bouts for meet in meets_df.collect()] == [23]
    assert dedup_input_counts == [4]
