"""Test match repair from mirror rows and opponent school pairing against hand-computed results."""

from datetime import date

from matside.models.dual_meets import get_opponent_pairs
from matside.plans.analysis import repair_matches
from tests.samples import make_input_df, make_match, with_seq


def test_fills_blanks_from_unique_mirror_row_and_writes_reports(spark, tmp_path):
    def make_mirror_row(date_text, **overrides):
        names = {
            "wrestler": "Bo Birch",
            "wrestler_school": "Hill Institute",
            "opponent": "Ann Ash",
        }
        return (
            make_match(
                date_text=date_text, wrestler_id=2, opponent_id=1, result="L", **names
            )
            | overrides
        )

    rows = [
        *(
            make_match(date_text="11/1", result=None, opponent_school="", score="9-0"),
            make_mirror_row("11/01"),
        ),
        *(
            make_match(date_text="11/2", score="", event=None),
            make_mirror_row("11/2", event=""),
        ),
        *(
            make_match(date_text="11/3", score=None),
            make_mirror_row("11/3"),
            make_mirror_row("11/3", score="3-2"),
        ),
        *(
            make_match(date_text="11/4", result=""),
            make_mirror_row("11/4", result="NC"),
        ),
        *(make_match(date_text="TBD", score=""), make_mirror_row("TBD")),
    ]
    repaired = sorted(
        repair_matches(
            make_input_df(spark, "raw_matches", with_seq(rows)), str(tmp_path)
        ).collect()
    )
    assert {row.seq: row.filled for row in repaired if row.filled} == {
        0: ["opponent_school", "result"],
        6: ["score"],
    }
    assert (repaired[0].result, repaired[0].opponent_school, repaired[0].score) == (
        "W",
        "Hill Institute",
        "9-0",
    )
    assert (repaired[2].score, repaired[2].event, len(repaired)) == (
        "6-1",
        None,
        len(rows),
    )
    completed, incomplete = (
        spark.read.parquet(str(tmp_path / name)).collect()
        for name in ("completed", "incomplete")
    )
    assert [row.seq for row in completed] == [0] and sorted(
        row.seq for row in incomplete
    ) == [6, 9, 12, 21, 27]


def test_opponent_pairs_match_on_date_and_event(spark):
    meets = [
        (1, "Dual", "Lake"),
        (1, "Dual", "Hill"),
        (2, "Dual", "Hill"),
        (2, "Dual", "Lake"),
    ]
    meets += [(2, "Other dual", "Bay"), (2, "Other dual", "Hill"), (3, "Dual", "Bay")]
    rows = [(date(2026, 1, day), event, school) for day, event, school in meets]
    pairs_df = get_opponent_pairs(
        spark.createDataFrame(
            rows, "match_date date, event string, wrestler_school string"
        )
    )
    assert sorted(pairs_df.collect()) == [
        ("Bay", "Hill"),
        ("Hill", "Bay"),
        ("Hill", "Lake"),
        ("Lake", "Hill"),
    ]
