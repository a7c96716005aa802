"""Test that the CLI forwards its options to the jobs."""

from datetime import date

import pytest

from matside.cli import main
from matside.sources.csv_export import read_export
from matside.streaming.monitors import get_counts_table
from tests import samples
from tests.compare import assert_same_rows


def run(command, **options):
    main(
        [
            command,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


def test_parsed_pages_round_trip_through_csv(spark, tmp_path):
    pages = [
        samples.make_rankings_page("7/lake-state"),
        samples.make_roster_page(
            2030, "7/lake-state", samples.make_roster_row(1, "#3 Ash, Ann")
        ),
        samples.make_profile_page(1, {2030: [samples.make_bout_row()]}),
    ]
    input_dir = samples.write_tables(tmp_path, site_pages=pages)
    run(
        "build-all",
        pages=f"{input_dir}/site_pages.parquet",
        output=tmp_path / "built",
        last_season=2030,
    )
    run("import-csv", folder=tmp_path / "built" / "teams", output=tmp_path / "imported")
    run(
        "export-csv",
        matches=tmp_path / "imported" / "raw_matches",
        output=tmp_path / "exported",
        by="season",
    )
    assert_same_rows(
        read_export(spark, str(tmp_path / "exported" / "year=2030")),
        [samples.make_match(season=2030)],
    )


def test_scout_runs_on_combined_sources(spark, tmp_path):
    base_pairing = {
        "wrestler_id": 1,
        "wrestler": "Ann Ash",
        "opponent_id": 2,
        "weight_class": "157",
    }
    pairings = [
        base_pairing | {"pairing_id": 1, "bout_date": date(2024, 1, 1)},
        base_pairing | {"pairing_id": 2},
    ]
    input_dir = samples.write_tables(
        tmp_path,
        raw_matches=[samples.make_match(seq=40, result="L")],
        pairings=pairings,
    )
    (tmp_path / "exports").mkdir()
    (tmp_path / "exports/team.csv").write_text(
        samples.to_csv_text([samples.make_match()] * 2)
    )
    run(
        "combine",
        matches=f"{input_dir}/raw_matches.parquet",
        folder=tmp_path / "exports",
        output=tmp_path / "all",
    )
    inputs = {
        "matches": tmp_path / "all/raw_matches",
        "pairings": f"{input_dir}/pairings.parquet",
    }
    run("scout", **inputs, output=tmp_path / "out", recent_bouts=2)
    snapshot_df, form_df, undated_df = (
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name in ("snapshot", "form", "undated")
    )
    assert snapshot_df.select(
        "history_matches", "win_streak", "recent_win_rate"
    ).collect() == [(3, 2, 1.0)]
    assert sorted(form_df.select("last_n", "recent_win_rate").collect()) == [
        (5, 2 / 3),
        (15, 2 / 3),
        (50, 2 / 3),
    ]
    assert [row.pairing_id for row in undated_df.collect()] == [2]


def test_stream_runs_once_by_default(spark, tmp_path):
    samples.make_input_df(
        spark, "match_feed", [samples.make_feed_message(1)] * 2
    ).write.parquet(str(tmp_path / "inbox"))
    run("stream", job="counts", folder=tmp_path / "inbox", output=tmp_path / "output")
    assert get_counts_table(spark, str(tmp_path / "output")).read().collect() == [
        (samples.BASE_TIMESTAMP.date(), 2024, 1, 0, 0)
    ]


def test_reports_missing_required_option(capsys):
    with pytest.raises(SystemExit):
        run("train", matches="rows", output="model")
    assert "--cutoff" in capsys.readouterr().err
