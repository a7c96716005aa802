"""Test that sources are unioned into one match table, preserving the bout order within each source."""

from operator import itemgetter

import pyarrow.parquet as pq
import pytest

from matside.operators.assemble import union_in_order
from matside.plans.analysis import combine_sources
from matside.queries import exchange
from matside.schemas import MATCH_COLUMNS
from tests import samples
from tests.brute_force import Crawl, get_accepted_records
from tests.compare import (
    assert_same_rows,
    load,
    select_columns,
    get_executed_plan,
    collect_rows,
)


def make_raw_matches_df(spark, *seqs):
    return samples.make_input_df(
        spark,
        "raw_matches",
        [samples.make_match(seq=seq, score=str(seq)) for seq in seqs],
    )


def test_preserves_source_order_and_row_order(spark, data_dir):
    rows = sorted(
        collect_rows(exchange.combine_sources(spark, data_dir)), key=itemgetter("seq")
    )
    archive = sorted(load(data_dir, "raw_matches"), key=itemgetter("seq"))
    records = sorted(
        get_accepted_records(load(data_dir, "result_files")),
        key=itemgetter("file_path", "record_no"),
    )
    crawl = Crawl(load(data_dir, "site_pages"))
    active_team_seasons = crawl.team_seasons(
        load(data_dir, "former_teams"), load(data_dir, "team_activity")
    )
    crawled = crawl.matches(crawl.entries(active_team_seasons))
    n_ordered = len(archive) + len(records)
    sources = (
        ["archive"] * len(archive) + ["files"] * len(records) + ["crawl"] * len(crawled)
    )
    assert [row["source"] for row in rows] == sources and len(
        {row["seq"] for row in rows}
    ) == len(rows)
    assert select_columns(rows[:n_ordered], *MATCH_COLUMNS) == select_columns(
        archive + records, *MATCH_COLUMNS
    )
    assert_same_rows(
        select_columns(rows[n_ordered:], *MATCH_COLUMNS),
        select_columns(crawled, *MATCH_COLUMNS),
    )


def test_offsets_sequence_numbers_without_shuffle(spark):
    combined_df = union_in_order(
        old=make_raw_matches_df(spark, 9, 5),
        empty=make_raw_matches_df(spark),
        new=make_raw_matches_df(spark, -3, -2),
    )
    assert "Exchange" not in get_executed_plan(combined_df)
    expected = [(0, "old", "5"), (4, "old", "9"), (5, "new", "-3"), (6, "new", "-2")]
    assert sorted(combined_df.select("seq", "source", "score").collect()) == expected


def test_reports_source_overlap_and_quarantines_rejects(spark, tmp_path):
    shared_row = samples.make_match(event="")
    output_dir = tmp_path / "São José [50% + 1]"
    (tmp_path / "exports").mkdir()
    (tmp_path / "exports/team.csv").write_text(
        samples.to_csv_text([shared_row, samples.make_match(season=2023)])
    )
    (tmp_path / "exports/empty.csv").touch()
    archive_df = samples.make_input_df(
        spark,
        "raw_matches",
        samples.with_seq([shared_row, shared_row, samples.make_match()]),
    )
    combined_df = combine_sources(
        spark, str(output_dir), archive_df, str(tmp_path / "exports")
    )
    assert sorted(
        tuple(row.values()) for row in pq.read_table(output_dir / "overlap").to_pylist()
    ) == [
        (2023, ["files"], 1, 1),
        (2024, ["archive"], 1, 1),
        (2024, ["archive", "files"], 1, 3),
    ]
    assert pq.read_table(output_dir / "files/quarantine")["file_path"].to_pylist() == [
        "empty.csv"
    ]

    with pytest.raises(ValueError, match="the archive itself"):
        combine_sources(spark, str(output_dir), combined_df)
    assert combined_df.count() == 5


def test_requires_at_least_one_source(spark, tmp_path):
    with pytest.raises(ValueError, match="give an archive"):
        combine_sources(spark, str(tmp_path))
