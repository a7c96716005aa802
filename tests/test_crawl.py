"""Test extraction and downstream jobs against a brute-force reference parser run on the same pages."""

import csv
from collections import Counter
from dataclasses import replace

import pytest

from matside.operators import assemble
from matside.plans import build, resume
from matside.queries import crawl, features_sql
from matside.schemas import MATCH_COLUMNS
from matside.sources import teams
from matside.sources.csv_export import read_export
from matside.sources.tables import read_table
from tests import samples
from tests.brute_force import Crawl
from tests.compare import (
    assert_same_rows,
    get_file_mtimes,
    load,
    select_columns,
    run_sql,
)


@pytest.fixture(scope="module")
def site(data_dir):
    return Crawl(load(data_dir, "site_pages"))


def expected_team_seasons(site, data_dir):
    return site.team_seasons(
        load(data_dir, "former_teams"), load(data_dir, "team_activity")
    )


def expected_matches(site, data_dir):
    return select_columns(
        site.matches(site.entries(expected_team_seasons(site, data_dir))),
        *MATCH_COLUMNS,
    )


@pytest.fixture
def pages(spark, data_dir):
    return read_table(spark, data_dir, "site_pages")


@pytest.fixture
def coverage(spark, data_dir):
    return crawl.read_coverage(spark, data_dir)


def test_extraction(spark, data_dir, site):
    assert sorted(crawl.extract_teams(spark, data_dir).collect()) == sorted(site.teams)
    assert_same_rows(crawl.extract_rosters(spark, data_dir), site.rosters)
    assert_same_rows(crawl.extract_bout_cells(spark, data_dir), site.cells)
    assert_same_rows(crawl.extract_matches(spark, data_dir), site.bouts)


def test_quarantines_every_failure_type(spark, data_dir, site):
    assert len({row["reason"] for row in site.rejects}) == 7
    assert_same_rows(crawl.rejected_rows(spark, data_dir), site.rejects)


def test_teams_seasons_and_rosters(spark, data_dir, site):
    assert_same_rows(
        crawl.team_season_grid(spark, data_dir),
        site.team_seasons(load(data_dir, "former_teams"), []),
    )
    assert_same_rows(
        crawl.active_team_seasons(spark, data_dir),
        expected_team_seasons(site, data_dir),
    )
    assert_same_rows(
        crawl.team_season_rosters(spark, data_dir),
        site.entries(expected_team_seasons(site, data_dir)),
    )


def test_built_in_calendar_limits_former_teams_to_active_seasons(spark):
    grid = assemble.build_team_season_grid(teams.former_teams(spark))
    season_counts = (
        assemble.filter_active_team_seasons(grid, teams.team_activity(spark))
        .groupBy("team_id")
        .count()
    )
    assert dict(season_counts.collect()) == {9: 1, 8: 4, 25: 5, 58: 7, 829: 4}


def test_roster_matches_with_hot_keys(spark, data_dir, site, hot_keys):
    expected = select_columns(site.matches(site.entries(site.rosters)), *MATCH_COLUMNS)
    assert_same_rows(crawl.roster_matches(spark, data_dir), expected)


def test_page_urls(spark, data_dir, site):
    team_seasons = expected_team_seasons(site, data_dir)
    required = {"/d1/rankings/dual": "rankings"}
    required |= {
        "/season/{season}/team/{team_id}/{team_slug}/profile".format(**row): "roster"
        for row in team_seasons
    }
    for entry in site.entries(team_seasons):
        required["/wrestler/{wrestler_id}/{wrestler_slug}/profile".format(**entry)] = (
            "profile"
        )
    crawled = {page["url"] for page in load(data_dir, "site_pages") if page["html"]}
    expected = [
        (samples.BASE_URL + path, kind, samples.BASE_URL + path in crawled)
        for path, kind in required.items()
    ]
    assert sorted(crawl.page_urls(spark, data_dir).collect()) == sorted(expected)


def test_crawl_coverage(spark, data_dir, site):
    expected = []
    for team_id, season in {
        (row["team_id"], row["season"]) for row in expected_team_seasons(site, data_dir)
    }:
        roster_ids = {
            entry["wrestler_id"]
            for entry in site.entries([{"team_id": team_id, "season": season}])
        }
        ids_with_bouts = roster_ids & {
            bout["wrestler_id"] for bout in site.bouts if bout["season"] == season
        }
        counts = map(
            len,
            (
                roster_ids,
                roster_ids - site.profiles,
                roster_ids & site.profiles - ids_with_bouts,
                ids_with_bouts,
            ),
        )
        expected.append(
            (team_id, season, (team_id, season) in site.roster_pages, *counts)
        )
    assert sorted(crawl.crawl_coverage(spark, data_dir).collect()) == sorted(expected)


def test_full_build_publishes_same_rows_at_every_grain(
    spark, data_dir, site, pages, coverage, tmp_path
):
    expected = expected_matches(site, data_dir)
    assert_same_rows(build.build_all_matches(pages, coverage, str(tmp_path)), expected)
    for grain in ("teams", "seasons", "full"):
        assert_same_rows(read_export(spark, str(tmp_path / grain)), expected)
    team_seasons = {(row["wrestler_school"], row["season"]) for row in expected}
    assert len(list(tmp_path.glob("teams/**/*.csv"))) == len(team_seasons)
    assert_same_rows(spark.read.parquet(str(tmp_path / "quarantine")), site.rejects)
    assert spark.read.parquet(str(tmp_path / "row_counts")).filter(
        "level = 'all'"
    ).first().match_rows == len(expected)

    build.build_all_matches(
        pages, replace(coverage, first_season=1990, last_season=1991), str(tmp_path)
    )
    assert not list(tmp_path.rglob("*.csv"))


def test_team_build_does_not_modify_other_teams(spark, data_dir, site, pages, tmp_path):
    requests = load(data_dir, "crawl_requests")
    expected = site.matches(site.entries(requests, ("team_id", "team_slug", "season")))
    matches_df = build.build_team_matches(
        pages, samples.make_input_df(spark, "crawl_requests", requests), str(tmp_path)
    )
    assert_same_rows(matches_df, select_columns(expected, *MATCH_COLUMNS))
    empty_requests = spark.read.parquet(str(tmp_path / "empty_requests")).collect()
    assert (7, "lake", 2024, False) in empty_requests and (
        7,
        "lake-state",
        2024,
    ) not in [row[:3] for row in empty_requests]

    mtimes_before = {
        path: path.stat().st_mtime_ns for path in tmp_path.glob("teams/**/*.csv")
    }
    new_requests = [{"team_id": 8, "team_slug": "o'hill-3rivers", "season": 2024}]
    build.build_team_matches(
        pages,
        samples.make_input_df(spark, "crawl_requests", new_requests),
        str(tmp_path),
    )
    (new_file,) = set(tmp_path.glob("teams/**/*.csv")) - mtimes_before.keys()
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    assert {
        row["Wrestler School"]
        for row in csv.DictReader(new_file.read_text().splitlines())
    } == {"O'Hill 3Rivers"}


def test_pages_to_features(spark, data_dir, site, tmp_path):
    rows = site.matches(site.entries(expected_team_seasons(site, data_dir)))
    folder = samples.write_tables(
        tmp_path, raw_matches=[row | {"seq": i} for i, row in enumerate(rows)]
    )
    expected = [
        row | {"seq": rows[row["seq"]]["seq"]}
        for row in run_sql(folder, features_sql.MATCH_FEATURES)
    ]
    assert_same_rows(crawl.pages_to_features(spark, data_dir), expected)


def test_failed_build_resumes_from_first_incomplete_season(
    spark, data_dir, site, pages, coverage, tmp_path, monkeypatch
):
    original_write = resume.write_full_csv

    def fail_after_writing_2024(df, path, order):
        original_write(df, path, order)
        if "season-2024" in path:
            raise OSError("disk full")

    job = resume.SeasonalBuild(spark, str(tmp_path))
    expected = expected_matches(site, data_dir)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(resume, "write_full_csv", fail_after_writing_2024)
        job.run(pages, coverage, stop_after=2024)
    assert (
        list(tmp_path.glob("season-2024/*/*.csv"))
        and job.published("season-2024", "full").isEmpty()
    )

    mtimes_after_failure = get_file_mtimes(tmp_path)
    job.run(pages, coverage)
    assert mtimes_after_failure.items() <= get_file_mtimes(tmp_path).items()
    assert_same_rows(job.published("full"), expected)
    assert_same_rows(
        job.published(*(f"season-{season}" for season in range(2014, 2027))), expected
    )
    row_counts = Counter(row["season"] for row in expected)
    assert {
        row.season: (row.match_rows, row.finished_in_run)
        for row in job.progress(2014, 2026).collect()
    } == {
        season: (row_counts[season], 1 if season < 2024 else 2)
        for season in range(2014, 2027)
    }

    mtimes_after_success = get_file_mtimes(tmp_path)
    job.run(pages, coverage)
    assert get_file_mtimes(tmp_path) == mtimes_after_success


def test_request_that_becomes_empty_reports_stale_file(spark, pages, tmp_path):
    request_df = samples.make_input_df(
        spark,
        "crawl_requests",
        [{"team_id": 7, "team_slug": "lake-state", "season": 2024}],
    )
    stale_flags = []
    for pages_df in (pages.limit(0), pages, pages.limit(0)):
        build.build_team_matches(pages_df, request_df, str(tmp_path))
        stale_flags.append(
            [
                row.stale_file
                for row in spark.read.parquet(
                    str(tmp_path / "empty_requests")
                ).collect()
            ]
        )
    assert stale_flags == [[False], [], [True]]
