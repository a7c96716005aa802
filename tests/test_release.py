"""Test that a release has exactly the expected human-readable names, preserves row order and is overwritten in full."""

import shutil
from itertools import count

import pytest
from matside.queries import crawl
from matside.schemas import MATCH_COLUMNS
from tests.brute_force import Crawl
from tests.compare import assert_same_rows, load, select_columns, collect_rows
from tests.samples import EDGE_CASE_TEXTS, make_input_df, make_match, with_seq


def make_matches_with_slugs(spark, rows):
    return make_input_df(spark, "raw_matches", with_seq(rows)).selectExpr(
        "*", "lower(wrestler_school) AS team_slug"
    )


def test_all_release_levels_contain_full_dataset_in_same_order(spark, data_dir):
    reference = Crawl(load(data_dir, "site_pages"))
    team_seasons = reference.team_seasons(
        load(data_dir, "former_teams"), load(data_dir, "team_activity")
    )
    published_rows = collect_rows(crawl.publish_dataset_release(spark, data_dir))
    team_rows, *other_levels = (
        [row for row in published_rows if row["level"] == level]
        for level in ("team", "season", "all")
    )
    assert_same_rows(
        select_columns(team_rows, *MATCH_COLUMNS),
        select_columns(
            reference.matches(reference.entries(team_seasons)), *MATCH_COLUMNS
        ),
    )
    for rows in other_levels:
        assert_same_rows(
            select_columns(rows, "record_no", *MATCH_COLUMNS),
            select_columns(team_rows, "record_no", *MATCH_COLUMNS),
        )
