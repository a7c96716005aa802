"""Queries over captured pages: extraction, coverage, and building and refreshing the match dataset."""

from pyspark.sql import DataFrame, SparkSession

from matside.operators import assemble, extract
from matside.plans import analysis, build
from matside.plans.refresh import CrawlStore, count_differences
from matside.schemas import MATCH_COLUMNS
from matside.sources import pages as page_source
from matside.sources.release import read_release
from matside.sources.scratch import checkpoint, new_scratch_path
from matside.sources.tables import read_table, ensure_min_parallelism

SITE_URL = "https://results.example"


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "site_pages")


def _read_page_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_source.parse_pages(
        ensure_min_parallelism(_read_pages(spark, data_dir), "url")
    )


def read_coverage(spark: SparkSession, data_dir: str) -> build.Coverage:
    """Build the coverage for the default seasons from the ``former_teams`` and ``team_activity`` tables."""
    return build.Coverage(
        read_table(spark, data_dir, "former_teams"),
        read_table(spark, data_dir, "team_activity"),
    )


def scan_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each captured page and parse the keys from its URL."""
    return page_source.classify_pages(_read_pages(spark, data_dir)).drop(
        "fetched_at", "html"
    )


def extract_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the teams from the current rankings."""
    return extract.extract_teams(_read_page_rows(spark, data_dir))


def extract_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the entries from all captured roster pages."""
    return extract.extract_rosters(_read_page_rows(spark, data_dir))


def extract_bout_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw table cells for each bout on the profile pages."""
    return extract.extract_bout_cells(_read_page_rows(spark, data_dir))


def extract_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed, cleaned match rows from the profile pages."""
    return extract.extract_matches(_read_page_rows(spark, data_dir))


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantine table of pages and rows that fail extraction."""
    return build.quarantine_pages(
        _read_page_rows(spark, data_dir), new_scratch_path(spark, "rejected")
    )


def add_former_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the currently ranked teams with the former teams."""
    return assemble.add_former_teams(
        extract_teams(spark, data_dir), read_table(spark, data_dir, "former_teams")
    )


def team_season_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every combination of known team and season, before filtering by team activity."""
    return assemble.build_team_season_grid(add_former_teams(spark, data_dir))


def active_team_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active teams for each season."""
    return read_coverage(spark, data_dir).team_seasons(_read_page_rows(spark, data_dir))


def team_season_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the roster entries for active team-seasons, including the school name."""
    return read_coverage(spark, data_dir).roster_entries(
        _read_page_rows(spark, data_dir)
    )


def roster_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join all captured roster entries to their matches, including inactive team-seasons."""
    page_rows = build.materialize_page_rows(_read_pages(spark, data_dir))
    entries = assemble.with_school(extract.extract_rosters(page_rows))
    return assemble.roster_matches(entries, extract.extract_matches(page_rows)).select(
        *MATCH_COLUMNS
    )


def page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pages required for a full build and flag those that still need to be fetched."""
    page_rows = _read_page_rows(spark, data_dir)
    team_seasons = checkpoint(read_coverage(spark, data_dir).team_seasons(page_rows))
    entries = assemble.select_team_season_rosters(
        team_seasons, extract.extract_rosters(page_rows)
    )
    return assemble.list_required_pages(
        team_seasons, entries, _read_pages(spark, data_dir), SITE_URL
    )


def crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report crawl coverage gaps for each active team-season."""
    page_rows = build.materialize_page_rows(_read_pages(spark, data_dir))
    return assemble.crawl_coverage(
        read_coverage(spark, data_dir).team_seasons(page_rows),
        scan_pages(spark, data_dir),
        extract.extract_rosters(page_rows),
        extract.extract_matches(page_rows),
    )


def build_all_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the match dataset for all active team-seasons, publish it as CSV and return it."""
    output_dir = new_scratch_path(spark, "build")
    return build.build_all_matches(
        _read_pages(spark, data_dir), read_coverage(spark, data_dir), output_dir
    )


def publish_dataset_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish per-school, per-season and full match files with readable names, then read the release back."""
    output_dir = new_scratch_path(spark, "release")
    build.publish_dataset_release(
        _read_pages(spark, data_dir), read_coverage(spark, data_dir), output_dir
    )
    return read_release(spark, output_dir)


def build_team_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the match rows for the requested teams and seasons, write them as CSV and return them."""
    requests = read_table(spark, data_dir, "crawl_requests")
    return build.build_team_matches(
        _read_pages(spark, data_dir), requests, new_scratch_path(spark, "team-build")
    )


def pages_to_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table directly from captured pages."""
    output_dir = new_scratch_path(spark, "page-features")
    return analysis.pages_to_features(
        _read_pages(spark, data_dir), read_coverage(spark, data_dir), output_dir
    )


def upsert_page_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert recaptured pages into the page store and return its rows with each URL's change type."""
    store = CrawlStore(spark, new_scratch_path(spark, "page-store"))
    store.load(_read_pages(spark, data_dir))
    store.merge_captures(read_table(spark, data_dir, "page_recaptures"))
    return store.pages.read().drop("html")


def refresh_matches_from_recaptures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored dataset from recaptured pages and return the added and removed match rows."""
    store = CrawlStore(spark, new_scratch_path(spark, "crawl-store"))
    coverage = read_coverage(spark, data_dir)
    store.load(_read_pages(spark, data_dir))
    store.refresh_matches(coverage)
    previous_matches = store.matches.read()
    store.merge_captures(read_table(spark, data_dir, "page_recaptures"))
    store.refresh_matches(coverage)
    return count_differences(previous_matches, store.matches.read(), MATCH_COLUMNS)
