"""Jobs that build the match dataset from crawled pages."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from matside.functions.dates import FIRST_SEASON, LAST_SEASON
from matside.operators import assemble, extract
from matside.operators.audit import ingest_counts
from matside.schemas import MATCH_COLUMNS
from matside.session import run_together
from matside.sources import csv_export, release
from matside.sources.pages import parse_pages, classify_pages, limit_page_batch_size
from matside.sources.scratch import checkpoint, materialize
from matside.sources.tables import ensure_min_parallelism, write_table

# Team files are sorted by roster position, then by bout position on each wrestler's page.
_ROSTER_ORDER = ("entry_place", "bout_place")
_TEAM_COLUMNS = ("team_slug", "team_id")


@dataclass(frozen=True)
class Coverage:
    """The scope of a full build: ranked and former teams, limited to their active seasons within a range."""

    former_teams: DataFrame
    team_activity: DataFrame
    first_season: int = FIRST_SEASON
    last_season: int = LAST_SEASON

    def team_seasons(self, page_rows: DataFrame) -> DataFrame:
        """Return the active ``(team_id, team_slug, season)`` rows."""
        teams = assemble.add_former_teams(
            extract.extract_teams(page_rows), self.former_teams
        )
        grid = assemble.build_team_season_grid(
            teams, self.first_season, self.last_season
        )
        return assemble.filter_active_team_seasons(grid, self.team_activity)

    def roster_entries(self, page_rows: DataFrame) -> DataFrame:
        """Return the roster entries of the active team-seasons."""
        return assemble.select_team_season_rosters(
            self.team_seasons(page_rows), extract.extract_rosters(page_rows)
        )

    def matches(self, page_rows: DataFrame) -> DataFrame:
        """Return the active team-seasons' match rows. Materialize ``page_rows`` first, as it is read several times."""
        return assemble.roster_matches(
            checkpoint(self.roster_entries(page_rows)),
            extract.extract_matches(page_rows),
        )


def materialize_page_rows(pages: DataFrame) -> DataFrame:
    """Parse pages and materialize the rows, partitioned by ``kind`` so that each step reads only the kind it needs."""
    with limit_page_batch_size(pages.sparkSession):
        return materialize(
            parse_pages(ensure_min_parallelism(pages.select("url", "html"), "url")),
            "page-rows",
            ["kind"],
        )


def quarantine_pages(page_rows: DataFrame, output: str) -> DataFrame:
    """Write the pages and rows that fail extraction to ``output/quarantine``."""
    with limit_page_batch_size(page_rows.sparkSession):
        return write_table(extract.rejected_rows(page_rows), f"{output}/quarantine")


def build_all_matches(pages: DataFrame, coverage: Coverage, output: str) -> DataFrame:
    """Build the match rows of every active team and season, and publish them as CSV.

    Writes ``teams``, ``seasons`` and ``full`` (CSV) and ``quarantine`` and ``row_counts`` (Parquet) under
    ``output``, overwriting earlier runs. A malformed page affects only its own rows; a failed write raises.
    """
    page_rows = materialize_page_rows(pages)
    entries = checkpoint(coverage.roster_entries(page_rows))
    matches = materialize(
        assemble.roster_matches(entries, extract.extract_matches(page_rows)), "matches"
    )
    run_together(
        pages.sparkSession,
        lambda: csv_export.write_team_csv(
            matches, f"{output}/teams", _ROSTER_ORDER, _TEAM_COLUMNS
        ),
        lambda: csv_export.write_season_csv(
            matches, f"{output}/seasons", assemble.PAGE_ORDER
        ),
        lambda: csv_export.write_full_csv(
            matches, f"{output}/full", assemble.PAGE_ORDER
        ),
        lambda: quarantine_pages(page_rows, output),
        lambda: write_table(ingest_counts(entries, matches), f"{output}/row_counts"),
    )
    return matches.select(*MATCH_COLUMNS)


def publish_dataset_release(pages: DataFrame, coverage: Coverage, output: str) -> None:
    """Build the match rows of every active team and season, and publish them to ``output`` with readable file names."""
    release.write_release(
        materialize(coverage.matches(materialize_page_rows(pages)), "matches"),
        output,
        _ROSTER_ORDER,
    )


def build_team_matches(pages: DataFrame, requests: DataFrame, output: str) -> DataFrame:
    """Build the match rows of the requested teams and seasons, parsing only the required pages.

    Overwrites those team-seasons' files in ``output/teams`` and leaves all others unchanged. Requests that produce
    no rows are listed in ``output/empty_requests``, where ``stale_file`` flags those with a file from an earlier run.
    """

    def parse_matching_pages(page_keys: DataFrame) -> DataFrame:
        matching_pages = (
            classify_pages(pages)
            .join(page_keys, page_keys.columns, "left_semi")
            .select("url", "html")
        )
        return parse_pages(ensure_min_parallelism(matching_pages, "url", scan=pages))

    key_columns = ["team_id", "team_slug", "season"]
    requests = requests.select(*key_columns).distinct()
    rosters = extract.extract_rosters(
        parse_matching_pages(requests.withColumnRenamed("team_slug", "slug"))
    )
    with limit_page_batch_size(pages.sparkSession):
        entries = materialize(assemble.with_school(rosters), "entries")
        bouts = materialize(
            extract.extract_matches(
                parse_matching_pages(entries.select("wrestler_id").distinct())
            ),
            "bouts",
        )
    matches = materialize(assemble.roster_matches(entries, bouts), "matches")
    csv_export.write_team_csv(
        matches, f"{output}/teams", _ROSTER_ORDER, _TEAM_COLUMNS, keep_others=True
    )
    empty_requests = requests.join(
        matches.select(*key_columns).distinct(), key_columns, "left_anti"
    )
    report = csv_export.with_team_file_flag(
        empty_requests, f"{output}/teams", _TEAM_COLUMNS, "stale_file"
    )
    write_table(report, f"{output}/empty_requests")
    return matches.select(*MATCH_COLUMNS)
