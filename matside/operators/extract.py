"""Extract teams, rosters, bouts and rejected rows from the output of :func:`~matside.sources.pages.parse_pages`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matside.functions.dates import season_from_heading
from matside.functions.links import parse_team_link, parse_wrestler_link
from matside.functions.text import (
    clean_school,
    normalize_opponent_name,
    normalize_roster_name,
    strip_text,
)
from matside.sources.markup import WHOLE_PAGE

# Cell index of each field in a bout row. Cell 0 is unused and cell 1 holds the link to the opponent.
SCHOOL_CELL = 2
TEXT_CELLS = {
    "date_text": 3,
    "event": 4,
    "weight_class": 5,
    "result": 6,
    "result_type": 7,
    "score": 8,
}


def _is_team_link() -> Column:
    return (F.col("kind") == "rankings") & (F.col("position") >= 0)


def _is_roster_row() -> Column:
    """Match roster data rows. The first row is always treated as the header."""
    return (F.col("kind") == "roster") & (F.col("position") >= 1)


def _is_bout_row() -> Column:
    return (F.col("kind") == "profile") & (F.col("position") >= 0)


def _bout_season() -> Column:
    return season_from_heading(strip_text(F.col("heading")))


def extract_teams(page_rows: DataFrame) -> DataFrame:
    """Return the distinct ``(team_id, team_slug)`` pairs linked from the rankings pages."""
    team = parse_team_link(F.col("link_href"))
    links = page_rows.filter(_is_team_link()).select(
        team.id.alias("team_id"), team.slug.alias("team_slug")
    )
    return links.filter(F.col("team_id").isNotNull()).distinct()


def extract_rosters(page_rows: DataFrame) -> DataFrame:
    """Return one row per roster entry that links to a wrestler. Repeated entries are not deduplicated."""
    wrestler = parse_wrestler_link(F.col("link_href"))
    return page_rows.filter(
        _is_roster_row() & wrestler.id.isNotNull() & wrestler.slug.isNotNull()
    ).select(
        "url",
        "position",
        "season",
        "team_id",
        F.col("slug").alias("team_slug"),
        wrestler.id.alias("wrestler_id"),
        normalize_roster_name(strip_text(F.col("link_text"))).alias("wrestler"),
        wrestler.slug.alias("wrestler_slug"),
    )


def extract_bout_cells(page_rows: DataFrame) -> DataFrame:
    """Return the stripped but otherwise raw text of every bout row on the profile pages."""
    return page_rows.filter(_is_bout_row()).select(
        "url",
        "position",
        "wrestler_id",
        strip_text(F.col("heading")).alias("heading"),
        F.transform("cells", strip_text).alias("cells"),
        strip_text(F.col("link_text")).alias("link_text"),
        "link_href",
    )


def extract_matches(page_rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one typed row per bout with a valid season and opponent id. ``keep`` lists passthrough columns."""
    season = _bout_season()
    opponent_id = parse_wrestler_link(F.col("link_href")).id
    return page_rows.filter(
        _is_bout_row() & season.isNotNull() & opponent_id.isNotNull()
    ).select(
        "url",
        "position",
        *keep,
        "wrestler_id",
        season.alias("season"),
        *(
            strip_text(F.get("cells", index)).alias(name)
            for name, index in TEXT_CELLS.items()
        ),
        normalize_opponent_name(strip_text(F.col("link_text"))).alias("opponent"),
        opponent_id.alias("opponent_id"),
        clean_school(F.get("cells", SCHOOL_CELL)).alias("opponent_school"),
    )


def rejected_rows(page_rows: DataFrame) -> DataFrame:
    """Return the pages and rows that fail extraction, with a reason. Rows without a link are skipped, not rejected."""
    href = F.col("link_href")
    wrestler = parse_wrestler_link(href)
    has_missing_keys = wrestler.id.isNull() | wrestler.slug.isNull()
    reason = (
        F.when(~F.col("has_html"), "empty_page")
        .when(F.col("position") == WHOLE_PAGE, "no_roster_table")
        .when(_is_team_link() & parse_team_link(href).id.isNull(), "bad_team_id")
        .when(_is_roster_row() & (F.size("cells") == 1), "short_row")
        .when(
            _is_roster_row() & href.isNotNull() & has_missing_keys, "bad_wrestler_link"
        )
        .when(_is_bout_row() & _bout_season().isNull(), "bad_season")
        .when(_is_bout_row() & wrestler.id.isNull(), "bad_opponent_link")
    )
    return page_rows.select("url", "position", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )
