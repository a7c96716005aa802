"""Build match rows from teams, rosters and bouts, and report gaps in crawl coverage."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matside.functions.dates import FIRST_SEASON, LAST_SEASON
from matside.functions.links import PROFILE_PATH, RANKINGS_PATH, ROSTER_PATH
from matside.functions.results import is_complete
from matside.functions.text import has_text, school_from_slug
from matside.operators.skew import find_hot_keys, grid_join, number_rows, salted_join
from matside.schemas import INPUT_SCHEMAS, MATCH_SCHEMA, MATCH_COLUMNS, require_columns
from matside.sources.scratch import checkpoint
from matside.sources.tables import single_row_df

# The wrestler's name and school come from the roster entry; the other columns come from the profile page.
ENTRY_COLUMNS = ("wrestler", "wrestler_school")
BOUT_COLUMNS = tuple(name for name in MATCH_COLUMNS if name not in ENTRY_COLUMNS)
WRESTLER_SEASON_KEYS = ("wrestler_id", "season")
TEAM_SEASON_KEYS = ("team_id", "season")

# Sort order for a wrestler's rows from roster_matches: position on the profile page, then roster entry.
PAGE_ORDER = ("bout_place", "team_id", "entry_place")

_PAGE_POSITION_COLUMNS = ("url", "position")


def deduplicate_teams(teams: DataFrame) -> DataFrame:
    """Return the distinct ``(team_id, team_slug)`` pairs."""
    return teams.select("team_id", "team_slug").distinct()


def add_former_teams(teams: DataFrame, former_teams: DataFrame) -> DataFrame:
    """Union current teams with those that left the rankings, deduplicating any that appear in both."""
    return deduplicate_teams(teams.unionByName(former_teams))


def build_team_season_grid(
    teams: DataFrame, first_season: int = FIRST_SEASON, last_season: int = LAST_SEASON
) -> DataFrame:
    """Return one row per team and season from ``first_season`` to ``last_season``, inclusive."""
    return teams.withColumn(
        "season",
        F.explode(F.lit(list(range(first_season, last_season + 1))).cast("array<int>")),
    )


def filter_active_team_seasons(
    team_seasons: DataFrame, activity: DataFrame
) -> DataFrame:
    """Keep the seasons within each team's active range. Teams missing from ``activity`` are always active."""
    in_range = F.col("season").between(F.col("first_season"), F.col("last_season"))
    return (
        team_seasons.join(activity, "team_slug", "left")
        .filter(F.col("first_season").isNull() | in_range)
        .select("team_id", "team_slug", "season")
    )


def with_school(rosters: DataFrame) -> DataFrame:
    """Add ``wrestler_school``, the team slug in title case, to each roster entry."""
    return rosters.withColumn("wrestler_school", school_from_slug(F.col("team_slug")))


def select_team_season_rosters(
    team_seasons: DataFrame, rosters: DataFrame
) -> DataFrame:
    """Select the roster entries for the given team ids and seasons, and add the school name."""
    return with_school(
        rosters.join(team_seasons, list(TEAM_SEASON_KEYS), "left_semi").select(
            *rosters.columns
        )
    )


def roster_matches(entries: DataFrame, bouts: DataFrame) -> DataFrame:
    """Join roster entries to complete bouts on wrestler and season to produce match rows.

    Identical bouts are deduplicated, but a wrestler with two entries in a season gets each bout twice. The result
    also has the provenance columns ``team_id``, ``team_slug``, ``bout_place`` and ``entry_place``.
    """
    hot_bout_keys, hot_entry_keys = (
        find_hot_keys(df, *WRESTLER_SEASON_KEYS) for df in (bouts, entries)
    )
    # Check completeness in the aggregate: a filter would be pushed below the cleaning expressions, evaluating them twice.
    first_position = F.min(
        F.when(is_complete(BOUT_COLUMNS), F.struct(*_PAGE_POSITION_COLUMNS))
    ).alias("bout_place")
    bouts = (
        bouts.groupBy(*BOUT_COLUMNS)
        .agg(first_position)
        .filter("bout_place IS NOT NULL")
    )
    entries = entries.filter(is_complete(ENTRY_COLUMNS)).select(
        *WRESTLER_SEASON_KEYS,
        *ENTRY_COLUMNS,
        "team_id",
        "team_slug",
        F.struct(*_PAGE_POSITION_COLUMNS).alias("entry_place"),
    )
    return grid_join(
        bouts, entries, WRESTLER_SEASON_KEYS, hot_bout_keys, hot_entry_keys
    ).select(*MATCH_COLUMNS, "team_id", "team_slug", "bout_place", "entry_place")


def assign_seq_by_page_order(matches: DataFrame) -> DataFrame:
    """Replace the provenance columns of :func:`roster_matches` with ``seq``, a 0-based row number per wrestler."""
    return number_rows(matches, ["wrestler_id"], PAGE_ORDER, "seq", start=0).select(
        *MATCH_COLUMNS, "seq"
    )


def union_matches(**sources: DataFrame) -> DataFrame:
    """Union match tables, recording each argument's name in a ``source`` column. No rows are dropped."""
    labelled = (
        require_columns(df, MATCH_SCHEMA, f"source '{name}'").select(
            F.lit(name).alias("source"), "*"
        )
        for name, df in sources.items()
    )
    return reduce(DataFrame.unionByName, labelled)


def union_in_order(**sources: DataFrame) -> DataFrame:
    """Union match tables like :func:`union_matches`, keeping the ``seq`` column needed to compute metrics.

    Sources are appended in argument order and keep their own row order. ``seq`` is only offset, which avoids a shuffle.
    """
    offset_sources, next_seq = [], 0
    for name, df in sources.items():
        df = require_columns(df, INPUT_SCHEMAS["raw_matches"], f"source '{name}'")
        min_seq, max_seq = df.selectExpr(
            "coalesce(min(seq), 0)", "coalesce(max(seq), -1)"
        ).first()
        seq = F.col("seq") - min_seq + next_seq
        offset_sources.append(
            df.select(F.lit(name).alias("source"), seq.alias("seq"), *MATCH_COLUMNS)
        )
        next_seq += max_seq - min_seq + 1
    return reduce(DataFrame.unionByName, offset_sources)


def compute_source_overlap(combined: DataFrame) -> DataFrame:
    """Count ``distinct_rows`` and total ``match_rows`` by season and the exact set of ``sources`` containing each row.

    The union does not deduplicate, so a row present in several sources counts several times in every metric. Empty
    strings are treated as null here, because CSV files cannot distinguish the two.
    """
    row_groups = combined.replace("", None, list(MATCH_COLUMNS)).groupBy(*MATCH_COLUMNS)
    row_groups = row_groups.agg(
        F.sort_array(F.collect_set("source")).alias("sources"),
        F.count("*").alias("copies"),
    )
    counts = F.count("*").alias("distinct_rows"), F.sum("copies").alias("match_rows")
    return row_groups.groupBy("season", "sources").agg(*counts)


def list_required_pages(
    team_seasons: DataFrame, entries: DataFrame, pages: DataFrame, base_url: str
) -> DataFrame:
    """List the pages required to build these team-seasons, flagging those already captured in ``pages``."""

    def build_urls(
        df: DataFrame, kind: str, path_template: str, *keys: str
    ) -> DataFrame:
        url = F.concat(F.lit(base_url), F.format_string(path_template, *keys))
        return df.select(url.alias("url"), F.lit(kind).alias("kind"))

    required = (
        build_urls(single_row_df(pages.sparkSession), "rankings", RANKINGS_PATH)
        .unionByName(
            build_urls(
                team_seasons, "roster", ROSTER_PATH, "season", "team_id", "team_slug"
            )
        )
        .unionByName(
            build_urls(entries, "profile", PROFILE_PATH, "wrestler_id", "wrestler_slug")
        )
        .distinct()
    )
    captured = pages.select("url", has_text(F.col("html")).alias("captured"))
    return required.join(captured, "url", "left").fillna({"captured": False})


def crawl_coverage(
    team_seasons: DataFrame,
    classified_pages: DataFrame,
    rosters: DataFrame,
    bouts: DataFrame,
) -> DataFrame:
    """Report missing roster pages, wrestler profiles and bouts for each team-season.

    ``classified_pages`` is the output of :func:`~matside.sources.pages.classify_pages`.
    """

    def flag_keys(df: DataFrame, flag_column: str, *keys: str) -> DataFrame:
        return df.select(*keys).distinct().withColumn(flag_column, F.lit(True))

    captured = classified_pages.filter("has_html")
    entries = checkpoint(rosters.select(*TEAM_SEASON_KEYS, "wrestler_id").distinct())
    hot_keys = find_hot_keys(entries, "wrestler_id")
    for df, flag_column, keys in (
        (captured.filter("kind = 'profile'"), "has_profile", ["wrestler_id"]),
        (bouts, "has_bouts", WRESTLER_SEASON_KEYS),
    ):
        entries = salted_join(
            entries,
            flag_keys(df, flag_column, *keys),
            keys,
            "left",
            spread_by=["team_id"],
            hot=hot_keys,
        )
    counts = entries.groupBy(*TEAM_SEASON_KEYS).agg(
        F.expr("count(*) AS wrestlers"),
        F.expr("count_if(has_profile IS NULL) AS without_profile"),
        F.expr("count_if(has_profile AND has_bouts IS NULL) AS without_bouts"),
        F.expr("count_if(has_bouts) AS with_bouts"),
    )
    roster_pages = flag_keys(
        captured.filter("kind = 'roster'"), "has_roster_page", *TEAM_SEASON_KEYS
    )
    return (
        team_seasons.select(*TEAM_SEASON_KEYS)
        .distinct()
        .join(roster_pages, list(TEAM_SEASON_KEYS), "left")
        .join(counts, list(TEAM_SEASON_KEYS), "left")
        .fillna(False)
        .fillna(0)
    )
