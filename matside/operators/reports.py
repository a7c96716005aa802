"""Reporting tables: directories, standings and trends."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matside.functions.results import (
    FALL,
    MAJOR,
    TECH_FALL,
    has_result_type,
    is_bonus,
    is_loss,
    is_win,
)
from matside.functions.text import has_text
from matside.operators.levels import aggregate_by_levels
from matside.operators.skew import find_hot_keys, rank_rows, salted_join, get_top_rows
from matside.sources.scratch import checkpoint


def _record_counts() -> list[Column]:
    """Return aggregate expressions for ``matches``, ``wins`` and ``losses``."""
    return [
        F.count("*").alias("matches"),
        F.count_if(is_win()).alias("wins"),
        F.count_if(is_loss()).alias("losses"),
    ]


def _sum_columns(*columns: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in columns]


def build_wrestler_directory(matches: DataFrame) -> DataFrame:
    """Build one row per ``wrestler_id`` with their latest name and school, career date range and namesake count."""
    name_seq = F.when(has_text(F.col("wrestler")), F.col("seq"))
    seasons = matches.groupBy("wrestler_id", "season").agg(
        F.max_by("wrestler", name_seq).alias("wrestler"),
        F.max_by("wrestler_school", "seq").alias("wrestler_school"),
        F.count("*").alias("matches"),
        F.min("match_date").alias("first_match_date"),
        F.max("match_date").alias("latest_match_date"),
    )
    careers = checkpoint(
        seasons.groupBy("wrestler_id").agg(
            F.max_by(
                "wrestler", F.when(F.isnotnull("wrestler"), F.col("season"))
            ).alias("wrestler"),
            F.max_by("wrestler_school", "season").alias("wrestler_school"),
            F.sum("matches").alias("matches"),
            F.count("*").alias("seasons"),
            F.min("first_match_date").alias("first_match_date"),
            F.max("latest_match_date").alias("latest_match_date"),
        )
    )
    namesake_counts = careers.groupBy("wrestler").agg(
        F.expr("count(*) - 1 AS namesakes")
    )
    directory = salted_join(
        careers, namesake_counts, ["wrestler"], "left", spread_by=["wrestler_id"]
    )
    return directory.selectExpr(*careers.columns, "coalesce(namesakes, 0) AS namesakes")


def build_season_leaderboard(
    matches: DataFrame, top_n: int = 10, min_matches: int = 10
) -> DataFrame:
    """Return the top wrestlers by win rate per season and weight class, breaking ties by most wins, then lowest id."""
    records = (
        matches.groupBy("season", "weight_class", "wrestler_id")
        .agg(*_record_counts(), F.count_if(is_win() & is_bonus()).alias("bonus_wins"))
        .filter(F.col("matches") >= min_matches)
        .withColumn("win_rate", F.expr("wins / matches"))
    )
    rank_order = [F.desc("win_rate"), F.desc("wins"), "wrestler_id"]
    return get_top_rows(
        records, ["season", "weight_class"], rank_order, top_n, "place"
    ).select(
        "season",
        "weight_class",
        "place",
        "wrestler_id",
        "matches",
        "wins",
        "bonus_wins",
        "win_rate",
    )


def build_team_season_standings(matches: DataFrame) -> DataFrame:
    """Rank schools by win rate within each season and add their win rate and rank from the previous season."""
    records = matches.groupBy("season", "wrestler_school").agg(
        F.count_distinct("wrestler_id").alias("wrestlers"),
        *_record_counts(),
        F.avg(is_win().cast("int")).alias("win_rate"),
        F.avg(is_bonus().cast("int")).alias("bonus_rate"),
    )
    standings = rank_rows(
        checkpoint(records), ["season"], "win_rate", "wrestler_school", "place"
    )
    previous_season_window = (
        Window.partitionBy("wrestler_school")
        .orderBy(F.col("season").cast("long"))
        .rangeBetween(-1, -1)
    )
    previous_columns = {
        f"previous_{name}": F.max(name).over(previous_season_window)
        for name in ("win_rate", "place")
    }
    return standings.withColumns(previous_columns)


def compute_result_trends(matches: DataFrame) -> DataFrame:
    """Count result types by season, by weight class, by both and overall.

    Only wins are counted, to avoid counting a bout from both sides.
    """
    result_types = {"falls": FALL, "tech_falls": TECH_FALL, "majors": MAJOR}
    win_counts = (
        matches.filter(is_win())
        .groupBy("season", "weight_class")
        .agg(
            F.count("*").alias("wins"),
            *(
                F.count_if(has_result_type(code)).alias(name)
                for name, code in result_types.items()
            ),
        )
    )
    levels = {
        "season_weight": ["season", "weight_class"],
        "season": ["season"],
        "weight": ["weight_class"],
        "all": [],
    }
    trends = aggregate_by_levels(
        win_counts, levels, *_sum_columns("wins", *result_types)
    )
    return trends.selectExpr("*", "(falls + tech_falls + majors) / wins AS bonus_share")


def compute_roster_turnover(rosters: DataFrame) -> DataFrame:
    """Count returners, newcomers, transfers in and out, and final-season wrestlers per team and season.

    A wrestler stayed with a team if their previous (or next) season on any roster equals their previous (or next)
    season with that team.
    """

    def with_adjacent_seasons(
        df: DataFrame, prefix: str, *partition_keys: str
    ) -> DataFrame:
        season_window = Window.partitionBy(*partition_keys).orderBy("season")
        adjacent_seasons = {
            f"{prefix}_before": F.lag("season").over(season_window),
            f"{prefix}_after": F.lead("season").over(season_window),
        }
        return (
            df.select(*partition_keys, "season")
            .distinct()
            .withColumns(adjacent_seasons)
        )

    join_keys = ["wrestler_id", "season"]
    team_seasons = with_adjacent_seasons(rosters, "here", "wrestler_id", "team_id")
    career_seasons = with_adjacent_seasons(rosters, "anywhere", "wrestler_id")
    return (
        salted_join(
            team_seasons,
            career_seasons,
            join_keys,
            spread_by=["team_id"],
            hot=find_hot_keys(rosters, *join_keys),
        )
        .groupBy("team_id", "season")
        .agg(
            F.expr("count(*) AS wrestlers"),
            F.expr("count_if(here_before = anywhere_before) AS returners"),
            F.expr(
                "count_if(here_before IS DISTINCT FROM anywhere_before) AS transfers_in"
            ),
            F.expr("count_if(anywhere_before IS NULL) AS newcomers"),
            F.expr(
                "count_if(here_after IS DISTINCT FROM anywhere_after) AS transfers_out"
            ),
            F.expr("count_if(anywhere_after IS NULL) AS final_season"),
        )
    )


def build_wrestler_profiles(matches: DataFrame, max_rivals: int = 3) -> DataFrame:
    """Build one nested row per wrestler with their career record, per-season records and most frequent opponents."""
    count_columns = ("matches", "wins", "losses")
    weight_class_records = matches.groupBy("wrestler_id", "season", "weight_class").agg(
        *_record_counts(),
        F.max(F.struct("seq", "wrestler", "wrestler_school")).alias("newest"),
    )
    seasons = weight_class_records.groupBy("wrestler_id", "season").agg(
        *_sum_columns(*count_columns),
        F.max("newest").alias("newest"),
        F.expr("min_by(weight_class, struct(-matches, weight_class)) AS weight_class"),
    )
    season_record = F.expr(
        "struct(season, newest.wrestler_school AS school, weight_class, wins, losses)"
    )
    careers = seasons.groupBy("wrestler_id").agg(
        F.max_by("newest.wrestler", "season").alias("wrestler"),
        *_sum_columns(*count_columns),
        F.sort_array(F.collect_list(season_record)).alias("seasons"),
    )
    opponents = matches.groupBy("wrestler_id", "opponent_id").agg(*_record_counts())
    ranked_rival = F.expr("struct(place, struct(opponent_id, matches, wins) AS rival)")
    top_rivals = (
        get_top_rows(
            opponents,
            ["wrestler_id"],
            [F.desc("matches"), "opponent_id"],
            max_rivals,
            "place",
        )
        .groupBy("wrestler_id")
        .agg(F.sort_array(F.collect_list(ranked_rival))["rival"].alias("rivals"))
    )
    return careers.join(top_rivals, "wrestler_id")
