"""Queries for directories, standings, trends and estimates."""

from pyspark.sql import DataFrame, SparkSession

from matside.operators import prepare, reports, scoring, sketches
from matside.plans import analysis
from matside.queries.archive import (
    clean_matches,
    dedup_matches,
    project_matches,
    read_raw,
)
from matside.sources.scratch import new_scratch_path
from matside.sources.tables import read_table


def wrestler_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per wrestler with their latest name, school and career date range."""
    return reports.build_wrestler_directory(project_matches(spark, data_dir))


def season_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten wrestlers by win rate for each season and weight class."""
    return reports.build_season_leaderboard(clean_matches(spark, data_dir))


def team_season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank schools by win rate in each season, including the previous season's rank and win rate."""
    return reports.build_team_season_standings(clean_matches(spark, data_dir))


def result_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down wins by result type for each season and weight class."""
    return reports.compute_result_trends(clean_matches(spark, data_dir))


def score_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute points scored, points conceded and the fastest fall per wrestler and season."""
    return scoring.compute_score_margins(dedup_matches(spark, data_dir))


def dual_meet_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each school's team score in each dual meet."""
    return scoring.compute_dual_meet_scores(
        prepare.project_matches(dedup_matches(spark, data_dir))
    )


def weight_class_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find wrestlers who changed weight class between seasons, with their win rates before and after."""
    return scoring.find_weight_class_moves(dedup_matches(spark, data_dir))


def roster_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count returners, transfers, newcomers and departures per team and season."""
    return reports.compute_roster_turnover(
        read_table(spark, data_dir, "roster_entries")
    )


def wrestler_profile_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return a JSON profile document for each wrestler."""
    return analysis.publish_profiles(
        read_raw(spark, data_dir), new_scratch_path(spark, "profiles")
    )


def approx_distinct_opponents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each school's distinct opponent count from stored sketches."""
    return analysis.estimate_opponents(
        read_raw(spark, data_dir), new_scratch_path(spark, "sketches")
    )


def approx_rest_day_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-season quantiles of wrestlers' rest days between match days."""
    return sketches.estimate_rest_day_quantiles(project_matches(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent values, such as placeholder opponents and generic event and school labels."""
    return sketches.find_frequent_values(
        read_raw(spark, data_dir), ["opponent_id", "event", "opponent_school"]
    )
