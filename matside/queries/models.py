"""Queries for ratings, graph scores and predictions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from matside.functions.dates import LAST_SEASON
from matside.models import graph, ratings
from matside.plans import prediction
from matside.queries.archive import read_raw
from matside.queries.wrestlers import decided_bouts
from matside.sources.scratch import new_scratch_path
from matside.sources.tables import read_table

# The pairing model trains on bouts before this date and predicts bouts scheduled on or after it.
PREDICT_FROM = date(2026, 4, 1)


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute end-of-season Elo ratings for each wrestler."""
    return ratings.elo_ratings(decided_bouts(spark, data_dir))


def schedule_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-season win rates adjusted for opponent strength."""
    return ratings.schedule_adjusted_ratings(decided_bouts(spark, data_dir))


def pairwise_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one Bradley-Terry strength per wrestler using all results."""
    return ratings.fit_pairwise_strengths(decided_bouts(spark, data_dir))


def win_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score wrestlers in each season's win graph based on the opponents they beat."""
    return graph.win_graph_rank(decided_bouts(spark, data_dir))


def opponent_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each season's connected components of wrestlers linked by confirmed bouts."""
    return graph.opponent_components(read_raw(spark, data_dir))


def win_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest path in the win graph from each season's leader to every reachable wrestler."""
    return graph.win_chains(read_raw(spark, data_dir))


def wrestler_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster wrestlers into five styles."""
    return prediction.cluster_wrestler_styles(
        read_raw(spark, data_dir), new_scratch_path(spark, "styles")
    )


def outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict win probabilities for the held-out seasons."""
    return prediction.outcome_model(
        read_raw(spark, data_dir), new_scratch_path(spark, "outcome-model")
    )


def bonus_outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict win and loss probabilities, with and without bonus points, for the held-out seasons."""
    return prediction.train_bonus_outcome_model(
        read_raw(spark, data_dir), new_scratch_path(spark, "bonus-model")
    )


def outcome_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the outcome model on each recent season."""
    return prediction.backtest_outcome_model(
        read_raw(spark, data_dir), new_scratch_path(spark, "backtest")
    )


def outcome_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the outcome model's feature importance, overall and for each held-out bout."""
    return prediction.explain_outcome_model(
        read_raw(spark, data_dir), new_scratch_path(spark, "importance")
    )


def predict_pairings(
    spark: SparkSession, data_dir: str, cutoff: date = PREDICT_FROM
) -> DataFrame:
    """Predict the wrestler's win probability for each scheduled bout."""
    raw_matches = read_raw(spark, data_dir)
    model_dir = new_scratch_path(spark, "pairing-model")
    prediction.train_pairing_model(raw_matches, model_dir, cutoff)
    return prediction.score_pairings(
        read_table(spark, data_dir, "pairings"), raw_matches, model_dir, cutoff
    )


def forecast_dual_meets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast bout and team win probabilities for each school's next dual meet with every rival."""
    raw_matches = read_raw(spark, data_dir)
    model_dir = new_scratch_path(spark, "dual-meets")
    prediction.train_pairing_model(raw_matches, model_dir, PREDICT_FROM)
    return prediction.forecast_dual_meets(
        raw_matches, model_dir, LAST_SEASON, PREDICT_FROM
    )


def forecast_championships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each seed's probability of advancing past each round of a 32-seed bracket, by season and weight."""
    return prediction.forecast_championships(
        read_raw(spark, data_dir), new_scratch_path(spark, "championships")
    )


def similar_wrestlers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbors by record, form and schedule for each wrestler with match history."""
    return prediction.find_similar_wrestlers(
        read_raw(spark, data_dir), new_scratch_path(spark, "similar")
    )
