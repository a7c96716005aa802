"""Queries for wrestler match history, recent form and opponent metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matside.functions.results import ELITE_RATE, STRONG_RATE
from matside.operators import history, metrics, names, rivalries
from matside.operators.prepare import drop_undated
from matside.operators.skew import find_hot_keys
from matside.operators.timeline import number_history
from matside.queries.archive import project_matches, read_raw
from matside.sources.tables import read_table

# Default as-of date for metrics.
CUTOFF = date(2024, 2, 10)

_BOUT_COLUMNS = ("seq", "wrestler_id", "opponent_id", "match_date")


def _read_pairing_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    pairings = read_table(spark, data_dir, "pairings").filter("bout_date IS NOT NULL")
    return pairings.selectExpr("pairing_id", "wrestler_id", "bout_date AS cutoff")


def select_wrestler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return match rows for the wrestlers referenced in pairings, by id or by name."""
    return history.select_wrestlers(
        read_raw(spark, data_dir), read_table(spark, data_dir, "pairings")
    )


def latest_match_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wrestler's latest match date."""
    return history.get_latest_match_dates(project_matches(spark, data_dir))


def history_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wrestler's numbered match history before the date of each planned bout."""
    matches = project_matches(spark, data_dir).select(
        *_BOUT_COLUMNS, "result", "result_type"
    )
    hot_keys = find_hot_keys(matches, "wrestler_id")
    return history.filter_history_before(
        number_history(drop_undated(matches), hot=hot_keys),
        _read_pairing_cutoffs(spark, data_dir),
        hot_keys,
    ).select(
        "pairing_id",
        "seq",
        "history_no",
        "wrestler_id",
        "match_date",
        "opponent_id",
        "result",
        "result_type",
    )


def last_n_matches(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    """Return each wrestler's last ``n`` bouts before their latest match date."""
    return history.get_last_n_matches(
        history.filter_before_latest_day(project_matches(spark, data_dir)), n
    ).select(
        "wrestler_id",
        "recency",
        "seq",
        "match_date",
        "event",
        "opponent_id",
        "result",
        "result_type",
        "score",
    )


def win_and_bonus_rates(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Compute each wrestler's career win rate and bonus rate as of the cutoff."""
    return metrics.compute_career_record(project_matches(spark, data_dir), cutoff)


def weighted_win_rate(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Compute win rates as of the cutoff, with default recency weights and with a one-year linear decay."""
    decay_weight = F.greatest(365 - F.datediff(F.lit(cutoff), "match_date"), F.lit(0))
    return metrics.weighted_win_rate(
        project_matches(spark, data_dir), cutoff, weight=decay_weight
    )


def streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the wrestler's win and loss streaks before each planned bout."""
    return metrics.compute_streaks(
        project_matches(spark, data_dir), _read_pairing_cutoffs(spark, data_dir)
    ).drop("cutoff")


def recent_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the wrestler's form over the last five bouts before each planned bout."""
    return metrics.compute_recent_performance(
        project_matches(spark, data_dir), _read_pairing_cutoffs(spark, data_dir)
    ).drop("cutoff")


def recent_form_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute short- and long-term form over the wrestler's last 5, 15 and 50 bouts before each planned bout."""
    return metrics.compute_form_before_bouts(
        project_matches(spark, data_dir), _read_pairing_cutoffs(spark, data_dir)
    ).drop("cutoff")


def longest_win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each wrestler's longest win streak."""
    return metrics.find_longest_win_streaks(project_matches(spark, data_dir))


def opponent_rate_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dated bout with the opponent's match count and win rate before that date."""
    matches = project_matches(spark, data_dir)
    return drop_undated(
        history.with_opponent_rate_asof(matches.select(*_BOUT_COLUMNS), matches)
    )


def strong_opponent_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bouts against opponents rated strong as of the match date."""
    matches = project_matches(spark, data_dir)
    return history.filter_strong_opponent_matches(
        matches.select(*_BOUT_COLUMNS, "result"), matches
    ).drop("opponent_matches")


def opponent_average_strength(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Compute the mean win rate, as of the cutoff, of each wrestler's opponents scheduled on or after it."""
    upcoming_opponent_id = F.when(
        F.col("bout_date") >= F.lit(cutoff), F.col("opponent_id")
    )
    opponents = read_table(spark, data_dir, "pairings").select(
        "wrestler_id", upcoming_opponent_id.alias("opponent_id")
    )
    return metrics.compute_opponent_average_strength(
        opponents, project_matches(spark, data_dir), cutoff
    )


def strength_of_schedule(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Compute the mean win rate, as of the cutoff, of each wrestler's past opponents."""
    return metrics.strength_of_schedule(project_matches(spark, data_dir), cutoff)


def performance_vs_strong(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Compute each wrestler's win rates against strong and elite opponents before the cutoff."""
    performance = metrics.performance_vs_strong(
        project_matches(spark, data_dir), cutoff, (STRONG_RATE, ELITE_RATE)
    )
    return performance.selectExpr(
        "wrestler_id",
        "int(round(100 * threshold)) AS threshold_pct",
        "strong_matches",
        "performance",
        "literal_performance",
    )


def wrestler_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all metrics for each wrestler from the matches before their latest match date."""
    return metrics.wrestler_snapshot(project_matches(spark, data_dir))


def snapshot_at_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all metrics, plus planned opponent strength, for each wrestler and bout date in pairings."""
    planned_bouts = read_table(spark, data_dir, "pairings").selectExpr(
        "wrestler_id", "opponent_id", "bout_date AS cutoff"
    )
    return metrics.compute_snapshot_before_bouts(
        project_matches(spark, data_dir), planned_bouts
    )


def resolve_wrestler_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the wrestler name in each pairing to candidate wrestler ids."""
    return names.resolve_wrestler_names(
        read_table(spark, data_dir, "pairings"), read_raw(spark, data_dir)
    )


def decided_bouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate decided bouts to one row per date, winner and loser."""
    return rivalries.deduplicate_decided_bouts(project_matches(spark, data_dir))


def head_to_head_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each wrestler's all-time record against each opponent."""
    return rivalries.compute_head_to_head_records(project_matches(spark, data_dir))


def common_opponents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both wrestlers' records against common opponents for each planned bout."""
    return rivalries.compare_common_opponents(
        read_table(spark, data_dir, "pairings"), project_matches(spark, data_dir)
    )


def biggest_upsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each season's 25 biggest upsets."""
    return rivalries.find_biggest_upsets(project_matches(spark, data_dir))
