"""Score margins, dual meet scores and weight class changes. All functions expect deduplicated rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matside.functions.results import FALL, is_decided, is_loss, is_win
from matside.operators.prepare import drop_undated
from matside.operators.skew import get_top_rows

# A score is either both sides' points or the time at which the bout was stopped.
POINTS_PATTERN = r"^([0-9]{1,3})-([0-9]{1,3})\z"
TIME_PATTERN = r"^([0-9]{1,2}):([0-5][0-9])\z"

# Forfeits, defaults and disqualifications. Their recorded score, usually 0-0 or blank, did not decide the bout.
AWARDED_TYPES = ("FOR", "MFOR", "DEF", "INJ", "DQ")

# A weight class is its limit in pounds, with or without the unit. Heavyweight may also be given by name.
WEIGHT_PATTERN = r"(?i)^\s*([0-9]{2,3})\s*(?:lbs?\.?|pounds)?\s*\z"
HEAVYWEIGHT_PATTERN = r"(?i)^\s*(?:hwt|hvy|heavyweight)\s*\z"
HEAVYWEIGHT = "285"

# A dual meet is listed as "Lake State vs Hill Tech".
DUAL_MEET_SEPARATOR = " vs "

# Team points for a win in a college dual meet, by result type. Any other win is a decision.
TEAM_POINTS = {
    "FALL": 6,
    **dict.fromkeys(AWARDED_TYPES, 6),
    "TF5": 5,
    "TF4": 4,
    "MD": 4,
}
DECISION_POINTS = 3


def _result_type() -> Column:
    return F.upper(F.coalesce("result_type", F.lit("")))


def _parse_score(pattern: str) -> tuple[Column, ...]:
    return tuple(
        F.regexp_extract("score", pattern, group).try_cast("int") for group in (1, 2)
    )


def compute_score_margins(matches: DataFrame) -> DataFrame:
    """Aggregate points scored, points conceded and fall times per wrestler and season.

    Source pages show the same score for both wrestlers, so the higher number is assumed to be the winner's. Point
    totals only cover bouts decided on points, which excludes falls, awarded bouts and tied scores.
    """
    points, (minutes, seconds) = _parse_score(POINTS_PATTERN), _parse_score(
        TIME_PATTERN
    )
    decided_on_points = (points[0] != points[1]) & ~_result_type().isin(
        FALL, *AWARDED_TYPES
    )
    winner_points = F.when(decided_on_points, F.greatest(*points))
    loser_points = F.when(decided_on_points, F.least(*points))
    bouts = matches.filter(is_decided()).select(
        "wrestler_id",
        "season",
        F.when(is_win(), winner_points).otherwise(loser_points).alias("scored"),
        F.when(is_win(), loser_points).otherwise(winner_points).alias("conceded"),
        F.when(is_win() & (_result_type() == FALL), minutes * 60 + seconds).alias(
            "fall_seconds"
        ),
    )
    return bouts.groupBy("wrestler_id", "season").agg(
        F.expr("count(scored) AS scored_bouts"),
        F.expr("coalesce(sum(scored), 0) AS points_for"),
        F.expr("coalesce(sum(conceded), 0) AS points_against"),
        F.expr("avg(scored - conceded) AS mean_margin"),
        F.expr("count(fall_seconds) AS timed_falls"),
        F.expr("min(fall_seconds) AS fastest_fall_seconds"),
    )


def compute_dual_meet_scores(matches: DataFrame) -> DataFrame:
    """Compute each school's dual meet scores from its own rows, so the opposing school need not be in the data.

    A bout counts whether or not it has a score, since forfeits often have none.
    """
    points_by_type = F.map_from_arrays(
        F.lit(list(TEAM_POINTS)), F.lit(list(TEAM_POINTS.values()))
    )
    points = F.coalesce(
        F.try_element_at(points_by_type, _result_type()), F.lit(DECISION_POINTS)
    )
    return (
        drop_undated(matches)
        .filter(is_decided() & F.col("event").contains(DUAL_MEET_SEPARATOR))
        .groupBy("season", "match_date", "event", "wrestler_school")
        .agg(
            F.count("*").alias("bouts"),
            F.sum(points * is_win().cast("int")).alias("team_points"),
            F.sum(points * is_loss().cast("int")).alias("opponent_points"),
        )
    )


def find_weight_class_moves(matches: DataFrame) -> DataFrame:
    """Find changes in a wrestler's primary weight class since their previous season, with the win rate at each weight.

    Classes are normalized to pounds, so ``HWT`` is ``285`` and ``157 lbs`` is ``157``; bouts without a weight are
    excluded. The primary class is the one with the most bouts in the season; ties are broken by class name.
    """
    pounds = F.when(F.col("weight_class").rlike(HEAVYWEIGHT_PATTERN), HEAVYWEIGHT)
    normalized = matches.withColumn(
        "weight_class",
        pounds.otherwise(F.regexp_extract("weight_class", WEIGHT_PATTERN, 1)),
    )
    class_stats = (
        normalized.filter("weight_class != ''")
        .groupBy("wrestler_id", "season", "weight_class")
        .agg(
            F.count("*").alias("matches"), F.avg(is_win().cast("int")).alias("win_rate")
        )
    )
    primary_classes = get_top_rows(
        class_stats,
        ["wrestler_id", "season"],
        [F.desc("matches"), "weight_class"],
        1,
        "place",
    ).drop("place")
    season_window = Window.partitionBy("wrestler_id").orderBy("season")
    lag_columns = {
        f"previous_{name}": F.lag(name).over(season_window)
        for name in ("season", "weight_class", "win_rate")
    }
    return primary_classes.withColumns(lag_columns).filter(
        "weight_class != previous_weight_class"
    )
