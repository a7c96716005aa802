"""Dual meet lineups and outcome probabilities, derived from per-bout win probabilities."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matside.operators.skew import find_hot_keys, grid_join, salted_join, get_top_rows

# The ten college weight classes, in pounds.
WEIGHT_CLASSES = ("125", "133", "141", "149", "157", "165", "174", "184", "197", "285")


def select_starters(raw: DataFrame, season: int) -> DataFrame:
    """Select the wrestler with the most rows in a season per ``school`` and weight class. Ties go to the lowest id."""
    season_rows = raw.filter(
        (F.col("season") == season) & F.col("weight_class").isin(*WEIGHT_CLASSES)
    )
    counts = season_rows.groupBy(
        F.col("wrestler_school").alias("school"), "weight_class", "wrestler_id"
    ).count()
    starters = get_top_rows(
        counts, ["school", "weight_class"], [F.desc("count"), "wrestler_id"], 1, "place"
    )
    return starters.drop("count", "place")


def get_opponent_pairs(meets: DataFrame) -> DataFrame:
    """Return the distinct ordered pairs of schools that share a meet in a materialized table of dual meet scores."""
    meet_keys = ["match_date", "event"]
    hot_keys = find_hot_keys(meets, *meet_keys)
    join_sides = (
        meets.select(*meet_keys, F.col("wrestler_school").alias(name))
        for name in ("school", "rival_school")
    )
    return (
        grid_join(*join_sides, meet_keys, hot_keys, hot_keys)
        .filter("school != rival_school")
        .drop(*meet_keys)
        .distinct()
    )


def build_planned_bouts(lineups: DataFrame, pairs: DataFrame) -> DataFrame:
    """Build one bout per school pair and weight class in which either school has a starter.

    ``lineups`` comes from :func:`select_starters`, and ``pairs`` is the materialized output of
    :func:`get_opponent_pairs`. A pair is dropped unless both schools have a lineup.
    """
    starter_by_weight = F.map_from_entries(
        F.collect_list(F.struct("weight_class", "wrestler_id"))
    )
    teams = lineups.groupBy("school").agg(starter_by_weight)
    hot_keys = find_hot_keys(pairs, "school")
    for join_key, salt_column, lineup_column in (
        ("school", "rival_school", "own"),
        ("rival_school", "school", "theirs"),
    ):
        pairs = salted_join(
            pairs,
            teams.toDF(join_key, lineup_column),
            [join_key],
            spread_by=[salt_column],
            hot=hot_keys.on(join_key),
        )
    return (
        pairs.withColumn(
            "weight_class",
            F.explode(F.array_union(F.map_keys("own"), F.map_keys("theirs"))),
        )
        .selectExpr(
            "*",
            "own[weight_class] AS wrestler_id",
            "theirs[weight_class] AS opponent_id",
        )
        .select("school", "rival_school", "weight_class", "wrestler_id", "opponent_id")
    )


def with_meet_probabilities(bouts: DataFrame) -> DataFrame:
    """Add the probabilities that a school wins or ties the meet on bouts won, assuming independent bouts."""
    # Poisson binomial distribution: element k is the probability of exactly k wins.
    win_distribution_sql = """aggregate(chances, array(1D), (so_far, chance) -> zip_with(
        array_append(so_far, 0D), array_prepend(so_far, 0D), (lost, won) -> lost * (1 - chance) + won * chance))"""
    sum_template = "aggregate(filter(by_wins, (_, wins) -> 2 * wins {} size(chances)), 0D, (a, b) -> a + b)"
    probabilities = F.sort_array(
        F.collect_list("win_probability").over(
            Window.partitionBy("school", "rival_school")
        )
    )
    return (
        bouts.withColumn("chances", probabilities)
        .withColumn("by_wins", F.expr(win_distribution_sql))
        .selectExpr(
            "*",
            f"{sum_template.format('>')} AS meet_win_probability",
            f"{sum_template.format('=')} AS meet_tie_probability",
        )
        .drop("chances", "by_wins")
    )
