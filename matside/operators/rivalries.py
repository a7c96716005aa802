"""Matchup analysis: decided bouts, head-to-head records, common opponents and upsets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matside.functions import form
from matside.functions.results import is_decided, is_loss, is_win
from matside.operators.prepare import drop_undated
from matside.operators.skew import (
    find_hot_keys,
    find_hot_keys_per_key_set,
    grid_join,
    salted_join,
    materialize_if_skewed,
    get_top_rows,
)
from matside.operators.timeline import BusyIds, join_metrics_asof, with_flags
from matside.sources.scratch import checkpoint


def deduplicate_decided_bouts(matches: DataFrame) -> DataFrame:
    """Return one row per date, winner and loser, merging duplicates, mirror rows and same-day rematches.

    ``reports`` counts the merged rows, ``result_type`` comes from the first row, and ``both_sides`` indicates
    whether both wrestlers reported the bout.
    """
    won = is_win()
    return (
        drop_undated(matches)
        .filter(is_decided() & F.expr("wrestler_id != opponent_id"))
        .groupBy(
            "match_date",
            F.when(won, F.col("wrestler_id"))
            .otherwise(F.col("opponent_id"))
            .alias("winner_id"),
            F.when(won, F.col("opponent_id"))
            .otherwise(F.col("wrestler_id"))
            .alias("loser_id"),
            "season",
        )
        .agg(
            F.min_by("result_type", "seq").alias("result_type"),
            F.count("*").alias("reports"),
            F.min("seq").alias("first_seq"),
            (F.bool_or(won) & ~F.bool_and(won)).alias("both_sides"),
        )
    )


def compute_head_to_head_records(matches: DataFrame) -> DataFrame:
    """Compute each wrestler's all-time record against each opponent, using only the wrestler's own rows."""
    return (
        drop_undated(matches)
        .groupBy("wrestler_id", "opponent_id")
        .agg(
            F.count("*").alias("meetings"),
            F.count_if(is_win()).alias("wins"),
            F.count_if(is_loss()).alias("losses"),
            F.min("match_date").alias("first_date"),
            F.max("match_date").alias("last_date"),
            F.max_by("result", F.struct("match_date", "seq")).alias("last_result"),
        )
    )


def _order_sides_by_career_length(pairings: DataFrame, matches: DataFrame) -> DataFrame:
    """Assign the side of each pairing with fewer match rows to ``short_id`` and the other to ``long_id``."""
    career_lengths = matches.groupBy("wrestler_id").count()
    sides = ("wrestler", "opponent")
    for side, hot_keys in zip(
        sides, find_hot_keys_per_key_set(pairings, *([f"{side}_id"] for side in sides))
    ):
        side_lengths = career_lengths.toDF(f"{side}_id", f"{side}_rows")
        pairings = salted_join(
            pairings,
            side_lengths,
            [f"{side}_id"],
            "left",
            spread_by=["pairing_id"],
            hot=hot_keys,
        )
    return pairings.selectExpr(
        "*", "coalesce(wrestler_rows, 0) > coalesce(opponent_rows, 0) AS swapped"
    ).selectExpr(
        "pairing_id",
        "bout_date",
        "swapped",
        "if(swapped, opponent_id, wrestler_id) AS short_id",
        "if(swapped, wrestler_id, opponent_id) AS long_id",
    )


def compare_common_opponents(pairings: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute both sides' records against their common opponents, using only bouts before ``bout_date``.

    Only the shorter career is expanded, once per distinct wrestler pair and date. Its opponents are then joined to
    the longer career on both ids, so a pairing against the catch-all id costs no more than any other.
    """
    request_keys = ["short_id", "long_id", "bout_date"]
    requests = checkpoint(
        _order_sides_by_career_length(
            pairings.dropna(subset=["bout_date", "opponent_id"]), matches
        )
    )
    hot_short, hot_long, hot_requests = find_hot_keys_per_key_set(
        requests, ["short_id"], ["long_id"], request_keys
    )
    hot_careers = find_hot_keys(matches, "wrestler_id").on("short_id")
    meetings = (
        drop_undated(matches)
        .filter("wrestler_id != opponent_id")
        .groupBy("wrestler_id", "opponent_id", "match_date")
        .agg(F.count("*"), F.count_if(is_win()))
    )
    short_history, long_history = (
        meetings.toDF(f"{side}_id", "common_id", "met_on", "bouts", "wins")
        for side in ("short", "long")
    )

    short_records = (
        grid_join(
            requests.select(*request_keys).distinct(),
            short_history,
            ["short_id"],
            hot_short,
            hot_careers,
        )
        .filter("met_on < bout_date")
        .groupBy(*request_keys, "common_id")
        .agg(F.sum("bouts").alias("short_matches"), F.sum("wins").alias("short_wins"))
    )
    count_columns = ("short_matches", "short_wins", "long_matches", "long_wins")
    short_records = materialize_if_skewed(short_records, hot_long)
    lookup_keys = ["long_id", "common_id"]
    hot_lookups = find_hot_keys(short_records, *lookup_keys) if hot_long else hot_long
    results = (
        salted_join(
            short_records,
            long_history,
            lookup_keys,
            spread_by=request_keys,
            hot=hot_lookups,
        )
        .filter("met_on < bout_date")
        .groupBy(*short_records.columns)
        .agg(F.sum("bouts").alias("long_matches"), F.sum("wins").alias("long_wins"))
        .groupBy(*request_keys)
        .agg(
            F.count("*").alias("common_opponents"),
            *(F.sum(name).alias(name) for name in count_columns),
        )
    )
    return (
        salted_join(
            requests,
            results,
            request_keys,
            "left",
            spread_by=["pairing_id"],
            hot=hot_requests,
        )
        .selectExpr(
            "pairing_id",
            "common_opponents",
            "if(swapped, long_matches, short_matches) AS wrestler_matches",
            "if(swapped, long_wins, short_wins) AS wrestler_wins",
            "if(swapped, short_matches, long_matches) AS opponent_matches",
            "if(swapped, short_wins, long_wins) AS opponent_wins",
        )
        .fillna(0)
    )


def find_biggest_upsets(
    matches: DataFrame, top_n: int = 25, min_matches: int = 10
) -> DataFrame:
    """Return each season's biggest upsets, ranked by the gap in career win rate in whole thousandths.

    Both wrestlers need at least ``min_matches`` earlier rows. The gap uses integer arithmetic so that rounding down
    is exact.
    """
    hot_keys = BusyIds.of(matches).either
    history = with_flags(matches)
    bouts = deduplicate_decided_bouts(matches).select(
        "season", "match_date", "winner_id", "loser_id", "first_seq"
    )
    for side in ("winner", "loser"):
        metrics = {f"{side}_matches": form.MATCHES, f"{side}_wins": form.WINS}
        bouts = join_metrics_asof(
            materialize_if_skewed(bouts, hot_keys),
            history,
            metrics,
            who=f"{side}_id",
            when="match_date",
            hot=hot_keys,
        )
        bouts = bouts.filter(F.col(f"{side}_matches") >= min_matches)
    upsets = (
        bouts.selectExpr(
            "*",
            "loser_wins::DECIMAL(16) * winner_matches - winner_wins::DECIMAL(16) * loser_matches AS gap",
            "winner_matches::DECIMAL(16) * loser_matches AS denominator",
        )
        .filter("gap > 0")
        .withColumn("gap_points", F.expr("int(1000 * gap DIV denominator)"))
    )
    return get_top_rows(
        upsets, ["season"], [F.desc("gap_points"), "first_seq"], top_n, "place"
    ).selectExpr(
        "season",
        "place",
        "match_date",
        "winner_id",
        "loser_id",
        "winner_wins / winner_matches AS winner_rate",
        "loser_wins / loser_matches AS loser_rate",
        "gap_points",
    )
