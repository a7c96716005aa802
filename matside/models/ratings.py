"""Rating models over the output of :func:`~matside.operators.rivalries.deduplicate_decided_bouts`.

Every iteration is a distributed join and aggregation.
"""

from functools import reduce
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from matside.models.iteration import Links, symmetrize_bouts, lineage_cutter, linked
from matside.operators.skew import salted_join
from matside.sources.scratch import checkpoint, materialize

# Number of iterations combined into one query plan before the lineage is truncated.
_STEPS_PER_CHECKPOINT = 5

# Damp each update, because a full step can oscillate when two wrestlers mostly faced each other.
_STEP_SIZE = 0.9


def _group_records_with_ratings(ratings: DataFrame, links: Links) -> GroupedData:
    """Join ``rating`` and ``opponent_rating`` to the edges and group by wrestler.

    A rated wrestler with no edges gets one row with null edge columns.
    """
    rated_edges = links.follow(
        ratings.selectExpr("wrestler_id AS opponent_id", "rating AS opponent_rating")
    )
    # Use a shuffle hash join to avoid re-sorting the much larger edge table in every iteration.
    own_ratings = ratings.select("wrestler_id", "rating").hint("shuffle_hash")
    joined = salted_join(
        rated_edges,
        own_ratings,
        ["wrestler_id"],
        "right",
        spread_by=["opponent_id"],
        hot=links.hot.on("wrestler_id"),
    )
    return joined.groupBy("wrestler_id")


def elo_ratings(
    bouts: DataFrame,
    start: float = 1500.0,
    k: float = 32.0,
    full_weight_bouts: int = 10,
) -> DataFrame:
    """Compute each wrestler's Elo rating at the end of every season in which they had a bout.

    Ratings are updated once per calendar month, using start-of-month values. Above ``full_weight_bouts`` bouts in a
    month, ``k`` is scaled down proportionally so that high-volume ids cannot overshoot. Each update processes only the
    wrestlers active in that season, who carry over their rating from their most recent earlier season.
    """
    edges = symmetrize_bouts(
        bouts.selectExpr("*", "string(trunc(match_date, 'month')) AS month"),
        "season",
        "month",
    )
    months = sorted(edges.select("season", "month").distinct().collect())
    residual_sql = "sum(wins - bouts / (1 + pow(10, (opponent_rating - rating) / 400)))"
    delta_sql = f"{k}D * least(1, {full_weight_bouts} / sum(bouts)) * {residual_sql}"
    updated_rating = F.expr(f"max(rating) + coalesce({delta_sql}, 0) AS rating")

    truncate_lineage = lineage_cutter()
    bout_counts = materialize(
        edges.groupBy("wrestler_id", "season").agg(F.sum("bouts").alias("bouts")),
        "active",
    )
    season_ratings = [
        bout_counts.selectExpr("wrestler_id", "0D AS rating", "season").limit(0)
    ]
    initial_rating = F.coalesce(
        F.max_by("rating", "season"), F.lit(float(start))
    ).alias("rating")
    season_count = len({row.season for row in months})
    with linked(
        edges, ["opponent_id"], "wrestler_id", steps=season_count, step_column="month"
    ) as links:
        for season, season_months in groupby(months, lambda row: row.season):
            active_ids = bout_counts.filter(F.col("season") == season).select(
                "wrestler_id"
            )
            prior_ratings = active_ids.join(
                reduce(DataFrame.unionByName, season_ratings), "wrestler_id", "left"
            )
            ratings = truncate_lineage(
                prior_ratings.groupBy("wrestler_id").agg(initial_rating)
            )
            for _, month in season_months:
                ratings = truncate_lineage(
                    _group_records_with_ratings(
                        ratings, links.where(f"month = '{month}'")
                    ).agg(updated_rating)
                )
            season_ratings.append(
                materialize(ratings.withColumn("season", F.lit(season)), "season-end")
            )
    return bout_counts.join(
        reduce(DataFrame.unionByName, season_ratings), ["wrestler_id", "season"]
    )


def schedule_adjusted_ratings(bouts: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute per-season win rates, recursively adjusted for strength of schedule.

    This is Colley's method, iterated from 0.5: a rating becomes ``(1 + (wins - losses) / 2 + S) / (2 + bouts)``,
    where ``S`` sums the opponents' ratings over the wrestler's bouts.
    """
    edges = symmetrize_bouts(bouts, "season")
    aggregates = (
        F.expr("sum(wins) AS wins"),
        F.expr("sum(bouts) - sum(wins) AS losses"),
        F.expr(
            "(1 + sum(wins) - sum(bouts) / 2 + sum(bouts * rating)) / (2 + sum(bouts)) AS rating"
        ),
    )
    with linked(edges, ["season", "opponent_id"], "wrestler_id") as links:
        ratings = (
            edges.withColumn("rating", F.lit(0.5))
            .groupBy("season", "wrestler_id")
            .agg(*aggregates)
        )
        for iteration in range(1, iterations):
            if iteration % _STEPS_PER_CHECKPOINT == 0:
                ratings = checkpoint(ratings)
            rated_edges = links.follow(
                ratings.selectExpr("season", "wrestler_id AS opponent_id", "rating")
            )
            ratings = rated_edges.groupBy("season", "wrestler_id").agg(*aggregates)
        return checkpoint(ratings)


def fit_pairwise_strengths(
    bouts: DataFrame, tolerance: float = 0.005, max_iterations: int = 500
) -> DataFrame:
    """Fit Bradley-Terry strengths with a standard normal prior: A beats B with probability ``sigmoid(A - B)``.

    All strengths are updated simultaneously with a diagonal Newton step. The curvature is the Jaakkola-Jordan upper
    bound, so every step increases the posterior. The fit converges when each wrestler's gradient is within
    ``tolerance`` per bout.
    """
    diff_sql = "(rating - opponent_rating)"
    aggregates = (
        F.expr("sum(wins) AS wins"),
        F.expr("sum(bouts) - sum(wins) AS losses"),
        F.expr("max(rating) AS strength"),
        F.expr(f"sum(bouts / (1 + exp(-{diff_sql}))) AS expected_wins"),
        F.expr(
            f"1 + sum(bouts * if(abs({diff_sql}) < 1e-6, 0.25D, tanh({diff_sql} / 2) / (2 * {diff_sql}))) AS curvature"
        ),
    )
    gradient_sql = "(wins - expected_wins - strength)"
    edges = symmetrize_bouts(bouts)
    truncate_lineage = lineage_cutter()
    with linked(edges, ["opponent_id"], "wrestler_id") as links:
        grouped_records = edges.selectExpr(
            "*", "0D AS rating", "0D AS opponent_rating"
        ).groupBy("wrestler_id")
        for _ in range(max_iterations):
            estimates = truncate_lineage(grouped_records.agg(*aggregates))
            if estimates.filter(
                f"abs({gradient_sql}) > {tolerance}D * (wins + losses)"
            ).isEmpty():
                return estimates.drop("curvature")
            updated_ratings = estimates.selectExpr(
                "wrestler_id",
                f"strength + {_STEP_SIZE}D * {gradient_sql} / curvature AS rating",
            )
            grouped_records = _group_records_with_ratings(updated_ratings, links)
    raise RuntimeError(f"the strengths did not converge in {max_iterations} iterations")
