"""Graph algorithms over each season's bouts: PageRank, connected components and shortest win chains."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matside.functions.results import is_loss, is_win
from matside.models.iteration import iterating, lineage_cutter, linked
from matside.operators.skew import find_hot_keys, salted_join, get_top_rows
from matside.sources.scratch import checkpoint, materialize

_NODE_KEYS = ["season", "wrestler_id"]

# Visited frontiers are compacted once, in batches of this size, to keep the query plan small in a deep search.
_FRONTIERS_PER_TABLE = 16


def win_graph_rank(
    bouts: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank per season over decided bouts, with edges from loser to winner. A season's scores sum to 1.

    Rank lost to damping or dangling nodes (unbeaten wrestlers) is redistributed uniformly.
    """
    # Add a zero-weight self-loop for every wrestler. It keeps winless wrestlers in the result and
    # carries each loss count through every iteration's aggregation, which saves a join.
    edges = materialize(
        bouts.selectExpr(
            "season",
            "stack(3, loser_id, winner_id, 1, loser_id, loser_id, 0, winner_id, winner_id, 0)"
            " AS (wrestler_id, target_id, losses)",
            "loser_id",
        )
        .groupBy(*_NODE_KEYS, "target_id")
        .agg(
            F.expr("sum(losses) AS losses"),
            F.expr("count_if(target_id = loser_id) AS own_losses"),
        ),
        "flows",
    )

    def with_score(node_totals: DataFrame) -> DataFrame:
        # Small enough to broadcast: one row per season.
        base_scores = node_totals.groupBy("season").agg(
            F.expr("(1 - sum(received)) / count(*) AS shared")
        )
        joined = node_totals.join(F.broadcast(base_scores), "season")
        return joined.selectExpr(
            *_NODE_KEYS, "all_losses", "received + shared AS score"
        )

    all_losses = F.expr("sum(own_losses) AS all_losses")
    incoming_rank = F.expr(
        f"{damping}D * sum(if(losses > 0, score * losses / all_losses, 0)) AS received"
    )
    truncate_lineage = lineage_cutter()
    with linked(edges, _NODE_KEYS, "target_id") as links:
        nodes = checkpoint(
            edges.groupBy(*_NODE_KEYS)
            .agg(all_losses)
            .withColumn("received", F.lit(0.0))
        )
        for _ in range(iterations):
            contributions = links.follow(with_score(nodes)).groupBy(
                "season", F.expr("target_id AS wrestler_id")
            )
            nodes = truncate_lineage(contributions.agg(all_losses, incoming_rank))
    return with_score(nodes).drop("all_losses")


def _contract_graph(edges: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Merge each node into the node with the lowest hash among itself and its neighbours.

    Returns each node's ``group_id`` and the edges between the groups. Edges are listed in both directions.
    """
    hot_keys = find_hot_keys(edges, *_NODE_KEYS)
    min_hash_id = f"if(xxhash64({seed}, wrestler_id) < xxhash64({seed}, opponent_id), wrestler_id, opponent_id)"
    groups = checkpoint(
        edges.groupBy(*_NODE_KEYS).agg(
            F.expr(
                f"min_by({min_hash_id}, xxhash64({seed}, {min_hash_id})) AS group_id"
            )
        )
    )
    # Each pass relabels the source and reverses the edge, so two passes relabel both endpoints.
    for _ in range(2):
        joined = salted_join(
            edges, groups, _NODE_KEYS, spread_by=["opponent_id"], hot=hot_keys
        )
        edges = joined.selectExpr(
            "season", "opponent_id AS wrestler_id", "group_id AS opponent_id"
        )
    return groups, materialize(
        edges.filter("wrestler_id != opponent_id").distinct(), "edges"
    )


def opponent_components(matches: DataFrame) -> DataFrame:
    """Find each season's connected components, linking wrestlers who both report a bout against each other.

    Randomized contraction runs until no edges remain, which takes a logarithmic number of iterations regardless
    of the graph's diameter. ``component_id`` is the lowest wrestler id in the component.
    """
    mutual_pairs = (
        matches.filter("wrestler_id != opponent_id")
        .selectExpr(
            "*",
            "least(wrestler_id, opponent_id) AS low",
            "greatest(wrestler_id, opponent_id) AS high",
        )
        .groupBy("season", "low", "high")
        .agg(F.expr("min(wrestler_id) < max(wrestler_id) AS confirmed"))
        .filter("confirmed")
    )
    edges = checkpoint(
        mutual_pairs.selectExpr(
            "season", "stack(2, low, high, high, low) AS (wrestler_id, opponent_id)"
        )
    )
    nodes = checkpoint(
        matches.selectExpr(*_NODE_KEYS, "wrestler_id AS group_id").distinct()
    )
    group_keys = ["season", "group_id"]

    with iterating(matches.sparkSession, edges.count() + nodes.count()):
        levels = [nodes]
        while not edges.isEmpty():
            groups, edges = _contract_graph(edges, seed=len(levels))
            levels.append(groups)
        # Propagate the final group labels from the most contracted level back to the original nodes.
        labels = levels.pop()
        for level in reversed(levels):
            joined = salted_join(
                level,
                labels.toDF(*group_keys, "final_id"),
                group_keys,
                "left",
                spread_by=["wrestler_id"],
            )
            labels = checkpoint(
                joined.selectExpr(
                    *_NODE_KEYS, "coalesce(final_id, group_id) AS group_id"
                )
            )

    components = labels.groupBy(*group_keys).agg(
        F.min("wrestler_id").alias("component_id"), F.count("*").alias("component_size")
    )
    return salted_join(labels, components, group_keys, spread_by=["wrestler_id"]).drop(
        "group_id"
    )


def win_chains(matches: DataFrame) -> DataFrame:
    """Find the shortest path of wins from each season's leader to every reachable wrestler.

    The leader has the highest wins minus losses. ``via_id`` is the predecessor on the path, with ties going to the
    lowest id. One breadth-first search covers all seasons and runs until the frontier is empty. Each hop
    materializes only the newly visited wrestlers.
    """
    margins = matches.groupBy(*_NODE_KEYS).agg(
        (F.count_if(is_win()) - F.count_if(is_loss())).alias("margin")
    )
    leaders = get_top_rows(
        margins, ["season"], [F.desc("margin"), "wrestler_id"], 1, "place"
    )
    start_nodes = leaders.selectExpr(
        *_NODE_KEYS, "wrestler_id AS leader_id", "0 AS hops", "bigint(NULL) AS via_id"
    )
    wins = materialize(
        matches.filter(is_win()).select(*_NODE_KEYS, "opponent_id").distinct(), "wins"
    )

    compacted: list[DataFrame] = []
    frontiers = [materialize(start_nodes, "frontier")]
    with linked(wins, _NODE_KEYS, "opponent_id") as links:
        while not (frontier := frontiers[-1]).isEmpty():
            if len(frontiers) == _FRONTIERS_PER_TABLE:
                compacted, frontiers = [
                    *compacted,
                    materialize(reduce(DataFrame.union, frontiers), "reached"),
                ], []
            neighbours = (
                links.follow(frontier)
                .groupBy("season", "opponent_id", "leader_id")
                .agg(
                    F.expr("min(hops) + 1 AS hops"),
                    F.expr("min(wrestler_id) AS via_id"),
                )
                .withColumnRenamed("opponent_id", "wrestler_id")
            )
            visited = reduce(DataFrame.union, [*compacted, *frontiers])
            frontiers.append(
                materialize(
                    neighbours.join(visited, _NODE_KEYS, "left_anti"), "frontier"
                )
            )
    return reduce(DataFrame.union, [*compacted, *frontiers])
