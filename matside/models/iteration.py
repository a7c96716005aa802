"""Utilities for iterative message-passing algorithms on a fixed graph."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matside.operators.skew import HotKeys, find_hot_keys
from matside.session import estimate_partition_count, session_settings
from matside.sources.scratch import checkpoint, materialize

_CHECKPOINTS_PER_TABLE = 11


@contextmanager
def iterating(spark: SparkSession, rows: int) -> Iterator[None]:
    """Temporarily configure the session for a loop that processes about ``rows`` rows per iteration.

    All iterations use the same partitioning. With adaptive execution disabled, checkpoints preserve it, so only
    messages are shuffled, not the edges or node values. Automatic broadcast joins are also disabled.
    """
    settings = {
        "spark.sql.shuffle.partitions": str(estimate_partition_count(spark, rows)),
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.constraintPropagation.enabled": "false",
        "spark.sql.codegen.useIdInClassName": "false",
    }
    with session_settings(spark, settings):
        yield


def lineage_cutter() -> Callable[[DataFrame], DataFrame]:
    """Return a function that evaluates one iteration's DataFrame and truncates its lineage.

    A checkpoint inherits its plan's size estimate, and joins multiply these estimates, so the number of digits
    would double every iteration until planning stalls. Periodically materializing a table resets the estimate.
    """
    call_counter = count(1)
    return lambda rows: (
        checkpoint(rows)
        if next(call_counter) % _CHECKPOINTS_PER_TABLE
        else materialize(rows, "step")
    )


@dataclass(frozen=True)
class Links:
    """Directed edges, cached and partitioned by source node. Edges with a hot source key are salted."""

    edges: DataFrame
    source: tuple[str, ...]
    hot: HotKeys

    def where(self, condition: Column | str) -> "Links":
        """Return a copy containing only the edges that match ``condition``."""
        return replace(self, edges=self.edges.filter(condition))

    def follow(self, node_values: DataFrame) -> DataFrame:
        """Join each edge to its source node's values. ``node_values`` must have one row per node."""
        if not self.hot:
            return self.edges.join(node_values, list(self.source))
        replicated = node_values.withColumn("_piece", self.hot.every_piece())
        return self.edges.join(replicated, [*self.source, "_piece"]).drop("_piece")


@contextmanager
def linked(
    edges: DataFrame,
    source: Sequence[str],
    target: str,
    *,
    steps: int = 1,
    step_column: str | None = None
) -> Iterator[Links]:
    """Cache materialized edges as :class:`Links` within the context. Checkpoint any result used after it exits.

    If the loop processes the edges in ``steps`` batches, partitions are sized for one batch. If it filters on
    ``step_column``, partitions are sorted by that column so each iteration can skip the other batches.
    """
    hot_keys = find_hot_keys(edges, *source)
    with iterating(edges.sparkSession, edges.count() // max(steps, 1)):
        keys = [*source, "_piece"] if hot_keys else list(source)
        salted_edges = (
            edges.withColumn("_piece", hot_keys.piece([target])) if hot_keys else edges
        )
        cached_edges = (
            salted_edges.repartition(*keys)
            .sortWithinPartitions(*([step_column] if step_column else keys))
            .persist()
        )
        try:
            yield Links(cached_edges, tuple(source), hot_keys)
        finally:
            cached_edges.unpersist()


def symmetrize_bouts(bouts: DataFrame, *keys: str) -> DataFrame:
    """Materialize decided bouts in both directions, counting ``bouts`` and ``wins`` per wrestler, opponent and ``keys``."""
    edges = bouts.selectExpr(
        *keys,
        "stack(2, winner_id, loser_id, 1, loser_id, winner_id, 0) AS (wrestler_id, opponent_id, won)"
    )
    pair_counts = edges.groupBy(*keys, "wrestler_id", "opponent_id").agg(
        F.count("*").alias("bouts"), F.sum("won").alias("wins")
    )
    return materialize(pair_counts, "sides")
