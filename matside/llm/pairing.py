"""Shared helpers for similarity joins: thresholds for a target recall, and skew handling for large candidate groups.

A large cluster of near-duplicates inflates every group it falls into. Comparing each member with one central *anchor*
assigns most of them the same *label*, and pairs with equal labels need no further comparison. The remaining pairs are
partitioned into *tiles* (pairs of blocks).
"""

import math
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matside.llm.corpus import Store
from matside.operators.skew import HotKeys, find_hot_keys, salted_join

# A tile is a pair of blocks within one group.
TILE_KEY = ["group", "low", "high"]


def binomial_pmf(trials: int, p: float) -> Sequence[float]:
    """Return the probabilities of 0 to ``trials`` successes, given the success probability ``p``."""
    return [
        math.comb(trials, k) * p**k * (1 - p) ** (trials - k) for k in range(trials + 1)
    ]


def binomial_threshold(trials: int, p: float, miss_rate: float) -> int:
    """Return the largest success count that is reached with probability at least ``1 - miss_rate``."""
    return sum(cdf <= miss_rate for cdf in accumulate(binomial_pmf(trials, p)[:-1]))


def with_centrality(groups: DataFrame) -> DataFrame:
    """Return each ``group`` and ``node`` with its ``centrality``, the total ``size`` of all the node's groups."""
    return groups.select(
        "group",
        "node",
        F.sum("size").over(Window.partitionBy("node")).alias("centrality"),
    )


def choose_anchors(groups: DataFrame, store: Store) -> DataFrame:
    """Select each node's ``anchor``, the most central node in any of its groups.

    ``groups`` must be a materialised result of :func:`with_centrality`.
    """
    centres = groups.groupBy("group").agg(
        F.max(F.struct("centrality", "node")).alias("centre")
    )
    candidates = salted_join(
        groups, store(centres, "centres"), ["group"], spread_by=["node"]
    )
    return store(
        candidates.groupBy("node").agg(F.max("centre")["node"].alias("anchor")),
        "anchors",
    )


def join_anchor_values(anchors: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    """Join a column of ``nodes`` to the result of :func:`choose_anchors`, as ``own`` (node) and ``theirs`` (anchor)."""
    node_df, anchor_df = (
        nodes.select("node", column).toDF(*cols)
        for cols in (("node", "own"), ("anchor", "theirs"))
    )
    hot_keys = find_hot_keys(anchors, "anchor")
    return salted_join(
        anchors.join(node_df, "node"),
        anchor_df,
        ["anchor"],
        spread_by=["node"],
        hot=hot_keys,
    )


def unsettled_tiles(
    members: DataFrame, block_load: int, store: Store, hot: HotKeys | None = None
) -> DataFrame:
    """Replicate members into tiles so that any two members of a group with different labels share a tile.

    ``members`` has the columns ``group``, ``node``, ``label`` and ``load``. Each group is hash-partitioned into blocks
    of about ``block_load``, and a small group is a single tile. A dominant label that fills a block gets dedicated
    blocks, which are not paired with each other. If few other members must be compared with them, these blocks are up
    to eight times smaller, which improves parallelism at little cost. No pair of members is compared in two tiles.
    """
    main_load = f"if(max(load) >= {block_load}, max(load), 0)"
    main_block_load = (
        f"least(greatest(sum(load) - max(load), {block_load} / 8), {block_load})"
    )
    layout = (
        members.groupBy("group", "label")
        .agg(F.sum("load").alias("load"))
        .groupBy("group")
        .agg(
            F.expr("count(*) AS labels"),
            F.expr("max(struct(load, label)).label AS main_label"),
            F.expr(f"bigint(round({main_load} / {main_block_load})) AS main_blocks"),
            F.expr(
                f"greatest(1, bigint(round((sum(load) - {main_load}) / {block_load}))) AS open_blocks"
            ),
        )
        .filter("labels > 1")
    )
    is_main = "label = main_label AND main_blocks > 0"
    node_hash = "xxhash64(node)"
    paired = salted_join(
        members, store(layout, "layout"), ["group"], spread_by=["node"], hot=hot
    ).selectExpr(
        *members.columns,
        f"if({is_main}, open_blocks + pmod({node_hash}, main_blocks), pmod({node_hash}, open_blocks)) AS block",
        f"explode(sequence(0, open_blocks + if({is_main}, 0, main_blocks) - 1)) AS other",
    )
    return paired.withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    ).drop("other")


def split_tile(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of a tile's two blocks, and a boolean mask that selects each of its pairs exactly once."""
    block, low, high = (tile[name].to_numpy() for name in ("block", "low", "high"))
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)
    return left, right, (left[:, None] < right) | (low[0] != high[0])
