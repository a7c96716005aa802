"""Cluster near duplicates by finding the connected components of their similarity graph."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matside.llm.corpus import Store
from matside.llm.hashing import mix
from matside.operators.skew import salted_join

# The number of edges that a task contracts at a time.
EDGES_PER_BLOCK = 250_000


def find_local_components(
    left: np.ndarray, right: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each node in ``0 .. num_nodes - 1`` with the smallest node in its connected component."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots


def _build_star_edges(edges: list[pa.RecordBatch], seed: int) -> pa.RecordBatch:
    """Map each node in ``edges`` to its ``root``: the node in its component with the smallest hash (``rank``)."""
    endpoints = np.concatenate(
        [batch[side].to_numpy() for side in (0, 1) for batch in edges]
    )
    ranks, first_idx, inverse_idx = np.unique(
        mix((endpoints + seed).view(np.uint64)).view(np.int64), True, True
    )
    roots = find_local_components(*np.split(inverse_idx, 2), len(ranks))
    return pa.record_batch(
        {
            "node": endpoints[first_idx],
            "root": endpoints[first_idx[roots]],
            "rank": ranks[roots],
        }
    )


def _contract_edges(
    batches: Iterator[pa.RecordBatch], *, seed: int, links_per_block: int
) -> Iterator[pa.RecordBatch]:
    block: list[pa.RecordBatch] = []
    for batch in batches:
        block.append(batch)
        if sum(map(len, block)) >= links_per_block:
            yield _build_star_edges(block, seed)
            block = []
    if block:
        yield _build_star_edges(block, seed)


def _propagate_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace each row's ``root`` with that node's own root, if it has one."""
    parent_roots = roots.selectExpr("node AS root", "root AS above")
    joined = salted_join(df, parent_roots, ["root"], "left", spread_by=["node"])
    return joined.withColumn("root", F.coalesce("above", "root")).drop("above")


def find_connected_components(
    edges: DataFrame, store: Store, links_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Label each ``node`` in an edge list of two bigint columns with the ``root`` of its connected component.

    Each block of edges is contracted to stars around random roots. Roots that share a node are connected, and this
    smaller edge list is contracted in turn, so even a long chain takes a logarithmic number of levels. A high-degree
    node has one row per block. Every level is materialized.
    """
    levels: list[DataFrame] = []
    edges = store(edges.toDF("node", "root").filter("node != root"), "links")
    while num_edges := edges.count():
        contract = partial(
            _contract_edges, seed=len(levels), links_per_block=links_per_block
        )
        stars = edges.coalesce(1 + num_edges // links_per_block).mapInArrow(
            contract, "node long, root long, rank long"
        )
        rank_window = Window.partitionBy("node").orderBy("rank")
        window_columns = {
            "chosen": F.first("root").over(rank_window),
            "place": F.row_number().over(rank_window),
        }
        stars = store(stars.withColumns(window_columns), "stars")
        levels.append(stars.filter("place = 1").select("node", "root"))
        cross_edges = stars.filter("root != chosen").selectExpr(
            "root AS node", "chosen AS root"
        )
        edges = (
            cross_edges
            if cross_edges.isEmpty()
            else store(cross_edges.distinct(), "links")
        )

    roots = levels.pop() if levels else edges
    for level in reversed(levels):
        roots = store(_propagate_roots(level, roots), "roots")
    return roots.select("node", "root")


def with_component_min(
    nodes: DataFrame, edges: DataFrame, column: str, store: Store
) -> DataFrame:
    """Add ``least``, the minimum of ``column`` in each connected component, to a table with one row per ``node``."""
    components = store(
        find_connected_components(edges, store).join(
            nodes.select("node", column), "node"
        ),
        "linked",
    )
    min_by_root = components.groupBy("root").agg(F.min(column).alias("least"))
    min_by_node = salted_join(
        components, min_by_root, ["root"], spread_by=["node"]
    ).select("node", "least")
    return nodes.join(min_by_node, "node", "left").withColumn(
        "least", F.coalesce("least", column)
    )
