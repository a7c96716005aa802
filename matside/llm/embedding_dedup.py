"""Group near-duplicate embeddings by cosine similarity, using collision-counting locality-sensitive hashing (LSH).

Similar vectors have similar random projections. Each projection is sorted, and a vector *collides* with those inside a
window centred on its own value (Huang et al., 2015). Only pairs with enough collisions become candidates, which are
verified by exact cosine similarity. The required count is derived from the binomial distribution, given the threshold
and the target recall. Counting needs one byte per projection, so full vectors are fetched only for candidate pairs.

A window contains a fixed fraction of the vectors, so counting over a whole label would be quadratic. Large labels are
therefore partitioned several times by random hyperplanes into cells of roughly constant size, and a pair is counted in
the first partitioning that puts both vectors in the same cell. Oversized cells are split into tiles. In those cells,
vectors within half the threshold angle of one anchor form a clique by the triangle inequality, so large groups of
near-duplicates are counted without enumerating their pairs.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matside.llm import arrays
from matside.llm.components import find_local_components, with_component_min
from matside.llm.corpus import (
    NULL_ID_SENTINEL,
    Store,
    coalesce_id,
    size_store_for_rows,
    workspace,
)
from matside.llm.pairing import (
    TILE_KEY,
    join_anchor_values,
    binomial_threshold,
    choose_anchors,
    unsettled_tiles,
    with_centrality,
)
from matside.operators.skew import salted_join
from matside.sources.scratch import materialize

# Window half-width, in standard deviations of the projected distance between two vectors at the threshold.
_WINDOW_RADIUS = 1.5
# Quantization steps per unit of a projection. Rounding and clipping can only add collisions.
_STEPS = 32
_VERIFIED_VALUES = 2**19
_QUERIES_AT_ONCE = 64

# Columns of the 128-bit digest that identifies a vector within its label.
_DIGEST = ["digest_1", "digest_2"]


@dataclass(frozen=True)
class LshConfig:
    """LSH parameters for linking vectors with a cosine similarity of at least ``threshold``.

    A pair exactly at the threshold is found with probability ``recall``, and more similar pairs with higher
    probability. The false-negative budget is split evenly between cell partitioning and collision counting. Cells and
    blocks hold about ``cell_size`` vectors.
    """

    threshold: float = 0.93
    recall: float = 0.9999
    projections: int = 40
    cell_size: int = 256
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold < 1
            and 0 < self.recall < 1
            and 0 < self.projections < 256
        ):
            raise ValueError(
                "threshold and recall must be between 0 and 1, and projections from 1 to 255"
            )

    def min_collisions(self) -> int:
        """Return the number of collisions a pair needs to become a candidate."""
        collision_prob = math.erf(_WINDOW_RADIUS / math.sqrt(2))
        return binomial_threshold(
            self.projections, collision_prob, (1 - self.recall) / 2
        )

    def partitionings(self, num_planes: int) -> int:
        """Return how many partitionings by ``num_planes`` hyperplanes are needed for a similar pair to share a cell."""
        same_cell_prob = (1 - math.acos(self.threshold) / math.pi) ** num_planes
        return (
            math.ceil(math.log((1 - self.recall) / 2) / math.log1p(-same_cell_prob))
            if num_planes
            else 1
        )

    def project(
        self, vectors: np.ndarray, num_directions: int, purpose: int
    ) -> np.ndarray:
        """Project vectors onto random Gaussian directions, seeded so that every task uses the same ones."""
        return vectors @ np.random.default_rng([self.seed, purpose]).standard_normal(
            (vectors.shape[1], num_directions)
        )


def _l2_normalize(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = (
        arrays.flatten_values(embeddings)
        .astype(np.float64)
        .reshape(len(embeddings), -1)
    )
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _assign_cells(
    search: LshConfig, embeddings: pa.Array, plane_counts: pa.Array
) -> pa.Array:
    """Return each vector's cell id in every partitioning of its label."""
    shapes, shape_ids = np.unique(
        [arrays.list_sizes(embeddings), plane_counts.to_numpy()],
        axis=1,
        return_inverse=True,
    )
    cells = []
    for shape_id, num_planes in enumerate(shapes[1].tolist()):
        vectors = _l2_normalize(embeddings.filter(shape_ids == shape_id))
        rounds = search.partitionings(num_planes)
        signs = (
            search.project(vectors, rounds * num_planes, purpose=0).reshape(
                len(vectors), rounds, num_planes
            )
            > 0
        )
        cells.append(
            arrays.to_list_array(
                (signs @ 2 ** np.arange(num_planes)).ravel(),
                np.arange(len(vectors) + 1) * rounds,
            )
        )
    return pa.concat_arrays(cells).take(
        np.argsort(np.argsort(shape_ids, kind="stable"))
    )


def _quantized_projections(search: LshConfig, embeddings: pa.Array) -> pa.Array:
    """Return each vector's random projections, quantized to one byte each."""
    dims = arrays.list_sizes(embeddings)
    quantized = np.empty((len(embeddings), search.projections), np.int8)
    for dim in np.unique(dims):
        projections = search.project(
            _l2_normalize(embeddings.filter(dims == dim)), search.projections, purpose=1
        )
        quantized[dims == dim] = np.clip(np.floor(projections * _STEPS), -128, 127)
    return arrays.to_list_array(
        quantized.ravel(), np.arange(len(quantized) + 1) * search.projections
    )


def _find_collisions(
    search: LshConfig, queries: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Given two matrices of projections, return the row indices of the query-target pairs with enough collisions."""
    radius = math.ceil(_STEPS * _WINDOW_RADIUS * math.sqrt(2 - 2 * search.threshold))
    min_count = search.min_collisions()
    # Offset each projection into its own value range so that all of them can share one sorted array.
    centres, values = (
        (side + 1_024 * np.arange(search.projections)).ravel()
        for side in (queries, targets)
    )
    order = np.argsort(values)
    start, end = np.searchsorted(
        values[order], [centres - radius, centres + radius + 1]
    )
    query_idx, target_idx = (
        np.int32(indices // search.projections)
        for indices in (np.arange(len(centres)), order)
    )
    pair_ids = np.sort(
        np.repeat(query_idx * len(targets), end - start)
        + target_idx[arrays.concat_ranges(start, end - start)]
    )
    shifted_ids = pair_ids[max(min_count - 1, 0) :]
    return np.divmod(
        np.unique(shifted_ids[shifted_ids == pair_ids[: len(shifted_ids)]]),
        len(targets),
    )


def _passing_pairs(search: LshConfig, tile: pa.Table) -> np.ndarray:
    """Return the row indices of a tile's candidate pairs, excluding those counted by a clique or an earlier cell."""
    block, low, high = (tile[name].to_numpy() for name in ("block", "low", "high"))
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)
    is_diagonal = low[0] == high[0]
    projections, cells = (
        arrays.flatten_values(tile[name]).reshape(len(tile), -1)
        for name in ("places", "earlier_cells")
    )
    dedup_keys = np.column_stack([tile["label"].to_numpy(), cells])
    pairs = [np.empty((2, 0), np.int64)]
    for start in range(0, len(left) if len(right) else 0, _QUERIES_AT_ONCE):
        queries = left[start : start + _QUERIES_AT_ONCE]
        targets = right[start if is_diagonal else 0 :]
        src, dst = map(
            np.take,
            (queries, targets),
            _find_collisions(search, projections[queries], projections[targets]),
        )
        is_new = (dedup_keys[src] != dedup_keys[dst]).all(axis=1) & (
            (src < dst) | ~is_diagonal
        )
        pairs.append(np.stack([src[is_new], dst[is_new]]))
    return np.concatenate(pairs, axis=1)


def _link_tile(search: LshConfig, tile: pa.Table) -> pa.Table:
    """Verify a tile's candidate pairs and return each linked node's spanning-forest root and count of linked rows."""
    pairs = _passing_pairs(search, tile)
    vectors = _l2_normalize(tile["embedding"])
    chunks = np.array_split(
        pairs, 1 + pairs.shape[1] * vectors.shape[1] // _VERIFIED_VALUES, axis=1
    )
    cosines = np.concatenate(
        [np.einsum("ij,ij->i", vectors[src], vectors[dst]) for src, dst in chunks]
    )
    edges = pairs[:, cosines >= search.threshold]

    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    degrees = np.bincount(edges.ravel(), copies[edges[::-1].ravel()], len(tile)).astype(
        np.int64
    )
    roots = nodes[find_local_components(*edges, len(tile))]
    return pa.table({"node": nodes, "root": roots, "partners": degrees}).filter(
        degrees > 0
    )


def _with_cells(nodes: DataFrame, search: LshConfig) -> DataFrame:
    @F.arrow_udf("array<long>")
    def cells_udf(embeddings: pa.Array, plane_counts: pa.Array) -> pa.Array:
        return _assign_cells(search, embeddings, plane_counts)

    @F.arrow_udf("array<byte>")
    def projections_udf(embeddings: pa.Array) -> pa.Array:
        return _quantized_projections(search, embeddings)

    spaces = nodes.groupBy("space").agg(
        F.expr(f"greatest(0, ceil(log2(count(*) / {search.cell_size}))) AS cuts")
    )
    with_plane_counts = salted_join(nodes, spaces, ["space"], spread_by=["node"])
    lsh_columns = cells_udf("embedding", "cuts").alias("cells"), projections_udf(
        "embedding"
    ).alias("places")
    return with_plane_counts.select("node", "space", *lsh_columns)


def _explode_cells(node_cells: DataFrame, *columns: str) -> DataFrame:
    """Explode to one row per node and cell, with the cell key in ``group``."""
    exploded = node_cells.select("*", F.posexplode("cells").alias("turn", "cell"))
    return exploded.selectExpr("node", "struct(space, turn, cell) AS group", *columns)


def _find_anchor_cliques(
    nodes: DataFrame, node_cells: DataFrame, search: LshConfig, store: Store
) -> DataFrame:
    """Find the nodes in oversized cells that are close to their anchor.

    Returns each ``node`` with its anchor as ``label`` and the row count of the rest of its clique as ``partners``.
    """
    members = _explode_cells(node_cells)
    sizes = members.groupBy("group").agg(F.count("*").alias("size"))
    oversized = store(
        sizes.filter(F.col("size") > 2 * search.cell_size), "crowded-cells"
    )
    if oversized.isEmpty():
        return nodes.selectExpr("node", "node AS label", "0L AS partners").limit(0)
    groups = store(
        with_centrality(salted_join(members, oversized, ["group"], spread_by=["node"])),
        "crowded",
    )
    pairs = join_anchor_values(choose_anchors(groups, store), nodes, "embedding")

    dot = "aggregate(zip_with({}, {}, (x, y) -> double(x) * y), 0D, (total, term) -> total + term)".format
    norms = [F.sqrt(F.expr(dot(side, side))) for side in ("own", "theirs")]
    # Leave extreme norms and borderline angles to tile verification, so rounding errors cannot create a false link.
    is_close = (
        F.expr(dot("own", "theirs"))
        >= (math.sqrt((1 + search.threshold) / 2) + 1e-9) * norms[0] * norms[1]
    )
    is_close &= norms[0].between(1e-100, 1e100) & norms[1].between(1e-100, 1e100)
    labelled = store(
        pairs.filter(is_close)
        .join(nodes, "node")
        .selectExpr("node", "anchor AS label", "copies"),
        "cliques",
    )
    sizes = labelled.groupBy("label").agg(F.sum("copies").alias("size"))
    with_sizes = salted_join(labelled, sizes, ["label"], spread_by=["node"])
    return with_sizes.selectExpr("node", "label", "size - copies AS partners")


def _find_similarity_edges(
    nodes: DataFrame, search: LshConfig, store: Store
) -> DataFrame:
    """Return edges from a ``node`` to a connected ``root``, with a partial count of linked rows in ``partners``."""
    node_cells = store(_with_cells(nodes, search), "cells")
    cliques = _find_anchor_cliques(nodes, node_cells, search, store)
    # Give each node outside a clique a unique label that cannot collide with a clique label.
    columns = (
        "coalesce(label, ~node) AS label",
        "1L AS load",
        "slice(cells, 1, turn) AS earlier_cells",
    )
    members = materialize(
        _explode_cells(node_cells.join(cliques, "node", "left"), *columns, "places"),
        "members",
    )
    tiles = unsettled_tiles(members, search.cell_size, store)

    def select_candidate_rows(tile: pa.Table) -> pa.Table:
        return tile.take(np.unique(_passing_pairs(search, tile)))

    # Shuffle only the candidate rows and recompute their pairs later, since a cluster has far more pairs than rows.
    tiles = tiles.groupBy(*TILE_KEY).applyInArrow(select_candidate_rows, tiles.schema)
    tiles = tiles.join(nodes.select("node", "copies", "embedding"), "node")
    schema = "node long, root long, partners long"
    edges = tiles.groupBy(*TILE_KEY).applyInArrow(
        lambda tile: _link_tile(search, tile), schema
    )
    return store(edges.union(cliques), "found")


def find_similar_embedding_groups(
    embeddings: DataFrame, search: LshConfig = LshConfig()
) -> DataFrame:
    """Group embeddings that have the same label and dimension and a high cosine similarity.

    Expects ``vec_id``, ``embedding`` and ``label`` columns. For every input row, returns ``vec_id``, ``n_links`` (the
    number of other rows directly linked to it), ``component_id`` (the smallest id in its connected component) and
    ``kept`` (whether that id is its own).

    A row has no links if its label is null, or if its vector is null, empty, all zeros or contains a null or non-finite
    value. Identical vectors, including duplicate rows, are linked to each other. Null ids sort last. Other columns are
    ignored, and empty input returns no rows.
    """
    is_valid = F.expr(
        "label IS NOT NULL AND exists(embedding, x -> x != 0) AND forall(embedding, x -> abs(x) < double('Infinity'))"
    )
    digest = [
        F.when(is_valid, F.xxhash64(F.lit(name), "label", "embedding")).alias(name)
        for name in _DIGEST
    ]
    space = F.struct("label", F.size("embedding").alias("dimensions")).alias("space")
    rows = embeddings.select(
        coalesce_id("vec_id").alias("id"), *digest, space, "embedding"
    )

    with workspace(embeddings.sparkSession) as store_result:
        count = embeddings.count()
        store, store_result = size_store_for_rows(
            materialize, count
        ), size_store_for_rows(store_result, count)
        distinct = rows.dropna(subset=_DIGEST).groupBy(*_DIGEST, "space", "embedding")
        distinct = distinct.agg(
            F.min("id").alias("first_id"), F.count("*").alias("copies")
        )
        # Sort so that node ids are deterministic across task retries.
        with_node_ids = distinct.sortWithinPartitions(*_DIGEST).withColumn(
            "node", F.monotonically_increasing_id()
        )
        nodes = store(with_node_ids, "vectors")

        edges = _find_similarity_edges(nodes, search, store)
        degrees = edges.groupBy("node").agg(F.sum("partners").alias("partners"))
        groups = with_component_min(
            nodes, edges.select("node", "root"), "first_id", store
        )
        groups = groups.join(degrees, "node", "left")

        result = salted_join(
            rows.select("id", *_DIGEST), groups, _DIGEST, "left", spread_by=["id"]
        ).selectExpr(
            f"nullif(id, {NULL_ID_SENTINEL}) AS vec_id",
            "coalesce(partners, 0) + coalesce(copies - 1, 0) AS n_links",
            f"nullif(coalesce(least, id), {NULL_ID_SENTINEL}) AS component_id",
            "coalesce(least, id) = id AS kept",
        )
        return store_result(result, "similar-vectors")
