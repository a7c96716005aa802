"""Find similar-set candidates with chosen-path trees over MinHash signatures (Christiani, Pagh and Sivertsen, 2018).

All sets start at the root of each tree. Each tree node has a few branches, and its path selects the signature positions
for each branch. Members are assigned to the child keyed by their MinHash tokens at those positions. Similar sets are
likely to share at least one path at any depth, while dissimilar sets diverge quickly. A node becomes a leaf when it is
small, or when its members are so similar that splitting it would increase the number of pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matside.llm import arrays
from matside.llm.components import find_local_components
from matside.llm.corpus import Store
from matside.llm.hashing import mix
from matside.llm.pairing import binomial_pmf, binomial_threshold
from matside.operators.skew import salted_join

SIGNATURE_LENGTH = 128

_PERMUTATIONS = (mix(np.arange(1, SIGNATURE_LENGTH + 1, dtype=np.uint64)) | 1).astype(
    np.uint32
)
_SKETCH_BITS = 64
_MAX_TOKENS_PER_BRANCH = 8


def compute_minhash_signatures(
    elements: np.ndarray, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Compute MinHash signatures (16 bits per minimum) and sketches (1 bit each) for non-empty sets of hashes."""
    hashes32 = elements.astype(np.uint32)
    tokens = np.stack(
        [
            np.minimum.reduceat(hashes32 * factor, offsets[:-1])
            for factor in _PERMUTATIONS
        ],
        axis=1,
    )
    sketch = np.packbits(tokens[:, :_SKETCH_BITS] & 1, axis=1).view(np.int64).ravel()
    return (
        arrays.to_list_array(
            tokens.astype(np.int16).ravel(), np.arange(len(offsets)) * SIGNATURE_LENGTH
        ),
        sketch,
    )


@dataclass(frozen=True)
class Forest:
    """Search parameters. A pair in a leaf is a candidate if at least ``min_agreement`` signature positions match."""

    trees: int
    branches: int
    tokens_per_branch: int
    min_agreement: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float) -> "Forest":
        """Return the forest with the fewest trees that reaches ``recall`` for pairs at ``threshold``, at any depth."""
        if not (0.3 <= threshold <= 1 and 0.5 <= recall <= 0.999_999):
            raise ValueError(
                "threshold must be from 0.3 to 1, and recall from 0.5 to 0.999999"
            )
        num_tokens = max(
            k
            for k in range(1, _MAX_TOKENS_PER_BRANCH + 1)
            if k == 1 or threshold**k >= 0.5
        )
        min_agreement = binomial_threshold(
            SIGNATURE_LENGTH, threshold, (1 - recall) / 2
        )
        # Every candidate pair shares more than one child on average, so its shared paths can survive to any depth.
        branches = 1 + math.floor((SIGNATURE_LENGTH / min_agreement) ** num_tokens)

        # For each number of matching positions, compute the extinction probability of the shared paths in one tree.
        collision_prob = np.linspace(0, 1, SIGNATURE_LENGTH + 1) ** num_tokens
        extinction_prob = np.zeros_like(collision_prob)
        for _ in range(1_000):
            extinction_prob = (
                1 - collision_prob + collision_prob * extinction_prob
            ) ** branches
        extinction_prob[:min_agreement] = 1
        agreement_pmf = binomial_pmf(SIGNATURE_LENGTH, threshold)
        trees = next(
            trees
            for trees in count(1)
            if np.dot(agreement_pmf, extinction_prob**trees) <= 1 - recall
        )
        return cls(trees, branches, num_tokens, min_agreement)

    def children(self) -> Column:
        """Return an expression that explodes a row with a ``path`` and a ``signature`` into its child paths."""

        def child_path_sql(branch: int) -> str:
            positions = (
                f"pmod(hash(path, {branch}, {k}), {SIGNATURE_LENGTH})"
                for k in range(self.tokens_per_branch)
            )
            return f"xxhash64(path, {branch}, {', '.join(f'signature[{position}]' for position in positions)})"

        return F.expr(
            f"explode(array({', '.join(map(child_path_sql, range(self.branches)))}))"
        )

    def is_dense(self) -> Column:
        """Return an aggregate over member sketches that is true if splitting would not reduce the number of pairs."""
        # Two sets agree in a bit with probability (1 + similarity) / 2.
        biases = (
            f"pow(2 * sum(getbit(sketch, {bit})) / count(*) - 1, 2)"
            for bit in range(_SKETCH_BITS)
        )
        similarity = F.expr(
            f"aggregate(array({', '.join(biases)}), 0D, (a, b) -> a + b) / {_SKETCH_BITS}"
        )
        return self.branches * F.pow(similarity, self.tokens_per_branch) >= 1


def _build_forest(
    sets: DataFrame, forest: Forest, leaf_size: int, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Build all trees together, level by level, and return the members of the small leaves and the dense leaves."""
    small_leaves, dense_leaves = [], []
    frontier = sets.withColumn(
        "path", F.explode(F.sequence(F.lit(1), F.lit(forest.trees)))
    )
    while True:
        members = frontier.select("node", forest.children().alias("path"))
        sizes = (
            members.groupBy("path").agg(F.count("*").alias("size")).filter("size > 1")
        )
        level = store(
            salted_join(members, sizes, ["path"], spread_by=["node"]), "level"
        )
        small_leaves.append(level.filter(F.col("size") <= leaf_size))
        oversized = level.filter(F.col("size") > leaf_size)
        if oversized.isEmpty():
            break
        density = (
            oversized.join(sets, "node")
            .groupBy("path")
            .agg(forest.is_dense().alias("dense"))
        )
        with_density = store(
            salted_join(oversized, density, ["path"], spread_by=["node"]), "crowded"
        )
        dense_leaves.append(with_density.filter("dense").drop("dense"))
        oversized = with_density.filter("NOT dense").drop("dense")
        if oversized.isEmpty():
            break
        frontier = oversized.join(sets, "node")
    return reduce(DataFrame.unionByName, small_leaves), reduce(
        DataFrame.unionByName, dense_leaves, oversized
    )


def _compare_leaves(
    batches: Iterator[pa.RecordBatch], *, min_agreement: int
) -> Iterator[pa.RecordBatch]:
    """Compare signatures pairwise within each leaf, and yield the connected components of the candidate pairs."""
    for batch in batches:
        members = batch["members"].flatten()
        nodes = members.field("node").to_numpy()
        tokens = arrays.flatten_values(members.field("signature")).reshape(
            -1, SIGNATURE_LENGTH
        )
        sizes = arrays.list_sizes(batch["members"])
        leaf_ends = np.repeat(np.cumsum(sizes), sizes)

        roots = rows = np.arange(len(nodes))
        for offset in range(1, sizes.max(initial=0)):
            rows = rows[rows + offset < leaf_ends[rows]]
            unmerged = rows[roots[rows] != roots[rows + offset]]
            matches = unmerged[
                np.count_nonzero(tokens[unmerged] == tokens[unmerged + offset], axis=1)
                >= min_agreement
            ]
            if len(matches):
                roots = find_local_components(
                    roots[matches], roots[matches + offset], len(nodes)
                )[roots]

        # Derive the group id from its members, so identical groups from different leaves can be deduplicated.
        group_ids = np.zeros(len(nodes), np.uint64)
        np.add.at(group_ids, roots, mix(nodes.view(np.uint64) + 1))
        group_sizes = np.bincount(roots)[roots]
        groups = pa.record_batch(
            {
                "group": group_ids[roots].view(np.int64),
                "node": nodes,
                "size": group_sizes,
            }
        )
        yield groups.filter(group_sizes > 1)


def find_candidate_groups(
    sets: DataFrame, forest: Forest, leaf_size: int, store: Store
) -> DataFrame:
    """Return overlapping groups of potentially similar sets, as rows of ``group``, ``node`` and group ``size``.

    ``sets`` is a materialized table of ``node``, ``signature`` and ``sketch``. Similar pairs share a group but are
    never enumerated, so a large cluster of near duplicates needs only a few rows per member.
    """
    small_leaves, dense_leaves = _build_forest(sets, forest, leaf_size, store)
    members = F.collect_list(F.struct("node", "signature"))
    leaves = (
        small_leaves.join(sets, "node").groupBy("path").agg(members.alias("members"))
    )
    compare = partial(_compare_leaves, min_agreement=forest.min_agreement)
    groups = leaves.mapInArrow(compare, "group long, node long, size long").distinct()
    return groups.unionByName(dense_leaves.withColumnRenamed("path", "group"))
