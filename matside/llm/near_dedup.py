"""Find near-duplicate documents by the Jaccard similarity of their word shingle sets.

1. Documents with identical sets are deduplicated into one *node* with a MinHash signature.
2. Chosen-path trees assign potentially similar nodes to candidate groups.
3. Edges are verified on the full sets. Each candidate is first compared with one *anchor*, the most central node in
   its groups, which resolves pairs and dense clusters with one comparison per member. Nodes not yet connected are
   then compared with the rest of their groups, in tiles of bounded size. A prefix filter first prunes groups that
   would need many tiles.
4. The connected components of the verified edges are the near-duplicate groups.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matside.llm import arrays
from matside.llm.chosen_path import (
    Forest,
    find_candidate_groups,
    compute_minhash_signatures,
)
from matside.llm.components import find_local_components, with_component_min
from matside.llm.corpus import (
    NULL_ID_SENTINEL,
    ROW_KEY,
    Store,
    select_with_row_key,
    size_store_for_rows,
    workspace,
)
from matside.llm.hashing import mix, split_words, window_hashes
from matside.llm.pairing import (
    TILE_KEY,
    join_anchor_values,
    choose_anchors,
    split_tile,
    unsettled_tiles,
    with_centrality,
)
from matside.llm.prefix_filter import DISJOINT, prefix_filter_large_groups
from matside.operators.skew import find_hot_keys, salted_join, get_top_rows
from matside.sources.scratch import materialize

# Approximate number of shingles per tile block. Each set counts as at least _LEAST_LOAD shingles.
BLOCK_SHINGLES = 2**19
_LEAST_LOAD = 512

_MATRIX_CELLS = 2**22

# Approximate size of a row with a signature, relative to a narrow row.
_SIGNATURE_WEIGHT = 4

# Columns of the 128-bit digest that identifies a shingle set.
_DIGEST = ["digest_1", "digest_2"]
_SKETCHES = """id long, text_hash long, n_shingles long, digest_1 long, digest_2 long,
    signature array<short>, sketch long"""


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings. Two documents match if their Jaccard similarity is at least ``threshold``.

    A shingle set holds the distinct windows of ``shingle_words`` ASCII-lowercased words. A shorter text is one shingle,
    and a text without words has an empty set, which never matches. A pair exactly at the threshold is found with
    probability ``recall``, and more similar pairs with higher probability. Tree nodes up to ``leaf_size`` are compared
    exhaustively.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    leaf_size: int = 256

    def reached(
        self, overlap: Column | np.ndarray, size_sum: Column | np.ndarray
    ) -> Column | np.ndarray:
        """Check the Jaccard threshold in integer arithmetic, given the intersection size and the sum of set sizes."""
        ratio = Fraction(self.threshold).limit_denominator(10_000)
        return (
            overlap * (ratio.denominator + ratio.numerator)
            >= size_sum * ratio.numerator
        )


def _shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text and their offsets."""
    words = split_words(pc.ascii_lower(texts))
    widths = np.clip(words.counts(), 1, width)
    sizes = words.counts() - widths + 1
    shingles = window_hashes(
        words.hashes(),
        arrays.concat_ranges(words.offsets[:-1], sizes),
        np.repeat(widths, sizes),
    )
    offsets = arrays.sizes_to_offsets(sizes)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return shingles[unique_indices], np.searchsorted(unique_indices, offsets)


def _sketch_batches(
    batches: Iterator[pa.RecordBatch], *, width: int
) -> Iterator[pa.RecordBatch]:
    for block in arrays.iter_text_blocks(batches, arrays.MIB // 2):
        shingles, offsets = _shingle_sets(block["text"], width)
        sizes = np.diff(offsets)
        digest = [
            arrays.segment_sums(values, offsets).view(np.int64)
            for values in (shingles, mix(shingles))
        ]
        indices = pa.array(np.cumsum(sizes > 0) - 1, mask=sizes == 0)
        minhash = [
            pa.array(column).take(indices)
            for column in compute_minhash_signatures(shingles, np.unique(offsets))
        ]
        columns = [*block.select(ROW_KEY).columns, sizes, *digest, *minhash]
        yield pa.record_batch(
            columns, [*ROW_KEY, "n_shingles", *_DIGEST, "signature", "sketch"]
        )


def _shingle_batches(
    batches: Iterator[pa.RecordBatch], *, width: int
) -> Iterator[pa.RecordBatch]:
    for block in arrays.iter_text_blocks(batches):
        shingles, offsets = _shingle_sets(block["text"], width)
        yield pa.record_batch(
            {
                "node": block["node"],
                "shingles": arrays.to_list_array(shingles.view(np.int64), offsets),
            }
        )


def _deduplicate_by_row_key(
    rows: DataFrame, tiebreaker: Column | str = "id"
) -> DataFrame:
    """Keep one row per ``ROW_KEY``. Duplicates are also dropped map-side, before the shuffle."""
    return get_top_rows(rows, ROW_KEY, [tiebreaker], 1, "copy").drop("copy")


def _assign_anchor_labels(
    anchors: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Set each candidate ``node``'s ``label`` to its anchor if the pair meets the threshold, otherwise to itself."""
    node_size, anchor_size = (F.size(name).cast("long") for name in ("own", "theirs"))
    overlap = F.size(F.array_intersect("own", "theirs")).cast("long")
    label = F.when(
        config.reached(overlap, node_size + anchor_size), F.col("anchor")
    ).otherwise(F.col("node"))
    load = F.greatest(node_size, F.lit(_LEAST_LOAD))
    return join_anchor_values(anchors, shingle_sets, "shingles").select(
        "node", label.alias("label"), load.alias("load")
    )


def _link_tile(config: SimilarityConfig, tile: pa.Table) -> pa.Table:
    """Intersect a tile's full shingle sets by matrix multiplication and return a spanning forest of the matches."""
    left, right, pair_mask = split_tile(tile)
    sizes = arrays.list_sizes(tile["shingles"]).astype(np.int64)
    shingles = arrays.flatten_values(tile["shingles"])
    order = np.argsort(shingles)
    doc_freqs = np.diff(arrays.run_offsets(shingles[order]))
    rows = arrays.owners(sizes)[order[np.repeat(doc_freqs > 1, doc_freqs)]]
    columns = arrays.owners(doc_freqs[doc_freqs > 1])

    overlap = np.zeros(pair_mask.shape, np.int64)
    chunk_width = max(1, _MATRIX_CELLS // len(sizes))
    for start, stop in pairwise(arrays.run_offsets(columns // chunk_width)):
        incidence = np.zeros(
            (len(sizes), columns[stop - 1] % chunk_width + 1), np.float32
        )
        incidence[rows[start:stop], columns[start:stop] % chunk_width] = 1
        overlap += (incidence[left] @ incidence[right].T).astype(np.int64)

    left_matches, right_matches = np.nonzero(
        pair_mask & config.reached(overlap, sizes[left, None] + sizes[right])
    )
    labels, inverse = np.unique(tile["label"].to_numpy(), return_inverse=True)
    roots = labels[
        find_local_components(
            inverse[left[left_matches]], inverse[right[right_matches]], len(labels)
        )
    ]
    return pa.table({"node": labels, "label": roots}).filter(labels != roots)


def _find_verified_edges(
    docs: DataFrame, nodes: DataFrame, config: SimilarityConfig, store: Store
) -> DataFrame:
    forest = Forest.for_recall(config.threshold, config.recall)
    groups = store(
        with_centrality(find_candidate_groups(nodes, forest, config.leaf_size, store)),
        "groups",
    )

    candidates = store(
        nodes.join(groups, "node", "left_semi").select("node", "first.*"), "candidates"
    )
    texts = (
        _deduplicate_by_row_key(select_with_row_key(docs, "text"))
        .join(candidates, ROW_KEY)
        .select("node", "text")
    )
    shingle_fn = partial(_shingle_batches, width=config.shingle_words)
    shingle_sets = store(
        texts.mapInArrow(shingle_fn, "node long, shingles array<long>"), "sets"
    )

    labels = store(
        _assign_anchor_labels(choose_anchors(groups, store), shingle_sets, config),
        "labels",
    )
    members = groups.drop("centrality").join(labels, "node")
    hot_keys = find_hot_keys(groups, "group")
    members = prefix_filter_large_groups(
        members,
        shingle_sets,
        config.reached,
        BLOCK_SHINGLES,
        config.leaf_size,
        store,
        hot_keys,
    )
    members = unsettled_tiles(members, BLOCK_SHINGLES, store, hot_keys)
    tiles = (
        members.withColumn("label", F.expr(f"if(label = {DISJOINT}, node, label)"))
        .join(shingle_sets, "node")
        .groupBy(*TILE_KEY)
    )
    label_edges = tiles.applyInArrow(
        lambda tile: _link_tile(config, tile), "node long, label long"
    )
    return labels.drop("load").union(label_edges)


def _assign_components(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each input row's ``ROW_KEY``, ``n_shingles`` and ``least``, the minimum key in its component."""
    if config.shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    with workspace(docs.sparkSession) as store_result:
        sketch_fn = partial(_sketch_batches, width=config.shingle_words)
        sketches = materialize(
            select_with_row_key(docs, "text").mapInArrow(sketch_fn, _SKETCHES),
            "sketches",
        )
        num_rows = sketches.count()
        store, store_result = size_store_for_rows(
            materialize, num_rows
        ), size_store_for_rows(store_result, num_rows)
        distinct_sets = get_top_rows(
            sketches.filter("n_shingles > 0"), _DIGEST, ROW_KEY, 1, "copy"
        )
        row_key = F.struct(*ROW_KEY)
        node_columns = {"node": F.monotonically_increasing_id(), "first": row_key}
        nodes = distinct_sets.withColumns(node_columns).drop(
            *ROW_KEY, "copy", "n_shingles"
        )
        nodes = size_store_for_rows(materialize, _SIGNATURE_WEIGHT * num_rows)(
            nodes, "nodes"
        )

        components = with_component_min(
            nodes, _find_verified_edges(docs, nodes, config, store), "first", store
        )
        members = salted_join(
            sketches,
            components.select(*_DIGEST, "least"),
            _DIGEST,
            "left",
            spread_by=ROW_KEY,
        )
        return store_result(
            members.select(
                *ROW_KEY, "n_shingles", F.coalesce("least", row_key).alias("least")
            ),
            "near-copies",
        )


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every input row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if that is the row's own
    id. Null ids sort last. Duplicate rows get the same result, other columns are ignored, and empty input returns no
    rows. For very long texts, a task needs about 15 bytes of memory per input byte.
    """
    return _assign_components(docs, config).selectExpr(
        f"nullif(id, {NULL_ID_SENTINEL}) AS doc_id",
        "n_shingles",
        f"nullif(least.id, {NULL_ID_SENTINEL}) AS component_id",
        "id = least.id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one unmodified row with the smallest id per group, even if ids or entire rows are duplicated.

    Texts without words belong to no group, so each one is kept once per id.
    """
    retained_keys = (
        _assign_components(docs, config)
        .filter(F.struct(*ROW_KEY) == F.col("least"))
        .select(*ROW_KEY)
        .distinct()
    )
    unique_rows = _deduplicate_by_row_key(
        select_with_row_key(docs, F.struct("*").alias("row")),
        F.to_json(F.col("row").dropFields("text")),
    )
    return unique_rows.join(retained_keys, ROW_KEY, "left_semi").select("row.*")
