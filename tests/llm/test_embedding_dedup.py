"""Tests for embedding deduplication against brute-force pairwise cosine similarity."""

from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest

from matside.llm import embedding_dedup
from matside.llm.embedding_dedup import (
    LshConfig,
    _find_collisions,
    _quantized_projections,
    find_similar_embedding_groups,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import groups_of, last_if_null, with_conflicting_columns

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
)


def table(spark, rows):
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    )


def brute_force_dedup(rows):
    unit_vectors = {}
    for i, (_, vector, label) in enumerate(rows):
        values = np.array([] if vector is None else vector, float)
        if label is not None and np.isfinite(values).all() and values.any():
            values /= np.abs(values).max()
            unit_vectors[i] = (label, len(values)), values / np.linalg.norm(values)
    edges = [
        (a, b)
        for (a, (key_a, u)), (b, (key_b, v)) in permutations(unit_vectors.items(), 2)
        if key_a == key_b and u @ v >= 0.93
    ]
    for i, group in enumerate(groups_of(len(rows), edges)):
        vec_id = rows[i][0]
        min_id = min((rows[member][0] for member in group), key=last_if_null)
        degree = sum(a == i for a, _ in edges)
        yield {
            "vec_id": vec_id,
            "n_links": degree,
            "component_id": min_id,
            "kept": vec_id == min_id,
        }


@pytest.mark.parametrize("cell_size", [24, 1024])
def test_matches_brute_force_on_skewed_clusters_chains_and_edge_cases(
    spark, hot_keys, cell_size
):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(30, 16))
    vectors = [centroids[i % 30] + rng.normal(0, 0.25, 16) for i in range(150)]
    vectors += [centroids[0] + rng.normal(0, 0.02, 16) for _ in range(90)] + [
        centroids[1]
    ] * 40
    rows = [(i, list(vector), i % 7 // 6) for i, vector in enumerate(vectors)]
    rows += [
        (500 - step, [np.cos(step / 3), np.sin(step / 3)], 0) for step in range(12)
    ]
    edge_cases = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
        [1e300, 1e300],
        [1e-300, 1e-300],
    ]
    rows += [(600 + i, vector, 5) for i, vector in enumerate(edge_cases * 2)]
    rows += [
        (700, [1.0, 1.0], None),
        (701, [1.0, 1.0], None),
        (None, [2.0, 2.0], 5),
        (None, None, None),
        rows[3],
    ]
    result_df = find_similar_embedding_groups(
        with_conflicting_columns(table(spark, rows)), LshConfig(cell_size=cell_size)
    )
    assert_same_rows(result_df, brute_force_dedup(rows))


def test_recall_at_threshold_and_no_matches_below_it(spark):
    rng, n_pairs = np.random.default_rng(2), 1_000
    rows = []
    for pair in range(2 * n_pairs):
        base, orthogonal = np.linalg.qr(rng.normal(size=(48, 2)))[0].T
        cosine = 0.930001 if pair < n_pairs else 0.929999
        rows += [
            (2 * pair, list(base), 0),
            (
                2 * pair + 1,
                list(cosine * base + np.sqrt(1 - cosine**2) * orthogonal),
                0,
            ),
        ]
    result_df = find_similar_embedding_groups(
        table(spark, rows), LshConfig(recall=0.95, cell_size=128)
    )
    duplicate_ids = [row.vec_id for row in result_df.filter("NOT kept").collect()]
    assert max(duplicate_ids) < 2 * n_pairs and len(duplicate_ids) >= 0.94 * n_pairs


def test_large_near_duplicate_cluster_is_counted_without_tile_comparisons(
    spark, monkeypatch
):
    def fail_if_called(*_):
        raise AssertionError("a tile was compared")

    monkeypatch.setattr(embedding_dedup, "_passing_pairs", fail_if_called)
    vectors = 1 + np.random.default_rng(4).normal(0, 1e-6, (2_000, 8))
    embeddings_df = table(
        spark, [(i, list(vector), 0) for i, vector in enumerate(vectors)]
    )
    result_df = find_similar_embedding_groups(embeddings_df, LshConfig(cell_size=100))
    assert result_df.groupBy("n_links", "component_id").count().collect() == [
        (1_999, 0, 2_000)
    ]


def test_unrelated_vectors_rarely_reach_verification():
    vectors = np.random.default_rng(3).normal(size=(600, 64))
    config = LshConfig()
    projections = np.array(
        _quantized_projections(config, pa.array(list(vectors))).to_pylist()
    )
    candidate_pairs = np.stack(
        _find_collisions(config, projections[:300], projections[300:])
    )
    expected_mask = (np.abs(projections[:300, None] - projections[300:]) <= 18).sum(
        axis=2
    ) >= config.min_collisions()
    assert (
        np.array_equal(candidate_pairs, np.nonzero(expected_mask))
        and 0 < expected_mask.mean() < 0.002
    )


@pytest.mark.parametrize("vectors", [4_000, 16_000])
def test_finds_injected_duplicates_with_bounded_shuffle(spark, monkeypatch, vectors):
    rng = np.random.default_rng(5)
    original_link_tile = embedding_dedup._link_tile
    shuffled_rows = spark.sparkContext.accumulator(0)
    embeddings = rng.normal(size=(vectors, 64))
    for i in range(0, vectors, 20):
        base, orthogonal = np.linalg.qr(embeddings[i : i + 2].T)[0].T
        embeddings[i : i + 2] = (
            base,
            0.9301 * base + np.sqrt(1 - 0.9301**2) * orthogonal,
        )
    monkeypatch.setattr(
        embedding_dedup,
        "_link_tile",
        lambda *args: shuffled_rows.add(len(args[1])) or original_link_tile(*args),
    )
    result_df = find_similar_embedding_groups(
        table(spark, [(i, embedding, 0) for i, embedding in enumerate(embeddings)])
    )
    assert sorted(row.vec_id for row in result_df.filter("NOT kept").collect()) == list(
        range(1, vectors, 20)
    )
    assert shuffled_rows.value < 2 * vectors


def test_empty_input(spark):
    assert find_similar_embedding_groups(table(spark, [])).isEmpty()
