"""Tests for near-duplicate detection against brute-force pairwise Jaccard similarity."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from matside.llm import near_dedup
from matside.llm.components import find_connected_components
from matside.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from matside.sources.scratch import materialize
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_corpus_df,
    replace_random_words,
    groups_of,
    last_if_null,
    split_lowercase_words,
    random_text,
    with_conflicting_columns,
)


def brute_force_dedup(documents, width):
    shingle_sets = [
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width, 0) + 1)
            if words
        }
        for words in (split_lowercase_words(text) for _, text in documents)
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b)) and 100 * overlap >= 80 * (len(a) + len(b) - overlap)
    ]
    for (doc_id, _), shingles, group in zip(
        documents, shingle_sets, groups_of(len(documents), edges)
    ):
        min_id = min((documents[member][0] for member in group), key=last_if_null)
        yield {
            "doc_id": doc_id,
            "n_shingles": len(shingles),
            "component_id": min_id,
            "kept": doc_id == min_id,
        }


@pytest.mark.parametrize("width, leaf_size", [(2, 8), (5, 256)])
def test_matches_brute_force_on_clusters_chains_boilerplate_and_edge_cases(
    spark, hot_keys, monkeypatch, width, leaf_size
):
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 12_000)
    rng = random.Random(width)
    original = random_text(rng, 150)
    footer = random_text(rng, 40)
    long_text = random_text(rng, 100_000, 10**9)
    texts = [
        replace_random_words(rng, original, rng.randrange(24 // width))
        for _ in range(120)
    ] + [original.upper()] * 30
    texts += [f"{random_text(rng, 15)} {footer}" for _ in range(80)] + [
        long_text,
        replace_random_words(rng, long_text, 500),
    ]
    texts.append(random_text(rng, 200))
    for _ in range(40):
        texts.append(replace_random_words(rng, texts[-1], 16 // width))
    rng.shuffle(texts)
    documents = [
        *enumerate(texts),
        *EDGE_CASE_DOCUMENTS,
        (None, original),
        (9100, "ONE\n"),
        (9101, ""),
    ]
    docs_df = with_conflicting_columns(make_corpus_df(spark, documents))
    result_df = find_near_duplicate_groups(
        docs_df, SimilarityConfig(width, leaf_size=leaf_size)
    )
    assert_same_rows(result_df, brute_force_dedup(documents, width))


def test_recall_at_threshold_and_no_matches_below_it(spark):
    n_pairs, documents = 1_000, []
    for pair in range(2 * n_pairs):
        words = [f"{pair}-{position}" for position in range(100)]
        documents += [
            (2 * pair, " ".join(words)),
            (2 * pair + 1, " ".join(words[: 80 if pair < n_pairs else 79])),
        ]
    result_df = find_near_duplicate_groups(
        make_corpus_df(spark, documents), SimilarityConfig(shingle_words=1, recall=0.99)
    )
    duplicate_ids = [row.doc_id for row in result_df.filter("NOT kept").collect()]
    assert max(duplicate_ids) < 2 * n_pairs and len(duplicate_ids) >= 0.985 * n_pairs


def test_tile_rows_scale_linearly_on_templated_pages_with_full_recall(
    spark, monkeypatch
):
    rng = random.Random(5)
    original_unsettled_tiles = near_dedup.unsettled_tiles
    tile_row_counts = []

    def spy_unsettled_tiles(*args):
        tiles_df = original_unsettled_tiles(*args)
        tile_row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(near_dedup, "unsettled_tiles", spy_unsettled_tiles)
    template = random_text(rng, 101)
    for n_pages in (1_500, 6_000):
        # Pages have a pairwise Jaccard similarity of 0.71. Every tenth has a near-duplicate just above the threshold.
        page_bodies = [random_text(rng, 20).split() for _ in range(n_pages)]
        page_bodies += [
            words[:7] + random_text(rng, 13, 10**9).split()
            for words in page_bodies[::10]
        ]
        docs_df = make_corpus_df(
            spark,
            [
                (doc_id, " ".join([template, *words]))
                for doc_id, words in enumerate(page_bodies)
            ],
        )
        duplicates_df = find_near_duplicate_groups(
            docs_df, SimilarityConfig(shingle_words=2)
        ).filter("NOT kept")
        assert sorted(duplicates_df.select("doc_id", "component_id").collect()) == list(
            enumerate(range(0, n_pages, 10), n_pages)
        )
    assert tile_row_counts[1] < min(5 * tile_row_counts[0], 6_000)


def test_keeps_exactly_one_row_per_group(spark):
    rng = random.Random(3)
    text_a = random_text(rng, 300)
    text_b = random_text(rng, 300)
    duplicates = [
        (2, text_a),
        (1, replace_random_words(rng, text_a, 1)),
        (None, text_a),
        (3, text_b),
        (3, replace_random_words(rng, text_b, 1)),
    ]
    docs_df = with_conflicting_columns(
        make_corpus_df(spark, duplicates + EDGE_CASE_DOCUMENTS)
    ).withColumn("tags", F.expr("map('a', 1)"))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    ids = sorted((row.doc_id for row in deduplicated_df.collect()), key=last_if_null)
    assert ids == [-5, 1, 3, 9001, 9002, 9003, 9004, 9005, 9006, 9006, None, None]


def test_empty_input(spark):
    assert find_near_duplicate_groups(make_corpus_df(spark, [])).isEmpty()


def test_finds_connected_components_spanning_multiple_blocks(spark, many_files):
    rng = random.Random(4)
    edges = [(n, n + 1) for n in range(400)] + [(500, n) for n in range(501, 800)]
    edges += [(rng.randrange(800, 1400), rng.randrange(800, 1400)) for _ in range(300)]
    roots_df = find_connected_components(
        spark.createDataFrame(edges, "a long, b long").repartition(8), materialize, 150
    )
    actual = roots_df.groupBy("root").agg(F.collect_list("node")).collect()
    expected = {frozenset(group) for group in groups_of(1400, edges) if len(group) > 1}
    assert sorted(sorted(nodes) for _, nodes in actual) == sorted(map(sorted, expected))
