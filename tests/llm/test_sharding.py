"""Sharding stores each row exactly once, keeps shards balanced, and moves few rows on rebalance."""

import random
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from matside.llm import queries
from matside.llm.sharding import ShardedCorpus
from matside.session import session_settings
from tests.compare import assert_same_rows, get_file_mtimes, load, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_corpus_df,
    random_text,
    with_conflicting_columns,
)


def assert_shard_layout(corpus, docs_df, shards):
    """Assert that the corpus holds the input in balanced shards with contiguous positions; return {doc_id: shard}."""
    rows = collect_rows(corpus.read_numbered())
    assert_same_rows([row["record"] for row in rows], docs_df)
    sizes, positions = Counter(), defaultdict(list)
    for row in sorted(rows, key=lambda row: (row["virtual_slot"], row["position"])):
        sizes[row["shard"]] += len((row["record"]["text"] or "").encode()) + 1
        positions[row["shard"]].append(row["position"])
    assert sorted(sizes) == list(range(shards)) and max(sizes.values()) < 1.03 * min(
        sizes.values()
    )
    assert all(
        shard_positions == list(range(len(shard_positions)))
        for shard_positions in positions.values()
    )
    return {row["record"]["doc_id"]: row["shard"] for row in rows}


def test_skewed_duplicates_span_shards_and_rebalance_moves_few_rows(
    spark, many_files, tmp_path
):
    rng = random.Random(1)
    texts = (
        [random_text(rng, 9)] * 20
        + [random_text(rng, 20)] * 1_000
        + [random_text(rng, n % 40) for n in range(2_000)]
    )
    docs_df = with_conflicting_columns(
        make_corpus_df(spark, [*enumerate(texts), *EDGE_CASE_DOCUMENTS])
    )
    corpus = ShardedCorpus(spark, str(tmp_path))
    with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": "100"}):
        corpus.write(docs_df, shards=8)
    shards_before = assert_shard_layout(corpus, docs_df, 8)
    mtimes_before = get_file_mtimes(tmp_path)
    assert (
        len({shards_before[n] for n in range(20)}) == 1
        and len({shards_before[n] for n in range(20, 1_020)}) == 8
    )

    assert corpus.rebalance(9).version == 2
    shards_after = assert_shard_layout(corpus, docs_df, 9)
    assert sum(shards_before[n] != shards_after[n] for n in shards_before) < 0.25 * len(
        shards_before
    )
    assert mtimes_before.items() < get_file_mtimes(tmp_path).items()
    assert spark.read.parquet(
        str(tmp_path / corpus.slot_map().folders[1])
    ).count() < 0.25 * len(shards_before)

    corpus.rebalance(5)
    assert_shard_layout(corpus, docs_df, 5)
    assert corpus.read(version=1).select("shard").distinct().count() == 8
    with pytest.raises(FileExistsError):
        corpus.write(docs_df, shards=2)


@pytest.mark.parametrize("documents", [[], [(1, "long " * 400_000), (2, "short")]])
def test_fewer_records_than_shards(spark, tmp_path, documents):
    corpus = ShardedCorpus(spark, str(tmp_path))
    corpus.write(make_corpus_df(spark, documents), shards=4)
    corpus.rebalance(3)
    assert sorted(corpus.read_numbered().select("record.*").collect()) == documents


def test_splits_only_oversized_groups_and_stays_balanced_on_scale_out(spark, tmp_path):
    rng = random.Random(2)
    texts = [random_text(rng, 20)] * 190 + [
        random_text(rng, 20) for _ in range(1_400)
    ] * 2
    docs_df = make_corpus_df(spark, list(enumerate(texts)))
    corpus = ShardedCorpus(spark, str(tmp_path / "wide"))
    corpus.write(docs_df, shards=16)
    layout = corpus.rebalance(64)
    sizes = [
        sum(
            size
            for size, slot_shard in zip(layout.slot_bytes, layout.shard_of)
            if slot_shard == shard
        )
        for shard in range(64)
    ]
    assert max(sizes) < 1.05 * sum(sizes) / 64
    with pytest.raises(ValueError, match="from 1 to 256"):
        corpus.rebalance(257)

    few_slots_corpus = ShardedCorpus(spark, str(tmp_path / "crowded"))
    few_slots_corpus.write(docs_df, shards=32, slots=32)
    shard_counts_df = (
        few_slots_corpus.read()
        .groupBy("record.text")
        .agg(F.count_distinct("shard").alias("shards"))
    )
    assert [
        row.text for row in shard_counts_df.filter("shards > 1").collect()
    ] == texts[:1]


def test_document_shards_match_reference_assignment(spark, corpus_dir):
    groups = defaultdict(list)
    slots = defaultdict(list)
    for row in load(corpus_dir, "documents"):
        groups[xxhash.xxh64_intdigest(row["text"].encode(), seed=42)].append(
            (row["doc_id"], row["text"].encode())
        )

    def count_bytes(records):
        return sum(len(text) + 1 for _, text in records)

    target_shard_bytes = sum(map(count_bytes, groups.values())) / 16
    for text_hash, duplicates in groups.items():
        for doc_id, text in duplicates:
            id_hash = xxhash.xxh64_intdigest(doc_id.to_bytes(8, "little"), seed=42)
            slots[
                (id_hash if count_bytes(duplicates) > target_shard_bytes else text_hash)
                % 4_096
            ].append((doc_id, text))
    shards = [[] for _ in range(16)]
    for slot in sorted(slots, key=lambda slot: (-count_bytes(slots[slot]), slot)):
        min(
            shards,
            key=lambda shard_slots: sum(
                count_bytes(slots[slot_id]) for slot_id in shard_slots
            ),
        ).append(slot)
    expected = [
        {
            "doc_id": doc_id,
            "size": len(text) + 1,
            "text_crc32": zlib.crc32(text),
            "law": "bytes",
            "shard": shard,
        }
        | {"slot": position, "grown_shard": None, "virtual_slot": slot}
        for shard, shard_slots in enumerate(shards)
        for position, (slot, doc_id, text) in enumerate(
            sorted((slot, *row) for slot in shard_slots for row in slots[slot])
        )
    ]
    assert_same_rows(queries.document_shards(spark, corpus_dir), expected)
