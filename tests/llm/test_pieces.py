"""Tests for n-best segmentation against a dynamic programming reference, and for lossless encode/decode round trips."""

import os
import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from matside.llm import queries
from matside.llm.pieces import get_segmentation
from tests.compare import assert_same_rows, load
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_corpus_df,
    random_text,
    with_conflicting_columns,
)

N_BEST = 6


@pytest.fixture(scope="module")
def model():
    return queries.load_piece_model()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL_FILE)
    )


def best_segmentation_scores(text, processor, scores):
    """Return the top N_BEST segmentation scores for the full text, tracking the best scores at each character."""
    top_scores = [[0.0]]
    escaped = (
        f" {text}".replace("\u2581", "\U0010ffff").replace(" ", "\u2581")
        if text
        else ""
    )
    for end in range(1, len(escaped) + 1):
        edges = {
            start: processor.piece_to_id(escaped[start:end])
            for start in range(max(0, end - 16), end)
        }
        edges = {
            start: scores[piece_id]
            for start, piece_id in edges.items()
            if piece_id > processor.piece_to_id("<0xFF>")
        }
        edges.setdefault(
            end - 1,
            len(f" {text}"[end - 1].encode()) * scores[processor.piece_to_id("<0x00>")],
        )
        candidates = (
            score + edge_score
            for start, edge_score in edges.items()
            for score in top_scores[start]
        )
        top_scores.append(sorted(candidates, reverse=True)[:N_BEST])
    return top_scores[-1]


def test_n_best_segmentations_are_exact_distinct_and_decodable(
    spark, corpus_dir, model, library
):
    texts = [
        row["text"] for row in load(corpus_dir, "documents") if len(row["text"]) < 600
    ][:40]
    texts += [
        "a",
        "7",
        "<s> <0x41>",
        "aaaaaaaaaaaaaaaaaaaaaaa",
        "the the the the the the the",
        " " * 40 + "x  y",
    ]
    docs_df = with_conflicting_columns(
        make_corpus_df(spark, [*enumerate(texts), *EDGE_CASE_DOCUMENTS])
    )
    segmentations_col = F.array(
        *(get_segmentation(F.col("encoding"), rank) for rank in range(N_BEST + 1))
    )
    encoded_df = docs_df.select(
        "text", model.encode(F.col("text"), N_BEST).alias("encoding")
    )
    for text, encoding, sequences in encoded_df.select(
        "*", F.array_compact(segmentations_col)
    ).collect():
        if text is None:
            assert encoding is None and not sequences
            continue
        scores = [
            encoding.score,
            *(alternative.score for alternative in encoding.alternatives),
        ]
        assert scores == pytest.approx(
            best_segmentation_scores(text, library, model.trie.scores)
        )
        assert scores == pytest.approx(
            [model.trie.scores[ids].sum() for ids in sequences]
        )
        assert len(set(map(tuple, sequences))) == len(sequences)
        assert {library.decode(ids) for ids in sequences} == {text}
    assert_same_rows(
        docs_df.repartition(7).select(
            "text", model.encode(F.col("text"), N_BEST).alias("encoding")
        ),
        encoded_df,
    )


def test_arbitrary_text_round_trips(spark, model):
    rng = random.Random(1)
    code_points = [
        *range(0x300),
        *range(0x2500, 0x2600),
        *range(0x4E00, 0x4F00),
        *range(0x1F600, 0x1F640),
    ]
    texts = ["".join(map(chr, rng.choices(code_points, k=n % 30))) for n in range(600)]
    texts += ["ab" * 20_000, random_text(rng, 400_000)]
    docs_df = make_corpus_df(spark, [*enumerate(texts), *EDGE_CASE_DOCUMENTS])
    assert_same_rows(
        docs_df.withColumn("text", model.decode(model.encode(F.col("text"), 2)["ids"])),
        docs_df,
    )


@pytest.mark.parametrize("documents", [[], [(1, None)], [(1, "")]])
def test_empty_and_null_inputs_round_trip(spark, model, documents):
    decoded_col = model.decode(model.encode(F.col("text"), 3)["ids"])
    assert (
        make_corpus_df(spark, documents).select("doc_id", decoded_col).collect()
        == documents
    )


def test_decode_handles_special_and_invalid_ids(spark, model, library):
    ids = [1, *library.encode("hi"), None, -1, 10**6, library.piece_to_id("<0xFF>"), 2]
    assert (
        spark.createDataFrame([(ids,)], "ids array<int>")
        .select(model.decode(F.col("ids")))
        .first()[0]
        == "hi\ufffd"
    )


def test_sample_corpus_round_trips(spark, corpus_dir):
    rows = queries.piece_segmentations(spark, corpus_dir).select("round_trip").collect()
    assert rows == [(True,)] * len(load(corpus_dir, "documents"))
