"""Test token counts against the tokenizers and tiktoken libraries."""

import base64
import json
import random
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from matside.llm import arrays, queries
from matside.llm.byte_pairs import load_byte_pairs, load_token_ranks
from matside.llm.token_counts import count_tokens, token_count
from tests.compare import assert_same_rows, load, get_executed_plan
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_corpus_df,
    random_text,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"''stmdrevl  \n\t\xa0\N{IDEOGRAPHIC SPACE}\x85\x1cAaé1²٣.!_中🤼\N{COMBINING ACUTE ACCENT}\x00",
    *("'re", "'ll", "aaa", " the", "ing", "\r\n"),
]

# Pre-tokenization regex for byte-level BPE.
PRE_TOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def path():
    return queries.vocabulary_path(queries.BYTE_PAIR_FILE)


@pytest.fixture(scope="module")
def model(path):
    return load_byte_pairs(path)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


def reference_token_counts(tokenizer, texts):
    return [
        len(tokens)
        for tokens in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def expected_rows(tokenizer, documents):
    counts = reference_token_counts(tokenizer, [text for _, text in documents])
    return [
        {
            "doc_id": doc_id,
            "n_bytes": len((text or "").encode()),
            "n_tokens": count,
            "over_limit": count > 1024,
        }
        for (doc_id, text), count in zip(documents, counts)
    ]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join)
        | st.text(max_size=8),
        max_size=8,
    )
)
def test_batched_pre_tokenization_and_counts_match_reference(model, library, texts):
    batch = pa.array(texts, pa.string())
    sizes = np.diff(
        np.flatnonzero(model.pre_token_starts(*arrays.flatten_bytes(batch)))
    )
    assert sizes.tolist() == [
        len(pre_token)
        for text in texts
        for pre_token, _ in library.pre_tokenizer.pre_tokenize_str(text)
    ]
    assert model.count(batch).tolist() == reference_token_counts(library, texts)


def test_counts_match_reference_across_unicode_range(model, library):
    code_points = [
        code for code in range(0, sys.maxunicode + 1, 13) if not 0xD800 <= code < 0xE000
    ]
    texts = [f"a{chr(code)}'s {chr(code)}1" for code in code_points]
    assert model.count(pa.array(texts)).tolist() == reference_token_counts(
        library, texts
    )


def test_counts_match_reference_on_sample_documents(spark, corpus_dir, library):
    documents = [(row["doc_id"], row["text"]) for row in load(corpus_dir, "documents")]
    assert_same_rows(
        queries.document_token_counts(spark, corpus_dir),
        expected_rows(library, documents),
    )


def test_edge_cases_long_texts_and_token_limit(spark, model, library):
    rng = random.Random(1)
    texts = [
        *(" the" * n_words for n_words in (1024, 1025)),
        *(char * 100_001 for char in "a =\n中"),
        "".join(rng.choices("ACGT", k=100_000)),
        random_text(rng, 4_000).replace(" ", ""),
        random_text(rng, 800_000),
        "<|endoftext|>",
        "end  <|endoftext|><|endoftext|>'s <|endoftext| x<|endoftext|>",
    ]
    documents = [*EDGE_CASE_DOCUMENTS, *enumerate(texts)]
    counts_df = count_tokens(
        with_conflicting_columns(make_corpus_df(spark, documents)).withColumn(
            "n_tokens", F.lit(-1)
        ),
        model,
    )
    assert_same_rows(counts_df, expected_rows(library, documents))
    assert "Exchange" not in get_executed_plan(counts_df)
    assert count_tokens(make_corpus_df(spark, []), model).collect() == []


def test_special_tokens_can_count_as_plain_text_and_invalid_utf8_is_replaced(
    spark, model, path
):
    tokenizer = Tokenizer.from_file(path)
    text = "one <|endoftext|> two"
    tokenizer.encode_special_tokens = True
    count_cols = token_count(
        F.lit(text), model, match_special_tokens=False
    ), token_count(F.expr("string(X'61C3')"), model)
    actual = spark.range(1).select(*count_cols).first()
    assert list(actual) == reference_token_counts(
        tokenizer, [text, "a\N{REPLACEMENT CHARACTER}"]
    )


def test_rejects_unsupported_tokenizers(path, tmp_path):
    with pytest.raises(ValueError, match="not a plain byte-level"):
        load_byte_pairs(queries.vocabulary_path("word_bpe_49k.json"))
    tokenizer_config = json.loads(Path(path).read_bytes())
    tokenizer_config["model"]["merges"].reverse()
    (tmp_path / "reversed.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="from earlier ones"):
        load_byte_pairs(str(tmp_path / "reversed.json"))


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_rank_file_counts_match_tiktoken(spark, corpus_dir, name):
    path = queries.vocabulary_path(name)
    rng = random.Random(3)
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        name,
        pat_str=PRE_TOKENIZER_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={"<|end|>": 60_000},
    )
    tokens = [token.decode(errors="ignore") for token in ranks]
    texts = [
        *tokens,
        *(
            "".join(rng.choices(parts, k=8))
            for parts in (tokens, FRAGMENTS)
            for _ in range(3_000)
        ),
        *(
            f"a{chr(code)}'s {chr(code)}1"
            for code in range(0, 0x32000, 13)
            if not 0xD800 <= code < 0xE000
        ),
        *(row["text"] or "" for row in load(corpus_dir, "documents")),
        "one <|end|> two<|end|>",
    ]
    docs_df = spark.createDataFrame(
        pa.table({"doc_id": range(len(texts)), "text": texts})
    )
    actual = (
        count_tokens(docs_df, load_token_ranks(path, ["<|end|>"]))
        .toArrow()
        .sort_by("doc_id")
    )
    assert actual["n_tokens"].to_pylist() == [
        len(encoding.encode(text, allowed_special="all")) for text in texts
    ]


def test_rejects_ranked_token_unreachable_by_merges(tmp_path):
    tokens = [*(bytes([code]) for code in range(256)), b"abc"]
    lines = (
        b"%s %d\n" % (base64.b64encode(token), rank)
        for rank, token in enumerate(tokens)
    )
    (tmp_path / "gap.tiktoken").write_bytes(b"".join(lines))
    with pytest.raises(ValueError, match="from earlier ones"):
        load_token_ranks(str(tmp_path / "gap.tiktoken"))
