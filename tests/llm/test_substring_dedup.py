"""Test substring deduplication against a reference implementation keyed on exact word n-grams."""

import random

import pytest

from matside.llm.substring_dedup import remove_repeated_passages
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_corpus_df,
    last_if_null,
    random_text,
    with_conflicting_columns,
    split_words,
)


def reference_substring_dedup(documents, width):
    def extract_ngrams(doc_id, words):
        return [
            (tuple(words[pos : pos + width]), (last_if_null(doc_id), pos))
            for pos in range(len(words) - width + 1)
        ]

    first_occurrence = {}
    for doc_id, text in documents:
        for ngram, location in extract_ngrams(doc_id, split_words(text)):
            first_occurrence[ngram] = min(
                location, first_occurrence.get(ngram, location)
            )
    for doc_id, text in documents:
        words = split_words(text)
        starts = [
            location[1]
            for ngram, location in extract_ngrams(doc_id, words)
            if first_occurrence[ngram] < location
        ]
        removed = {pos for start in starts for pos in range(start, start + width)}
        boundaries = [
            pos
            for pos in range(len(words) + 1)
            if (pos in removed) != (pos - 1 in removed)
        ]
        yield {
            "doc_id": doc_id,
            "text": [word for pos, word in enumerate(words) if pos not in removed],
            "n_words": len(words),
            "n_removed": len(removed),
            "intervals": [
                {"start": start, "end": end}
                for start, end in zip(boundaries[::2], boundaries[1::2])
            ],
        }


@pytest.mark.parametrize("width, passes", [(1, 1), (4, 2), (20, 3)])
def test_matches_reference_on_overlaps_skew_long_texts_and_edge_cases(
    spark, hot_keys, width, passes
):
    rng = random.Random(width)
    passage = random_text(rng, 60)
    texts = [random_text(rng, rng.randrange(60), vocabulary=5) for _ in range(60)]
    texts += [
        f"{random_text(rng, 9)}\n{passage}\t{random_text(rng, 3)}" for _ in range(40)
    ]
    texts += [
        "again " * 50,
        f"{random_text(rng, 150_000, 10**9)} {passage}",
        "x" * 300_000,
        "x" * 299_999 + "y",
    ]
    rng.shuffle(texts)
    documents = [
        *reversed(list(enumerate(texts))),
        *EDGE_CASE_DOCUMENTS,
        (None, passage),
        (9006, passage),
    ]
    documents += [(7, passage)] * 30
    actual = collect_rows(
        remove_repeated_passages(
            with_conflicting_columns(make_corpus_df(spark, documents)), width, passes
        )
    )
    assert_same_rows(
        [row | {"text": split_words(row["text"])} for row in actual],
        reference_substring_dedup(documents, width),
    )


def test_preserves_whitespace_in_remaining_text(spark):
    documents = [
        (1, " a b  c\n"),
        (2, "One\ttwo\na b c\n\nthree  four"),
        (3, "A B C"),
        (4, None),
        (5, "a b c"),
    ]
    remaining = dict(
        remove_repeated_passages(make_corpus_df(spark, documents), window=3)
        .select("doc_id", "text")
        .collect()
    )
    assert remaining == {
        1: " a b  c\n",
        2: "One\ttwo\nthree  four",
        3: "A B C",
        4: None,
        5: "",
    }


def test_empty_input(spark):
    assert remove_repeated_passages(make_corpus_df(spark, [])).isEmpty()
