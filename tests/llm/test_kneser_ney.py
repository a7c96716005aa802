"""Tests for the Kneser-Ney model against a recursive reference implementation that uses unhashed n-grams."""

import math
import random
import shutil
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from matside.llm import hash_arrays, queries
from matside.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    _final_sums,
    _partial_sums,
    load_kneser_ney,
    train_kneser_ney,
)
from tests.compare import load
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_corpus_df,
    split_lowercase_words,
    random_text,
    with_conflicting_columns,
)

START, END = "< start >", "< end >"


class ReferenceKneserNey:
    def __init__(self, texts, order):
        self.order = order
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        self.tokens = Counter(ngram[-1] for ngram in counts.elements())
        self.levels = {}
        for length in range(order, 0, -1):
            count_freqs, discounts = Counter(counts.values()), FALLBACK_DISCOUNTS
            if all(count_freqs[k] for k in (1, 2, 3, 4)):
                y = count_freqs[1] / (count_freqs[1] + 2 * count_freqs[2])
                estimates = (
                    1 - 2 * y * count_freqs[2] / count_freqs[1],
                    2 - 3 * y * count_freqs[3] / count_freqs[2],
                    3 - 4 * y * count_freqs[4] / count_freqs[3],
                )
                discounts = estimates if min(estimates) > 0 else discounts
            discounted_counts = Counter(
                {
                    ngram: count - discounts[min(count, 3) - 1]
                    for ngram, count in counts.items()
                }
            )
            totals, backoff_mass = Counter(), Counter()
            for ngram, count in counts.items():
                totals[ngram[:-1]] += count
                backoff_mass[ngram[:-1]] += count - discounted_counts[ngram]
            self.levels[length] = discounted_counts, totals, backoff_mass
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text):
        tokens = [*[START] * (self.order - 1), *split_lowercase_words(text), END]
        return list(zip(*(tokens[offset:] for offset in range(self.order))))

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.tokens) + 1)
        (discounted_counts, totals, backoff_mass), context, lower_order_prob = (
            self.levels[len(ngram)],
            ngram[:-1],
            self.probability(ngram[1:]),
        )
        return (
            (discounted_counts[ngram] + backoff_mass[context] * lower_order_prob)
            / totals[context]
            if totals[context]
            else lower_order_prob
        )

    def scores(self, text):
        ngrams = self.grams(text)
        smoothed_total = self.tokens.total() + 0.5 * (len(self.tokens) + 1)
        score = sum(math.log10(self.probability(ngram)) for ngram in ngrams)
        return {
            "n_tokens": len(ngrams),
            "n_known": sum(ngram[-1] in self.tokens for ngram in ngrams),
            "base_score": sum(
                math.log10((self.tokens[ngram[-1]] + 0.5) / smoothed_total)
                for ngram in ngrams
            ),
            "score": score,
            "perplexity": 10 ** (-score / len(ngrams)),
        }


def assert_scores_match_reference(spark, model, reference, documents):
    actual = [
        row.asDict()
        for row in model.score(
            with_conflicting_columns(make_corpus_df(spark, documents))
        ).collect()
    ]
    expected = [
        {"doc_id": doc_id} | reference.scores(text) for doc_id, text in documents
    ]
    actual, expected = (
        sorted(rows, key=lambda row: f"{row['doc_id']} {row['n_tokens']}")
        for rows in (actual, expected)
    )
    assert [row.pop("doc_id") for row in actual] == [
        row.pop("doc_id") for row in expected
    ]
    assert actual == [pytest.approx(row, rel=1e-6) for row in expected]


@pytest.mark.parametrize("order, routed", [(1, False), (3, True), (4, False)])
def test_matches_reference_on_duplicates_long_texts_and_edge_cases(
    spark, tmp_path, order, routed
):
    rng = random.Random(order)
    texts = [random_text(rng, n % 30, vocabulary=12 + n) for n in range(300)]
    texts += ["to and fro " * 40_000] + ["Same TEXT"] * 100
    documents = [*enumerate(texts), *EDGE_CASE_DOCUMENTS]
    path = str(tmp_path / "a model")
    train_kneser_ney(
        with_conflicting_columns(make_corpus_df(spark, documents)), path, order, routed
    )
    reference = ReferenceKneserNey([text for _, text in documents], order)
    unseen = [
        (doc_id, random_text(rng, 20, vocabulary=400)) for doc_id in range(1_000, 1_050)
    ]
    assert_scores_match_reference(
        spark, load_kneser_ney(spark, path, routed), reference, documents + unseen
    )


def test_sample_corpus_matches_reference_and_beats_baseline_on_held_out_data(
    spark, corpus_dir
):
    texts = {row["doc_id"]: row["text"] for row in load(corpus_dir, "documents")}
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    reference = ReferenceKneserNey(
        [text for doc_id, text in texts.items() if doc_id not in held_out_ids], 3
    )
    for context in [(START, START), ("of", "the"), ("never", "seen")]:
        assert sum(
            reference.probability((*context, token))
            for token in [*reference.tokens, "< ? >"]
        ) == pytest.approx(1)

    rows = queries.document_scores(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        metadata = {
            "doc_id": row.doc_id,
            "held_out": row.doc_id in held_out_ids,
            "train_tokens": reference.tokens.total(),
        }
        assert row.asDict() == pytest.approx(
            metadata | reference.scores(texts[row.doc_id]), rel=1e-6
        )
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


@pytest.mark.parametrize("routed", [False, True])
def test_remote_model_is_copied_to_workers_or_uses_routed_lookups(
    spark, remote_folder, monkeypatch, routed
):
    documents = [(1, "a b a b c"), (2, "b a")]
    model = train_kneser_ney(
        make_corpus_df(spark, documents),
        f"{remote_folder}/model",
        order=2,
        routed=routed,
    )
    assert_scores_match_reference(
        spark, model, ReferenceKneserNey([text for _, text in documents], 2), documents
    )
    monkeypatch.setattr(hash_arrays, "MAX_COPIED_BYTES", 0)
    assert (
        load_kneser_ney(spark, f"{remote_folder}/model", routed=True).train_tokens == 9
    )
    with pytest.raises(ValueError, match="choose routed lookups"):
        load_kneser_ney(spark, f"{remote_folder}/model")


def test_counts_beyond_float32_precision_are_exact():
    n_words = 2**24 + 1
    sums = _partial_sums(
        pa.record_batch({"text": ["a " * n_words]}), [], length=1, longer=None, shards=1
    )
    assert _final_sums(pa.table(sums))[1].max() == n_words


def test_handles_empty_input_and_rejects_non_empty_output_directory(spark, tmp_path):
    model = train_kneser_ney(make_corpus_df(spark, []), str(tmp_path / "model"))
    assert model.score(make_corpus_df(spark, [(7, "a b")])).collect() == [
        (7, 3, 0, 0, 0, 1)
    ]
    assert model.train_tokens == 0 and model.score(make_corpus_df(spark, [])).isEmpty()
    with pytest.raises(FileExistsError):
        train_kneser_ney(make_corpus_df(spark, []), str(tmp_path))


def test_load_rejects_model_with_missing_shard(spark, tmp_path):
    train_kneser_ney(
        make_corpus_df(spark, [(1, random_text(random.Random(1), 500))]),
        str(tmp_path / "model"),
        order=1,
    )
    shutil.copytree(tmp_path / "model", tmp_path / "whole")
    shutil.copytree(
        tmp_path / "model",
        tmp_path / "partial",
        ignore=shutil.ignore_patterns("shard=0"),
    )
    assert load_kneser_ney(spark, str(tmp_path / "whole")).train_tokens == 501
    with pytest.raises(FileNotFoundError, match="files of its 1-grams"):
        load_kneser_ney(spark, str(tmp_path / "partial"))
