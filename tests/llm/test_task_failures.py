"""Operators that write their own files return complete results when tasks fail after processing and are retried."""

import random

import pytest
from pyspark import TaskContext
from pyspark.sql import GroupedData

from matside.llm.kneser_ney import train_kneser_ney
from matside.llm.near_dedup import find_near_duplicate_groups
from matside.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import make_corpus_df, random_text
from tests.llm.test_kneser_ney import ReferenceKneserNey, assert_scores_match_reference

# Twenty synthetic 60-word texts, plus a near-duplicate of each with one word appended.
TEXTS = [random_text(random.Random(seed), 60) for seed in range(20)]
DOCUMENTS = list(enumerate([*TEXTS, *(f"{text} more" for text in TEXTS)]))


@pytest.fixture(autouse=True)
def dying_tasks(spark, monkeypatch):
    """Fail the first attempt of every applyInArrow task after it has emitted its rows."""
    original_apply = GroupedData.applyInArrow
    retries = spark.sparkContext.accumulator(0)

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("task lost")
        retries.add(1)

    def apply_and_fail(grouped_data, func, schema):
        return original_apply(grouped_data, func, schema).mapInArrow(fail_once, schema)

    monkeypatch.setattr(GroupedData, "applyInArrow", apply_and_fail)
    yield
    assert retries.value


def test_retry_does_not_drop_or_double_count_ngrams(spark, tmp_path):
    model = train_kneser_ney(
        make_corpus_df(spark, DOCUMENTS), str(tmp_path / "model"), order=2
    )
    assert_scores_match_reference(
        spark, model, ReferenceKneserNey([text for _, text in DOCUMENTS], 2), DOCUMENTS
    )


def test_retry_does_not_miss_repeated_passages(spark):
    deduped_df = remove_repeated_passages(
        make_corpus_df(spark, DOCUMENTS), window=20
    ).select("doc_id", "text")
    assert sorted(deduped_df.collect()) == list(
        enumerate([*TEXTS, *["more"] * len(TEXTS)])
    )


def test_retry_does_not_miss_near_duplicates(spark):
    groups_df = find_near_duplicate_groups(make_corpus_df(spark, DOCUMENTS)).select(
        "doc_id", "component_id"
    )
    assert sorted(groups_df.collect()) == [
        (doc_id, doc_id % len(TEXTS)) for doc_id, _ in DOCUMENTS
    ]
