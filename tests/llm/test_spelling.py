"""Test spelling variant grouping against a brute-force pairwise comparison. The misspellings are synthetic."""

import random
import re
from collections import Counter
from os.path import commonprefix

import pytest
from pyspark.sql import functions as F

from matside.llm.spelling import VariantRule, group_spellings, extract_word_occurrences
from tests.compare import assert_same_rows, written_plans
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_corpus_df,
    with_conflicting_columns,
)


def extract_words(text):
    return re.findall("[A-Za-zÀ-ÿ]+", (text or "").encode().lower().decode())


def is_one_edit_apart(left, right):
    if abs(len(left) - len(right)) > 1 or left == right:
        return False
    prefix_len = len(commonprefix([left, right]))
    return (
        left[prefix_len + (len(left) >= len(right)) :]
        == right[prefix_len + (len(right) >= len(left)) :]
    )


def expected_groups(words, rule=VariantRule()):
    counts = {
        word: n
        for word, n in Counter(words).items()
        if len(word) >= rule.min_length and n >= rule.min_count
    }
    neighbours = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbour = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
        if others
    }
    preferred_forms = {
        word: form
        for word, form in top_neighbour.items()
        if counts[form] >= rule.min_ratio * counts[word]
    }

    def find_root(word):
        return find_root(preferred_forms[word]) if word in preferred_forms else word

    return [
        {
            "word": word,
            "form": preferred_forms.get(word),
            "root": find_root(word),
            "n": n,
            "n_near": len(neighbours[word]),
        }
        | {"form_n": counts.get(preferred_forms.get(word))}
        for word, n in counts.items()
    ]


def occurrences(spark, words):
    return spark.createDataFrame([(word,) for word in words], "word string").coalesce(3)


def test_forms_tie_breaks_and_roots_match_known_values(spark):
    counts = {
        "Wrestler": 125,
        "wrestlr": 25,
        "wrstlr": 5,
        "wrstler": 25,
        "wrestlers": 26,
        "wrestle": 4,
        "Église": 5,
    }
    documents = [
        *EDGE_CASE_DOCUMENTS,
        *enumerate(f"{word}, " * n for word, n in counts.items()),
    ]
    documents += [(7, "1ÉGLISE2 église")] * 5
    words_df = extract_word_occurrences(
        with_conflicting_columns(make_corpus_df(spark, documents)).withColumn(
            "word", F.lit("other")
        )
    )
    assert Counter(words_df.collect()) == Counter(
        (doc_id, word) for doc_id, text in documents for word in extract_words(text)
    )
    with written_plans() as plans:
        groups_df = group_spellings(
            with_conflicting_columns(words_df).withColumn("n", F.lit(9))
        )
    assert sorted(groups_df.collect()) == [
        ("wrestler", None, "wrestler", 125, 3, None),
        ("wrestlers", None, "wrestlers", 26, 1, None),
        ("wrestlr", "wrestler", "wrestler", 25, 2, 125),
        ("wrstler", "wrestler", "wrestler", 25, 2, 125),
        ("wrstlr", "wrestlr", "wrestler", 5, 2, 25),
        ("Église", None, "Église", 10, 1, None),
        ("église", None, "église", 5, 1, None),
    ]
    assert not any(
        node in plan
        for plan in plans
        for node in ("CartesianProduct", "NestedLoopJoin")
    )


@pytest.mark.parametrize("min_length", [1, 6])
def test_dense_vocabulary_with_hot_prefix_matches_reference(
    spark, hot_keys, min_length
):
    rng = random.Random(min_length)
    rule = VariantRule(min_length, 1, 1.5)
    stems = ["".join(rng.choices("aabé🤼", k=rng.randint(1, 7))) for _ in range(1_200)]
    words = [
        word
        for stem in stems
        for word in [rng.choice(["", "", "commonest"]) + stem] * rng.randint(1, 9)
    ]
    assert_same_rows(
        group_spellings(occurrences(spark, [*words, None, ""]), rule),
        expected_groups(words, rule),
    )


def test_long_words_are_compared_in_full_with_few_materializations(
    spark, stored_row_counts
):
    word = "".join(random.Random(1).choices("abcé", k=50_000))
    rule = VariantRule(6, 1, 2)
    edit_positions = (0, 24_999, 25_000, 49_999)
    words = [
        word,
        word,
        *(
            word[:pos] + replacement + word[pos + 1 :]
            for pos in edit_positions
            for replacement in ("", "z", "zz")
        ),
    ]
    assert_same_rows(
        group_spellings(occurrences(spark, words), rule), expected_groups(words, rule)
    )
    assert len(stored_row_counts) < 15


def test_chain_of_elongated_words_needs_few_materializations(spark, stored_row_counts):
    words = [
        f"{prefix}{'o' * n}{suffix}"
        for n in range(5, 150)
        for prefix, suffix in (("", ""), ("n", ""), ("g", "al"))
    ]
    rule = VariantRule(6, 1, 2)
    assert_same_rows(
        group_spellings(occurrences(spark, words), rule), expected_groups(words, rule)
    )
    assert len(stored_row_counts) < 10


def test_empty_input_and_invalid_min_ratio(spark):
    assert (
        group_spellings(extract_word_occurrences(make_corpus_df(spark, []))).collect()
        == []
    )
    with pytest.raises(ValueError):
        VariantRule(min_ratio=1)
