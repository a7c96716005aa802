"""Tests for language identification, evaluated by accuracy on held-out texts."""

import random
from itertools import combinations
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from matside.llm import queries
from matside.llm.language import (
    FEATURES,
    LanguageIdentifier,
    _extract_features,
    fit_language_identifier,
    filter_by_language,
)
from tests.compare import assert_same_rows, load
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_corpus_df,
    with_conflicting_columns,
)

# Synthetic syllables. The first three languages share most of theirs to simulate closely related languages.
SYLLABLES = {
    "es": "la de co ma ri ta ción ño",
    "pt": "la de co ma ri ta ção nho",
    "it": "la de co ma ri ta zione gno",
    "de": "sch ein ung der keit zu",
    "ru": "ов на ст при ый ка",
    "unlisted": "qx wy zz qu",
}


def make_labelled_df(spark, texts_per_language, seed):
    rng = random.Random(seed)

    def generate_text(language):
        return " ".join(
            "".join(rng.choices(SYLLABLES[language].split(), k=3))
            for _ in range(rng.randint(8, 40))
        )

    rows = [
        (language, generate_text(language))
        for language in SYLLABLES
        for _ in range(texts_per_language)
    ]
    return spark.createDataFrame(rows, "lang string, text string").coalesce(2)


@pytest.fixture(scope="module")
def identifier(spark):
    invalid_df = spark.createDataFrame(
        [(None, "no label"), ("xx", None), ("xx", "12 34"), ("und", "abc")]
    )
    return fit_language_identifier(
        with_conflicting_columns(make_labelled_df(spark, 60, seed=1).union(invalid_df))
    )


def test_distinguishes_closely_related_languages(spark, identifier):
    assert (
        identifier.families["romance"] == ("es", "it", "pt")
        and len(identifier.weights) == 6 + 3
    )
    rows = (
        make_labelled_df(spark, 100, seed=2)
        .select("lang", identifier.predict(F.col("text")).alias("guess"))
        .collect()
    )
    assert all(row.lang in identifier.families[row.guess.family] for row in rows)
    assert np.mean([row.lang == row.guess.lang_pred for row in rows]) > 0.98


def test_prediction_uses_full_text(spark, identifier):
    text = "lacoción deño " * 500 + "schein derung keitzu " * 60_000
    assert (
        make_corpus_df(spark, [(1, text)])
        .select(identifier.predict(F.col("text")))
        .first()[0]
        .lang_pred
        == "de"
    )


def test_handles_edge_case_texts(spark, identifier):
    docs_df = make_corpus_df(spark, [*EDGE_CASE_DOCUMENTS, (1, "12 + 34 = 46 €")])
    for text, prediction in docs_df.select(
        "text", identifier.predict(F.col("text"))
    ).collect():
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            prediction.lang_pred in SYLLABLES and 0 < prediction.score <= 1
            if has_letter
            else prediction == ("und", 0, None)
        )


def test_filter_drops_unknown_scripts_and_preserves_matching_rows(spark, identifier):
    texts = [
        (1, "schein derung keitzu einsch"),
        (1, "schein derung keitzu einsch"),
        (2, "овна стпри кай"),
    ]
    docs_df = with_conflicting_columns(
        make_corpus_df(
            spark, [*texts, (3, "这是一段没有学过的文字"), (4, None), (5, "1 2")]
        )
    )
    assert_same_rows(
        filter_by_language(docs_df, identifier), docs_df.filter("doc_id <= 2")
    )
    assert_same_rows(
        filter_by_language(docs_df, identifier, languages=["ru"]),
        docs_df.filter("doc_id = 2"),
    )
    assert filter_by_language(docs_df.limit(0), identifier).isEmpty()


def test_model_is_invariant_to_duplicates_and_partitioning(spark):
    docs_df = make_labelled_df(spark, 40, seed=1)
    duplicated_df = docs_df.union(
        spark.createDataFrame([docs_df.first()] * 200)
    ).repartition(5)
    assert np.array_equal(
        *(
            fit_language_identifier(df, texts_per_side=20).weights
            for df in (docs_df, duplicated_df)
        )
    )


def test_fit_on_single_language_or_empty_input(spark):
    docs_df = make_corpus_df(spark, [(1, "some words"), (2, "")]).withColumn(
        "lang", F.lit("en")
    )
    monolingual_model = fit_language_identifier(docs_df)
    empty_model = fit_language_identifier(docs_df.limit(0))
    assert docs_df.select(
        monolingual_model.predict(F.col("text"))["lang_pred"]
    ).collect() == [("en",), ("und",)]
    assert docs_df.select(
        empty_model.predict(F.col("text"))["lang_pred"]
    ).distinct().collect() == [("und",)]
    assert filter_by_language(docs_df, empty_model).count() == 1


def test_held_out_accuracy_on_sample_corpus(spark, corpus_dir):
    labels = {row["doc_id"]: row["lang"] for row in load(corpus_dir, "documents")}
    rows = queries.document_languages(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.95
    )


def test_learns_families_for_unlisted_languages(spark):
    rng = random.Random(3)

    def generate_syllables(count):
        return ["".join(rng.choices(ascii_lowercase, k=3)) for _ in range(count)]

    def make_docs_df(count):
        rows = [
            (name, " ".join(rng.choices(syllables, k=60)))
            for name, syllables in languages.items()
            for _ in range(count)
        ]
        return spark.createDataFrame(rows, "lang string, text string").coalesce(2)

    family_syllables = {f"{family:02}": generate_syllables(10) for family in range(12)}
    languages = {
        family + member: shared + generate_syllables(4)
        for family, shared in family_syllables.items()
        for member in "abcde"
    }
    identifier = fit_language_identifier(make_docs_df(8))
    assert len(identifier.weights) < 300
    assert all(
        len({name[:2] for name in members}) == 1
        for members in identifier.families.values()
    )
    predictions = (
        make_docs_df(5)
        .select("lang", identifier.predict(F.col("text"))["lang_pred"])
        .collect()
    )
    assert (
        np.mean([language == prediction for language, prediction in predictions]) > 0.98
    )
    with pytest.raises(ValueError, match="more than 50 machines"):
        fit_language_identifier(make_docs_df(1), max_machines=50)


def test_random_classifiers_match_brute_force_one_vs_one_voting():
    families = {"one": ("a", "b", "c"), "two": ("d",), "three": ("e", "f", "g", "h")}
    rng = np.random.default_rng(1)
    class_pairs = [
        *combinations(families, 2),
        *(pair for members in families.values() for pair in combinations(members, 2)),
    ]
    identifier = LanguageIdentifier(
        families, rng.normal(0, 0.2, (len(class_pairs), FEATURES))
    )
    features = np.concatenate(
        list(
            _extract_features(
                pa.array(["".join(rng.choice(list("abc "), 20)) for _ in range(300)])
            )
        )
    )
    tie_flags = []

    def select_by_vote(margins, classes):
        margins_by_class = [
            [margins.get((a, b)) or -margins[b, a] for b in classes if b != a]
            for a in classes
        ]
        votes = [
            sum(margin > 0 for margin in class_margins)
            for class_margins in margins_by_class
        ]
        tie_flags.append(votes.count(max(votes)) > 1)
        return max(
            zip(
                votes,
                (min(class_margins, default=1) for class_margins in margins_by_class),
                classes,
            )
        )[1:]

    for row, prediction in zip(features, identifier._classify(features).to_pylist()):
        margins = dict(zip(class_pairs, identifier.weights @ row))
        family_margin, family = select_by_vote(margins, families)
        language_margin, language = select_by_vote(margins, families[family])
        score = pytest.approx((1 + min(family_margin, language_margin)) / 2)
        assert prediction == {"lang_pred": language, "score": score, "family": family}
    assert sum(tie_flags) > 20


def test_text_with_conflicting_labels_scores_one_half(spark):
    docs_df = spark.createDataFrame(
        [("es", "la casa"), ("pt", "la casa")], "lang string, text string"
    )
    (prediction,) = docs_df.select(
        fit_language_identifier(docs_df).predict(F.col("text"))
    ).first()
    assert prediction.family == "romance" and prediction.score == pytest.approx(
        0.5, abs=0.01
    )
    with pytest.warns(UserWarning, match="1 machines did not converge"):
        fit_language_identifier(docs_df, cost=1e6)
