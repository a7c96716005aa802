"""Tests that modified benchmark items are detected and merely similar texts are not. All questions are synthetic."""

import random
from itertools import groupby, product

import pytest

from matside.llm import decontamination, queries
from matside.llm.decontamination import (
    ContaminationConfig,
    drop_contaminated,
    find_contamination,
)
from tests.compare import assert_same_rows, load
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_corpus_df,
    random_text,
    with_conflicting_columns,
)

QUESTION_TEMPLATE = (
    "{0} walks {4} {5} to school while {1} rides a bike along the river. If {2} leaves home before sunrise, "
    "how much farther than {3} has the walker gone by noon?"
)
SHORT_ITEM = "name the largest inland sea"
ITEM = QUESTION_TEMPLATE.format("Tom", "Sara", "Tom", "Sara", "3", "miles")
BENCHMARK = [
    (7, ITEM),
    (8, ITEM),
    (9, SHORT_ITEM),
    (10, None),
    (11, ""),
    (12, "yes"),
    (13, "1 + 2 = 3"),
]

pytestmark = pytest.mark.filterwarnings("ignore:.* benchmark items are so short")


def make_benchmark_df(spark, items=BENCHMARK):
    return with_conflicting_columns(
        make_corpus_df(spark, items).withColumnRenamed("doc_id", "item_id")
    )


@pytest.mark.parametrize("broadcast_limit", [0, 1_000_000])
def test_detects_modified_items_without_false_positives(
    spark, hot_keys, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_TOKENS", broadcast_limit)
    rng = random.Random(1)
    variant = QUESTION_TEMPLATE.format(
        "Mary Ann", "Émile", "Mary Ann", "Émile", "1,250.5", "meters"
    )
    cases = {
        f"{random_text(rng, 200_000)} {ITEM} {random_text(rng, 5)}": (7, False),
        ITEM.upper().replace(" ", "\n ").replace(",", " —"): (7, False),
        f"{random_text(rng, 9)} {variant}": (7, True),
        f"{variant} {QUESTION_TEMPLATE.format('Li', 'Bo', 'Li', 'Bo', 'twelve', 'km')}": (
            7,
            True,
        ),
        " ".join(ITEM.split()[4:18]): (7, False),
        f"Quiz: “{SHORT_ITEM}”.": (9, False),
        "they saw that he rides a bike along the river if it is dry": (None, None),
        "yes 4 + 5 = 9": (None, None),
        random_text(rng, 500): (None, None),
    }
    documents = [
        *enumerate(cases),
        *EDGE_CASE_DOCUMENTS,
        (None, variant),
        (9006, variant),
        *[(50, variant)] * 20,
    ]
    cases[variant] = (7, True)
    result_df = find_contamination(
        with_conflicting_columns(make_corpus_df(spark, documents)),
        make_benchmark_df(spark),
    )
    expected = [
        {
            "doc_id": doc_id,
            "contaminated": item_id is not None,
            "item_id": item_id,
            "reparameterised": reparameterised,
        }
        for doc_id, text in documents
        for item_id, reparameterised in [cases.get(text, (None, None))]
    ]
    assert_same_rows(result_df.select(*expected[0]), expected)


def test_match_requires_consistent_slot_substitution(spark):
    template = "{} is older than {} and {} is younger than {} but {} is taller than {} so who wins"
    item = template.format("Ann", "Bob", "Ann", "Cy", "Bob", "Cy")
    consistent = template.format("Di", "Ed", "Di", "Flo", "Ed", "Flo")
    inconsistent = template.format("Di", "Ed", "Flo", "Gus", "Hal", "Ivy")
    result_df = find_contamination(
        make_corpus_df(spark, [(1, consistent), (2, inconsistent)]),
        make_benchmark_df(spark, [(None, item)]),
    )
    assert sorted(result_df.collect()) == [
        (1, True, None, 1.0, 1.0, True),
        (2, False, None, None, None, None),
    ]


@pytest.mark.parametrize("broadcast_limit", [0, 1_000_000])
def test_items_with_few_literals_or_no_spaces_get_full_coverage(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_TOKENS", broadcast_limit)
    money_template = (
        "{} has {} {u}, {} has {} {u} and {} has {} {u}. How many {u} do they have?"
    )
    race_template = "{}: {} {u}, {}: {} {u}, {}: {} {u}. Who won?"
    old_values = ("Tom", 3, "Sara", 5, "Ann", 7)
    new_values = ("Li", 4, "Bo", 6, "Ed", 9)
    chinese = "小明有{}个苹果。他又买了几个梨？"
    japanese = "日本で一番高い山はどこですか。答えなさい。"
    items = [
        money_template.format(*old_values, u="dollars"),
        race_template.format(*old_values, u="km"),
        chinese.format(3),
        japanese,
        "1 + 2 = 3",
    ]
    items += ["What is 15 percent of 80?", "แมวมีกี่ขา"]
    cases = {
        f"try this: {money_template.format(*new_values, u='euros')} good luck": 0,
        f"results {race_template.format(*new_values, u='miles')} nobody knows": 1,
        f"请回答{chinese.format(12)}谢谢": 2,
        f"𠮷問題{japanese.replace('。', '！')}以上": 3,
        "1+2=3": 4,
        "so what is 20 percent of 50, roughly": 5,
        "ถามว่าแมวมีกี่ขาครับ": 6,
        "Li has 4 euros, Bo has 6 euros and Ed has 9 euros.": None,
        "rooms 1, 2, 3 are free": None,
        "7, 8, 9": None,
        "小明有一只猫。日本で泳ぎます。": None,
    }
    result_df = find_contamination(
        make_corpus_df(spark, list(enumerate(cases))),
        make_benchmark_df(spark, list(enumerate(items))),
    )
    expected = [
        (doc_id, item_id, None if item_id is None else 1.0)
        for doc_id, item_id in enumerate(cases.values())
    ]
    assert (
        sorted(result_df.select("doc_id", "item_id", "coverage").collect()) == expected
    )


def test_preserves_clean_rows_and_handles_empty_inputs(spark):
    docs_df = with_conflicting_columns(
        make_corpus_df(spark, [*EDGE_CASE_DOCUMENTS, (9006, ITEM)])
    )
    assert_same_rows(
        drop_contaminated(docs_df, make_benchmark_df(spark)),
        docs_df.filter(~docs_df.text.eqNullSafe(ITEM)),
    )
    assert_same_rows(drop_contaminated(docs_df, make_benchmark_df(spark, [])), docs_df)
    with pytest.warns(UserWarning, match="2 benchmark items are so short"):
        assert find_contamination(docs_df.limit(0), make_benchmark_df(spark)).isEmpty()


def test_sample_corpus_is_consistent_with_substring_search(spark, corpus_dir):
    items = [row["text"] for row in load(corpus_dir, "benchmark")]
    texts = {row["doc_id"]: row["text"] for row in load(corpus_dir, "documents")}
    exact_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    fragments = [fragment for item in items for fragment in (item[:40], item[-40:])]
    partial_match_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(fragment in text for fragment in fragments)
    }
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_contamination(spark, corpus_dir)
        .filter("contaminated")
        .collect()
    }
    assert exact_match_ids and exact_match_ids <= flagged_ids <= partial_match_ids


def test_shared_instruction_is_not_flagged_and_does_not_inflate_matches(
    spark, monkeypatch
):
    rng = random.Random(1)
    original_best_items = decontamination._best_items
    match_counts = []
    instruction = random_text(rng, 60)
    short_instruction = random_text(rng, 12)
    questions = [random_text(rng, 10, 10**9) for _ in range(200)]
    items = (
        [f"{instruction} {question}" for question in questions]
        + [f"{short_instruction} {question}" for question in questions]
        + [short_instruction]
    )
    cases = {
        f"{random_text(rng, 9)} {instruction} {random_text(rng, 9)}": None
        for _ in range(200)
    }
    cases |= {
        f"{instruction} {questions[3].split()[0]}": None,
        short_instruction.rpartition(" ")[0]: None,
    }
    cases |= {f"so {items[5]} then": 5, f"so {short_instruction} then": 400}

    def spy_best_items(matches_df, evidence):
        match_counts.append(matches_df.count())
        return original_best_items(matches_df, evidence)

    monkeypatch.setattr(decontamination, "_best_items", spy_best_items)
    result_df = find_contamination(
        make_corpus_df(spark, list(enumerate(cases))),
        make_benchmark_df(spark, list(enumerate(items))),
    )
    assert sorted(result_df.select("doc_id", "item_id").collect()) == list(
        enumerate(cases.values())
    )
    assert match_counts[0] < 300


def test_random_substitutions_match_brute_force_sliding_window(spark):
    rng = random.Random(2)
    slot_values = {
        "name": ["Tom", "Li", "McCoy", "DeShawn", "IBM", "eBay", "Émile", "HP"],
        "number": ["3", "12", "seven", "40", "1999", "86", "5th", "ninety"],
        "unit": ["km", "miles", "euros", "kg", "hours", "percent", "cups", "ft"],
    }
    kind_by_word = {word: kind for kind, words in slot_values.items() for word in words}

    def fill_template(template):
        values = {kind: rng.sample(words, 3) for kind, words in slot_values.items()}
        return [
            token if isinstance(token, str) else values[token[0]][token[1]]
            for token in template
        ]

    def contains_item(words, item):
        for start in range(len(words) - len(item) + 1):
            pairs = set(zip(item, words[start:]))
            if all(
                kind_by_word.get(old, old) == kind_by_word.get(new, new)
                for old, new in pairs
            ):
                if (
                    len(pairs)
                    == len({old for old, _ in pairs})
                    == len({new for _, new in pairs})
                ):
                    return True
        return False

    slots = list(product(slot_values, range(3)))
    raw_templates = (
        [rng.choice([*slots, *random_text(rng, 12).split()]) for _ in range(24)]
        for _ in range(30)
    )
    templates = [
        [
            next(run)
            for _, run in groupby(
                tokens, lambda token: token[0] in slot_values or token
            )
        ]
        for tokens in raw_templates
    ]
    items = [fill_template(template) for template in templates * 8]
    texts = [fill_template(rng.choice(templates)) for _ in range(400)]
    for words in texts[::2]:
        position = rng.randrange(len(words))
        words[position] = rng.choice(
            slot_values.get(kind_by_word.get(words[position]), ["other"])
        )
    texts = [[*random_text(rng, 5).split(), *words, "end"] for words in texts]

    documents, benchmark_items = (
        list(enumerate(map(" ".join, rows))) for rows in (texts, items)
    )
    full_match_config = ContaminationConfig(
        min_consistency=1, min_tokens=1_000, min_coverage=1
    )
    contaminated_df = find_contamination(
        make_corpus_df(spark, documents),
        make_benchmark_df(spark, benchmark_items),
        full_match_config,
    ).filter("contaminated")
    expected = {
        doc_id
        for doc_id, words in enumerate(texts)
        if any(contains_item(words, item) for item in items)
    }
    assert {row.doc_id for row in contaminated_df.collect()} == expected and 200 < len(
        expected
    ) < 350
