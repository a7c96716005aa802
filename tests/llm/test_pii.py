"""Tests for PII handling against Python regexes and hand-computed disclosure scores. All PII here is synthetic."""

import hashlib
import math
import random
import re

import pytest

from matside.llm import pii, queries
from matside.llm.pii import (
    PiiPolicy,
    sanitise,
    sanitise_texts,
    compute_term_disclosures,
)
from tests.compare import assert_same_rows, load, collect_rows, written_plans
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_corpus_df,
    replace_random_words,
    random_text,
    with_conflicting_columns,
)


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}

# "Quillfeather" always co-occurs with the email address, "harbour" also occurs once without it, and "the" is in every row.
PII_DOCUMENTS = [
    (1, "Quillfeather runs the harbour, ask ann@mail.example today"),
    (2, "🤼 ann@mail.example is the harbour office of QUILLFEATHER"),
    (3, f"the harbour: quillfeather, ANN@mail.example {'and on ' * 60}Quillfeather"),
    (4, "the harbour was calm"),
    (5, "the server 10.0.0.1 belongs to Unique"),
    *((doc_id, f"the filler {doc_id}") for doc_id in range(6, 101)),
]


def expected_base_columns(doc_id, text):
    spans = {
        kind: [
            match.span()
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        ]
        for kind, (pattern, is_valid) in PII_RULES.items()
    }
    serialised_spans = ",".join(
        f"{kind}:{start}:{end}" for kind in PII_RULES for start, end in spans[kind]
    )
    counts = {f"n_{kind}": len(spans[kind]) for kind in PII_RULES}
    return {
        "doc_id": doc_id,
        **counts,
        "base_sha256": hashlib.sha256(serialised_spans.encode()).hexdigest(),
        "spans": serialised_spans,
    }


def test_entity_detection_matches_python_regex_reference(spark, corpus_dir, tmp_path):
    fragments = "a@b.c _d@e.f x@y 1.2.3.4 256.1.1.1 0001.2.3.255 4111111111111111 4111-1111-1111-1111 +1 (555) 010-2233"
    fragments, rng = [*fragments.split(), *" .-+@7é🤼\n", " ", " "], random.Random(1)
    documents = [
        (row["doc_id"], row["text"]) for row in load(corpus_dir, "documents")
    ] + EDGE_CASE_DOCUMENTS
    documents += [
        (10_000 + n, "".join(rng.choices(fragments, k=rng.randrange(14))))
        for n in range(1_500)
    ]
    with_conflicting_columns(make_corpus_df(spark, documents)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    with written_plans() as plans:
        result_df = queries.personal_data(spark, str(tmp_path))
        result_df.write.parquet(str(tmp_path / "result"))
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD|Cartesian|NestedLoop", "".join(plans)
    )

    actual = collect_rows(spark.read.parquet(str(tmp_path / "result")))
    for row in actual:
        assert not re.search(PII_RULES["email"][0], row.pop("sanitised_text") or "")
        row["spans"] = row["spans"].partition(",term:")[0]
    assert_same_rows(
        actual, [expected_base_columns(*document) for document in documents]
    )


def test_disclosure_is_mutual_information_over_information_content(spark):
    actual = dict(
        compute_term_disclosures(make_corpus_df(spark, PII_DOCUMENTS)).collect()
    )
    harbour_ratio = math.log(100 / 4) / math.log(100 / 3)
    support_weight = 1 - 0.05**3
    assert actual == pytest.approx(
        {
            "quillfeather": support_weight,
            "harbour": support_weight * harbour_ratio,
            "the": 0,
            "unique": 0.95,
        }
    )


def test_quasi_identifiers_are_generalised_or_removed(spark, hot_keys):
    docs_df = with_conflicting_columns(
        make_corpus_df(spark, PII_DOCUMENTS + EDGE_CASE_DOCUMENTS)
    )
    sanitised_by_id = {
        1: " runs the [WORD], ask [EMAIL] today",
        2: "🤼 [EMAIL] is the [WORD] office of ",
        3: f"the [WORD]: , [EMAIL] {'and on ' * 60}",
        4: "the [WORD] was calm",
        5: "the server [IP] belongs to [NAME]",
    }
    expected = [
        row | {"text": sanitised_by_id.get(row["doc_id"], row["text"])}
        for row in collect_rows(docs_df)
    ]
    assert_same_rows(sanitise_texts(docs_df), expected)


def test_names_are_masked_corpus_wide_and_duplicates_add_no_support(spark):
    name_only_doc = (200, "Quillfeather was in the clinic")
    filler_docs = [(doc_id, "the filler") for doc_id in range(300, 400)]
    with written_plans() as plans:
        texts = dict(
            sanitise_texts(
                make_corpus_df(
                    spark,
                    [
                        *PII_DOCUMENTS,
                        *[PII_DOCUMENTS[4]] * 3,
                        name_only_doc,
                        *filler_docs,
                    ],
                )
            ).collect()
        )
    assert (texts[200], texts[5]) == (
        "[NAME] was in the clinic",
        "the server [IP] belongs to [NAME]",
    )
    assert texts[6] == "the filler 6" and not re.search(
        "Python|Arrow|Pandas|ExistingRDD", "".join(plans)
    )


def test_rare_words_in_near_duplicates_are_not_masked(spark):
    rng = random.Random(1)
    original = random_text(rng, 200, 10**9)
    texts = (
        [f"{replace_random_words(rng, original, 4)} bo@mail.example" for _ in range(12)]
        + original.split()[:20]
        + ["filler"] * 500
    )
    sanitised_df = sanitise_texts(make_corpus_df(spark, list(enumerate(texts))))
    assert sorted(sanitised_df.collect()) == list(
        enumerate(text.replace("bo@mail.example", "[EMAIL]") for text in texts)
    )


def test_all_caps_phrases_are_not_treated_as_names(spark):
    template = "write to {}: BUY THESE WONDROUS GADGETS NOW, says NASA"
    texts = dict(
        sanitise_texts(
            make_corpus_df(
                spark, [*PII_DOCUMENTS, (200, template.format("bo@mail.example"))]
            )
        ).collect()
    )
    assert texts[200] == template.format("[EMAIL]").replace("NASA", "[NAME]")


@pytest.mark.parametrize("copies", [1, 3])
def test_masks_names_and_numbers_when_entity_occurs_in_one_distinct_text(spark, copies):
    template = (
        "{} {} rents flat {} from Dr. {} now. Seldom is it damp. {} answers at {}.\n{}"
    )
    text = template.format(
        "Ysolde",
        "Thistlewood",
        "417b",
        "Marrowby",
        "Pennywhistle",
        "bo@mail.example",
        "Oakhollow",
    )
    texts = dict(
        sanitise_texts(
            make_corpus_df(
                spark, PII_DOCUMENTS + [(200, text)] * copies + [(201, "a dr")] * 9
            )
        ).collect()
    )
    assert texts[200] == template.format(
        "[NAME]", "[NAME]", "[NUMBER]", "[NAME]", "[NAME]", "[EMAIL]", "[NAME]"
    )


def test_cooccurrence_ignores_distance_from_entity(spark):
    email_docs = [
        (200 + n, f"wrenfield writes {'and on ' * 20 * n}from cy@mail.example")
        for n in range(10)
    ]
    docs_df = make_corpus_df(
        spark,
        email_docs + [(doc_id, "one writes from here and on") for doc_id in range(90)],
    )
    assert dict(compute_term_disclosures(docs_df).collect())[
        "wrenfield"
    ] == pytest.approx(1)
    texts = dict(sanitise_texts(docs_df).collect())
    assert all(
        texts[doc_id]
        == text.replace("wrenfield", "").replace("cy@mail.example", "[EMAIL]")
        for doc_id, text in email_docs
    )


def test_pruning_finds_same_terms_as_brute_force(spark, hot_keys, monkeypatch):
    monkeypatch.setattr(pii, "_ENTITIES_PER_PIECE", 2)
    rng = random.Random(1)
    addresses = [f"u{n}@mail.example" for n in range(40)]
    codes = [f"c{n}" for n in range(150)]
    token_sets = [
        {*rng.sample(addresses, rng.randrange(3)), *rng.sample(codes, 5)}
        for _ in range(60)
    ]
    token_sets += [*token_sets[:5], {"a@list.example", "b@list.example", "c999"}]

    def compute_disclosure(entity, term):
        entity_count, term_count, pair_count = (
            sum(subset <= tokens for tokens in token_sets)
            for subset in ({entity}, {term}, {entity, term})
        )
        support = len(
            {frozenset(tokens) for tokens in token_sets if {entity, term} <= tokens}
        )
        return (1 - 0.05**support) * (
            1
            + math.log(pair_count / term_count)
            / math.log(len(token_sets) / entity_count)
        )

    pairs = {
        (entity, term)
        for tokens in token_sets
        for entity in tokens
        for term in tokens
        if "@" in entity and "@" not in term
    }
    expected = {
        term for entity, term in pairs if compute_disclosure(entity, term) >= 0.75
    }
    docs_df = make_corpus_df(
        spark, list(enumerate(" ".join(sorted(tokens)) for tokens in token_sets))
    )
    result_df = sanitise(docs_df, PiiPolicy(generalise_at=0.75))
    spans = [
        (row.text, span)
        for row, _, spans in result_df.collect()
        for span in spans
        if span.kind == "term"
    ]
    assert (
        {text[span.start : span.end] for text, span in spans}
        == expected
        < {term for _, term in pairs}
    )


def test_handles_long_runs_many_matches_and_overlapping_spans(spark):
    repetitive_text = (
        f"{'a' * 300_000} @ {'1 ' * 200_000}x {'9' * 200_000} x@{'b.' * 100_000}"
    )
    documents = [
        (1, repetitive_text),
        (2, "é 1.2.3.4, " * 5_000),
        (3, "call +4222222222222 or 1.2.3.4@a.example"),
    ]
    texts = dict(sanitise_texts(make_corpus_df(spark, documents)).collect())
    # Neither run of digits is a card number, but both are masked because they occur only with the email address.
    masked_prefix = re.sub("[19]+", "[NUMBER]", repetitive_text.partition("x@")[0])
    assert texts == {
        1: f"{masked_prefix}[EMAIL].",
        2: "é [IP], " * 5_000,
        3: "call [PHONE] or [IP][EMAIL]",
    }


def test_empty_input(spark):
    assert sanitise(make_corpus_df(spark, [])).isEmpty()


def test_precision_and_recall_on_injected_surnames(spark, corpus_dir):
    distinct_texts = dict.fromkeys(row["text"] for row in load(corpus_dir, "documents"))
    texts = [text for text in distinct_texts if not re.search("[@0-9]", text)]
    surnames = [f"Quill{letter}feather" for letter in "abcdefghij"]
    for i in range(70):
        surname = surnames[i % 10]
        texts[i] += f" Ask {surname}" + (f" at {i % 10}@mail.example" if i < 60 else "")
    results = sanitise(make_corpus_df(spark, list(enumerate(texts)))).collect()
    terms = [
        row.text[span.start : span.end]
        for row, _, spans in results
        for span in spans
        if span.kind == "term"
    ]
    true_positives = sum(term in surnames for term in terms)
    assert true_positives == 70 and len(surnames) / len(set(terms)) >= 0.7
