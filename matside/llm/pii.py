"""Sanitise PII and the terms that could re-identify it, using only built-in Spark functions.

Regexes detect protected entities, such as an e-mail address. Masking them is not enough when a surname or street
co-occurs with that address and rarely appears elsewhere. Following Sanchez and Batet (2016), a term ``t`` discloses
``PMI(c, t) = log(P(c | t) / P(c))`` of the information content ``IC(c) = -log P(c)`` needed to identify the entity
``c``. The probabilities are document frequencies over the whole corpus, and PMI / IC is the term's *disclosure* score:
1 if the term implies the entity, 0 if they are independent. The score is discounted when few texts support it.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matside.llm.bloom import BloomFilter
from matside.llm.corpus import size_store_for_rows, workspace
from matside.llm.spans import to_char_array, find_all, let, replace_spans
from matside.operators.skew import HotKeys, find_hot_keys, salted_join
from matside.sources.scratch import materialize

# Span kind for a term that reveals an entity.
TERM = "term"

_TERM_CHARACTER = r"[\p{L}\p{M}\p{N}]"
_TERMS = f"{_TERM_CHARACTER}++"
# Placeholder for each character of an entity.
_BLANK = "\ufffc"
_SENTENCE_START = r"(?:^|[!?\n]|\.(?<!\b(?:Mr|Mrs|Ms|Dr|Prof|\p{Lu})\.))[^\p{L}\p{M}\p{N}.!?\n\ufffc]*+"
# Matches a word that is capitalised only because it starts a sentence. Possible names are excluded: words followed by
# another capital, alone on their line (as in a heading or signature), or in a sentence that contains an entity.
_PLAIN_OPENER = (
    rf"{_SENTENCE_START}\p{{Lu}}[\p{{Ll}}\p{{M}}]*+(?!{_TERM_CHARACTER})"
    r"(?!\h\p{Lu}|[^\p{L}\p{N}.!?\n]*+(?:\n|\z)|[^.!?\n\ufffc]*+\ufffc)"
)
# Runs of five or more all-caps words are treated as emphasis rather than names.
_SHOUTED = (
    r"(?<![\p{L}\p{M}\p{N}])(?:\p{Lu}[\p{Lu}\p{M}]*+(?:[^\p{L}\p{N}\ufffc]++|\z)){5,}+"
)
# Mean similarity threshold for near-duplicates, and the number of sketch bits per text used to estimate similarity.
_NEAR_COPIES, _SKETCH_BITS = 0.5, 32
# Number of a text's entities that are paired with its terms in one task.
_ENTITIES_PER_PIECE = 64
# Caps the Bloom filter of revealing terms at 3 MB. Overfilling it only lets more false positives into the join.
_MAX_SIEVE_KEYS = 2**24
_SPANS = "array<struct<start: int, end: int, kind: string, replacement: string>>"


class Detector(NamedTuple):
    """A detector for one kind of entity: the matches of ``pattern`` that pass ``check``.

    Every match contains a character of the class ``[cue]``, so a cheap prefilter can skip most texts.
    """

    pattern: str
    cue: str = r"\S"
    check: Callable[[Column], Column] | None = None


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: octet.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"),
    )


def _is_card_number(value: Column) -> Column:
    def passes_luhn(reversed_digits: Column) -> Column:
        def add_digit(acc: Column, pos: Column) -> Column:
            digit = F.substr(reversed_digits, pos, F.lit(1))
            doubled = F.translate(digit, "0123456789", "0246813579")
            return acc + F.when(pos % 2 == 0, doubled).otherwise(digit).cast("int")

        checksum = F.aggregate(
            F.sequence(F.lit(1), F.length(reversed_digits)), F.lit(0), add_digit
        )
        return F.length(reversed_digits).between(13, 19) & (checksum % 10 == 0)

    return let(F.reverse(_extract_digits(value)), passes_luhn)


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


# The lookbehinds and possessive quantifiers do not affect matches. They ensure linear time and constant stack depth on
# long character runs.
DETECTORS = {
    "email": Detector(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    "ip": Detector(
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "0-9", _is_ip_address
    ),
    "card": Detector(r"[0-9](?:[ -]?[0-9])++", "0-9", _is_card_number),
    "phone": Detector(r"\+[0-9][ ().0-9-]+[0-9]", r"\+", _is_phone_number),
}


@dataclass(frozen=True)
class PiiPolicy:
    """Entity detectors and disclosure thresholds for PII sanitisation.

    A term and an entity co-occur if one document contains both, at any distance. One co-occurrence is enough to link
    them if the term looks like a name or number (it has a capital or digit). Every text has some rare ordinary words,
    so these need ``min_support`` distinct texts, or more if the probability of any word in those texts co-occurring
    that often by chance exceeds ``coincidence``. Any single co-occurrence may also be coincidental, so the disclosure
    is discounted by the probability that all of them are. Duplicates and near-duplicates count as one text.

    In every document that contains it, a term is generalised to its class, such as ``[NAME]``, if its disclosure
    reaches ``generalise_at``, and removed if it reaches ``remove_at``. With the defaults, a single co-occurrence can
    trigger generalisation but not removal.
    """

    generalise_at: float = 0.9
    remove_at: float = 0.99
    min_support: int = 2
    coincidence: float = 0.05
    detectors: Mapping[str, Detector] = field(default_factory=DETECTORS.copy)


def find_entities(
    text: Column, detectors: Mapping[str, Detector] = DETECTORS
) -> Column:
    """Return a text's entities as structs of ``start``, ``end``, ``value`` and ``kind``, ordered by kind, then start.

    A null text returns an empty array.
    """

    def run_detector(kind: str, detector: Detector) -> Column:
        matches = find_all(text, detector.pattern)
        valid_matches = (
            F.filter(matches, lambda match: detector.check(match["value"]))
            if detector.check
            else matches
        )
        labelled = F.transform(
            valid_matches, lambda match: match.withField("kind", F.lit(kind))
        )
        return F.when(text.rlike(f"[{detector.cue}]"), labelled).otherwise(F.array())

    may_match = text.rlike(
        f"[{''.join(dict.fromkeys(detector.cue for detector in detectors.values()))}]"
    )
    return F.when(
        may_match, F.concat(*(run_detector(*entry) for entry in detectors.items()))
    ).otherwise(F.array())


def _extract_lowercase_terms(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(_TERMS), 0))


def _extract_identifying_terms(text: Column) -> Column:
    """Extract and lowercase terms with a digit or capital, ignoring plain sentence openers and long all-caps runs."""
    stripped = F.regexp_replace(
        F.regexp_replace(text, _PLAIN_OPENER, " "), _SHOUTED, " "
    )
    terms = F.array_distinct(F.regexp_extract_all(stripped, F.lit(_TERMS), 0))
    return F.array_distinct(
        F.transform(
            F.filter(terms, lambda term: term.rlike(r"[\p{Lu}\p{Lt}\p{N}]")), F.lower
        )
    )


def _flag_identifying_terms(text: Column) -> Column:
    """Return each distinct lowercase ``term`` in a text, with an ``identifying`` flag for names and numbers."""

    def with_flag(terms: Column, identifying: bool) -> Column:
        return F.transform(
            terms,
            lambda term: F.struct(
                term.alias("term"), F.lit(identifying).alias("identifying")
            ),
        )

    def flag_all_terms(names: Column) -> Column:
        return F.concat(
            with_flag(names, True),
            with_flag(F.array_except(_extract_lowercase_terms(text), names), False),
        )

    return let(_extract_identifying_terms(text), flag_all_terms)


def _split_corpus(docs: DataFrame, policy: PiiPolicy) -> tuple[DataFrame, DataFrame]:
    """Split documents into those with ``entities``, which get a unique ``number``, and those without.

    The ``row`` struct holds the input columns.
    """
    rows = docs.select(
        F.struct("*").alias("row"),
        find_entities(F.col("text"), policy.detectors).alias("entities"),
    )
    has_entities = F.size("entities") > 0
    return rows.filter(has_entities).withColumn(
        "number", F.monotonically_increasing_id()
    ), rows.filter(~has_entities)


def _blank_entities(docs: DataFrame) -> DataFrame:
    """Replace entities with placeholder characters so that no terms are extracted from inside them."""
    text = replace_spans(
        F.col("row.text"),
        F.col("entities"),
        lambda _, length: F.repeat(F.lit(_BLANK), length),
    )
    return docs.select(
        "number",
        "entities",
        F.xxhash64("row.text").alias("text_hash"),
        text.alias("text"),
    )


def _minhash_sketch(text: Column) -> Column:
    """Compute a 1-bit MinHash sketch of a text's word bigrams.

    Two sketches agree on each bit with probability ``(1 + J) / 2``, where ``J`` is the Jaccard similarity.
    """

    def smallest_bigram_hashes(words: Column) -> Column:
        bigrams = F.zip_with(
            words,
            F.slice(words, 2, F.size(words)),
            lambda left, right: F.xxhash64(left, right),
        )
        return F.slice(F.sort_array(F.array_distinct(bigrams)), 1, 2 * _SKETCH_BITS)

    def minhash_bits(bigrams: Column) -> Column:
        def add_bit(bits: Column, seed: Column) -> Column:
            return 2 * bits + F.pmod(
                F.array_min(
                    F.transform(bigrams, lambda bigram: F.xxhash64(bigram, seed))
                ),
                2,
            )

        return F.aggregate(
            F.sequence(F.lit(1), F.lit(_SKETCH_BITS)), F.lit(0).cast("long"), add_bit
        )

    return let(
        let(
            F.regexp_extract_all(F.lower(text), F.lit(_TERMS), 0),
            smallest_bigram_hashes,
        ),
        minhash_bits,
    )


def _support_count() -> Column:
    """Aggregate distinct texts to their count, or to 1 if their ``sketch`` and ``length`` indicate near-duplicates."""
    biases = " + ".join(
        f"pow(2 * sum(getbit(sketch, {bit})) - count(*), 2)"
        for bit in range(_SKETCH_BITS)
    )
    # Mean pairwise similarity. Bigram sets can hide large differences in text length, so these are penalised below.
    similarity = f"try_divide(({biases}) / {_SKETCH_BITS} - count(*), count(*) * (count(*) - 1D))"
    return F.expr(
        f"if({similarity} * exp(-stddev_pop(log(length))) >= {_NEAR_COPIES}, 1, count(*))"
    )


def _distinct_entity_texts(masked: DataFrame) -> DataFrame:
    """Deduplicate texts that contain entities, returning each with ``copies``, ``sketch`` and hashed ``entities``."""

    def hash_entity(entity: Column) -> Column:
        return F.xxhash64(
            entity["kind"], F.lower(F.translate(entity["value"], " ()-", ""))
        )

    entities = F.array_distinct(F.transform("entities", hash_entity)).alias("entities")
    pii_texts = masked.filter(F.size("entities") > 0)
    deduplicated = pii_texts.groupBy("text_hash", "text", entities).agg(
        F.count("*").alias("copies")
    )
    return deduplicated.withColumns(
        {"sketch": _minhash_sketch(F.col("text")), "length": F.length("text")}
    )


def _entity_mentions(pii_texts: DataFrame) -> DataFrame:
    """Return one row per ``entity`` and text, with the entity's document frequency as ``with_entity``.

    Entities that occur in exactly the same texts have the same scores, so only one representative is kept. A list of
    thousands of addresses is then paired with its terms only once. Each text's remaining entities are split into
    batches, identified by ``piece``.
    """
    mentions = pii_texts.select(
        "text_hash", "copies", F.explode("entities").alias("entity")
    )
    entities = (
        mentions.groupBy("entity")
        .agg(
            F.sum("copies").alias("with_entity"), F.bit_xor("text_hash").alias("texts")
        )
        .groupBy("with_entity", "texts")
        .agg(F.min("entity").alias("entity"))
    )
    batch_id = F.expr(
        f"row_number() OVER (PARTITION BY text_hash ORDER BY entity) DIV {_ENTITIES_PER_PIECE}"
    )
    with_counts = salted_join(mentions, entities, ["entity"], spread_by=["text_hash"])
    return with_counts.drop("copies", "texts").withColumn("piece", batch_id)


def _disclosure_score(cooccurrences: Column) -> Column:
    information = F.col("information")
    return F.try_divide(
        information + F.log(cooccurrences / F.col("with_term")), information
    )


def _score_linked_terms(
    masked: DataFrame,
    other_docs: DataFrame,
    n_docs: int,
    policy: PiiPolicy,
    at_least: float | None = None,
) -> DataFrame:
    """Return the maximum disclosure of each term linked to an entity, dropping scores below ``at_least`` if given.

    ``elsewhere`` is true if the term also occurs in a document without entities.
    """
    pii_texts = materialize(_distinct_entity_texts(masked), "holders")
    mentions = size_store_for_rows(materialize, n_docs)(
        _entity_mentions(pii_texts), "mentions"
    )
    mentions = mentions.withColumn("information", F.log(n_docs / F.col("with_entity")))

    text = F.col("text")
    term = F.explode(_extract_lowercase_terms(text)).alias("term")
    texts = masked.selectExpr("text", "false AS elsewhere").union(
        other_docs.selectExpr("row.text", "true")
    )
    terms = texts.select(term, "elsewhere").groupBy("term")
    terms = terms.agg(
        F.count("*").alias("with_term"), F.bool_or("elsewhere").alias("elsewhere")
    )
    flagged = pii_texts.withColumn("marked", _flag_identifying_terms(text)).withColumn(
        "n_terms", F.size("marked")
    )
    postings = flagged.select(
        "text_hash", "copies", "sketch", "length", "n_terms", F.inline_outer("marked")
    )
    postings = salted_join(
        postings,
        terms,
        ["term"],
        spread_by=["text_hash"],
        hot=find_hot_keys(pii_texts.select(term), "term"),
    )

    # The smaller document frequency bounds the co-occurrence count, so prune pairs that cannot reach the threshold.
    is_candidate = (
        F.lit(True)
        if at_least is None
        else _disclosure_score(F.least("with_entity", "with_term")) >= at_least
    )
    batches = mentions.groupBy("text_hash", "piece")
    batches = batches.agg(
        F.max("with_entity").alias("with_entity"),
        F.min("information").alias("information"),
    )
    postings = (
        postings.join(batches, "text_hash")
        .filter(F.coalesce(is_candidate, F.lit(True)))
        .drop("with_entity", "information")
    )
    p_spurious = F.col("n_terms") * F.exp(
        -F.col("information") * (F.col("support") - 1)
    )
    is_significant = (F.col("support") >= policy.min_support) & (
        p_spurious <= policy.coincidence
    )
    confidence = 1 - F.pow(F.lit(policy.coincidence), "support")
    disclosures = (
        postings.join(mentions, ["text_hash", "piece"])
        .filter(is_candidate)
        .groupBy("entity", "term", "elsewhere", "information", "with_term")
        .agg(
            F.sum("copies").alias("with_both"),
            _support_count().alias("support"),
            F.sum("n_terms").alias("n_terms"),
            F.bool_or("identifying").alias("identifying"),
        )
        .filter(F.col("identifying") | is_significant)
        .groupBy("term", "elsewhere")
        .agg(
            F.max(confidence * _disclosure_score(F.col("with_both"))).alias(
                "disclosure"
            )
        )
    )
    return (
        disclosures
        if at_least is None
        else disclosures.filter(F.col("disclosure") >= at_least)
    )


def compute_term_disclosures(
    docs: DataFrame, policy: PiiPolicy = PiiPolicy()
) -> DataFrame:
    """Return each lowercase ``term`` linked to an entity with its maximum ``disclosure``, for tuning thresholds.

    An entity that occurs in every document carries no information and yields a null score.
    """
    with workspace(docs.sparkSession) as persist:
        pii_docs, other_docs = _split_corpus(docs.select("text"), policy)
        masked = materialize(_blank_entities(pii_docs), "blanked")
        return persist(
            _score_linked_terms(masked, other_docs, docs.count(), policy).drop(
                "elsewhere"
            ),
            "disclosures",
        )


def _find_texts_with_terms(docs: DataFrame, terms: DataFrame, count: int) -> DataFrame:
    """Return the ``text_hash`` of each text that contains any of the ``count`` given terms.

    A Bloom filter drops most non-matching terms before the join.
    """
    bloom = BloomFilter.of(
        terms.selectExpr("term AS key"),
        min(256 * count, _MAX_SIEVE_KEYS),
        error_rate=0.5,
        seed=0,
    )
    postings = docs.select(F.xxhash64("text").alias("text_hash"), "text")
    postings = postings.select(
        "text_hash", F.explode(_extract_lowercase_terms(F.col("text"))).alias("term")
    )
    candidates = materialize(
        postings.filter(bloom.may_hold(F.col("term"))), "likely-terms"
    )
    return (
        salted_join(candidates, terms, ["term"], "left_semi", spread_by=["text_hash"])
        .select("text_hash")
        .distinct()
    )


def _split_by_text_hash(
    docs: DataFrame, hashes: DataFrame, hot: HotKeys
) -> tuple[DataFrame, DataFrame]:
    """Split documents into those whose ``text_hash`` is in ``hashes``, given a negative ``number``, and the rest."""
    rows = docs.withColumns(
        {"text_hash": F.xxhash64("row.text"), "origin": F.spark_partition_id()}
    )
    matched, unmatched = (
        salted_join(
            rows, hashes, ["text_hash"], how, spread_by=["origin"], hot=hot
        ).select(*docs.columns)
        for how in ("left_semi", "left_anti")
    )
    return matched.withColumn("number", -1 - F.monotonically_increasing_id()), unmatched


def _find_term_spans(
    masked: DataFrame, risky_terms: DataFrame, policy: PiiPolicy
) -> DataFrame:
    """Return the spans of revealing terms in each document, keyed by ``number``.

    A term between two non-whitespace characters is generalised but never removed, since joining its neighbours could
    form a new entity, such as an address.
    """

    def find_terms_with_context(chars: Column) -> Column:
        def is_enclosed(term: Column) -> Column:
            return F.concat(
                F.get(chars, term["start"] - 1), F.get(chars, term["end"])
            ).rlike(r"\S\S")

        return F.transform(
            find_all(F.col("text"), _TERMS),
            lambda term: term.withField("wedged", is_enclosed(term)),
        )

    value = F.col("value")
    replacement = (
        F.when(
            (F.col("disclosure") >= policy.remove_at) & F.expr("wedged IS NOT TRUE"), ""
        )
        .when(value.rlike(r"\p{N}"), "[NUMBER]")
        .when(value.rlike(r"^\p{Lu}"), "[NAME]")
        .otherwise("[WORD]")
    )
    span = F.struct(
        "start", "end", F.lit(TERM).alias("kind"), replacement.alias("replacement")
    )
    all_terms = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(_TERMS), 0))
    hot = find_hot_keys(masked.select(all_terms.alias("term")), "term")
    occurrences = masked.select(
        "number", F.inline(let(to_char_array(F.col("text")), find_terms_with_context))
    )
    occurrences = occurrences.withColumn("term", F.lower(value))
    matches = salted_join(
        occurrences, risky_terms, ["term"], spread_by=["number", "start"], hot=hot
    )
    return matches.groupBy("number").agg(
        F.sort_array(F.collect_list(span)).alias("terms")
    )


def sanitise(docs: DataFrame, policy: PiiPolicy = PiiPolicy()) -> DataFrame:
    """Mask every entity as ``[EMAIL]``, ``[IP]`` and so on, and generalise or remove the terms that reveal one.

    For each input row, returns its columns as the struct ``row``, the sanitised ``text``, and ``spans``. Each span has
    ``start`` and ``end`` offsets into the original text, a ``kind`` and a ``replacement``. Entity spans come first,
    ordered by kind and start, followed by term spans ordered by start.

    Null and empty texts are unchanged. Duplicate rows count towards frequencies but not support. Empty input returns
    no rows. A very long text is searched without splitting, and rewriting it allocates one object per character.
    """

    def to_mask_span(entity: Column) -> Column:
        label = F.concat(F.lit("["), F.upper(entity["kind"]), F.lit("]"))
        return F.struct(entity["start"], entity["end"], entity["kind"], label)

    with workspace(docs.sparkSession) as persist:
        pii_docs, other_docs = _split_corpus(docs, policy)
        pii_docs = persist(pii_docs, "exposed")
        masked = materialize(_blank_entities(pii_docs), "blanked")
        n_docs = docs.count()
        risky_terms = _score_linked_terms(
            masked, other_docs, n_docs, policy, at_least=policy.generalise_at
        )
        risky_terms = size_store_for_rows(materialize, n_docs)(risky_terms, "revealing")
        if count := (shared_terms := risky_terms.filter("elsewhere")).count():
            hashes = size_store_for_rows(persist, n_docs)(
                _find_texts_with_terms(docs, shared_terms, count), "revealing-texts"
            )
            hot_keys = find_hot_keys(
                docs.select(F.xxhash64("text").alias("text_hash")), "text_hash"
            )
            matched_docs, other_docs = _split_by_text_hash(other_docs, hashes, hot_keys)
            matched_docs = persist(matched_docs, "exposed")
            pii_docs, masked = pii_docs.union(matched_docs), masked.union(
                _blank_entities(matched_docs)
            )
        term_spans = size_store_for_rows(persist, n_docs)(
            _find_term_spans(masked, risky_terms, policy), "term-spans"
        )

    no_spans = F.array().cast(_SPANS)
    spans = F.concat(
        F.transform("entities", to_mask_span).cast(_SPANS),
        F.coalesce("terms", no_spans),
    )
    text = replace_spans(
        F.col("row.text"), F.col("spans"), lambda span, _: span["replacement"]
    )
    annotated = pii_docs.join(term_spans, "number", "left").withColumn("spans", spans)
    return annotated.select("row", text.alias("text"), "spans").union(
        other_docs.select("row", "row.text", no_spans)
    )


def sanitise_texts(docs: DataFrame, policy: PiiPolicy = PiiPolicy()) -> DataFrame:
    """Replace ``text`` with the output of :func:`sanitise`, preserving all rows and other columns."""
    return (
        sanitise(docs, policy)
        .select(F.col("row").withField("text", F.col("text")).alias("row"))
        .select("row.*")
    )
