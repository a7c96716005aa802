"""Fuzzy-match input names to wrestlers, ignoring word order, case and accents and tolerating small misspellings."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matside.operators.skew import find_hot_keys, grid_join, salted_join
from matside.sources.scratch import materialize

MAX_EDIT_DISTANCE = 2

# Prefix length for blocking keys. Names within the edit distance still share a key when truncated, so no match is lost.
_KEY_LENGTH = 16


def _normalize_name(unaccented: Column) -> Column:
    words = F.regexp_extract_all(F.lower(unaccented), F.lit(r"[\p{L}\p{Nd}]+"), 0)
    return F.array_join(F.sort_array(words), " ")


def normalize_names(names: DataFrame) -> DataFrame:
    """Return each distinct ``name`` with its normalized ``form``: lowercased, accents stripped and words sorted.

    For example, ``Ash, Ánn`` becomes ``ann ash``. Null names are dropped. Spark has no built-in Unicode
    decomposition, so distinct non-ASCII names go through a Python UDF for that step.
    """

    @F.arrow_udf("string")
    def normalize_nfd(texts: pa.Array) -> pa.Array:
        return pc.utf8_normalize(texts, "NFD")

    name = F.col("name")
    is_ascii = F.length("name") == F.octet_length("name")
    ascii_names, non_ascii_names = (
        names.select("name").filter(condition).distinct()
        for condition in (is_ascii, ~is_ascii)
    )
    unaccented = F.regexp_replace(normalize_nfd(F.make_valid_utf8(name)), r"\p{M}+", "")
    return ascii_names.withColumn("form", _normalize_name(name)).union(
        non_ascii_names.withColumn("form", _normalize_name(unaccented))
    )


def _explode_deletion_keys(df: DataFrame, column: str) -> DataFrame:
    """Generate blocking keys for each distinct normalized name by deleting up to ``MAX_EDIT_DISTANCE`` characters.

    Names within that edit distance share at least one key.
    """
    variants = df.select(column).filter(F.col(column) != "").distinct()
    variants = variants.selectExpr(
        column, f"left({column}, {_KEY_LENGTH}) AS variant", "1 AS place"
    )
    for _ in range(MAX_EDIT_DISTANCE):
        # The position past the end is a no-op, which preserves variants with fewer deletions.
        variants = variants.withColumn(
            "place", F.expr("explode(sequence(place, length(variant) + 1))")
        )
        variants = variants.withColumn(
            "variant", F.expr("overlay(variant, '', place, 1)")
        )
    return variants.select(column, F.xxhash64("variant").alias("key"))


def _shuffle_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Join with a sort-merge hint to prevent a broadcast.

    Spark estimates the size of the exploded variants from the stored names, which are about 100 times smaller, and
    would otherwise broadcast them.
    """
    return grid_join(
        left,
        right.hint("merge"),
        [key],
        find_hot_keys(left, key),
        find_hot_keys(right, key),
    )


def resolve_wrestler_names(pairings: DataFrame, raw: DataFrame) -> DataFrame:
    """Return, for each pairing, every ``candidate_id`` with a name within two edits of the input ``wrestler``.

    An id's known names come from its own rows and from rows that list it as the opponent. Names are compared after
    :func:`normalize_names`. ``is_resolved`` marks a candidate with a strictly smaller edit distance than all others.
    A pairing without candidates gets one row with a null candidate and distance.
    """
    names = raw.selectExpr(
        "stack(2, wrestler_id, wrestler, opponent_id, opponent) AS (candidate_id, name)"
    ).distinct()
    names = names.unionByName(
        pairings.selectExpr("pairing_id", "wrestler AS name"), allowMissingColumns=True
    )
    names = materialize(names, "names")
    name_lookup = normalize_names(names).hint("merge")
    normalized = salted_join(
        names, name_lookup, ["name"], "left", spread_by=["candidate_id", "pairing_id"]
    )
    normalized = materialize(normalized.drop("name"), "name-forms")
    known_names = normalized.filter("candidate_id IS NOT NULL").selectExpr(
        "candidate_id", "form AS known"
    )
    input_names = normalized.filter("pairing_id IS NOT NULL").selectExpr(
        "pairing_id", "form AS typed"
    )

    name_pairs = _shuffle_join(
        _explode_deletion_keys(input_names, "typed"),
        _explode_deletion_keys(known_names, "known"),
        "key",
    ).drop("key")
    fuzzy_matches = name_pairs.withColumn(
        "distance", F.levenshtein("typed", "known", MAX_EDIT_DISTANCE)
    ).filter("distance >= 0")
    by_candidate = _shuffle_join(
        materialize(fuzzy_matches.distinct(), "close-names"), known_names, "known"
    ).groupBy("typed", "candidate_id")
    candidates = materialize(
        by_candidate.agg(F.min("distance").alias("distance")), "candidates"
    )

    hot_candidate_keys = find_hot_keys(candidates, "typed")
    min_distances = candidates.groupBy("typed", "distance").count().groupBy("typed")
    min_distances = min_distances.agg(
        F.min(F.struct("distance", "count")).alias("nearest")
    ).hint("merge")
    flagged_candidates = salted_join(
        candidates,
        min_distances,
        ["typed"],
        spread_by=["candidate_id"],
        hot=hot_candidate_keys,
    ).selectExpr(
        "typed",
        "candidate_id",
        "distance",
        "distance = nearest.distance AND nearest.count = 1 AS is_resolved",
    )
    hot_input_keys = find_hot_keys(input_names, "typed")
    unmatched = salted_join(
        input_names,
        min_distances,
        ["typed"],
        "left_anti",
        spread_by=["pairing_id"],
        hot=hot_input_keys,
    )
    matched = grid_join(
        input_names,
        flagged_candidates.hint("merge"),
        ["typed"],
        hot_input_keys,
        hot_candidate_keys,
    )
    return (
        matched.unionByName(unmatched, allowMissingColumns=True)
        .drop("typed")
        .fillna({"is_resolved": False})
    )
