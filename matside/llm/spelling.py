"""Group spelling variants by mapping each rare word to a much more frequent word at edit distance 1."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matside.llm.corpus import workspace
from matside.llm.trie_frontier import find_one_edit_neighbours
from matside.operators.skew import salted_join
from matside.sources.scratch import materialize

# The ASCII letters and the upper quarter of Latin-1.
LETTERS = "A-Za-zÀ-ÿ"

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class VariantRule:
    """Thresholds for treating a word as a spelling variant.

    Words need at least ``min_length`` code points and ``min_count`` occurrences: shorter words are too often one edit
    from an unrelated word, and rarer ones are noise. A preferred form must be at least ``min_ratio`` times as frequent
    as its variant.
    """

    min_length: int = 6
    min_count: int = 5
    min_ratio: float = 5

    def __post_init__(self) -> None:
        if self.min_length < 1 or self.min_ratio <= 1:
            raise ValueError(
                "words cannot be empty, and a form must be more frequent than its variant"
            )


def extract_word_occurrences(
    docs: DataFrame, min_length: int = 1, letters: str = LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every maximal run of at least ``min_length`` letters, lowercasing only A-Z.

    Null and empty texts produce no rows, duplicate rows are all counted, and other columns are ignored. A task holds
    the matches of one text at a time, which for a very long text takes several times its size in memory.
    """
    matches = F.regexp_extract_all("text", F.lit(f"[{letters}]{{{min_length},}}+"), 0)
    word = F.col("word")
    ascii_lowercased = F.translate(word, _CAPITALS, _CAPITALS.lower())
    lowercased = F.when(
        F.length(word) == F.octet_length(word), F.lower(word)
    ).otherwise(ascii_lowercased)
    return docs.select("doc_id", F.explode(matches).alias("word")).withColumn(
        "word", lowercased
    )


def _resolve_roots(variants: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each word that has a ``form`` by pointer jumping.

    Counts grow geometrically along a chain of forms, so chains are short.
    """
    roots = variants.selectExpr("word", "form AS root")
    while True:
        next_hops = roots.selectExpr("word AS root", "root AS further")
        updated_df = salted_join(roots, next_hops, ["root"], "left", spread_by=["word"])
        updated_df = materialize(
            updated_df.selectExpr("word", "coalesce(further, root) AS root", "further"),
            "roots",
        )
        roots = updated_df.drop("further")
        if updated_df.filter("further IS NOT NULL").isEmpty():
            return roots


def group_spellings(
    occurrences: DataFrame, rule: VariantRule = VariantRule()
) -> DataFrame:
    """Aggregate ``word`` occurrences into one row per word that meets the :class:`VariantRule` thresholds.

    ``n`` is the word's count and ``n_near`` the number of words at edit distance 1. ``form`` is the most frequent of
    these, with ties going to the first in code point order, and ``form_n`` is its count. Both are null if that count
    is too low. ``root`` is the end of the chain of forms, or the word itself if it has no form. Null words and other
    columns are ignored, words are never truncated, and empty input returns an empty result.
    """
    with workspace(occurrences.sparkSession) as persist_result:
        words = occurrences.select("word").filter(F.length("word") >= rule.min_length)
        word_counts = words.groupBy("word").agg(F.count("*").alias("n"))
        vocabulary = materialize(
            word_counts.filter(F.col("n") >= rule.min_count), "vocabulary"
        )

        candidates = find_one_edit_neighbours(vocabulary).join(
            vocabulary.toDF("neighbour", "form_n"), "neighbour"
        )
        best = F.min(
            F.struct(-F.col("form_n"), F.col("neighbour").alias("form"), "form_n")
        ).alias("best")
        stats = vocabulary.join(
            candidates.groupBy("word").agg(F.count("*").alias("n_near"), best),
            "word",
            "left",
        )
        stats = stats.withColumn(
            "best",
            F.when(F.col("best.form_n") >= F.col("n") * rule.min_ratio, F.col("best")),
        )
        forms = materialize(
            stats.selectExpr("word", "n", "coalesce(n_near, 0) AS n_near", "best.*"),
            "forms",
        )

        resolved_df = forms.join(
            _resolve_roots(forms.filter("form IS NOT NULL")), "word", "left"
        )
        columns = (
            "word",
            "form",
            "coalesce(root, word) AS root",
            "n",
            "n_near",
            "form_n",
        )
        return persist_result(resolved_df.selectExpr(*columns), "spellings")
