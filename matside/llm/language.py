"""Hierarchical language identification: predict the language family, then the language within that family.

Both levels use one-vs-one voting among linear support vector machines (SVMs) over hashed byte n-grams. A classifier
trained on just two closely related languages can use all its weights to distinguish them. Each classifier is trained
in its own Spark task.
"""

import math
import warnings
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matside.llm import arrays
from matside.llm.corpus import workspace
from matside.operators.skew import get_top_rows
from matside.sources.scratch import materialize

UNDETERMINED = "und"

# ISO 639-1 codes by language family. Other labels are clustered into families based on their texts.
LANGUAGE_FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "celtic": ("cy", "ga", "gd"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
    "semitic": ("am", "ar", "he", "mt"),
    "indo-iranian": ("bn", "fa", "hi", "mr", "ne", "pa", "ur"),
    "dravidian": ("kn", "ml", "ta", "te"),
    "austronesian": ("id", "ms", "tl"),
}

_FEATURE_BITS = 14
FEATURES = 2**_FEATURE_BITS

# The model is sent to every task, at 64 KiB per classifier. This limit supports about 300 languages.
MAX_CLASSIFIERS = 4_096

# (mask over a four-byte window, odd hash multiplier) for the n-grams of one to four bytes around a letter.
_NGRAM_HASH_PARAMS = (
    (0x0000FF00, 0x9E3779B1),
    (0x0000FFFF, 0x85EBCA77),
    (0x00FFFFFF, 0xC2B2AE3D),
    (0xFFFFFFFF, 0x27D4EB2F),
)
_SPACE = ord(" ")
_LETTERS_ONLY = bytes(
    code if code > 127 or chr(code).isalpha() else _SPACE for code in range(256)
)

_MAX_EPOCHS = 500
_TOLERANCE = 0.01

LanguageGroup = tuple[str, ...]


def _extract_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield feature blocks with one row per text: the square roots of its n-gram frequencies (unit L2 norm)."""
    for row_slice in arrays.block_slices(texts, arrays.MIB, row_bytes=FEATURES):
        data, offsets = arrays.flatten_bytes_with_spaces(
            pc.utf8_lower(texts[row_slice])
        )
        data = np.append(
            arrays.translate(data, _LETTERS_ONLY), np.full(4, _SPACE, np.uint8)
        )
        letter_positions = np.flatnonzero(data != _SPACE)
        # Each window covers the preceding byte, the letter and up to two more bytes, stopping before the next word.
        windows = np.ndarray(len(data) - 3, "<u4", data, strides=(1,))[
            letter_positions - 1
        ]
        windows[data[letter_positions + 1] == _SPACE] &= 0x00FFFFFF
        sizes = np.diff(np.searchsorted(letter_positions, offsets))
        row_starts = arrays.owners(sizes) * FEATURES
        indices = [
            row_starts + ((windows & mask) * factor >> (32 - _FEATURE_BITS))
            for mask, factor in _NGRAM_HASH_PARAMS
        ]
        counts = np.bincount(
            np.concatenate(indices), minlength=len(sizes) * FEATURES
        ).astype(np.float32)
        totals = np.maximum(len(_NGRAM_HASH_PARAMS) * sizes, 1).astype(np.float32)
        yield np.sqrt(counts.reshape(-1, FEATURES) / totals[:, None])


def _one_vs_one_pairs(
    families: Mapping[str, LanguageGroup],
) -> list[tuple[LanguageGroup, LanguageGroup]]:
    """Return each classifier's class pair: all family pairs, then all language pairs within each family."""
    language_pairs = [
        ((left,), (right,))
        for members in families.values()
        for left, right in combinations(members, 2)
    ]
    return [*combinations(families.values(), 2), *language_pairs]


def _one_vs_one_vote(
    margins: np.ndarray, num_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's top-voted class and its minimum pairwise probability, which also breaks ties."""
    pairwise_margins = np.full((len(margins), num_classes, num_classes), np.inf)
    first, second = np.triu_indices(num_classes, 1)
    pairwise_margins[:, first, second], pairwise_margins[:, second, first] = (
        margins,
        -margins,
    )
    # Under the squared hinge loss, a margin in [-1, 1] estimates 2 * probability - 1.
    probabilities = (1 + np.clip(pairwise_margins.min(axis=2), -1, 1)) / 2
    predictions = np.argmax(
        (pairwise_margins > 0).sum(axis=2) + probabilities / 2, axis=1
    )
    return predictions, probabilities[np.arange(len(margins)), predictions]


def _has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted model: its languages grouped by family, and one row of weights per binary classifier."""

    families: Mapping[str, LanguageGroup]
    weights: np.ndarray

    def _classify(self, features: np.ndarray) -> pa.Array:
        sizes = [len(self.families), *map(len, self.families.values())]
        family_margins, *lang_margins = np.split(
            features @ self.weights.T,
            np.cumsum([math.comb(n, 2) for n in sizes]),
            axis=1,
        )
        family_ids, score = _one_vs_one_vote(family_margins, len(self.families))
        language = np.empty(len(features), object)
        for index, members in enumerate(self.families.values()):
            in_family = family_ids == index
            predictions, probabilities = _one_vs_one_vote(
                lang_margins[index][in_family], len(members)
            )
            language[in_family] = np.array(members, object)[predictions]
            score[in_family] = np.minimum(score[in_family], probabilities)
        columns = [
            pa.array(language, pa.string()),
            pa.array(score),
            pa.array(list(self.families)).take(family_ids),
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "family"])

    def predict(self, text: Column) -> Column:
        """Classify each full text and return a struct of ``lang_pred``, ``score`` and ``family``.

        The score is the prediction's minimum pairwise probability across both levels, so a text that resembles no
        trained language scores about 0.5. Null texts and texts without letters get ``und``, score 0 and a null family,
        as do all texts if the model is empty. Exact ties resolve to the first label in code-point order. For very long
        texts, a task needs about 70 bytes of memory per input byte.
        """
        undetermined = F.expr(
            f"named_struct('lang_pred', '{UNDETERMINED}', 'score', 0D, 'family', string(NULL))"
        )
        if not self.families:
            return undetermined

        @F.arrow_udf("lang_pred string, score double, family string")
        def classify(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self._classify(block) for block in _extract_features(texts)]
            )

        return F.when(_has_letter(text), classify(F.make_valid_utf8(text))).otherwise(
            undetermined
        )


def _sparse_features(texts: pa.Array) -> pa.Array:
    blocks = []
    for block in _extract_features(texts):
        rows, columns = np.nonzero(block)
        offsets = np.searchsorted(rows, np.arange(len(block) + 1))
        fields = [
            arrays.to_list_array(values, offsets)
            for values in (columns.astype(np.int16), block[rows, columns])
        ]
        blocks.append(pa.StructArray.from_arrays(fields, ["columns", "values"]))
    return pa.concat_arrays(blocks)


def _train_svm(cost: float, examples: pa.Table) -> pa.Table:
    """Fit a linear SVM with squared hinge loss by dual coordinate descent (Hsieh et al., 2008).

    Class weights are balanced. There is no intercept, so a text that resembles neither class has a margin near 0.
    """
    examples = examples.sort_by([("draw", "ascending"), ("sign", "ascending")])
    split_points = arrays.sizes_to_offsets(arrays.list_sizes(examples["columns"]))[1:-1]
    columns, values = (
        np.split(arrays.flatten_values(examples[name]), split_points)
        for name in ("columns", "values")
    )
    signs = examples["sign"].to_numpy()
    ridge = np.where(signs > 0, np.mean(signs > 0), np.mean(signs < 0)) / cost
    weights = np.zeros(FEATURES)
    duals = np.zeros(len(signs))
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        prev_duals = duals.copy()
        for i in rng.permutation(len(signs)):
            gradient = (
                signs[i] * (weights[columns[i]] @ values[i]) - 1 + ridge[i] * duals[i]
            )
            if step := max(-duals[i], -gradient / (1 + ridge[i])):
                duals[i] += step
                weights[columns[i]] += step * signs[i] * values[i]
        if converged := np.abs(duals - prev_duals).max() < _TOLERANCE:
            break
    fitted = {"weights": [weights.astype(np.float32)], "converged": [converged]}
    return pa.table({"machine": examples["machine"][:1], **fitted})


def _language_centroid(examples: pa.Table) -> pa.Table:
    """Return the L2-normalised mean feature vector of one language."""
    total = np.bincount(
        arrays.flatten_values(examples["columns"]),
        arrays.flatten_values(examples["values"]),
        FEATURES,
    )
    return pa.table(
        {
            "lang": examples["lang"][:1],
            "profile": [(total / np.linalg.norm(total)).astype(np.float32)],
        }
    )


def _cluster_families(examples: DataFrame, languages: Sequence[str]) -> dict[str, str]:
    """Map languages to families by average-linkage clustering, naming each family after its first member.

    For ``n`` languages, about ``n ** (2 / 3)`` families of similar size minimise the number of classifiers.
    """
    num_families = math.ceil(len(languages) ** (2 / 3))
    clusters = [[language] for language in languages]
    if len(clusters) > num_families:
        by_lang = examples.filter(F.col("lang").isin(*languages)).groupBy("lang")
        profiles = (
            by_lang.applyInArrow(
                _language_centroid, "lang string, profile array<float>"
            )
            .toArrow()
            .sort_by("lang")
        )
        centroids = arrays.flatten_values(profiles["profile"]).reshape(-1, FEATURES)
        similarity = centroids @ centroids.T
        sizes = np.ones(len(clusters))
        while np.count_nonzero(sizes) > num_families:
            can_merge = np.triu(np.outer(sizes, sizes) > 0, 1) & (
                sizes[:, None] + sizes <= 2 * len(clusters) / num_families
            )
            pair = list(
                np.unravel_index(
                    np.argmax(np.where(can_merge, similarity, -1)), similarity.shape
                )
            )
            target, source = pair
            similarity[target] = similarity[:, target] = np.average(
                similarity[pair], axis=0, weights=sizes[pair]
            )
            clusters[target], clusters[source] = clusters[target] + clusters[source], []
            sizes[pair] = len(clusters[target]), 0
    return {language: members[0] for members in clusters for language in members}


def _sample_examples(
    labelled: DataFrame, text_counts: Mapping[str, int], max_per_language: int
) -> DataFrame:
    """Sample each language's lowest-hash distinct texts, ranked in ``place``. A pre-filter keeps the shuffle small."""
    fractions = {
        language: 1.5 * max_per_language / max(count, 1)
        for language, count in text_counts.items()
    }
    fraction = F.create_map(
        *(F.lit(part) for entry in fractions.items() for part in entry)
    )[F.col("lang")]
    candidates = labelled.filter(F.col("draw") / 2.0**64 + 0.5 <= fraction).distinct()
    return get_top_rows(candidates, ["lang"], ["draw"], max_per_language, "place")


def _train_svms(
    examples: DataFrame,
    class_pairs: list[tuple[LanguageGroup, LanguageGroup]],
    texts_per_side: int,
    cost: float,
) -> np.ndarray:
    assignments = pa.Table.from_pylist(
        [
            {
                "lang": language,
                "machine": classifier_id,
                "sign": sign,
                "quota": math.ceil(texts_per_side / len(group)),
            }
            for classifier_id, pair in enumerate(class_pairs)
            for sign, group in zip((1, -1), pair)
            for language in group
        ]
    )
    classifiers = (
        examples.join(
            F.broadcast(examples.sparkSession.createDataFrame(assignments)), "lang"
        )
        .filter("place <= quota")
        .select("machine", "sign", "draw", "columns", "values")
        .groupBy("machine")
        .applyInArrow(
            lambda rows: _train_svm(cost, rows),
            "machine long, weights array<float>, converged boolean",
        )
        .toArrow()
        .sort_by("machine")
    )
    if num_unconverged := classifiers["converged"].to_pylist().count(False):
        warnings.warn(
            f"{num_unconverged} machines did not converge in {_MAX_EPOCHS} epochs; lower the cost",
            stacklevel=3,
        )
    return arrays.flatten_values(classifiers["weights"]).reshape(
        len(class_pairs), FEATURES
    )


def fit_language_identifier(
    docs: DataFrame,
    texts_per_side: int = 1_500,
    cost: float = 10.0,
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
    max_machines: int = MAX_CLASSIFIERS,
) -> LanguageIdentifier:
    """Fit a language identifier on ``text`` and ``lang``, skipping documents with no label or no letters.

    ``texts_per_side`` is the approximate limit on distinct full texts per class for each classifier, sampled by hash
    and split evenly among a family's languages. ``cost`` is the SVM penalty C, which trades errors against margin.
    Labels not in ``families`` are clustered by text similarity. Raises ``ValueError`` if the model needs more than
    ``max_machines`` classifiers. A text with two labels is an example of both, other columns are ignored, and empty
    input produces an empty model.
    """
    text = F.make_valid_utf8("text")
    labelled = docs.select("lang", text.alias("text"), F.xxhash64("text").alias("draw"))
    labelled = labelled.filter(
        (F.col("lang") != UNDETERMINED) & _has_letter(F.col("text"))
    )
    text_counts = dict(
        labelled.groupBy("lang")
        .agg(F.approx_count_distinct("draw"))
        .take(max_machines + 2)
    )
    limit_error = ValueError(
        f"these labels need more than {max_machines} machines; raise max_machines"
    )
    if len(text_counts) - 1 > max_machines:
        raise limit_error

    features_udf = F.arrow_udf(
        _sparse_features, "columns array<short>, values array<float>"
    )
    family_by_lang = {
        language: family for family, members in families.items() for language in members
    }
    fitted_families: dict[str, LanguageGroup] = {}
    weights = np.zeros((0, FEATURES), np.float32)
    if not text_counts:
        return LanguageIdentifier(fitted_families, weights)
    with workspace(docs.sparkSession):
        examples = _sample_examples(labelled, text_counts, texts_per_side).withColumn(
            "features", features_udf("text")
        )
        examples = materialize(
            examples.select("lang", "place", "draw", "features.*"), "examples"
        )
        family_by_lang |= _cluster_families(
            examples, sorted(text_counts.keys() - family_by_lang.keys())
        )
        for language in sorted(text_counts):
            fitted_families[family_by_lang[language]] = (
                *fitted_families.get(family_by_lang[language], ()),
                language,
            )
        if len(class_pairs := _one_vs_one_pairs(fitted_families)) > max_machines:
            raise limit_error
        if class_pairs:
            weights = _train_svms(examples, class_pairs, texts_per_side, cost)
    return LanguageIdentifier(fitted_families, weights)


def filter_by_language(
    docs: DataFrame,
    identifier: LanguageIdentifier,
    min_score: float = 0.55,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Return the unmodified rows whose prediction scores at least ``min_score`` and is in ``languages``, if given.

    Null texts and texts without letters are always dropped. If the model is empty, all other rows are kept.
    """
    if not identifier.families:
        return docs.filter(_has_letter(F.col("text")))
    prediction = identifier.predict(F.col("text"))
    is_allowed = (
        prediction["lang_pred"] != UNDETERMINED
        if languages is None
        else prediction["lang_pred"].isin(*languages)
    )
    return docs.filter(is_allowed & (prediction["score"] >= min_score))
