"""Score texts with an interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998).

A text is tokenised into ASCII-lowercased words followed by one end token; the first contexts are padded with start
tokens. There is no pruning or sampling. For every n-gram the model stores:

- ``count``: its number of occurrences;
- ``adjusted``: the number of distinct preceding tokens (continuation count), or the raw count at the highest order;
- ``total``: the sum of the adjusted counts of the n-grams that have it as their context;
- ``reserved``: the sum of their discounts, which is the backoff mass assigned to the next lower order.

Orders are counted from highest to lowest, each with a single aggregation by hash. The last three measures are sums over
*distinct* higher-order n-grams, so each occurrence of an n-gram with count ``c`` is weighted by ``1 / c``. This avoids
grouping by context, so frequent words do not become hot keys.
"""

import math
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from matside.llm import arrays
from matside.llm.corpus import total_text_bytes, workspace
from matside.llm.hash_arrays import (
    Entries,
    ShardedHashTable,
    Lookup,
    count_shard_files,
    map_with_lookups,
    open_hash_arrays,
    shard_of,
    write_hash_arrays,
)
from matside.llm.hashing import GOLDEN_GAMMA, MIX_MULTIPLIERS, mix, split_words
from matside.session import get_shuffle_partitions
from matside.sources import files

# Discounts for adjusted counts of 1, 2 and 3 or more, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_MEASURES = ("count", "adjusted", "total", "reserved")
# NumPy and Spark types of the per-block partial sums. A text's token count always fits in an int.
_SUM_TYPES = dict.fromkeys(_MEASURES, (np.float32, "float")) | {
    "count": (np.int32, "int")
}
_START, _END = MIX_MULTIPLIERS

# Bytes of input text per n-gram shard.
_SHARD_BYTES = 8 * arrays.MIB

_SCORES_SCHEMA = "doc_id long, n_tokens long, n_known long, base_score double, score double, perplexity double"


class _NGrams(NamedTuple):
    """Per-order hashes of the n-gram ending at each token. Each text begins with one start token."""

    hashes: list[np.ndarray]
    predicted: np.ndarray
    text_starts: np.ndarray


def _extract_ngrams(texts: pa.Array, order: int) -> _NGrams:
    words = split_words(pc.ascii_lower(texts))
    offsets = arrays.sizes_to_offsets(words.counts() + 2)
    text_starts = offsets[:-1]
    tokens = np.full(offsets[-1], _END, np.uint64)
    tokens[arrays.concat_ranges(text_starts + 1, words.counts())] = words.hashes()
    tokens[text_starts] = _START
    hashes = [tokens]
    while len(hashes) < order:
        hashes.append(mix(np.roll(hashes[-1], 1) * GOLDEN_GAMMA + tokens))
        hashes[-1][text_starts] = _START
    return _NGrams(hashes, tokens != _START, text_starts)


def _ngram_hashes(length: int, texts: pa.Array) -> np.ndarray:
    return _extract_ngrams(texts, length).hashes[-1]


def estimate_discounts(type_counts: Sequence[int]) -> tuple[float, ...]:
    """Estimate an order's three discounts from the number of n-gram types with adjusted counts of 1, 2, 3 and 4."""
    if not all(type_counts):
        return FALLBACK_DISCOUNTS
    scale = type_counts[0] / (type_counts[0] + 2 * type_counts[1])
    discounts = tuple(
        k - (k + 1) * scale * type_counts[k] / type_counts[k - 1] for k in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


@dataclass(frozen=True)
class OrderSummary:
    """Discounts and aggregate statistics for one n-gram order."""

    discounts: Sequence[float]
    types: int
    count: int
    total: float
    reserved: float

    def named(self, values: np.ndarray) -> dict[str, np.ndarray]:
        """Key lookup values by measure and add each n-gram's ``discount``. The highest order stores only counts."""
        stats = dict(zip(_MEASURES, values))
        adjusted = stats.setdefault("adjusted", stats["count"])
        return stats | {
            "discount": np.array([0, *self.discounts])[
                np.minimum(adjusted, 3).astype(np.intp)
            ]
        }


def _partial_sums(
    block: pa.RecordBatch,
    lookups: Sequence[Lookup],
    *,
    length: int,
    longer: OrderSummary | None,
    shards: int,
) -> pa.RecordBatch:
    """Pre-aggregate the measures for n-grams of the given length within one block of text."""
    ngrams = _extract_ngrams(block["text"], length + len(lookups))
    measures = [ngrams.predicted]
    if longer is not None:
        stats = longer.named(lookups[0](ngrams.hashes[length]))
        weights = ngrams.predicted / np.maximum(stats["count"], 1)
        measures += [
            weights,
            np.roll(weights * stats["adjusted"], -1),
            np.roll(weights * stats["discount"], -1),
        ]
    hashes, inverse = np.unique(ngrams.hashes[length - 1], return_inverse=True)
    sums = {
        name: np.bincount(inverse, values).astype(_SUM_TYPES[name][0])
        for name, values in zip(_MEASURES, measures)
    }
    if longer is not None:
        # Most n-grams share a few distinct rows of sums, so sorting them greatly improves compression.
        sort_indices = np.argsort(sum(sums.values()), kind="stable")
        hashes, sums = hashes[sort_indices], {
            name: values[sort_indices] for name, values in sums.items()
        }
    return arrays.pack_by_bucket(
        shard_of(hashes, shards), hash=hashes.view(np.int64), **sums
    )


def _final_sums(bucket: pa.Table) -> Entries:
    hashes, inverse = np.unique(
        arrays.flatten_values(bucket["hash"]).view(np.uint64), return_inverse=True
    )
    sums = np.empty((len(hashes), bucket.num_columns - 2))
    for index, name in enumerate(bucket.column_names[2:]):
        totals = np.bincount(inverse, arrays.flatten_values(bucket[name]))
        # The fractional weights sum to integers, up to floating-point error.
        sums[:, index] = (
            totals.astype(np.float32) if name == "reserved" else np.rint(totals)
        )
    return hashes, sums


def _summarise_order(spark: SparkSession, table: ShardedHashTable) -> OrderSummary:
    terms = [
        *(f"if(adjusted = {k}, hashes, 0)" for k in (1, 2, 3, 4)),
        "hashes",
        "hashes * count",
        "hashes * adjusted",
    ]
    *type_counts, num_types, count, total = (
        table.histogram(spark)
        .selectExpr(
            "hashes",
            "numbers[0] AS count",
            "coalesce(get(numbers, 1), numbers[0]) AS adjusted",
        )
        .filter("adjusted > 0")
        .selectExpr(*(f"coalesce(sum(bigint({term})), 0)" for term in terms))
        .first()
    )
    discounts = estimate_discounts(type_counts)
    backoff_mass = np.dot(
        discounts,
        [type_counts[0], type_counts[1], num_types - type_counts[0] - type_counts[1]],
    )
    return OrderSummary(discounts, num_types, count, total, float(backoff_mass))


def _score_block(
    summaries: Sequence[OrderSummary], block: pa.RecordBatch, lookups: Sequence[Lookup]
) -> pa.RecordBatch:
    ngrams = _extract_ngrams(block["text"], len(lookups))
    unigrams = summaries[0]

    def sum_per_text(values: np.ndarray | int) -> np.ndarray:
        return np.add.reduceat(values * ngrams.predicted, ngrams.text_starts)

    scores = {"doc_id": block["doc_id"], "n_tokens": sum_per_text(1)}
    probability = np.full(len(ngrams.predicted), 1 / (unigrams.types + 1))
    context_total = unigrams.total
    backoff_mass = unigrams.reserved
    for summary, lookup, hashes in zip(summaries, lookups, ngrams.hashes):
        stats = summary.named(lookup(hashes))
        if summary is unigrams:
            smoothed_total = unigrams.count + 0.5 * (unigrams.types + 1)
            scores["n_known"] = sum_per_text(np.sign(stats["count"])).astype(np.int64)
            scores["base_score"] = sum_per_text(
                np.log10((stats["count"] + 0.5) / smoothed_total)
            )
        numerator = stats["adjusted"] - stats["discount"] + backoff_mass * probability
        # For an unseen context, back off entirely to the lower-order probability.
        np.divide(
            numerator,
            context_total,
            out=probability,
            where=(context_total > 0) & ngrams.predicted,
        )
        if "total" in stats:
            context_total = np.roll(stats["total"], 1)
            backoff_mass = np.roll(stats["reserved"], 1)

    log_prob = sum_per_text(np.log10(probability))
    return pa.record_batch(
        scores
        | {"score": log_prob, "perplexity": 10 ** (-log_prob / scores["n_tokens"])}
    )


@dataclass(frozen=True)
class KneserNeyModel:
    """A saved model, ordered from unigrams up. Only its location and per-order summaries are sent to tasks."""

    tables: Sequence[ShardedHashTable]
    summaries: Sequence[OrderSummary]

    @property
    def train_tokens(self) -> int:
        """The number of tokens in the training corpus."""
        return self.summaries[0].count

    def score(self, docs: DataFrame) -> DataFrame:
        """Score the full ``text`` of every row. A null text is treated as empty and contains only the end token.

        The result has ``doc_id``, ``score`` (the text's log10 probability) and the corresponding ``perplexity``. All
        out-of-vocabulary words count as one extra vocabulary entry. ``n_known`` of the ``n_tokens`` were seen in
        training. ``base_score`` is the unigram log10 probability with add-0.5 smoothing. A model trained on no text
        scores everything 0. Duplicate rows are each scored, other columns are ignored, and empty input returns no
        rows. For very long texts, a task needs about 25 bytes of memory per input byte.
        """
        lookup_specs = [
            (table, partial(_ngram_hashes, length))
            for length, table in enumerate(self.tables, 1)
        ]
        texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
        return map_with_lookups(
            texts, lookup_specs, partial(_score_block, self.summaries), _SCORES_SCHEMA
        )


def _order_path(path: str, model_id: str, length: int) -> str:
    # Executors that copy these directories put them under the same parent, so the names must be unique.
    return f"{path}/{length}-grams-{model_id}"


def train_kneser_ney(
    docs: DataFrame, path: str, order: int = 3, routed: bool = False
) -> KneserNeyModel:
    """Count all n-grams in ``text`` and save the model to a new directory, which must be accessible to all executors.

    Null texts are treated as empty and rows are not deduplicated. The model is larger than its training text.
    Use ``routed`` lookups if it is too large to cache on one machine; see :mod:`matside.llm.hash_arrays`.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    spark = docs.sparkSession
    model_id = uuid.uuid4().hex
    if files.exists(spark, path):
        raise FileExistsError(path)
    tables: list[ShardedHashTable] = []
    summaries: list[OrderSummary] = []
    with workspace(spark):
        shards = max(
            math.ceil(total_text_bytes(docs) / _SHARD_BYTES),
            2 * get_shuffle_partitions(spark),
        )
        for length in range(order, 0, -1):
            table_dir, measures = _order_path(path, model_id, length), (
                _MEASURES if tables else _MEASURES[:1]
            )
            lookup_specs = [
                (table, partial(_ngram_hashes, length + 1)) for table in tables[:1]
            ]
            agg_fn = partial(
                _partial_sums,
                length=length,
                longer=summaries[0] if tables else None,
                shards=shards,
            )
            sum_fields = ", ".join(
                f"{name} array<{_SUM_TYPES[name][1]}>" for name in measures
            )
            schema = f"bucket long, hash array<long>, {sum_fields}"
            write_hash_arrays(
                map_with_lookups(docs.select("text"), lookup_specs, agg_fn, schema),
                _final_sums,
                table_dir,
            )
            tables.insert(
                0, open_hash_arrays(spark, table_dir, shards, len(measures), routed)
            )
            summaries.insert(0, _summarise_order(spark, tables[0]))
    metadata = {
        "model_id": model_id,
        "shards": shards,
        "widths": [table.width for table in tables],
    }
    metadata["files"] = [
        count_shard_files(spark, _order_path(path, model_id, length))
        for length in range(1, order + 1)
    ]
    files.write_json_record(
        spark, f"{path}/model.json", metadata | {"orders": list(map(asdict, summaries))}
    )
    return KneserNeyModel(tables, summaries)


def load_kneser_ney(
    spark: SparkSession, path: str, routed: bool = False
) -> KneserNeyModel:
    """Load a model saved by :func:`train_kneser_ney`. Raise if shard files are missing, e.g. after a partial copy."""
    metadata = files.read_json_record(spark, f"{path}/model.json")
    model_id = metadata["model_id"]
    shards = metadata["shards"]
    for length, expected_files in enumerate(metadata["files"], 1):
        if (
            actual_files := count_shard_files(
                spark, _order_path(path, model_id, length)
            )
        ) < expected_files:
            raise FileNotFoundError(
                f"{path} has only {actual_files} of the {expected_files} files of its {length}-grams"
            )
    tables = [
        open_hash_arrays(
            spark, _order_path(path, model_id, length), shards, width, routed
        )
        for length, width in enumerate(metadata["widths"], 1)
    ]
    return KneserNeyModel(
        tables, [OrderSummary(**summary) for summary in metadata["orders"]]
    )
