"""Detect documents that contain a benchmark item, either verbatim or with different numbers, names and units.

Items and documents are split into token windows in two canonical forms, verbatim and templated, and joined on the
window hash. Matches with the same offset (``shift``) between item and document form an *alignment*. A re-parameterised
question substitutes values consistently: wherever the item repeats a name, the document repeats its replacement.
Inconsistent alignments are discarded as false positives.

Matching uses seed-and-extend. Only *seeds*, windows with enough literal tokens, can start an alignment. It is then
extended by looking up each remaining window of the item at its expected position in the document, which avoids a
many-to-many join on runs of placeholders.

Text shared by many items, such as an instruction, is *boilerplate*. It neither seeds an alignment nor counts as
evidence, so a document containing it is not joined to all of those items. Items are deduplicated by template.

A size-capped Bloom filter of the benchmark windows removes nearly all document windows before the join.
"""

import warnings
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matside.llm import arrays
from matside.llm.corpus import (
    NULL_ID_SENTINEL,
    ROW_KEY,
    select_with_row_key,
    join_findings,
    workspace,
)
from matside.llm.hashing import mix, window_hashes
from matside.llm.templates import LITERAL, CanonicalForm, canonical_forms
from matside.operators.skew import salted_join, get_top_rows
from matside.sources.scratch import materialize

# The Bloom filter uses 8 words per benchmark window, capped at 16 MiB. Overfilling it only adds false positives.
_MAX_FILTER_WORDS = 2**21
# Offsets of the 6-bit hash fields that each select one bit to set in a window's filter word.
_FILTER_FIELDS = (40, 46, 52, 58)

# Broadcast the benchmark windows up to this total token count (about 30 MB). Above it, use a salted join.
MAX_BROADCAST_TOKENS = 1_000_000

_ROWS_PER_BATCH = 20_000
_WINDOWS = """id long, text_hash long, templated boolean, window long, start long, length long,
    values array<long>, kinds array<byte>, seed boolean, whole boolean"""
_FORMS = "id long, text_hash long, templated boolean, form long, repeats long"

# Key columns that identify one canonical form of an item.
_ITEM_FORM = [*ROW_KEY, "templated"]


@dataclass(frozen=True)
class ContaminationConfig:
    """Thresholds for flagging a document as contaminated.

    Windows have ``window`` tokens, or the item's length if that is shorter. Seeds need ``min_literals`` non-placeholder
    tokens; an item with no such window uses those with the most literals. Alignments need a slot consistency of
    ``min_consistency``. Together they must cover ``min_tokens`` tokens of the item, or the fraction ``min_coverage``.

    A window shared by more than ``max_sharers`` distinct items is boilerplate. Only non-boilerplate tokens count
    towards ``min_tokens``, and they must also reach ``min_coverage``. An all-boilerplate item must be fully covered.

    A form with fewer than ``min_literals`` tokens, or with only placeholders, would match inside unrelated texts, so
    it is only compared in full against whole documents.
    """

    window: int = 8
    min_literals: int = 4
    min_consistency: float = 0.75
    min_tokens: int = 13
    min_coverage: float = 0.8
    max_sharers: int = 4


def _probe_bloom_filter(bloom_words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that may be in the Bloom filter."""
    words = bloom_words[(hashes & (len(bloom_words) - 1)).view(np.int64)]
    indices = np.flatnonzero(words)
    for shift in _FILTER_FIELDS:
        indices = indices[words[indices] >> (hashes[indices] >> shift & 63) & 1 == 1]
    return indices


def _build_bloom_filter(windows: DataFrame, count: int) -> np.ndarray:
    words = np.zeros(min(8 << count.bit_length(), _MAX_FILTER_WORDS), np.int64)
    bits = " | ".join(
        f"shiftleft(1L, int(shiftright(window, {shift}) & 63))"
        for shift in _FILTER_FIELDS
    )
    indices, bitmasks = (
        windows.groupBy(F.expr(f"window & {len(words) - 1}"))
        .agg(F.expr(f"bit_or({bits})"))
        .toArrow()
    )
    words[indices.to_numpy()] = bitmasks.to_numpy()
    return words.view(np.uint64)


def _sliding_windows(
    form: CanonicalForm, width: int | np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and size of every window. ``width`` is a scalar or one value per text."""
    counts = np.maximum(np.diff(form.offsets) - width + 1, 0)
    return arrays.concat_ranges(form.offsets[:-1], counts), np.repeat(
        np.broadcast_to(width, counts.shape), counts
    )


def _seed_mask(
    literal_counts: np.ndarray, rows: np.ndarray, evidence: ContaminationConfig
) -> np.ndarray:
    """Return a mask of the windows whose literal count reaches ``min_literals`` or the maximum for their item."""
    max_literals = np.zeros(rows.max(initial=0) + 1, np.int64)
    np.maximum.at(max_literals, rows, literal_counts)
    return literal_counts >= np.minimum(max_literals[rows], evidence.min_literals)


def _hash_windows(
    batches: Iterator[pa.RecordBatch],
    *,
    evidence: ContaminationConfig,
    widths: Sequence[int] | None = None,
    bloom_words: np.ndarray | None = None,
) -> Iterator[pa.RecordBatch]:
    """Yield hashed windows for both canonical forms of each text.

    Items use their own window width. Documents use the given ``widths`` and are prefiltered by the Bloom filter.
    """
    for block in arrays.iter_text_blocks(batches):
        for templated, form in enumerate(canonical_forms(block["text"])):
            lengths = np.diff(form.offsets)
            literal_cumsum = arrays.sizes_to_offsets(form.kinds == LITERAL)
            is_short = lengths < evidence.min_literals
            no_literals = np.diff(literal_cumsum[form.offsets]) == 0
            # A short, placeholder-only form would match any name or number, so such items are only matched verbatim.
            whole_mask = is_short != no_literals
            # A width greater than the item's length produces no sliding windows.
            item_widths = np.where(
                is_short | no_literals,
                lengths + 1,
                np.clip(lengths, 1, evidence.window),
            )
            for width in [None, *([item_widths] if widths is None else widths)]:
                is_whole = width is None
                starts, sizes = (
                    (form.offsets[:-1][whole_mask], lengths[whole_mask])
                    if is_whole
                    else _sliding_windows(form, width)
                )
                if not len(starts):
                    continue
                hashes = window_hashes(form.symbols, starts, sizes)
                hashes = mix(hashes) if is_whole else hashes
                hits = (
                    np.arange(len(hashes))
                    if bloom_words is None
                    else _probe_bloom_filter(bloom_words, hashes)
                )
                starts = starts[hits]
                sizes = sizes[hits]
                hashes = hashes[hits]
                text_indices = np.searchsorted(form.offsets, starts, side="right") - 1
                is_seed = _seed_mask(
                    literal_cumsum[starts + sizes] - literal_cumsum[starts],
                    text_indices,
                    evidence,
                )

                for chunk_start in range(0, len(hits), _ROWS_PER_BATCH):
                    chunk = slice(chunk_start, chunk_start + _ROWS_PER_BATCH)
                    rows = text_indices[chunk]
                    positions = arrays.concat_ranges(starts[chunk], sizes[chunk])
                    offsets = arrays.sizes_to_offsets(sizes[chunk])
                    yield pa.record_batch(
                        {
                            **{name: block[name].take(rows) for name in ROW_KEY},
                            "templated": np.full(len(rows), templated, bool),
                            "window": hashes[chunk].view(np.int64),
                            "start": starts[chunk] - form.offsets[rows],
                            "length": lengths[rows],
                            "values": arrays.to_list_array(
                                form.values[positions].view(np.int64), offsets
                            ),
                            "kinds": arrays.to_list_array(
                                form.kinds[positions], offsets
                            ),
                            "seed": is_seed[chunk],
                            "whole": np.full(len(rows), is_whole),
                        }
                    )


def _hash_canonical_forms(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Hash the symbol sequence and the pattern of repeated values for both canonical forms of each text."""
    for block in arrays.iter_text_blocks(batches):
        for templated, form in enumerate(canonical_forms(block["text"])):
            rows = arrays.owners(np.diff(form.offsets))
            pos_hashes = mix(
                (np.arange(len(rows)) - form.offsets[rows] + 1).view(np.uint64)
            )
            _, first_indices, inverse = np.unique(
                form.values + mix(rows.view(np.uint64)), True, True
            )
            parts = {
                "form": form.symbols,
                "repeats": mix(pos_hashes[first_indices[inverse]]),
            }
            hashes = {
                name: arrays.segment_sums(mix(part + pos_hashes), form.offsets)
                for name, part in parts.items()
            }
            keys = {name: block[name] for name in ROW_KEY} | {
                "templated": np.full(len(block), templated, bool)
            }
            yield pa.record_batch(
                keys | {name: values.view(np.int64) for name, values in hashes.items()}
            )


def _build_item_windows(items: DataFrame, evidence: ContaminationConfig) -> DataFrame:
    """Build windows for the first item of each form. Tokens from ``own_start`` to ``own_end`` are not boilerplate."""
    forms = get_top_rows(
        items.mapInArrow(_hash_canonical_forms, _FORMS),
        ["templated", "form", "repeats"],
        ROW_KEY,
        1,
        "copy",
    )
    windows = items.mapInArrow(
        partial(_hash_windows, evidence=evidence), _WINDOWS
    ).join(forms, _ITEM_FORM)
    windows = materialize(windows, "item-windows")
    window_key = ["templated", "window"]
    form_counts = windows.groupBy(*window_key).agg(
        F.count_distinct("form").alias("sharers")
    )

    by_item = f"PARTITION BY {', '.join(_ITEM_FORM)}"
    is_common = f"sharers > {evidence.max_sharers}"
    end = "start + size(kinds)"
    preceding = "ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return (
        salted_join(windows, form_counts, window_key, spread_by=[*ROW_KEY, "start"])
        .selectExpr(
            "*",
            f"coalesce(max(if({is_common}, {end}, 0)) OVER ({by_item} {preceding}), 0) AS own_start",
        )
        .selectExpr(
            *window_key,
            "kinds",
            "whole",
            # An all-boilerplate item uses its least frequent window as the seed.
            f"seed AND (NOT {is_common} OR start = min_by(start, (NOT seed, sharers, start)) OVER ({by_item})) AS seed",
            "struct(id, text_hash) AS item",
            *(f"{name} AS item_{name}" for name in ("start", "length", "values")),
            "own_start",
            f"min(if({is_common}, start, length)) OVER ({by_item} ORDER BY start DESC) AS own_end",
            f"length - sum(if({is_common}, {end} - greatest(start, own_start), 0)) OVER ({by_item}) AS own_length",
        )
    )


def _extend_seed_matches(
    seen: DataFrame, item_windows: DataFrame, use_broadcast: bool
) -> DataFrame:
    """Join seeds to the document windows in ``seen``, then match the same items' other windows at the same shifts."""
    seeds = item_windows.filter("seed")
    non_seeds = item_windows.filter("NOT seed")
    window_key = ["templated", "window"]
    item_key = ["templated", "item"]
    if use_broadcast:
        matches = seen.join(F.broadcast(seeds), window_key)
    else:
        matches = salted_join(seen, seeds, window_key, spread_by=["id", "start"])
    alignments = matches.select(
        *ROW_KEY, *item_key, F.expr("start - item_start AS shift")
    ).distinct()
    if use_broadcast:
        candidates = alignments.join(F.broadcast(non_seeds), item_key)
    else:
        candidates = salted_join(
            alignments, non_seeds, item_key, spread_by=[*ROW_KEY, "shift"]
        )
    candidates = candidates.withColumn("start", F.expr("item_start + shift")).drop(
        "shift"
    )
    return matches.unionByName(
        candidates.join(seen.distinct(), [*ROW_KEY, *window_key, "start"])
    )


def _best_items(matches: DataFrame, evidence: ContaminationConfig) -> DataFrame:
    """Aggregate window matches into one row per contaminated document, with its best-matching item."""
    pair_key = [*ROW_KEY, "item", "templated", "item_length", "own_length"]
    aligned_tokens = matches.selectExpr(
        *pair_key,
        "start - item_start AS shift",
        """inline(transform(kinds, (kind, i) -> named_struct(
            'place', struct(item_start + i AS at, item_start + i >= own_start AND item_start + i < own_end AS is_own),
            'kind', kind, 'was', item_values[i], 'now', values[i])))""",
    )
    alignments = aligned_tokens.groupBy(*pair_key, "shift").agg(
        F.collect_set("place").alias("places"),
        F.collect_set(F.when(F.col("kind") != LITERAL, F.struct("was", "now"))).alias(
            "slots"
        ),
    )
    # Consistency is 1 if and only if the item's slot values map one-to-one to the document's.
    min_distinct = (
        "least(size(array_distinct(slots.was)), size(array_distinct(slots.now)))"
    )
    consistency = F.expr(f"coalesce(try_divide({min_distinct}, size(slots)), 1D)")
    items = (
        alignments.filter(consistency >= evidence.min_consistency)
        .select(
            *pair_key,
            consistency.alias("consistency"),
            F.expr("exists(slots, slot -> slot.was != slot.now) AS changed"),
            F.explode("places").alias("place"),
        )
        .groupBy(*pair_key)
        .agg(
            F.collect_set("place").alias("places"),
            F.min("consistency").alias("slot_consistency"),
            F.bool_and("changed").alias("reparameterised"),
        )
        .selectExpr(
            "*",
            "size(places) / item_length AS coverage",
            "size(filter(places, p -> p.is_own)) AS own_tokens",
        )
    )
    non_boilerplate_coverage = F.expr(
        "coalesce(try_divide(own_tokens, own_length), floor(coverage))"
    )
    is_covered = F.least("coverage", non_boilerplate_coverage) >= evidence.min_coverage
    items = items.filter((F.col("own_tokens") >= evidence.min_tokens) | is_covered)
    item_id = F.expr(f"nullif(item.id, {NULL_ID_SENTINEL}) AS item_id")
    details = F.struct(item_id, "coverage", "slot_consistency", "reparameterised")
    rank_key = F.struct(
        "coverage",
        ~F.col("reparameterised"),
        "slot_consistency",
        F.bitwise_not("item.id"),
    )
    return items.groupBy(*ROW_KEY).agg(F.max_by(details, rank_key).alias("best"))


def _match_benchmark(
    docs: DataFrame, benchmark: DataFrame, evidence: ContaminationConfig
) -> DataFrame:
    text = F.make_valid_utf8("text").alias("text")
    with workspace(docs.sparkSession) as store_result:
        items = select_with_row_key(
            benchmark.groupBy("text").agg(F.min("item_id").alias("doc_id")), text
        )
        item_windows = materialize(
            _build_item_windows(items, evidence), "known-windows"
        )
        count, widths, num_short = item_windows.selectExpr(
            "count(*)",
            "collect_set(if(whole, NULL, size(kinds)))",
            "count_if(whole AND NOT templated)",
        ).first()
        if num_short:
            warnings.warn(
                f"{num_short} benchmark items are so short that they match only whole texts",
                stacklevel=3,
            )

        hash_docs = partial(
            _hash_windows,
            evidence=evidence,
            widths=widths,
            bloom_words=_build_bloom_filter(item_windows, count),
        )
        doc_windows = (
            select_with_row_key(docs, text)
            .mapInArrow(hash_docs, _WINDOWS)
            .drop("length", "kinds", "seed", "whole")
        )
        matches = _extend_seed_matches(
            materialize(doc_windows, "seen"),
            item_windows,
            count * evidence.window <= MAX_BROADCAST_TOKENS,
        )
        return store_result(_best_items(matches, evidence), "contaminated")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    evidence: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Check documents for contamination against a benchmark with ``item_id`` and ``text`` columns.

    Returns ``doc_id`` and ``contaminated`` for every input row, plus ``item_id``, token ``coverage``,
    ``slot_consistency`` and ``reparameterised`` for the item with the highest coverage (null for clean rows). Ties go
    to the smallest id.

    Null and empty texts are clean, duplicate items are reported under their smallest id, and duplicate rows get the
    same result. Very short items match only whole documents, and a warning reports their count. Other columns are
    ignored. Empty input returns no rows, and an empty benchmark leaves all documents clean. Long texts are not split,
    so a task needs about 20 bytes of memory per byte of prose.
    """
    joined = join_findings(docs, _match_benchmark(docs, benchmark, evidence), "doc_id")
    return joined.select(
        "doc_id", F.col("best").isNotNull().alias("contaminated"), "best.*"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    evidence: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags and return the rest unchanged."""
    joined = join_findings(
        docs, _match_benchmark(docs, benchmark, evidence), F.struct("*").alias("row")
    )
    return joined.filter(F.col("best").isNull()).select("row.*")
