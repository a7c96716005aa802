"""Deduplicate substrings by removing passages that already occur earlier in the corpus.

Every sliding window of words gets a Rabin-Karp hash. Spark shuffles equal hashes together, and every occurrence
except the first is marked as a duplicate. Each document's duplicate windows are merged into maximal intervals, which
are removed from its text.

A second, independent hash partitions the windows into fixed-size buckets. Two windows collide only if they share both
a bucket and a 64-bit hash, so the collision probability per window, about 1e-13, does not grow with the corpus.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matside.llm import arrays
from matside.llm.corpus import (
    ROW_KEY,
    select_with_row_key,
    total_text_bytes,
    join_findings,
    workspace,
)
from matside.llm.hashing import MIX_MULTIPLIERS, mix, split_words, window_hashes
from matside.session import get_shuffle_partitions
from matside.sources.scratch import materialize

# A task holds the windows for this much text in memory at a time, before and after the shuffle respectively.
_BLOCK_BYTES = 4 * arrays.MIB
_BUCKET_BYTES = 4 * arrays.MIB

_WINDOWS_SCHEMA = "bucket long, hash array<long>, id array<long>, text_hash array<long>, start array<int>, seen array<boolean>"
_REPEATS_SCHEMA = "id long, text_hash long, start int"


def _occurs_earlier(
    hashes: np.ndarray, ids: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Return a mask of the windows whose hash also occurs at a smaller ``(id, start)``."""
    order = np.argsort(hashes)
    counts = np.diff(arrays.run_offsets(hashes[order]))
    candidates = order[np.repeat(counts > 1, counts)]
    candidates = candidates[
        np.lexsort((starts[candidates], ids[candidates], hashes[candidates]))
    ]
    counts = counts[counts > 1]
    earliest = np.repeat(candidates[arrays.sizes_to_offsets(counts)[:-1]], counts)
    is_duplicate = np.zeros(len(hashes), bool)
    is_duplicate[candidates] = (ids[candidates] != ids[earliest]) | (
        starts[candidates] != starts[earliest]
    )
    return is_duplicate


def _bucket_windows(
    batches: Iterator[pa.RecordBatch],
    *,
    width: int,
    buckets: int,
    passes: int,
    this_pass: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the windows assigned to ``this_pass``, grouped by bucket.

    A window already ``seen`` in its own block needs no comparison and is bucketed by document instead. This limits
    skew: a very frequent passage sends only one record per block to its hash bucket.
    """
    for block in arrays.iter_text_blocks(batches, _BLOCK_BYTES):
        keys, first_rows = np.unique(
            [block[name].to_numpy() for name in ROW_KEY], axis=1, return_index=True
        )
        words = split_words(block["text"].take(first_rows))
        tokens = words.hashes()
        window_counts = np.maximum(words.counts() - width + 1, 0)
        positions = arrays.concat_ranges(words.offsets[:-1], window_counts)
        rows = arrays.owners(window_counts)

        pass_ids, bucket = np.divmod(
            window_hashes(tokens, positions, width, base=MIX_MULTIPLIERS[1])
            % (passes * buckets),
            buckets,
        )
        selected = np.flatnonzero(pass_ids == this_pass)
        positions = positions[selected]
        rows = rows[selected]
        bucket = bucket[selected]

        hashes = window_hashes(tokens, positions, width).view(np.int64)
        ids = keys[0][rows]
        text_hashes = keys[1][rows]
        starts = (positions - words.offsets[rows]).astype(np.int32)
        seen = _occurs_earlier(hashes, ids, starts)
        bucket[seen] = mix((ids[seen] + text_hashes[seen]).view(np.uint64)) % buckets
        hashes[seen] = 0
        yield arrays.pack_by_bucket(
            bucket, hash=hashes, id=ids, text_hash=text_hashes, start=starts, seen=seen
        )


def _find_repeats_in_bucket(bucket: pa.Table) -> pa.Table:
    hashes, ids, text_hashes, starts, seen = (
        arrays.flatten_values(column) for column in bucket.columns[1:]
    )
    is_duplicate = seen.copy()
    is_duplicate[~seen] = _occurs_earlier(hashes[~seen], ids[~seen], starts[~seen])
    return pa.table(
        {
            "id": ids[is_duplicate],
            "text_hash": text_hashes[is_duplicate],
            "start": starts[is_duplicate],
        }
    )


def _merge_windows(duplicates: DataFrame, width: int) -> DataFrame:
    """Merge each document's overlapping or adjacent duplicate windows into maximal word intervals."""
    first_starts = f"filter(starts, (start, i) -> coalesce(start > get(starts, i - 1) + {width}, true))"
    last_starts = f"filter(starts, (start, i) -> coalesce(start + {width} < get(starts, i + 1), true))"
    merged = f"zip_with({first_starts}, {last_starts}, (a, b) -> named_struct('start', a, 'end', b + {width})) AS intervals"
    starts = F.sort_array(F.collect_set("start")).alias("starts")
    return duplicates.groupBy(*ROW_KEY).agg(starts).selectExpr(*ROW_KEY, merged)


def _remove_block_intervals(texts: pa.Array, intervals: pa.Array) -> pa.Array:
    words = split_words(texts)
    rows = arrays.owners(arrays.list_sizes(intervals))
    flat_intervals = pc.list_flatten(intervals)
    start, end = (
        flat_intervals.field(name).to_numpy() + words.offsets[rows]
        for name in ("start", "end")
    )
    # Remove each interval together with its trailing whitespace.
    byte_starts = words.starts[start]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[end], words.text_offsets[rows + 1]
    )
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[words.text_offsets[:-1]] = False
    keep_mask[arrays.concat_ranges(byte_starts, byte_ends - byte_starts)] = False
    sizes = (
        np.diff(words.text_offsets)
        - 1
        - np.bincount(rows, byte_ends - byte_starts, len(texts)).astype(np.int64)
    )
    cleaned = arrays.to_string_array(
        words.data[keep_mask], arrays.sizes_to_offsets(sizes)
    ).cast(texts.type)
    return pa.StructArray.from_arrays(
        [pc.if_else(texts.is_null(), texts, cleaned), words.counts()],
        ["text", "n_words"],
    )


def _remove_intervals(texts: pa.Array, intervals: pa.Array) -> pa.Array:
    blocks = arrays.block_slices(texts, arrays.MIB)
    return pa.concat_arrays(
        [_remove_block_intervals(texts[rows], intervals[rows]) for rows in blocks]
    )


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, passes: int = 2
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also occurs earlier in the corpus.

    Occurrences are ordered by document id, then by start position. Duplicates are detected on the original input,
    before any removal. Words are split on ASCII whitespace and compared without normalization. Hashes are processed
    in several ``passes``; more passes scan the corpus more often, need less shuffle space and give the same result.

    Returns one row per input row with ``doc_id``, the remaining ``text`` with its original spacing, ``n_words``,
    ``n_removed`` and the removed ``intervals`` as word positions, end exclusive. A null text stays null and has no
    words. Null ids sort last. Rows that share an id are compared by start position only, so duplicate rows get the
    same result. Other columns are ignored, and empty input returns no rows. A very long text is hashed in a single
    task, which holds several 64-bit values per word in memory.
    """
    if window < 1 or passes < 1:
        raise ValueError("window and passes must be at least 1")
    spark = docs.sparkSession
    with workspace(spark) as persist_result:
        buckets = max(
            math.ceil(total_text_bytes(docs) / passes / _BUCKET_BYTES),
            3 * get_shuffle_partitions(spark),
        )
        # A window's bucket depends on its block, so sort to keep blocks deterministic across task retries.
        texts = select_with_row_key(docs, "text").sortWithinPartitions(*ROW_KEY)
        duplicate_dfs = []
        for this_pass in range(passes):
            assign_buckets = partial(
                _bucket_windows,
                width=window,
                buckets=buckets,
                passes=passes,
                this_pass=this_pass,
            )
            windows = texts.mapInArrow(assign_buckets, _WINDOWS_SCHEMA)
            duplicate_dfs.append(
                materialize(
                    windows.groupBy("bucket").applyInArrow(
                        _find_repeats_in_bucket, _REPEATS_SCHEMA
                    ),
                    "repeats",
                )
            )
        intervals = persist_result(
            _merge_windows(reduce(DataFrame.union, duplicate_dfs), window), "intervals"
        )

    remove_intervals_udf = F.arrow_udf(_remove_intervals, "text string, n_words long")
    return (
        join_findings(docs, intervals, "doc_id", "text")
        .withColumn("intervals", F.expr("coalesce(intervals, array())"))
        .withColumn("rest", remove_intervals_udf("text", "intervals"))
        .selectExpr(
            "doc_id",
            "rest.*",
            "aggregate(intervals, 0L, (removed, span) -> removed + span.end - span.start) AS n_removed",
            "intervals",
        )
    )
