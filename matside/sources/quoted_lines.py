"""Reassemble multiline CSV records whose quoted fields contain line breaks.

A file read in splits takes two passes. The first finds the few lines that open or close a quoted field, to determine
whether each split starts inside one. In the second, each task merges its lines locally, so only records that cross a
split boundary need a shuffle. An unclosed quote does not start a multiline record, so it affects only its own line
and not the rest of the file.

A split is identified by its ``file_path`` and its offset in that file, ``split``.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matside.sources.scratch import materialize

SPLIT = ["file_path", "split"]

# Window for running aggregates across a file's splits, applied to one row per split.
IN_FILE = "OVER (PARTITION BY file_path ORDER BY split)"

# Broadcast threshold for tables with one small row per split. Covers 30 TB at Spark's default split size.
MAX_BROADCAST_SPLITS = 250_000

# These patterns match within one line. A quote opens a field only at its start, and is escaped by doubling inside it.
_QUOTED_TEXT = r'(?:[^"\n]++|"")*+'
_LINE_END = r"(?![^\n])"
_ENDS_IN_QUOTES = (
    rf'(?:(?:"{_QUOTED_TEXT}"|(?!"))[^,\n]*+,)*+"{_QUOTED_TEXT}{_LINE_END}'
)
_LEAVES_QUOTES = rf'{_QUOTED_TEXT}"(?:\r?{_LINE_END}|,(?!{_ENDS_IN_QUOTES}))'


def split_into_records(content: Column) -> Column:
    """Split a whole file's text into an array of non-empty records."""
    multiline_pattern = (
        rf"{_ENDS_IN_QUOTES}(?:\n(?!{_LEAVES_QUOTES})[^\n]*+)*+\n?[^\n]*+"
    )

    def split_if_unclosed(record: Column) -> Column:
        is_closed = F.substring_index(record, "\n", -1).rlike(f"^{_LEAVES_QUOTES}")
        return F.when(~record.contains("\n") | is_closed, F.array(record)).otherwise(
            F.split(record, "\n")
        )

    return F.flatten(
        F.transform(
            F.regexp_extract_all(content, F.lit(rf"{multiline_pattern}|[^\n]++"), 0),
            split_if_unclosed,
        )
    )


def _quote_flags(text: Column) -> dict[str, Column]:
    """Flag whether a line ``opens`` a quoted field if it starts outside one, and ``closes`` it if it starts inside."""
    patterns = {"opens": _ENDS_IN_QUOTES, "closes": _LEAVES_QUOTES}
    return {
        name: text.contains('"') & text.rlike(f"^{pattern}")
        for name, pattern in patterns.items()
    }


def join_by_split(rows: DataFrame, splits_df: DataFrame, *order: str) -> DataFrame:
    """Join rows to a materialized table with one row per split, keeping each split's rows together and in ``order``.

    Uses a broadcast join to avoid a shuffle. If there are too many splits to broadcast, falls back to a shuffle hash
    join, then repartitions by split and sorts.
    """
    if splits_df.count() <= MAX_BROADCAST_SPLITS:
        return rows.join(F.broadcast(splits_df), SPLIT)
    return (
        rows.join(splits_df.hint("shuffle_hash"), SPLIT)
        .repartition(*SPLIT)
        .sortWithinPartitions(*SPLIT, *order)
    )


def _compute_split_start_states(lines_df: DataFrame) -> DataFrame:
    """Compute the initial quote state of each split.

    ``quoted`` is true if the split starts inside a quoted field, ``closers`` counts its lines that close one, and
    ``next_split`` is the next split with a closing line.
    """
    markers_expr = "sort_array(collect_list(if(opens OR closes, struct(line, opens, closes), NULL))) AS marks"
    format_end_state = "aggregate(marks, {}, (inside, mark) -> if(inside, NOT mark.closes, mark.opens))".format
    lookahead_window = "OVER (PARTITION BY file_path ORDER BY split DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        lines_df.groupBy(*SPLIT)
        .agg(F.expr(markers_expr))
        .selectExpr(
            *SPLIT,
            f"{format_end_state('false')} AS opens",
            f"NOT {format_end_state('true')} AS closes",
            "size(filter(marks, mark -> mark.closes)) AS closers",
        )
        .selectExpr(
            "*", f"min(if(closers > 0, split, NULL)) {lookahead_window} AS next_split"
        )
        # A split that both opens and closes toggles the quote state. One that only opens or only closes overwrites it.
        .selectExpr("*", f"count_if(opens) {IN_FILE} AS turns")
        .selectExpr(
            "*",
            f"coalesce(max(if(opens != closes, turns - int(opens), NULL)) {IN_FILE}, 0) AS void",
        )
        .selectExpr("*", f"lag((turns - void) % 2 = 1, 1, false) {IN_FILE} AS is_open")
        .selectExpr(
            *SPLIT,
            "is_open AND (closers > 0 OR next_split IS NOT NULL) AS quoted",
            "closers",
            "next_split",
        )
        .withColumn("split_id", F.monotonically_increasing_id())
    )


def _merge_lines_in_partitions(lines_df: DataFrame) -> DataFrame:
    def slice_by_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            run_ends = pc.run_end_encode(batch["split_id"]).run_ends.to_pylist()
            yield from (batch[start:end] for start, end in pairwise([0, *run_ends]))

    def build_batch(
        split: dict,
        lines: pa.Array,
        end_offsets: Iterable[int],
        first_ends_in: int | None,
    ) -> pa.RecordBatch:
        records = pc.binary_join(
            pa.ListArray.from_arrays(np.r_[0, end_offsets], lines),
            pa.scalar(b"\n", lines.type),
        )
        ends_in = pa.concat_arrays(
            [
                pa.array([first_ends_in], pa.int64()),
                pa.nulls(len(records) - 1, pa.int64()),
            ]
        )
        keys = {
            name: pa.repeat(split[name], len(records))
            for name in ("file_path", "split")
        }
        return pa.record_batch(keys | {"text": records, "ends_in": ends_in})

    def merge_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        metadata_cols = "file_path", "split", "quoted", "closers", "next_split"
        for split, chunks in groupby(
            slice_by_split(batches),
            lambda chunk: {c: chunk[c][0] for c in metadata_cols},
        ):
            in_quotes = is_continuation = split["quoted"].as_py()
            remaining_closers = split["closers"].as_py() + split["next_split"].is_valid
            buffer = []
            for chunk in chunks:
                opens, closes = (
                    chunk[name].to_numpy(zero_copy_only=False)
                    for name in ("opens", "closes")
                )
                was_in_quotes = in_quotes
                toggles = np.zeros(len(chunk), bool)
                for line_index in np.flatnonzero(opens | closes):
                    remaining_closers -= closes[line_index]
                    toggles[line_index] = (
                        closes[line_index]
                        if in_quotes
                        else opens[line_index] and remaining_closers > 0
                    )
                    in_quotes ^= toggles[line_index]
                end_offsets = (
                    1
                    + np.flatnonzero(
                        np.logical_xor.accumulate(toggles) == was_in_quotes
                    )
                    + sum(map(len, buffer))
                )
                buffer.append(chunk["text"])
                if len(end_offsets):
                    lines = pa.concat_arrays(buffer)
                    yield build_batch(
                        split,
                        lines,
                        end_offsets,
                        split["split"].as_py() if is_continuation else None,
                    )
                    buffer = [lines[end_offsets[-1] :]]
                    is_continuation = False
            if in_quotes:
                lines = pa.concat_arrays(buffer)
                yield build_batch(
                    split, lines, [len(lines)], split["next_split"].as_py()
                )

    # Cast to binary so that invalid UTF-8 passes through unchanged.
    lines_df = lines_df.drop("line").withColumn("text", F.col("text").cast("binary"))
    records_df = lines_df.mapInArrow(
        merge_lines, "file_path string, split long, text binary, ends_in long"
    )
    return records_df.withColumn("text", F.col("text").cast("string"))


def assemble_records_by_split(lines_df: DataFrame) -> DataFrame:
    """Assemble scanned lines into the ``text`` of each split's records, preserving their order.

    A record that spans splits produces a partial record in each, with ``ends_in`` set to the split where it ends.
    """
    lines_df = lines_df.withColumns(
        {"line": F.monotonically_increasing_id(), **_quote_flags(F.col("text"))}
    )
    return _merge_lines_in_partitions(
        join_by_split(
            lines_df,
            materialize(_compute_split_start_states(lines_df), "csv-starts"),
            "line",
        )
    )


def merge_partial_records(records_df: DataFrame) -> DataFrame:
    """Merge the partial records from :func:`assemble_records_by_split`, assigning each to the split where it ends."""
    text_expr = (
        r"array_join(sort_array(collect_list(struct(split, text))).text, '\n') AS text"
    )
    merged_df = (
        records_df.filter("ends_in IS NOT NULL")
        .groupBy("file_path", "ends_in")
        .agg(F.expr(text_expr))
    )
    return merged_df.withColumnRenamed("ends_in", "split")
