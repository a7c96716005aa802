"""Column expressions that find and replace matches in a text.

Positions are zero-based code point offsets with exclusive ends. A text is never rescanned for each match.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark would otherwise recompute it per element in a lambda."""
    return F.transform(F.array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return 0 followed by the running totals of an integer array. Works in blocks to limit array copying."""

    def scan_blocks(numbers: Column) -> Column:
        block_size = F.sqrt(F.size(numbers)).cast("int") + 1

        def append_total(totals: Column, number: Column) -> Column:
            return F.concat(totals, F.array(combine(F.element_at(totals, -1), number)))

        def append_block(blocks: Column, start: Column) -> Column:
            carry = F.slice(F.element_at(blocks, -1), -1, 1)
            totals = F.aggregate(
                F.slice(numbers, start, block_size), carry, append_total
            )
            return F.concat(blocks, F.array(F.slice(totals, 2, block_size)))

        starts = F.sequence(F.lit(1), F.greatest(F.size(numbers), F.lit(1)), block_size)
        return F.flatten(F.aggregate(starts, F.array(F.array(F.lit(0))), append_block))

    return let(values, scan_blocks)


def find_all(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as structs of ``start``, ``end`` and ``value``.

    The pattern must not produce empty matches.
    """

    def locate_matches(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        strides = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )

        def build_span(end: Column, value: Column) -> Column:
            return F.struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            )

        return F.zip_with(
            F.slice(prefix_scan(strides, operator.add), 2, F.size(values)),
            values,
            build_span,
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def to_char_array(text: Column) -> Column:
    """Split a text into an array of code points for constant-time access by position."""
    return F.split(text, "")


def between(chars: Column, start: Column, end: Column) -> Column:
    """Return the substring ``[start, end)`` of a :func:`to_char_array` result, space-padded where out of bounds."""
    selected_chars = F.transform(
        F.sequence(start, end - 1), lambda position: F.get(chars, position)
    )
    return F.when(start < end, F.array_join(selected_chars, "", " ")).otherwise("")


def replace_spans(
    text: Column, spans: Column, replace: Callable[[Column, Column], Column]
) -> Column:
    """Replace each span with ``replace(span, length)``. The first field of a span must be ``start``.

    Where spans overlap, ``length`` excludes characters covered by earlier spans. Fully covered spans are skipped.
    """

    def build_text(sorted_spans: Column, chars: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            length = span["end"] - F.greatest(span["start"], max_ends[index])
            replacement = F.when(length > 0, replace(span, length)).otherwise("")
            return F.concat(between(chars, max_ends[index], span["start"]), replacement)

        suffix = F.substr(text, F.element_at(max_ends, -1) + 1)
        return F.concat(
            F.array_join(F.transform(sorted_spans, build_segment), ""), suffix
        )

    def replace_sorted_spans(sorted_spans: Column) -> Column:
        ends = prefix_scan(
            F.transform(sorted_spans, lambda span: span["end"]), F.greatest
        )
        return let(
            to_char_array(text),
            lambda chars: let(
                ends, lambda max_ends: build_text(sorted_spans, chars, max_ends)
            ),
        )

    return let(F.sort_array(spans), replace_sorted_spans)
