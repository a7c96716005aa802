"""Helpers for processing Arrow batches as flat NumPy arrays inside a task.

Ragged data is stored as one flat array plus *offsets*: segment ``i`` is ``flat[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MIB = 2**20

# Per-row overhead in bytes, which bounds the row count of a block of empty texts.
_ROW_BYTES = 32


def block_slices(
    texts: pa.Array, block_bytes: int, row_bytes: int = _ROW_BYTES
) -> list[slice]:
    """Return row slices of about ``block_bytes`` each, to bound a task's working memory. No text is split."""
    # Arrow's memory pool would otherwise retain memory freed by earlier batches and tasks on this worker.
    pa.default_memory_pool().release_unused()
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + row_bytes
    )
    boundaries = np.flatnonzero(np.diff(cumulative_bytes // block_bytes)) + 1
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(texts)])
    ]


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = MIB
) -> Iterator[pa.RecordBatch]:
    """Yield each batch in blocks, split by applying :func:`block_slices` to its ``text`` column."""
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in block_slices(batch["text"], block_bytes)
            if batch.num_rows
        )
    pa.default_memory_pool().release_unused()


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, and their offsets."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_bytes_with_spaces(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`flatten_bytes`, but prepend a space to each text so that no word spans two texts."""
    return flatten_bytes(
        pc.binary_replace_slice(
            texts.cast(pa.large_binary()).fill_null(b""), 0, 0, b" "
        )
    )


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from bytes and offsets; the inverse of :func:`flatten_bytes`."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def flatten_values(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a NumPy array."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False)


def list_sizes(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each list in a column, or 0 for nulls."""
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def translate(data: np.ndarray, lookup_table: bytes) -> np.ndarray:
    """Map every byte through a 256-entry lookup table."""
    return np.frombuffer(bytearray(data).translate(lookup_table), np.uint8)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def owners(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate the integer ranges with the given starts, sizes and step into one array."""
    offsets = sizes_to_offsets(sizes) * step
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(0, offsets[-1], step)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of an integer array, preserving the dtype. Empty segments sum to 0."""
    return np.diff(
        np.concatenate(
            [np.zeros(1, values.dtype), np.cumsum(values, dtype=values.dtype)]
        )[offsets]
    )


def pack_by_bucket(bucket: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack records into one row of arrays per ``bucket``, which is much cheaper to shuffle than one row per record."""
    order = np.argsort(
        bucket.astype(np.min_scalar_type(bucket.max(initial=0))), kind="stable"
    )
    offsets = run_offsets(bucket[order])
    list_columns = {
        name: to_list_array(values[order], offsets) for name, values in columns.items()
    }
    return pa.record_batch(
        {"bucket": bucket[order[offsets[:-1]]].astype(np.int64), **list_columns}
    )
