"""Vectorised 64-bit hashing of words and word windows over a batch of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from matside.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    segment_sums,
    flatten_bytes_with_spaces,
)

# Odd multipliers with well-distributed bits: the golden ratio and the two SplitMix64 finaliser constants.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


class Words(NamedTuple):
    """Tokenised texts, with words as byte ranges of ``data``. Text ``i`` has words ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash byte ranges of any length, eight bytes at a time."""
    uint64_view = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    chunk_counts = (ends - starts + 7) >> 3
    chunk_starts = concat_ranges(starts, chunk_counts, step=8)
    bytes_left = np.repeat(ends, chunk_counts) - chunk_starts
    chunks = uint64_view[chunk_starts] & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
    return mix(
        segment_sums(
            mix(chunks + bytes_left.view(np.uint64) * GOLDEN_GAMMA),
            sizes_to_offsets(chunk_counts),
        )
    )


def find_words(
    data: np.ndarray, text_offsets: np.ndarray, word_mask: np.ndarray
) -> Words:
    """Return the runs of bytes where ``word_mask`` is true. The mask must be false at the first byte of each text."""
    boundaries = np.flatnonzero(np.diff(word_mask, append=False)) + 1
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    return Words(
        data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
    )


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace. A null text has no words."""
    data, text_offsets = flatten_bytes_with_spaces(texts)
    return find_words(
        data, text_offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def window_hashes(
    tokens: np.ndarray,
    starts: np.ndarray,
    width: int | np.ndarray,
    base: int = GOLDEN_GAMMA,
) -> np.ndarray:
    """Compute the Rabin-Karp polynomial hash of each ``tokens[start:start + width]``. ``base`` must be odd.

    Each hash is the difference of two prefix sums, rescaled to the first power, so the cost is independent of width.
    """
    prefix = np.zeros(len(tokens) + 1, np.uint64)
    np.cumsum(tokens * _powers(base, len(tokens)), out=prefix[1:])
    return mix(
        (prefix[starts + width] - prefix[starts])
        * _powers(pow(base, -1, 2**64), len(tokens))[starts]
    )
