"""Vectorized byte-level BPE token counting for batches of texts, without materializing token ids.

Texts are split into *pre-tokens*, roughly one per word, stored as a single ragged array of symbols. Each iteration
merges the lowest-ranked pair of every pre-token using the same few array operations. A pre-token is finished once it
has no mergeable pair left, and its remaining symbols are its tokens.
"""

import base64
import json
import sys
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from matside.llm import arrays

_SIGN, _LETTER, _NUMBER, _BLANK = range(4)
_CLASS_PATTERNS = {_LETTER: r"\p{L}+", _NUMBER: r"\p{N}+", _BLANK: r"\s+"}

# English contraction suffixes that form a pre-token with the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# Bytes that map to themselves in a vocabulary file. The rest map, in order, to code points starting at U+0100.
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# Unsupported tokenizer options that would change the token counts.
_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")

_NO_MERGE = np.uint32(2**32 - 1)


@dataclass(frozen=True)
class BytePairModel:
    """A BPE merge table that can be shipped to executors. Its size depends only on the tokenizer file.

    Symbols 0 to 255 are raw bytes, and the merge of rank ``r`` produces symbol ``256 + r``. ``pairs`` packs the two
    symbols of each merge into one integer, and ``joinable`` flags the byte pairs that are adjacent in any token.
    """

    pairs: np.ndarray
    joinable: np.ndarray
    classes: np.ndarray
    special_tokens: tuple[str, ...]

    def _byte_classes(self, data: np.ndarray) -> np.ndarray:
        """Return the character class for each byte of valid UTF-8."""
        byte_classes = arrays.translate(data, self.classes[:256].tobytes())
        lead_idx = np.flatnonzero(data >= 0xC0)
        sizes = 2 + (data[lead_idx] >= 0xE0) + (data[lead_idx] >= 0xF0)
        codes = data[lead_idx] & (0x7F >> sizes)
        for offset in (1, 2, 3):
            codes = np.where(
                offset < sizes,
                codes << 6 | data.take(lead_idx + offset, mode="clip") & 0x3F,
                codes,
            )
        byte_classes[arrays.concat_ranges(lead_idx, sizes)] = np.repeat(
            self.classes[codes], sizes
        )
        return byte_classes

    def pre_token_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes that start a pre-token, with one extra entry marking the end.

        A pre-token is a contraction, a run of whitespace, or a run of letters, numbers or other characters with an
        optional leading space.
        """
        byte_classes = self._byte_classes(data)
        is_text_start = np.zeros(len(data) + 1, bool)
        starts = np.zeros(len(data) + 1, bool)
        is_text_start[offsets] = True
        starts[1:-1] = byte_classes[1:] != byte_classes[:-1]

        # Split off the last whitespace character before other text. If it is a space, attach it to that text.
        last_blank_idx = np.flatnonzero(
            (byte_classes == _BLANK) & starts[1:] & ~is_text_start[1:]
        )
        starts[last_blank_idx + 1] = data[last_blank_idx] != ord(" ")
        while (is_continuation_byte := data[last_blank_idx] >> 6 == 2).any():
            last_blank_idx -= is_continuation_byte
        starts[last_blank_idx] = True
        starts |= is_text_start

        apostrophes = np.flatnonzero((data == ord("'")) & starts[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_text_start[matches + offset]]
                matches = matches[data[matches + offset] == letter]
            starts[matches + 1], starts[matches + 1 + len(suffix)] = False, True
        return starts

    @cached_property
    def _ranks(self) -> pd.Index:
        return pd.Index(self.pairs)

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merge rank of each symbol pair. A missing pair gives -1, which wraps around to ``_NO_MERGE``."""
        return self._ranks.get_indexer(left.astype(np.int64) << 32 | right).astype(
            np.uint32
        )

    def surviving_symbols(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Count the symbols remaining in each non-empty byte sequence after all merges are applied."""
        sizes = np.diff(offsets)
        symbol_counts = sizes.copy()
        active = np.arange(len(sizes))
        symbols = data.astype(np.uint32)
        # Cache the rank of each adjacent pair, so an iteration only looks up the pairs it changes.
        ranks = self._rank_of(symbols, np.roll(symbols, -1))
        while len(active):
            offsets = arrays.sizes_to_offsets(sizes)
            ranks[offsets[1:] - 1] = _NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            target_ranks = np.repeat(min_ranks, sizes)
            has_merge = min_ranks != _NO_MERGE
            keep_mask = target_ranks != _NO_MERGE
            merge_idx = np.flatnonzero((ranks == target_ranks) & keep_mask)
            # Pairs overlap in a run of identical symbols, so merge every other pair, starting from the left.
            ordinals = np.arange(len(merge_idx))
            runs = arrays.run_offsets(merge_idx - ordinals)
            merge_idx = merge_idx[
                (ordinals - np.repeat(runs[:-1], np.diff(runs))) % 2 == 0
            ]

            symbols[merge_idx], keep_mask[merge_idx + 1] = 256 + ranks[merge_idx], False
            sizes = (sizes - np.diff(np.searchsorted(merge_idx, offsets)))[has_merge]
            active = active[has_merge]
            symbol_counts[active] = sizes
            is_new = np.zeros(len(symbols), bool)
            is_new[merge_idx] = True
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            new_idx = np.flatnonzero(is_new[keep_mask])
            changed_idx = np.concatenate([new_idx - 1, new_idx])
            ranks[changed_idx] = self._rank_of(
                symbols[changed_idx], symbols.take(changed_idx + 1, mode="clip")
            )
        return symbol_counts

    def count(self, texts: pa.Array) -> np.ndarray:
        """Count the tokens in each valid UTF-8 text, treating special tokens as plain text. Nulls count as zero."""
        data, text_offsets = arrays.flatten_bytes(texts.fill_null(""))
        starts = self.pre_token_starts(data, text_offsets)
        # No merge can span a byte pair that appears in no token, so split there to shorten very long pre-tokens.
        starts[1:-1] |= ~self.joinable[data[:-1].astype(np.uint16) << 8 | data[1:]]
        boundaries = np.flatnonzero(starts)
        pre_tokens = (
            arrays.to_string_array(data, boundaries)
            .cast(pa.large_binary())
            .dictionary_encode()
        )
        counts = self.surviving_symbols(*arrays.flatten_bytes(pre_tokens.dictionary))[
            pre_tokens.indices.to_numpy()
        ]
        return arrays.segment_sums(counts, np.searchsorted(boundaries, text_offsets))


@cache
def _character_classes() -> np.ndarray:
    """Classify every code point using the tokenizers library, which has its own Unicode version."""
    from tokenizers import Regex
    from tokenizers.pre_tokenizers import Split

    characters = (
        "".join(map(chr, range(sys.maxunicode + 1))).encode(errors="replace").decode()
    )
    classes = np.full(len(characters), _SIGN, np.int8)
    for char_class, pattern in _CLASS_PATTERNS.items():
        for _, (start, end) in Split(
            Regex(pattern), "removed", invert=True
        ).pre_tokenize_str(characters):
            classes[start:end] = char_class
    return classes


def _is_plain_byte_level(tokenizer: dict) -> bool:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer.get("pre_tokenizer") or {}
    return (
        (model["type"], pre_tokenizer.get("type"), pre_tokenizer.get("use_regex", True))
        == ("BPE", "ByteLevel", True)
        and not (
            tokenizer.get("normalizer")
            or pre_tokenizer["add_prefix_space"]
            or any(map(model.get, _MODEL_OPTIONS))
        )
        and not any(
            token[option]
            for token in tokenizer["added_tokens"]
            for option in _ADDED_TOKEN_OPTIONS
        )
    )


def _build_model(
    merges: Iterable[Sequence[bytes]], special_tokens: Iterable[str], path: str
) -> BytePairModel:
    symbols = {bytes([code]): code for code in range(256)}
    pairs, joinable = [], np.zeros((256, 256), bool)
    for parts in merges:
        # Each merge must build a new token from two existing ones, so it can never create a lower-ranked pair.
        if (
            len(parts) != 2
            or not all(part in symbols for part in parts)
            or b"".join(parts) in symbols
        ):
            raise ValueError(
                f"{path} does not make every token once, from earlier ones"
            )
        left, right = parts
        pairs.append(symbols[left] << 32 | symbols[right])
        joinable[left[-1], right[0]] = True
        symbols[left + right] = len(symbols)
    return BytePairModel(
        np.array(pairs, np.int64),
        joinable.ravel(),
        _character_classes(),
        tuple(special_tokens),
    )


def load_byte_pairs(path: str) -> BytePairModel:
    """Load a tokenizers ``.json`` file, rejecting configurations whose counts could differ from the library's."""
    tokenizer = json.loads(Path(path).read_bytes())
    if not _is_plain_byte_level(tokenizer):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    byte_decoder = dict(
        enumerate((code for code in range(256) if code not in _VISIBLE_BYTES), 256)
    )
    raw_merges = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in tokenizer["model"]["merges"]
    )
    merges = (
        [part.translate(byte_decoder).encode("latin-1") for part in merge]
        for merge in raw_merges
    )
    return _build_model(
        merges, (token["content"] for token in tokenizer["added_tokens"]), path
    )


def _split_token(token: bytes, ranks: Mapping[bytes, int]) -> list[bytes]:
    """Tokenize a token's bytes using only lower-ranked tokens. In a valid vocabulary, this gives its merge pair."""
    parts = [bytes([code]) for code in token]
    token_rank = ranks[token]
    while True:
        rank, idx = min(
            (ranks.get(b"".join(pair), token_rank), idx)
            for idx, pair in enumerate(pairwise(parts))
        )
        if rank >= token_rank:
            return parts
        parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]


def load_token_ranks(path: str, special_tokens: Sequence[str] = ()) -> BytePairModel:
    """Load a ``.tiktoken`` file of tokens and ranks, and reconstruct the merge that produces each token.

    The format specifies neither special tokens nor pre-tokenization rules. Texts are split as for
    :func:`load_byte_pairs`, so the vocabulary must have been trained with the same pre-tokenization.
    """
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
    merges = (
        _split_token(token, ranks)
        for token in sorted(ranks, key=ranks.get)
        if len(token) > 1
    )
    return _build_model(merges, special_tokens, path)
