"""Normalize texts to canonical forms so that a question still matches when its numbers, names and units change.

Tokens are runs of letters and digits, compared case-insensitively; punctuation, symbols and whitespace are ignored. The
*wording* of a text is its token sequence. Its *template* has a typed placeholder for each number, name and unit, and
adjacent tokens of the same type, as in ``1,250.50`` or ``Mary Ann``, fill a single slot. In scripts written without
spaces, such as Chinese, Japanese and Thai, each character is a token, together with its combining marks.
"""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matside.llm import arrays
from matside.llm.hashing import Words, find_words, hash_spans, mix

LITERAL, NUMBER, NAME, UNIT = range(4)

# English number words. Any token that starts with a digit is also classified as a number.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()

# English units of length, mass, volume, time, money and proportion. Each also matches with a plural "s".
UNIT_WORDS = """
    mm cm km millimeter centimeter meter kilometer millimetre centimetre metre kilometre inch inches foot feet ft yard
    mile mph mg kg gram kilogram ton tonne ounce oz pound lb ml liter litre gallon pint cup
    second minute hour day week month year cent dollar euro yen rupee peso percent degree
""".split()

# English words that start sentences. Any other token with a capital, as in McCoy or IBM, is classified as a name.
SENTENCE_OPENERS = """
    a an the this that these those each every all some i you he she it we they his her its their there
    how what when where which who why if and but or so then after before at by for from in of on to with
    is are was were do does did can find given suppose
""".split()

_PLACEHOLDERS = mix(np.arange(1, 5, dtype=np.uint64))
_IN_TOKEN = bytes(code > 127 or chr(code).isalnum() for code in range(256))

# UTF-8 lead bytes of the Latin-1 symbols and of Unicode's punctuation and symbol blocks, with their sequence lengths.
_SYMBOL_LEAD_BYTES = {0xC2: 2, 0xE2: 3}

# Code point ranges of Thai, Lao, Myanmar, Khmer and the East Asian scripts, including symbols and variant forms.
_UNSPACED_BLOCKS = [
    (0x0E00, 0x0F00),
    (0x1000, 0x10A0),
    (0x1780, 0x1800),
    (0x3000, 0x3130),
    (0x3190, 0xA000),
    (0xF900, 0xFB00),
    (0xFE10, 0xFE70),
    (0xFF00, 0xFFF0),
    (0x20000, 0x32400),
]
_JOINS, _SIGN, _SINGLE, _MARK = range(4)


class CanonicalForm(NamedTuple):
    """Texts as flat arrays: the symbols to compare, hashes of the original values, token types and per-text offsets."""

    symbols: np.ndarray
    values: np.ndarray
    kinds: np.ndarray
    offsets: np.ndarray


def _build_code_point_roles() -> np.ndarray:
    """Build a lookup table of each code point's tokenization role. The last entry covers all higher code points."""
    by_category = {
        "Lo": _SINGLE,
        "Lm": _SINGLE,
        "Nl": _SINGLE,
        "M": _MARK,
        "P": _SIGN,
        "S": _SIGN,
        "Z": _SIGN,
    }
    roles = np.full(_UNSPACED_BLOCKS[-1][1] + 1, _JOINS, np.int8)
    for start, end in _UNSPACED_BLOCKS:
        categories = map(unicodedata.category, map(chr, range(start, end)))
        roles[start:end] = [
            by_category.get(name, by_category.get(name[0], _JOINS))
            for name in categories
        ]
    return roles


_CODE_POINT_ROLES = _build_code_point_roles()


def _find_wide_characters(
    data: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the byte offset, size and role of each three- or four-byte UTF-8 character."""
    offsets = np.flatnonzero(data >= 0xE0)
    byte1, byte2, byte3, byte4 = (
        data.take(offsets + i, mode="clip").astype(np.int32) for i in range(4)
    )
    sizes = 3 + (byte1 >= 0xF0)
    codes = (byte1 & 15) << 12 | (byte2 & 63) << 6 | byte3 & 63
    return (
        offsets,
        sizes,
        _CODE_POINT_ROLES.take(
            np.where(sizes == 4, codes << 6 | byte4 & 63, codes), mode="clip"
        ),
    )


def _tokenize(texts: pa.Array) -> Words:
    data, text_offsets = arrays.flatten_bytes_with_spaces(texts)
    in_token = arrays.translate(data, _IN_TOKEN).view(bool)
    for lead_byte, length in _SYMBOL_LEAD_BYTES.items():
        in_token[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = False
    offsets, sizes, roles = _find_wide_characters(data)
    in_token[arrays.concat_ranges(offsets[roles == _SIGN], sizes[roles == _SIGN])] = (
        False
    )

    # True where a byte belongs to the same token as the previous byte.
    continues = np.zeros(len(data) + 1, bool)
    continues[1:-1] = in_token[1:] & in_token[:-1]
    continues[offsets[roles == _SINGLE]] = False
    continues[
        np.setdiff1d(
            (offsets + sizes)[roles >= _SINGLE],
            offsets[roles == _MARK],
            assume_unique=True,
        )
    ] = False
    starts = np.flatnonzero(in_token & ~continues[:-1])
    ends = np.flatnonzero(in_token & ~continues[1:]) + 1
    return Words(
        data[in_token],
        text_offsets,
        starts,
        ends,
        np.searchsorted(starts, text_offsets),
    )


def _classify_tokens(
    tokens: pa.Array, lowercased: pa.Array, first_bytes: np.ndarray
) -> np.ndarray:
    lexicon = {
        **dict.fromkeys(SENTENCE_OPENERS, LITERAL),
        **dict.fromkeys(NUMBER_WORDS, NUMBER),
        **dict.fromkeys([*UNIT_WORDS, *(f"{unit}s" for unit in UNIT_WORDS)], UNIT),
    }
    lexicon_kinds = pa.array(lexicon.values(), pa.int8()).take(
        pc.index_in(lowercased, pa.array(lexicon.keys(), lowercased.type))
    )
    case_kinds = pc.multiply(
        pc.not_equal(tokens, lowercased).cast(pa.int8()), pa.scalar(NAME, pa.int8())
    )
    is_digit = (first_bytes >= ord("0")) & (first_bytes <= ord("9"))
    return np.where(
        is_digit, np.int8(NUMBER), pc.coalesce(lexicon_kinds, case_kinds).to_numpy()
    )


def canonical_forms(texts: pa.Array) -> tuple[CanonicalForm, CanonicalForm]:
    """Return the wording and template forms of valid UTF-8 texts. A null text has no tokens."""
    words = _tokenize(texts)
    token_offsets = arrays.sizes_to_offsets(words.ends - words.starts)
    tokens = arrays.to_string_array(words.data, token_offsets)
    lowercased = pc.utf8_lower(tokens)
    data, byte_offsets = arrays.flatten_bytes(lowercased)
    token_hashes = hash_spans(data, byte_offsets[:-1], byte_offsets[1:])
    kinds = _classify_tokens(tokens, lowercased, words.data[token_offsets[:-1]])

    is_slot_start = np.ones(len(kinds) + 1, bool)
    is_slot_start[1:-1] = (
        (kinds[1:] == LITERAL)
        | (kinds[1:] != kinds[:-1])
        | (words.starts[1:] > words.ends[:-1] + 1)
    )
    is_slot_start[words.offsets] = True
    slot_offsets = np.flatnonzero(is_slot_start)
    slot_hashes = arrays.segment_sums(token_hashes, slot_offsets)
    slot_kinds = kinds[slot_offsets[:-1]]
    symbols = np.where(slot_kinds == LITERAL, slot_hashes, _PLACEHOLDERS[slot_kinds])
    return (
        CanonicalForm(token_hashes, token_hashes, np.zeros_like(kinds), words.offsets),
        CanonicalForm(
            symbols,
            slot_hashes,
            slot_kinds,
            np.searchsorted(slot_offsets, words.offsets),
        ),
    )
