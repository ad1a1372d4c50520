"""Vectorized tokenization and hashing of words and shingles for batches of texts."""

import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from tillcast.llm.arrays import GOLDEN_GAMMA, sizes_to_offsets, concat_ranges, mix64
from tillcast.llm.batches import get_text_buffer

SPACE = ord(" ")
_WHITE_SPACE = b" \t\n\v\f\r"
_BYTE_NORMALIZATION_TABLE = bytes(
    SPACE if byte in _WHITE_SPACE else byte for byte in bytes(range(256)).lower()
)
_GOLDEN_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))
# Unicode name prefixes of scripts written without spaces between words.
_SYLLABIC_SCRIPTS = (
    "CJK",
    "IDEOGRAPHIC",
    "HIRAGANA",
    "KATAKANA",
    "HALFWIDTH KATAKANA",
    "BOPOMOFO",
    "YI ",
)
_ALPHABETIC_SCRIPTS = (
    "THAI",
    "LAO",
    "KHMER",
    "MYANMAR",
    "TAI ",
    "NEW TAI LUE",
    "JAVANESE",
    "BALINESE",
)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words in a batch of texts, stored as ``starts:ends`` spans of the texts' concatenated symbols."""

    symbols: np.ndarray
    symbol_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        return SpanHasher(self.symbols)(self.starts, self.ends)


class SpanHasher:
    """Polynomial hasher that uses prefix sums to hash any span of a sequence in constant time."""

    def __init__(self, symbols: np.ndarray):
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(
            _powers(GOLDEN_GAMMA, len(symbols)) * (symbols + np.uint64(1)),
            out=self._sums[1:],
        )
        self._unshift = _powers(_GOLDEN_INVERSE, len(symbols) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._unshift[starts])


def _powers(base: np.uint64, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(base, count))


def tokenize_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Split on ASCII whitespace and lowercase A-Z. Symbols and offsets are UTF-8 bytes."""
    data, offsets = get_text_buffer(texts)
    return _split_tokens(
        np.frombuffer(data.tobytes().translate(_BYTE_NORMALIZATION_TABLE), np.uint8),
        offsets,
    )


def tokenize_alphanumeric(texts: pa.Array) -> TokenizedTexts:
    """Extract lowercased alphanumeric runs in any script. Symbols and offsets are code points."""
    code_points, offsets = to_code_points(texts)
    return _split_tokens(translate(code_points, _normalize_char), offsets)


def tokenize_segmented(texts: pa.Array) -> TokenizedTexts:
    """Tokenize like :func:`tokenize_alphanumeric`, but emit one token per character in scripts without spaces."""
    code_points, offsets = to_code_points(texts)
    return _split_tokens(
        translate(code_points, _normalize_char),
        offsets,
        translate(code_points, characters_per_word) == 0,
    )


@cache
def characters_per_word(char: str) -> int:
    """Return the approximate word length in the script of ``char`` if it is written without spaces, else 0."""
    name = unicodedata.name(char, "")
    return (
        2
        if name.startswith(_SYLLABIC_SCRIPTS)
        else 4 if name.startswith(_ALPHABETIC_SCRIPTS) else 0
    )


def _normalize_char(char: str) -> int:
    return ord(char.lower()[0]) if char.isalnum() else SPACE


def _split_tokens(
    symbols: np.ndarray,
    symbol_offsets: np.ndarray,
    merge_mask: np.ndarray | None = None,
) -> TokenizedTexts:
    in_token = symbols != SPACE
    is_mergeable = in_token if merge_mask is None else in_token & merge_mask
    continues_token = np.zeros(len(symbols) + 1, bool)
    continues_token[1:-1] = is_mergeable[1:] & is_mergeable[:-1]
    continues_token[symbol_offsets] = False
    starts = np.flatnonzero(in_token & ~continues_token[:-1])
    ends = np.flatnonzero(in_token & ~continues_token[1:]) + 1
    return TokenizedTexts(
        symbols, symbol_offsets, starts, ends, np.searchsorted(starts, symbol_offsets)
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the per-text offsets."""
    decoded = [
        (text or b"").decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    code_points = np.frombuffer("".join(decoded).encode("utf-32-le"), np.uint32)
    return code_points, sizes_to_offsets(
        np.fromiter(map(len, decoded), np.int64, len(decoded))
    )


def translate(code_points: np.ndarray, map_char) -> np.ndarray:
    """Replace each code point with ``map_char(character)``, calling it once per distinct character."""
    lookup_table = np.bincount(code_points).astype(np.uint32)
    distinct_code_points = np.flatnonzero(lookup_table)
    lookup_table[distinct_code_points] = [
        map_char(chr(code_point)) for code_point in distinct_code_points
    ]
    return lookup_table.take(code_points)


def rolling_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash the window of ``length`` words starting at each word, ignoring text boundaries."""
    window_hashes = hashes.copy()
    for shift in range(1, length):
        window_hashes *= GOLDEN_GAMMA
        window_hashes[:-shift] += hashes[shift:]
    return mix64(window_hashes)


def hash_shingles(
    hashes: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``length``-word shingles within each text, and the per-text offsets.

    A non-empty text with fewer than ``length`` words produces a single shingle.
    """
    word_counts = np.diff(offsets)
    padded_offsets = sizes_to_offsets(np.maximum(word_counts, length))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = hashes
    shingle_counts = np.maximum(word_counts - length + 1, word_counts > 0)
    return rolling_hashes(padded, length)[
        concat_ranges(padded_offsets[:-1], shingle_counts)
    ], sizes_to_offsets(shingle_counts)
