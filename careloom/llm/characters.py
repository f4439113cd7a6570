"""Vectorised text processing on flat arrays, so tasks avoid looping over characters or words."""

import sys
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from enum import IntEnum
from functools import cache, lru_cache

import numpy as np

from careloom.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, mix64


class CharClass(IntEnum):
    """Character classes. The first three are letters."""

    LOWER = 0
    UPPER = 1
    IDEOGRAPH = 2
    MARK = 3
    DIGIT = 4
    SPACE = 5
    NEWLINE = 6
    PUNCTUATION = 7
    SYMBOL = 8
    OTHER = 9


# Punctuation that ends a sentence or clause. All other punctuation is classified as a symbol.
_PROSE_PUNCTUATION = ".,;:?…。、，；：？،।"

_CHAR_CLASS_BY_CATEGORY = {
    "Ll": CharClass.LOWER,
    "Lm": CharClass.LOWER,
    "Lo": CharClass.LOWER,
    "Lu": CharClass.UPPER,
    "Lt": CharClass.UPPER,
    "M": CharClass.MARK,
    "N": CharClass.DIGIT,
    "Z": CharClass.SPACE,
    "P": CharClass.SYMBOL,
    "S": CharClass.SYMBOL,
    "C": CharClass.OTHER,
}


@dataclass(frozen=True)
class Words:
    """The words of a batch in reading order: text index, span and case-insensitive hash."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


class Characters:
    """The concatenated code points of a batch of texts, with a newline appended to each text."""

    def __init__(self, texts: Sequence[str]):
        self.offsets = lengths_to_offsets(np.array([len(text) + 1 for text in texts]))
        code_points = np.frombuffer(
            "\n".join([*texts, ""]).encode("utf-32-le"), np.uint32
        )
        char_info = _code_point_table().take(code_points)
        self.kinds = char_info.astype(np.uint8)
        self.lowered = char_info >> 8

    def words(self) -> Words:
        """Tokenize into runs of letters, numbers (including separators) and single ideographs."""
        classes = self.kinds
        is_digit = classes == CharClass.DIGIT.value
        is_ideograph = classes == CharClass.IDEOGRAPH.value
        between_digits = np.flatnonzero(is_digit[:-2] & is_digit[2:]) + 1
        is_digit[
            between_digits[np.isin(self.lowered[between_digits], (ord("."), ord(",")))]
        ] = True
        in_word = (classes <= CharClass.MARK.value) | is_digit

        is_continuation = np.zeros(len(classes) + 1, bool)
        is_continuation[1:-1] = (
            in_word[1:] & in_word[:-1] & (is_digit[1:] == is_digit[:-1])
        )
        is_continuation[1:-1] &= ~(is_ideograph[1:] | is_ideograph[:-1])
        starts = np.flatnonzero(in_word & ~is_continuation[:-1])
        ends = np.flatnonzero(in_word & ~is_continuation[1:]) + 1

        word_counts = np.diff(np.searchsorted(starts, self.offsets))
        text_idx = np.repeat(np.arange(len(word_counts)), word_counts)
        return Words(text_idx, starts, ends, self.hashes(starts, ends))

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset of each line and the offset of its trailing newline."""
        newlines = np.flatnonzero(self.kinds == CharClass.NEWLINE.value)
        return np.concatenate([[0], newlines + 1])[:-1], newlines

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a case-insensitive 64-bit hash of each span, independent of its offset."""
        n_chars = len(self.lowered)
        powers, inverse_powers = _hash_powers(1 << max(n_chars.bit_length(), 19))
        prefix_sums = np.zeros(n_chars + 1, np.uint64)
        np.multiply(self.lowered, powers[:n_chars], out=prefix_sums[1:])
        np.cumsum(prefix_sums, out=prefix_sums)
        return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])


def _classify_character(character: str) -> CharClass:
    category = unicodedata.category(character)
    if character.isspace():
        return CharClass.NEWLINE if character == "\n" else CharClass.SPACE
    if character in _PROSE_PUNCTUATION:
        return CharClass.PUNCTUATION
    if category == "Lo" and unicodedata.east_asian_width(character) == "W":
        return CharClass.IDEOGRAPH
    return _CHAR_CLASS_BY_CATEGORY[category if category[0] == "L" else category[0]]


@cache
def _code_point_table() -> np.ndarray:
    """Build a lookup table from code point to lowercase form (high bytes) and class (low byte)."""
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32) << 8 | CharClass.OTHER.value
    for code_point, character in enumerate(map(chr, range(sys.maxunicode + 1))):
        if character.isprintable() or character.isspace():
            table[code_point] = ord(character.lower()[0]) << 8 | _classify_character(
                character
            )
    return table


@lru_cache(maxsize=1)
def _hash_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))
    return np.cumprod(np.full(count, GOLDEN_GAMMA)), np.cumprod(np.full(count, inverse))
