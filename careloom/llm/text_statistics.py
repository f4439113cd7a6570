"""Language-independent statistics for distinguishing prose from low-quality text."""

from collections.abc import Sequence

import numpy as np

from careloom.llm.arrays import find_runs, window_hashes
from careloom.llm.characters import Characters, CharClass

STATISTICS = (
    "log_words",
    "log_words_per_line",
    "upper_case_share",
    "digit_share",
    "space_share",
    "punctuation_share",
    "symbol_share",
    "unprintable_share",
    "mean_word_length",
    "short_word_share",
    "long_word_share",
    "stutter_share",
    "word_variety",
    "repeated_phrase_share",
    "repeated_line_share",
    "open_line_share",
)

_SHORT_WORD, _LONG_WORD, _PHRASE_WORDS = 3, 20, 4


def compute_text_statistics(texts: Sequence[str]) -> np.ndarray:
    """Compute one row of :data:`STATISTICS` per full text. Ratios with a zero denominator are 0."""
    n_texts = len(texts)
    characters = Characters(texts)
    words = characters.words()

    def sum_by_text(
        text_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices, weights, minlength=n_texts)

    def safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    def count_duplicates(text_indices: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        index_bits = n_texts.bit_length()
        keys = np.sort(
            text_indices.astype(np.uint64) << (64 - index_bits) | hashes >> index_bits
        )
        starts, lengths = find_runs(keys)
        return sum_by_text(
            (keys[starts] >> (64 - index_bits)).astype(np.int64), lengths - 1
        )

    n_chars = np.diff(characters.offsets)
    bin_indices = (
        np.repeat(np.arange(n_texts) * len(CharClass), n_chars) + characters.kinds
    )
    class_counts = (
        np.bincount(bin_indices, minlength=n_texts * len(CharClass))
        .reshape(n_texts, len(CharClass))
        .T
    )

    n_words = sum_by_text(words.text)
    word_lengths = words.end - words.start
    repeats_previous_word = (words.hash[1:] == words.hash[:-1]) & (
        words.text[1:] == words.text[:-1]
    )
    phrase_hashes = window_hashes(words.hash, _PHRASE_WORDS)
    phrase_starts = np.flatnonzero(
        words.text[: len(phrase_hashes)] == words.text[_PHRASE_WORDS - 1 :]
    )
    n_distinct = n_words - count_duplicates(words.text, words.hash)

    starts, ends = characters.lines()
    starts, ends = starts[ends > starts], ends[ends > starts]
    line_text_indices = characters.text_at(starts)
    n_lines = sum_by_text(line_text_indices)
    lacks_end_punctuation = characters.kinds[ends - 1] != CharClass.PUNCTUATION

    values = {
        "log_words": np.log1p(n_words),
        "log_words_per_line": np.log1p(safe_ratio(n_words, n_lines)),
        "upper_case_share": safe_ratio(
            class_counts[CharClass.UPPER], class_counts[: CharClass.MARK].sum(axis=0)
        ),
        "digit_share": safe_ratio(class_counts[CharClass.DIGIT], n_chars),
        "space_share": safe_ratio(class_counts[CharClass.SPACE], n_chars),
        "punctuation_share": safe_ratio(class_counts[CharClass.PUNCTUATION], n_chars),
        "symbol_share": safe_ratio(class_counts[CharClass.SYMBOL], n_chars),
        "unprintable_share": safe_ratio(class_counts[CharClass.OTHER], n_chars),
        "mean_word_length": safe_ratio(sum_by_text(words.text, word_lengths), n_words),
        "short_word_share": safe_ratio(
            sum_by_text(words.text, word_lengths <= _SHORT_WORD), n_words
        ),
        "long_word_share": safe_ratio(
            sum_by_text(words.text[word_lengths >= _LONG_WORD]), n_words
        ),
        "stutter_share": safe_ratio(
            sum_by_text(words.text[1:][repeats_previous_word]), n_words
        ),
        "word_variety": safe_ratio(np.log2(1 + n_distinct), np.log2(1 + n_words)),
        "repeated_phrase_share": safe_ratio(
            count_duplicates(words.text[phrase_starts], phrase_hashes[phrase_starts]),
            n_words,
        ),
        "repeated_line_share": safe_ratio(
            count_duplicates(line_text_indices, characters.hashes(starts, ends)),
            n_lines,
        ),
        "open_line_share": safe_ratio(
            sum_by_text(line_text_indices[lacks_end_punctuation]), n_lines
        ),
    }
    return np.column_stack([values[name] for name in STATISTICS]).astype(np.float32)
