"""Text templates that replace numbers, units, names and pronouns with typed placeholders."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import IntEnum
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from careloom.llm.arrays import (
    to_list_array,
    find_runs,
    lengths_to_offsets,
    mix64,
    window_hashes,
)
from careloom.llm.characters import Characters, CharClass, Words


class PlaceholderType(IntEnum):
    """The type of placeholder that replaces a word, if any."""

    NONE = 0
    NUMBER = 1
    UNIT = 2
    NAME = 3
    PRONOUN = 4


class TextView(IntEnum):
    """How a text is tokenized: as written, or with word-level or phrase-level placeholders.

    At phrase level, "Mary Jane" and "twenty-five" fill the same slots as "Ann" and "12". At word
    level, an item still matches when a heading directly precedes the name that it starts with.
    """

    WRITTEN = 0
    WORD_SLOTS = 1
    PHRASE_SLOTS = 2


# English words by placeholder type. Any unlisted capitalised word is treated as a name, so NONE
# lists common sentence openers to exclude.
_PLACEHOLDER_WORDS = {
    PlaceholderType.NUMBER: """
        zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen
        fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty
        ninety hundred thousand million billion dozen half twice""",
    PlaceholderType.UNIT: """
        mm cm m km metre metres meter meters centimetres centimeters kilometre kilometres kilometer
        kilometers inch inches ft foot feet yard yards mile miles mph
        mg g kg gram grams kilogram kilograms ton tons tonnes oz ounce ounces lb lbs pound pounds
        ml l litre litres liter liters cup cups pint pints gallon gallons
        second seconds minute minutes hour hours day days week weeks month months year years
        cent cents dollar dollars euro euros yen rupees percent degree degrees""",
    PlaceholderType.PRONOUN: "he she they him her them his hers their himself herself themselves",
    PlaceholderType.NONE: """
        a after all an and as at before but by each every find for from how i if in it of on so
        that the then there these this to we what when where which while who why with you""",
}

_PHRASE_PLACEHOLDERS = (
    PlaceholderType.NUMBER,
    PlaceholderType.UNIT,
    PlaceholderType.NAME,
)

WINDOW_SCHEMA = pa.schema(
    {
        "key": pa.int64(),
        "view": pa.int8(),
        "position": pa.int64(),
        "n_tokens": pa.int64(),
        "n_words": pa.int64(),
        "first_words": pa.list_(pa.int64()),
        "last_word": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "slots": pa.list_(pa.int8()),
        "values": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class Tokens:
    """The tokens for one view of a batch of texts.

    ``firsts`` and ``lasts`` hold the indices of each token's first and last word. ``values`` holds
    the token hashes before placeholder substitution.
    """

    view: TextView
    words: Words
    text_starts: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray
    slots: np.ndarray
    values: np.ndarray

    def windows(
        self, width: int, select_keys: Callable[[np.ndarray], np.ndarray]
    ) -> tuple[np.ndarray, pa.RecordBatch]:
        """Return text indices and rows for the ``width``-token windows chosen by ``select_keys``.

        A template window has at least one placeholder, and is a *seed* if at most half of its
        tokens are placeholders. Denser windows would match almost anything, so they only match as
        a contiguous continuation of a seed. ``position`` is a token offset, ``first_words`` and
        ``last_word`` are word offsets, and ``start`` and ``end`` are character offsets. ``values``
        holds the hashes of the tokens replaced by placeholders.
        """
        placeholder_ids = np.arange(
            len(PlaceholderType), dtype=np.uint64
        ) + self.view * len(PlaceholderType)
        canonical = np.where(
            self.slots, mix64(placeholder_ids).take(self.slots), self.values
        )
        keys = window_hashes(canonical, width)
        keys, positions, seeds = self._pick(keys, width, select_keys)

        words = self.words
        min_pos = np.minimum(positions, seeds)
        max_pos = np.maximum(positions, seeds)
        in_same_text = (
            words.text[self.firsts[min_pos]]
            == words.text[self.firsts[max_pos + width - 1]]
        )
        token_indices = positions[in_same_text, None] + np.arange(width)
        first_words = self.firsts[token_indices]
        last_words = self.lasts[token_indices[:, -1]]
        slots = self.slots[token_indices]
        text_indices = words.text[last_words]
        widths = np.full(len(token_indices), width)
        word_offsets = np.searchsorted(words.start, self.text_starts)
        token_offsets = np.searchsorted(self.firsts, word_offsets)
        columns = {
            "key": keys[in_same_text].view(np.int64),
            "view": np.full(len(token_indices), self.view, np.int8),
            "position": token_indices[:, 0] - token_offsets[text_indices],
            "n_tokens": np.diff(token_offsets)[text_indices],
            "n_words": np.diff(word_offsets)[text_indices],
            "first_words": to_list_array(
                (first_words - word_offsets[text_indices, None]).ravel(), widths
            ),
            "last_word": last_words - word_offsets[text_indices],
            "start": words.start[first_words[:, 0]] - self.text_starts[text_indices],
            "end": words.end[last_words] - self.text_starts[text_indices],
            "slots": to_list_array(slots.ravel(), widths),
            "values": to_list_array(
                (self.values[token_indices] * (slots > 0)).view(np.int64).ravel(),
                widths,
            ),
        }
        return text_indices, pa.record_batch(columns, schema=WINDOW_SCHEMA)

    def _pick(
        self,
        keys: np.ndarray,
        width: int,
        select_keys: Callable[[np.ndarray], np.ndarray],
    ) -> tuple[np.ndarray, ...]:
        """Return the key, token position and seed token position of each selected window."""
        positions = select_keys(keys)
        if self.view == TextView.WRITTEN:
            return keys[positions], positions, positions
        cumulative_slots = lengths_to_offsets(self.slots > 0)
        n_slots = cumulative_slots[width:] - cumulative_slots[:-width]
        is_dense = n_slots > width // 2
        positions = positions[(n_slots[positions] > 0) & ~is_dense[positions]]
        parts = [(keys[positions], positions, positions)]
        for step in (1, -1):
            chained_keys, dense_positions, seeds = _dense_window_continuations(
                keys, np.flatnonzero(is_dense), step
            )
            selected = select_keys(chained_keys)
            parts.append(
                (chained_keys[selected], dense_positions[selected], seeds[selected])
            )
        return tuple(map(np.concatenate, zip(*parts, strict=True)))


def tokenize_views(texts: Sequence[str]) -> list[Tokens]:
    """Tokenize the texts for every :class:`TextView`.

    Case, punctuation and spacing are ignored, except that an initial capital marks a name and a
    phrase ends at a line break or a gap of more than one character.
    """
    characters = Characters(texts)
    words = characters.words()
    slots = _classify_words(words, characters)
    word_indices = np.arange(len(words.hash))

    continues_phrase = (slots[1:] == slots[:-1]) & np.isin(
        slots[1:], _PHRASE_PLACEHOLDERS
    )
    continues_phrase &= words.start[1:] - words.end[:-1] <= 1
    continues_phrase &= characters.kinds[words.end[:-1]] != CharClass.NEWLINE.value
    starts, lengths = find_runs(
        lengths_to_offsets(~continues_phrase)[: len(word_indices)]
    )
    odd_weights = (2 * (word_indices - np.repeat(starts, lengths)) + 1).astype(
        np.uint64
    )
    phrase_hashes = np.add.reduceat(words.hash * odd_weights, starts)

    views = [
        (
            TextView.WRITTEN,
            word_indices,
            word_indices,
            np.zeros_like(slots),
            words.hash,
        ),
        (TextView.WORD_SLOTS, word_indices, word_indices, slots, words.hash),
        (
            TextView.PHRASE_SLOTS,
            starts,
            starts + lengths - 1,
            slots[starts],
            phrase_hashes,
        ),
    ]
    return [Tokens(view, words, characters.offsets, *tokens) for view, *tokens in views]


def _dense_window_continuations(
    keys: np.ndarray, dense_positions: np.ndarray, step: int
) -> tuple[np.ndarray, ...]:
    """Return the chained keys, positions and seed positions of the dense windows.

    ``step`` is the scan direction: forwards (1) or backwards (-1). A window's seed is the last
    non-dense window before it in the scan. Its key hashes every window from the seed to itself.
    """
    dense_positions = dense_positions[::step]
    run_starts, run_lengths = find_runs(
        dense_positions - step * np.arange(len(dense_positions))
    )
    run_starts = np.repeat(run_starts, run_lengths)
    seeds = dense_positions[run_starts] - step
    terms = mix64(keys[dense_positions] + (dense_positions - seeds).astype(np.uint64))
    prefix_sums = np.cumulative_sum(terms, include_initial=True)
    has_seed = (seeds >= 0) & (seeds < len(keys))
    chained_keys = mix64(
        keys[seeds[has_seed]] + (prefix_sums[1:] - prefix_sums[run_starts])[has_seed]
    )
    return chained_keys, dense_positions[has_seed], seeds[has_seed]


def _classify_words(words: Words, characters: Characters) -> np.ndarray:
    slot_by_initial = np.zeros(len(CharClass), np.int8)
    slot_by_initial[[CharClass.DIGIT, CharClass.UPPER]] = (
        PlaceholderType.NUMBER,
        PlaceholderType.NAME,
    )
    hashes, slots = _build_placeholder_lookup()
    matched_slots = slots.take(pc.index_in(pa.array(words.hash), value_set=hashes))
    return matched_slots.fill_null(
        pa.array(slot_by_initial.take(characters.kinds[words.start]))
    ).to_numpy()


@cache
def _build_placeholder_lookup() -> tuple[pa.Array, pa.Array]:
    words = Characters(list(_PLACEHOLDER_WORDS.values())).words()
    return pa.array(words.hash), pa.array(
        np.array(list(_PLACEHOLDER_WORDS), np.int8)[words.text]
    )
