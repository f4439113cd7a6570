import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from careloom.llm.arrays import (
    merge_labels,
    slice_by_size,
    concat_ranges,
    window_hashes,
    window_minima,
)
from careloom.llm.characters import Characters
from tests.llm.brute_force import find_connected_components


@given(st.lists(st.integers(0, 9), max_size=40), st.integers(1, 12))
def test_window_minima(values, width):
    expected = [min(values[i : i + width]) for i in range(len(values) - width + 1)]
    assert window_minima(np.array(values), width).tolist() == expected


def test_window_hashes_are_order_sensitive_and_position_independent():
    hashes = window_hashes(np.array([1, 2, 1, 2], np.uint64), 2)
    assert hashes[0] == hashes[2] != hashes[1]
    assert len(window_hashes(np.array([1], np.uint64), 3)) == 0


def test_concat_ranges_and_slice_by_size():
    assert concat_ranges(np.array([5, 0, 9]), np.array([2, 0, 1])).tolist() == [5, 6, 9]
    assert list(slice_by_size(np.array([4, 4, 30, 1]), 10)) == [
        slice(0, 3),
        slice(3, 4),
    ]
    assert list(slice_by_size(np.array([], int), 10)) == []


@given(
    st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), min_size=1, max_size=30)
)
def test_merged_labels_are_connected_components(edges):
    expected = find_connected_components(range(20), edges)
    assert merge_labels(np.arange(20), *np.array(edges).T).tolist() == list(
        expected.values()
    )


def test_tokenises_words_numbers_and_single_ideographs():
    texts = ["Été, 3.5km;  1,200.", "", "東京 e\N{COMBINING ACUTE ACCENT}t ÉTÉ"]
    words = Characters(texts).words()
    joined_text = "\n".join(texts)
    tokens = [
        joined_text[start:end]
        for start, end in zip(words.start, words.end, strict=True)
    ]
    assert tokens == ["Été", "3.5", "km", "1,200", "東", "京", texts[2][3:6], "ÉTÉ"]
    assert words.text.tolist() == [0, 0, 0, 0, 2, 2, 2, 2]
    assert words.hash[0] == words.hash[-1] and len(set(words.hash)) == 7


@settings(deadline=None)
@given(st.text(), st.text())
def test_tokenisation_is_independent_of_batch(text, other_text):
    batch_words = Characters([other_text, text, other_text]).words()
    assert (
        batch_words.hash[batch_words.text == 1].tolist()
        == Characters([text]).words().hash.tolist()
    )
