import hashlib
import random
from itertools import compress, groupby

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from careloom.llm import queries
from careloom.llm.anchors import AnchorScheme, flatten_binary_column
from careloom.llm.repeats import remove_repeated_strings
from careloom.llm.run_length_index import RunLengthIndex
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    make_documents_df,
    replace_random_words,
    make_edge_case_rows,
    generate_prose,
)


def byte_string_lists(min_size, max_size):
    values = st.lists(
        st.sampled_from([0, 97, 98, 255]), min_size=min_size, max_size=max_size
    )
    return st.lists(values.map(bytes), min_size=1, max_size=5)


def flatten_byte_strings(values):
    return flatten_binary_column(pa.array(values, pa.binary()))


def remove_repeats_brute_force(rows, min_bytes):
    """Yield (doc_id, retained bytes, removed byte count, removed span count) for each row."""
    documents = [(row[0], (row[1] or "").encode()) for row in rows]
    first_seen = {}
    for doc_id, text in sorted(row for row in documents if row[0] is not None):
        for start in range(len(text) - min_bytes + 1):
            first_seen.setdefault(text[start : start + min_bytes], doc_id)
    for doc_id, text in documents:
        keep_mask = [True] * len(text)
        for start in range(len(text) - min_bytes + 1 if doc_id is not None else 0):
            if first_seen[text[start : start + min_bytes]] < doc_id:
                keep_mask[start : start + min_bytes] = [False] * min_bytes
        n_spans = sum(not is_kept for is_kept, _ in groupby(keep_mask))
        yield doc_id, bytes(compress(text, keep_mask)), keep_mask.count(False), n_spans


def assert_equals_brute_force(spark, rows, min_bytes, **options):
    result_df = remove_repeated_strings(
        make_documents_df(spark, rows), min_bytes=min_bytes, **options
    )
    actual = collect_sorted_rows(
        result_df.selectExpr("doc_id", "kept", "n_removed", "size(spans)")
    )
    assert_same_rows(actual, list(remove_repeats_brute_force(rows, min_bytes)))


@settings(deadline=None, max_examples=200)
@given(byte_string_lists(0, 60), byte_string_lists(0, 60), st.integers(1, 12))
def test_matching_statistics_match_brute_force(indexed_texts, patterns, max_length):
    expected = [
        max(
            length
            for length in range(min(max_length, len(pattern) - start) + 1)
            if any(pattern[start : start + length] in text for text in indexed_texts)
        )
        for pattern in patterns
        for start in range(len(pattern))
    ]
    index = RunLengthIndex(*flatten_byte_strings(indexed_texts), max_length)
    assert (
        index.matching_statistics(*flatten_byte_strings(patterns)).tolist() == expected
    )


def test_duplicate_texts_add_at_most_two_index_runs():
    single_index, duplicated_index = (
        RunLengthIndex(*flatten_byte_strings([generate_prose(0, 200).encode()] * n), 50)
        for n in (1, 50)
    )
    assert duplicated_index.n_runs <= single_index.n_runs + 2


@settings(deadline=None)
@given(byte_string_lists(12, 80), st.integers(8, 12))
def test_each_window_has_one_content_defined_anchor(values, anchor_bytes):
    data, lengths = flatten_byte_strings(values)
    anchor_by_window, total_windows = {}, 0
    for run in zip(
        *AnchorScheme(12, anchor_bytes, 7, 0).runs(data, lengths), strict=True
    ):
        string_index, start, n_windows, anchor = run
        for window in (
            data[offset : offset + 12].tobytes()
            for offset in range(start, start + n_windows)
        ):
            assert (
                window in values[string_index]
                and anchor_by_window.setdefault(window, anchor) == anchor
            )
            total_windows += 1
    assert total_windows == (lengths - 11).sum()


def test_handles_skew_near_duplicates_and_edge_cases_across_chunks(spread_out):
    passage = generate_prose(1, 40)
    original = generate_prose(2, 150, "cc")
    rows = [
        (n, f"{generate_prose(n, 20)} {passage} {generate_prose(n + 500, 9)}")
        for n in range(100, 220)
    ]
    rows += [(n, replace_random_words(original, n, n % 4)) for n in range(-30, 30)]
    min_length_text = bytes(range(33, 83)).decode()
    rows += [
        (301, min_length_text),
        (302, min_length_text[:49]),
        (303, f"é{min_length_text}é"),
        (304, min_length_text[25:] + min_length_text[:25]),
    ]
    rows += [(305, "ab" * 300), (306, "ba" * 40), (307, passage * 3), (None, passage)]
    assert_equals_brute_force(
        spread_out, rows + make_edge_case_rows(), 50, chunk_bytes=16_000
    )


def test_handles_two_letter_alphabet_requiring_all_passes(spark):
    rng = random.Random(0)
    rows = [(n, "".join(rng.choices("ab", k=rng.randrange(400)))) for n in range(120)]
    assert_equals_brute_force(spark, rows, 18)


def test_rows_with_duplicate_ids_are_processed_independently(spark):
    passage = generate_prose(1, 40)
    rows = [
        (1, passage),
        (2, passage),
        (2, generate_prose(2, 60)),
        (2, f"{generate_prose(3, 60)} {passage}"),
    ]
    assert_equals_brute_force(spark, [*rows, (3, generate_prose(2, 60))], 50)


def test_empty_table(spark):
    assert_equals_brute_force(spark, [], 50)


def test_query_matches_brute_force(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
    reference_rows = remove_repeats_brute_force(
        [tuple(row.values()) for row in table.to_pylist()], 50
    )
    expected = [
        (
            doc_id,
            len(kept_bytes) + n_removed,
            n_removed,
            n_spans,
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, kept_bytes, n_removed, n_spans in reference_rows
    ]
    assert collect_sorted_rows(
        queries.repeated_string_removal(spark, sample_dir)
    ) == sorted(expected)
