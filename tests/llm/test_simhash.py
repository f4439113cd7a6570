import re
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from careloom.llm import queries
from careloom.llm.bk_tree import BkForest, hamming_distance
from careloom.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    simhash,
)
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.brute_force import find_connected_components
from tests.llm.corpora import (
    make_documents_df,
    replace_random_words,
    make_edge_case_rows,
    generate_prose,
)


def compute_reference_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hash_bits = [
        f"{xxhash.xxh64(shingle.encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    majority_bits = (
        2 * column.count("1") > len(hash_bits)
        for column in zip(*hash_bits, strict=True)
    )
    return sum(bit << 63 - position for position, bit in enumerate(majority_bits))


def compute_reference_components(fingerprints):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    return find_connected_components(fingerprints, edges)


@given(st.text("aB É\t\x0b\x1c\N{NO-BREAK SPACE}😀", max_size=30))
def test_fingerprint_matches_reference_implementation(text):
    assert simhash(text.encode(), 3) % 2**64 == compute_reference_fingerprint(text)


@pytest.mark.parametrize("radius", [0, 3, 6])
def test_bk_forest_finds_exact_neighbours_within_shard(radius):
    rng = np.random.default_rng(radius)
    shards = rng.integers(0, 4, 600)
    fingerprints = rng.integers(0, 1 << 12, 600) << 52
    matches = BkForest.build(shards, fingerprints).search(
        shards + 1, fingerprints[::-1], radius
    )
    is_neighbour = (
        hamming_distance(fingerprints[::-1, None], fingerprints) <= radius
    ) & (shards[:, None] + 1 == shards)
    assert sorted(zip(*matches, strict=True)) == list(
        zip(*np.nonzero(is_neighbour), strict=True)
    )


def test_groups_match_brute_force_when_oversized_shards_are_split(spread_out):
    original = generate_prose(0, 400)
    rows = [(n, replace_random_words(original, n, n % 9)) for n in range(150)]
    rows += [
        (n, generate_prose(n, 30)) for n in range(200, 260)
    ] + make_edge_case_rows()
    components = compute_reference_components(
        {r[0]: compute_reference_fingerprint(r[1]) for r in rows if r[0] is not None}
    )
    groups_df = find_near_duplicate_groups(
        make_documents_df(spread_out, rows), shard_size=24
    )
    expected = [(row[0], components.get(row[0])) for row in rows]
    assert_same_rows(collect_sorted_rows(groups_df, "doc_id", "component_id"), expected)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = generate_prose(0, 50)
    rows = [(3, text), (1, text.upper()), (2, generate_prose(1, 50)), (3, text)]
    edge_cases = make_edge_case_rows()
    deduplicated_df = drop_near_duplicates(make_documents_df(spark, rows + edge_cases))
    expected_df = make_documents_df(
        spark, [rows[1], rows[2], edge_cases[0], *edge_cases[3:6], edge_cases[7]]
    )
    assert deduplicated_df.dtypes == expected_df.dtypes and collect_sorted_rows(
        deduplicated_df
    ) == collect_sorted_rows(expected_df)


def test_empty_table(spark):
    assert (
        collect_sorted_rows(find_near_duplicate_groups(make_documents_df(spark, [])))
        == []
    )


def test_query_matches_brute_force(spark, sample_dir):
    rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    fingerprints = {
        row["doc_id"]: compute_reference_fingerprint(row["text"]) for row in rows
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in compute_reference_components(fingerprints).items()
    ]
    assert collect_sorted_rows(
        queries.near_duplicate_components(spark, sample_dir)
    ) == sorted(expected)
