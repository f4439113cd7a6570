import random
import re
import textwrap
from difflib import SequenceMatcher
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from careloom.llm import queries
from careloom.llm.minhash import Banding, find_bucket_collisions, verify_candidates
from careloom.llm.paragraphs import remove_repeated_passages
from careloom.llm.tasks import checkpoint_and_clean_shuffles, staging
from careloom.sources import files
from tests.comparison import collect_sorted_rows
from tests.fixtures import MULTI_PARTITION_CONF, configured
from tests.llm.brute_force import find_connected_components
from tests.llm.corpora import (
    make_documents_df,
    replace_random_words,
    make_edge_case_rows,
    generate_prose,
)

WORDS = generate_prose(0, 140).split()
PARAGRAPH = " ".join(WORDS[:94])
PASSAGE = generate_prose(1, 50, "cc")
FOOTER = generate_prose(2, 24)


def make_shifted_paragraph(offset):
    """Build text sharing ``90 - offset`` of 90 shingles with PARAGRAPH (10 gives Jaccard 0.8)."""
    return " ".join(WORDS[offset : 94 + offset])


def find_longest_common_span(text, other_text):
    """Return the character span in ``text`` of the longest word run shared with ``other_text``."""
    words = list(re.finditer(r"\w+", text.lower()))
    sequences = [word[0] for word in words], re.findall(r"\w+", other_text.lower())
    start, _, size = SequenceMatcher(
        None, *sequences, autojunk=False
    ).find_longest_match()
    return words[start].start(), words[start + size - 1].end()


ROWS = [
    (1, f"{PARAGRAPH}\n{FOOTER}\n{PARAGRAPH}"),
    (2, f"before\n{PARAGRAPH.upper()}\nafter\n{FOOTER}"),
    (3, f"é😀\n{make_shifted_paragraph(10)}"),
    (4, make_shifted_paragraph(20)),
    (5, make_shifted_paragraph(31)),
    *(
        (n, f"{generate_prose(n, 90)} {PASSAGE} {generate_prose(n + 500, 90)}")
        for n in range(10, 40)
    ),
    (None, PARAGRAPH),
]


@pytest.fixture(scope="module")
def cleaned(spark):
    with configured(spark, MULTI_PARTITION_CONF):
        rows = remove_repeated_passages(
            make_documents_df(spark, ROWS + make_edge_case_rows())
        ).collect()
    assert len(rows) == len(ROWS + make_edge_case_rows())
    return {row.doc_id: row for row in rows}


def test_preserves_first_document_and_short_lines(cleaned):
    assert (cleaned[1].text, cleaned[1].n_removed, cleaned[1].kept_in) == (
        ROWS[0][1],
        0,
        [],
    )
    assert (cleaned[2].text, cleaned[2].kept_in) == (f"before\nafter\n{FOOTER}", [1])


def test_removes_near_duplicates_at_threshold_and_transitively(cleaned):
    assert (cleaned[3].text, cleaned[4].text) == ("é😀\n", "")
    assert cleaned[5].text.endswith(" ".join(WORDS[114:125]))


def test_removes_only_shared_passage_from_dissimilar_paragraphs(cleaned):
    assert cleaned[10].n_removed == 0
    for i, (doc_id, text) in enumerate(ROWS[6:-1], 6):
        row = cleaned[doc_id]
        assert row.n_removed == len(text) - len(row.text) >= len(PASSAGE.rstrip("."))
        # The duplicate span includes adjacent words that also match in an earlier document.
        starts, ends = zip(
            *(
                find_longest_common_span(text, earlier_text)
                for _, earlier_text in ROWS[5:i]
            ),
            strict=True,
        )
        assert row.spans == [(min(starts), max(ends))]
        assert row.kept_in == [10] or row.n_removed > len(PASSAGE)


def test_removes_full_span_when_earlier_documents_match_different_parts(spread_out):
    # Synthetic text with a deliberately repetitive middle section.
    source_words = [
        *generate_prose(5, 150).split(),
        *["ha", "ho"] * 35,
        *generate_prose(6, 150).split(),
    ]
    source_words, rng, excerpts = (
        [word.strip(".").lower() for word in source_words],
        random.Random(0),
        [],
    )
    for n in range(40):
        offset = rng.randrange(len(source_words) - 50)
        excerpts.append([f"{n}", *source_words[offset : offset + 50 + 3 * n], f"{n}"])
    rows = [(n, " ".join(words)) for n, words in enumerate(excerpts)]
    actual = remove_repeated_passages(
        make_documents_df(spread_out, rows), similarity=1.0
    ).collect()

    seen = set()
    for row, words in zip(
        sorted(actual, key=lambda row: row.doc_id), excerpts, strict=True
    ):
        for i in range(len(words) - 49):
            if (window := " ".join(words[i : i + 50])) in seen:
                start = sum(len(word) + 1 for word in words[:i])
                assert any(
                    s.start <= start and start + len(window) <= s.end for s in row.spans
                )
        seen.update(" ".join(words[i : i + 50]) for i in range(len(words) - 49))
        assert row.text.split()[0] == row.text.split()[-1] == words[0]


def test_removes_matching_text_around_duplicate_paragraph(spark):
    shared_text = f"{generate_prose(7, 4)}\n{generate_prose(8, 30)}\n{generate_prose(9, 6)}".rstrip(
        "."
    )
    rows = [(1, shared_text), (2, f"before {shared_text} after")]
    actual = collect_sorted_rows(
        remove_repeated_passages(make_documents_df(spark, rows)), "doc_id", "text"
    )
    assert actual == [(1, shared_text), (2, "before  after")]


def test_groups_short_lines_for_comparison(spark):
    wrapped_text = textwrap.fill(replace_random_words(PARAGRAPH, 0, 1), 60)
    unique_text = textwrap.fill(generate_prose(40, 60), 60)
    first_line = generate_prose(41, 21)
    second_line = generate_prose(42, 16)
    cases = [
        (PARAGRAPH, PARAGRAPH),
        (f"Heading\n\n{wrapped_text}\n\n{unique_text}", f"Heading\n\n\n{unique_text}"),
        (f"{first_line}\n{second_line}", f"{first_line}\n{second_line}"),
        (f"{first_line}\n{second_line}", ""),
        (f"{first_line}\n\n{second_line}", ""),
        (first_line, first_line),
        (second_line, second_line),
    ]
    docs_df = make_documents_df(spark, [(n, text) for n, (text, _) in enumerate(cases)])
    single_batch_df = docs_df.coalesce(1).sortWithinPartitions("doc_id")
    actual = collect_sorted_rows(
        remove_repeated_passages(single_batch_df), "doc_id", "text"
    )
    assert actual == [(n, expected_text) for n, (_, expected_text) in enumerate(cases)]


def test_removes_nothing_from_edge_case_rows(cleaned):
    for doc_id, text, *_ in make_edge_case_rows()[:-1]:
        assert cleaned[doc_id].text == (text or "")
    assert cleaned[None].n_removed == 0


def test_texts_with_duplicate_ids_are_deduplicated_independently(spark):
    unique_text = generate_prose(3, 200)
    prefix = generate_prose(4, 60)
    rows = [
        (1, PARAGRAPH),
        (2, PARAGRAPH),
        (2, unique_text),
        (2, f"{prefix}\n{make_shifted_paragraph(5)}"),
    ]
    actual = collect_sorted_rows(
        remove_repeated_passages(make_documents_df(spark, rows)), "doc_id", "text"
    )
    assert actual == sorted(
        [(1, PARAGRAPH), (2, ""), (2, unique_text), (2, f"{prefix}\n")]
    )


def test_empty_table(spark):
    assert (
        collect_sorted_rows(remove_repeated_passages(make_documents_df(spark, [])))
        == []
    )


def test_staging_deletes_only_staged_tables(spark):
    with staging(spark) as stage:
        staged_df = stage(spark.range(3))
        checkpointed_df = checkpoint_and_clean_shuffles(staged_df)
        staged_files = staged_df.inputFiles()
    assert staged_files and not any(files.exists(spark, path) for path in staged_files)
    assert collect_sorted_rows(checkpointed_df) == [(0,), (1,), (2,)]


def test_tuned_banding_reaches_target_recall():
    banding = Banding.tuned(0.8, 0.999)
    assert banding == Banding(bands=14, rows=4)
    shingles = np.random.default_rng(0).integers(0, 2**64, 500_000, np.uint64)
    starts = np.arange(0, len(shingles), 100)
    counts = np.full(5000, 90)
    band_matches = banding.keys(shingles, starts, counts) == banding.keys(
        shingles, starts + 10, counts
    )
    assert band_matches.mean() == pytest.approx(0.8**4, abs=0.01)
    assert band_matches.any(axis=1).mean() > 0.997


def test_oversized_bucket_preserves_connected_components(spark):
    rng, shingle_sets = random.Random(0), {}
    for unit in range(160):
        base_shingles = rng.sample(range(30), rng.randint(19, 30))
        shingle_sets[unit] = {
            *base_shingles,
            *rng.sample(range(100, 130), rng.randrange(6)),
        }
    shingles_df = checkpoint_and_clean_shuffles(
        spark.createDataFrame(
            [(unit, list(shingles)) for unit, shingles in shingle_sets.items()],
            "unit long, shingles array<long>",
        )
    )
    members_df = shingles_df.select(
        "unit", F.size("shingles").alias("size"), lit(2**40).alias("bucket")
    )
    edges = collect_sorted_rows(
        verify_candidates(
            find_bucket_collisions(checkpoint_and_clean_shuffles(members_df), 20),
            shingles_df,
            0.8,
            20,
        )
    )
    similar_pairs = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if 5 * len(shingle_sets[a] & shingle_sets[b])
        >= 4 * len(shingle_sets[a] | shingle_sets[b])
    ]
    expected = find_connected_components(shingle_sets, similar_pairs)
    assert find_connected_components(shingle_sets, edges) == expected
    assert 10 < len(set(expected.values())) < 150


def test_query_removes_long_duplicates_and_preserves_clean_documents(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id")
    first_seen = {}
    duplicate_ids_by_length = {25: set(), 50: set()}
    for row in table.to_pylist():
        words = re.findall(r"[^\W\d_]+|\d+(?:[.,]\d+)*", row["text"].lower())
        for length, doc_ids in duplicate_ids_by_length.items():
            for i in range(len(words) - length + 1):
                ngram_hash = hash(tuple(words[i : i + length]))
                if first_seen.setdefault(ngram_hash, row["doc_id"]) < row["doc_id"]:
                    doc_ids.add(row["doc_id"])
    result_df = queries.repeated_passage_removal(spark, sample_dir).filter(
        "n_removed > 0"
    )
    modified_ids = {doc_id for (doc_id,) in collect_sorted_rows(result_df, "doc_id")}
    assert (
        set()
        < duplicate_ids_by_length[50]
        <= modified_ids
        <= duplicate_ids_by_length[25]
    )
