"""Tests for lab name-to-concept matching and patient record linkage."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest

from careloom.models import queries as models
from careloom.models.linkage import LinkageRates
from careloom.models.name_matching import find_best_matches
from careloom.schemas import LONG, TEXT, literal_table, schema_of
from careloom.site import PLACEHOLDER_BIRTH_DATE, PLACEHOLDER_PATIENT
from careloom.vocabulary.plain_sql import LOCAL_CODE_MAP
from tests.comparison import assert_same_rows, collect_sorted_rows, fetch_sql_rows
from tests.event_log import recorded
from tests.hospitals import parse_date, write_source


def triples(name):
    words = [f" {word} " for word in (name or "").split()]
    return {word[start : start + 3] for word in words for start in range(len(word) - 2)}


def test_pruned_search_matches_brute_force(spark):
    rng = random.Random(0)

    def generate_names(count):
        return [
            "".join(rng.choices("abc d", k=rng.randint(1, 14))) for _ in range(count)
        ]

    local_names = [*generate_names(40), "", "zzz"]
    standard_names = [*generate_names(150), None]
    doc_frequency = Counter(
        trigram for name in standard_names for trigram in triples(name)
    )

    def sum_idf_weights(trigrams):
        idfs = (
            math.log1p(len(standard_names) / (doc_frequency[trigram] + 1))
            for trigram in trigrams
        )
        return sum(math.ceil(idf * 1000) for idf in idfs)

    expected = []
    for name_id, local_trigrams in enumerate(map(triples, local_names)):
        ranked = sorted(
            (-sum_idf_weights(local_trigrams & triples(name)), candidate_id)
            for candidate_id, name in enumerate(standard_names)
        )
        for rank, (negated_weight, candidate_id) in enumerate(ranked[:5], start=1):
            expected.append(
                (
                    name_id,
                    rank,
                    candidate_id,
                    -negated_weight / (sum_idf_weights(local_trigrams) or 1),
                )
            )
    matches_df = find_best_matches(
        literal_table(
            spark, enumerate(local_names), schema_of(name_id=LONG, name=TEXT)
        ),
        literal_table(
            spark, enumerate(standard_names), schema_of(candidate_id=LONG, name=TEXT)
        ),
        n_best=5,
    )
    assert_same_rows(collect_sorted_rows(matches_df), expected)


def test_suggestions_recover_most_existing_mappings(spark, sample_dir):
    mappings_sql = f"""
    SELECT id, list(target_concept_id) FILTER (target_concept_id IS NOT NULL)
    FROM dict_lab_concepts JOIN ({LOCAL_CODE_MAP}) ON source_code = id::TEXT
    WHERE vocabulary_id = 'LV_MEASUREMENT' AND concept_name IS NOT NULL
    GROUP BY id
    """
    targets = {
        test_id: set(concept_ids or [])
        for test_id, concept_ids in fetch_sql_rows(sample_dir, mappings_sql)
    }
    suggested_ids = defaultdict(set)
    suggestions = collect_sorted_rows(models.lab_mapping_suggestions(spark, sample_dir))
    for test_id, _, candidate_id, _, is_mapped in suggestions:
        assert is_mapped == bool(targets[test_id])
        suggested_ids[test_id].add(candidate_id)
    assert {
        test_id: len(concept_ids) for test_id, concept_ids in suggested_ids.items()
    } == dict.fromkeys(targets, 5)
    hits = [
        bool(expected_ids & suggested_ids[test_id])
        for test_id, expected_ids in targets.items()
        if expected_ids
    ]
    assert sum(hits) / len(hits) >= 0.75


def write_hospital_with_duplicates(output_dir):
    """Write 2,000 synthetic patients, the first 40 of whom also have a duplicate ID."""
    rng = random.Random(0)
    rss, rum, diag, duplicates = [], [], [], {}

    def add_admission(idpat, sej, birth_date, sex):
        rss.append((idpat, sej, birth_date, None, None))
        rum.append(
            (idpat, sej, sex, None, None, f"U{rng.randrange(30)}", None, None, None)
        )

    for index in range(2_000):
        idpat, sej, sex = f"P{index:04}", f"S{index}", rng.choice([1, 2])
        birth_date = parse_date("1930-01-01") + timedelta(rng.randrange(30_000))
        add_admission(
            idpat, sej, PLACEHOLDER_BIRTH_DATE if index >= 1_400 else birth_date, sex
        )
        if index < 20:
            duplicates[f"Q{index}"] = idpat
            add_admission(f"Q{index}", sej, birth_date, sex)
        elif index < 40:
            duplicates[f" {idpat.lower()}"] = idpat
            diag.append((f" {idpat.lower()}", sej, "DP", "A001"))
        elif index < 80:
            diag.append((f"P{index + 500:04}", sej, "DP", "A001"))
        else:
            diag.extend(
                [(PLACEHOLDER_PATIENT, sej, "DP", "A001"), (None, None, None, None)]
            )
    return write_source(output_dir, rss=rss, rum=rum, diag=diag), duplicates


def test_linkage_matches_duplicate_ids_but_not_misattributed_rows(spark, tmp_path):
    source_dir, duplicates = write_hospital_with_duplicates(tmp_path)
    scored_df = models.duplicate_patient_linkage(spark, source_dir)
    pairs = collect_sorted_rows(scored_df, "idpat_a", "idpat_b", "match_probability")
    assert all(
        idpat_a < idpat_b and 0 <= probability <= 1
        for idpat_a, idpat_b, probability in pairs
    )
    assert len(pairs) < 200, "the placeholders must not pair everyone with everyone"
    likely_matches = {
        frozenset(pair) for *pair, probability in pairs if probability >= 0.9
    }
    assert likely_matches == set(map(frozenset, duplicates.items()))

    merge_map = dict(collect_sorted_rows(models.patient_merge_map(spark, source_dir)))
    assert merge_map == duplicates | {idpat: idpat for idpat in duplicates.values()}


def test_true_match_is_scored_when_first_block_member_is_unrelated(spark, tmp_path):
    stays = {"A stranger": "S", "P1": "S", "P2": "S", "P3": "T"}
    rss = [
        (idpat, sej, parse_date("1950-01-01"), None, None)
        for idpat, sej in stays.items()
    ]
    scored_df = models.duplicate_patient_linkage(spark, write_source(tmp_path, rss=rss))
    expected = [(a, b, int(stays[a] == stays[b])) for a, b in combinations(stays, 2)]
    assert (
        collect_sorted_rows(scored_df, "idpat_a", "idpat_b", "n_shared_stays")
        == expected
    )


def write_hospital_with_same_birth_date(output_dir):
    """Write 120 synthetic patients and their diagnosis codes. Only the first two share a stay."""
    codes = {f"P{n:03}": {f"C{k}" for k in (2, 3, 5) if n % k == 0} for n in range(120)}
    stays = {idpat: f"S{max(n, 1)}" for n, idpat in enumerate(codes)}
    rss = [
        (idpat, sej, parse_date("1950-01-01"), None, None)
        for idpat, sej in stays.items()
    ]
    diag = [
        (idpat, stays[idpat], "DP", code) for idpat in codes for code in codes[idpat]
    ]
    return (
        write_source(output_dir, rss=rss, diag=[*diag, (" p007", "S7", "DP", "C7")]),
        codes,
    )


def test_pairs_with_same_birth_date_are_scored_without_being_shuffled(
    spread_out, tmp_path
):
    source_dir, codes = write_hospital_with_same_birth_date(tmp_path)
    with recorded(spread_out, tmp_path) as run:
        scored_df = models.duplicate_patient_linkage(spread_out, source_dir)
        actual = collect_sorted_rows(
            scored_df, "idpat_a", "idpat_b", "n_shared_stays", "n_shared_codes"
        )
    birth_date_pairs = [
        (a, b, int(b == "P001"), len(codes[a] & codes[b]))
        for a, b in combinations(codes, 2)
    ]
    assert actual == [(" p007", "P007", 1, 0), *birth_date_pairs]
    assert sum(run.largest_shuffle()) < len(birth_date_pairs) / 10


def test_merge_map_does_not_materialize_or_shuffle_low_probability_pairs(
    spread_out, tmp_path
):
    source_dir, codes = write_hospital_with_same_birth_date(tmp_path)
    with recorded(spread_out, tmp_path) as run:
        merged = collect_sorted_rows(
            models.patient_merge_map(spread_out, source_dir, min_probability=0.99)
        )
    assert merged == [(" p007", "P007"), ("P007", "P007")]
    assert (
        run.rows_written() + sum(run.largest_shuffle()) < math.comb(len(codes), 2) / 4
    )


def test_merge_map_skips_blocking_on_high_frequency_birth_date(spread_out, tmp_path):
    # Synthetic patients with the same birth date; one has a duplicate ID.
    rss = [
        (f"P{n}", f"S{n}", parse_date("1950-01-01"), None, None) for n in range(3_000)
    ]
    source_dir = write_source(tmp_path, rss=[*rss, ("p7", *rss[7][1:])])
    with recorded(spread_out, tmp_path) as run:
        merged = collect_sorted_rows(models.patient_merge_map(spread_out, source_dir))
    assert merged == [("P7", "P7"), ("p7", "P7")]
    assert sum(run.largest_shuffle()) < 3 * len(rss)


def test_merge_map_materializes_and_shuffles_only_candidate_histories(
    spread_out, tmp_path
):
    # Synthetic patients with long diagnosis histories; one has a duplicate ID.
    rss = [(f"P{n}", f"S{n}", parse_date("1950-01-01"), None, None) for n in range(100)]
    diag = [(idpat, sej, "DAS", f"C{k}") for idpat, sej, *_ in rss for k in range(100)]
    source_dir = write_source(tmp_path, rss=rss, diag=[*diag, ("p7", "S7", "DP", "C1")])
    with recorded(spread_out, tmp_path) as run:
        merged = collect_sorted_rows(models.patient_merge_map(spread_out, source_dir))
    assert merged == [("P7", "P7"), ("p7", "P7")]
    assert run.rows_written() + sum(run.largest_shuffle()) < len(diag) / 5


@pytest.mark.parametrize(
    "rates", [LinkageRates(), LinkageRates(code=(0.1, 0.6), sex=(0.4, 0.5))]
)
def test_min_probability_keeps_exactly_the_pairs_at_or_above_threshold(
    spark, tmp_path, rates
):
    # Synthetic patients with every row duplicated. Only the last two match on more than
    # birth date, sex and care history.
    patients = [
        ("A1", "1950-01-01", 1, "C1"),
        ("A2", "1950-01-01", 1, "C1"),
        ("B1", "1960-01-01", None, "C1"),
        ("B2", "1960-01-01", None, "C1"),
        ("B3", "1960-01-01", None, "C2"),
        *((idpat, "1970-01-01", 2, "C1") for idpat in [*"CDEFGHIJ", "j"]),
    ] * 2
    source_dir = write_source(
        tmp_path,
        rss=[
            (key, key, parse_date(birth_date), None, None)
            for key, birth_date, _, _ in patients
        ],
        rum=[
            (key, key, sex, None, None, "U1", None, None, None)
            for key, _, sex, _ in patients
        ],
        diag=[(key, key, "DP", code) for key, _, _, code in patients],
    )
    all_pairs = collect_sorted_rows(
        models.duplicate_patient_linkage(spark, source_dir, rates=rates)
    )
    shared_counts = {pair[:2]: pair[-4:-1] for pair in all_pairs}
    assert shared_counts["A1", "A2"] == shared_counts["J", "j"] == (0, 1, 1)
    for idpat in ("A1", "B1"):
        threshold = max(pair[-1] for pair in all_pairs if pair[0] == idpat)
        filtered_df = models.duplicate_patient_linkage(
            spark, source_dir, rates=rates, min_probability=threshold
        )
        assert (
            collect_sorted_rows(filtered_df)
            == [pair for pair in all_pairs if pair[-1] >= threshold]
            != all_pairs
        )
