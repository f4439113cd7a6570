"""Check sketch- and sample-based estimates against exact results."""

import random
from bisect import bisect_left, bisect_right
from datetime import datetime
from itertools import combinations

import pytest
from careloom.analytics import queries as analytics
from careloom.extracts.plain_sql import RESULTS_WITH_ORDERS
from tests.comparison import collect_sorted_rows, fetch_sql_rows
from tests.hospitals import write_source


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write a source with enough patients and values to put every sketch in estimation mode."""
    rng = random.Random(0)
    patient_ids = range(120_000)
    return write_source(
        tmp_path_factory.mktemp("crowded"),
        rum=[
            (f"P{patient_id}", *[None] * 4, ward, *[None] * 3)
            for patient_id in patient_ids
            for ward in rng.choices("ABCD", [20, 10, 3, 0.01], k=2)
        ],
        lab_demands=[
            (patient_id, f"P{patient_id}", None) for patient_id in patient_ids
        ],
        lab_results=[
            (
                order_id,
                1,
                1,
                datetime(2024, rng.randint(1, 3), 1),
                rng.expovariate(1),
                None,
            )
            for order_id in rng.choices(patient_ids, k=200_000)
        ],
        dict_lab_concepts=[(1, "Test", None, 2.0)],
    )


@pytest.fixture(params=["sample_dir", "messy_dir", "crowded_dir"])
def source_dir(request):
    return request.getfixturevalue(request.param)


def test_patient_estimates_are_within_five_percent(spark, source_dir):
    exact_sql = f"""
    SELECT test_id, result_month, count(*), count(DISTINCT idpat)
    FROM (SELECT *, date_trunc('month', date_result)::DATE AS result_month FROM ({RESULTS_WITH_ORDERS}))
    WHERE test_id IS NOT NULL AND date_result IS NOT NULL AND idpat IS NOT NULL
    GROUP BY ROLLUP (test_id, result_month)
    """
    exact_counts = {
        (test_id, month): counts
        for test_id, month, *counts in fetch_sql_rows(source_dir, exact_sql)
    }
    actual = collect_sorted_rows(analytics.approx_patients_per_test(spark, source_dir))
    assert len(actual) == len(exact_counts)
    for grain, test_id, month, n_results, estimate in actual:
        assert grain == (
            "test_month" if month else "all" if test_id is None else "test"
        )
        assert n_results == exact_counts[test_id, month][0]
        assert estimate == pytest.approx(
            exact_counts[test_id, month][1], rel=0.05, abs=2
        )


def test_quantiles_are_observed_values_within_rank_error_bound(spark, source_dir):
    exact_sql = """
    SELECT concept_id, unit_id, list(value ORDER BY value)
    FROM lab_results JOIN dict_lab_concepts ON id = concept_id
    WHERE isfinite(value) AND unit_id IS NOT NULL
    GROUP BY ALL
    """
    values_by_group = {
        (test_id, unit_id): values
        for test_id, unit_id, values in fetch_sql_rows(source_dir, exact_sql)
    }
    actual = collect_sorted_rows(
        analytics.approx_lab_reference_ranges(spark, source_dir)
    )
    assert len(actual) == len(values_by_group)
    for test_id, unit_id, n_results, _, _, *estimates in actual:
        values = values_by_group[test_id, unit_id]
        assert n_results == len(values)
        rank_tolerance = n_results / 1000 + 1
        for quantile, estimate in zip([0.025, 0.5, 0.975], estimates, strict=True):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= quantile * n_results
                <= max_rank + rank_tolerance
            )


def test_overlap_estimates_are_within_five_percent_for_all_ward_pairs(
    spark, source_dir
):
    exact_sql = "SELECT um, list(idpat) FROM rum WHERE um IS NOT NULL AND idpat IS NOT NULL GROUP BY um"
    patients_by_ward = {
        ward: set(patients) for ward, patients in fetch_sql_rows(source_dir, exact_sql)
    }
    actual = collect_sorted_rows(
        analytics.approx_ward_patient_overlap(spark, source_dir)
    )
    assert [row[:2] for row in actual] == list(
        combinations(sorted(patients_by_ward), 2)
    )
    for ward_a, ward_b, union_estimate, intersection_estimate in actual:
        union_size = len(patients_by_ward[ward_a] | patients_by_ward[ward_b])
        assert 0 <= intersection_estimate <= union_estimate
        assert abs(union_estimate - union_size) <= 0.05 * union_size
        assert (
            abs(
                intersection_estimate
                - len(patients_by_ward[ward_a] & patients_by_ward[ward_b])
            )
            <= 0.05 * union_size
        )
