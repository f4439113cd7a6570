"""Tests for the physical plan properties that determine how the jobs scale."""

import re

import pytest

from careloom import HospitalSource
from careloom.analytics import queries as analytics
from careloom.analytics.sketches import build_monthly_patient_sketches
from careloom.extracts import queries as extracts
from careloom.plans.clinical_steps import read_visit_keys
from careloom.plans.jobs import run_fact_load
from careloom.quality import queries as quality
from careloom.vocabulary import queries as vocabulary
from tests.comparison import collect_sorted_rows
from tests.event_log import recorded
from tests.hospitals import parse_date, parse_datetime, write_source

UNSCALABLE_PLAN_PATTERN = re.compile(
    "EvalPython|CartesianProduct|NestedLoopJoin|Exchange SinglePartition"
)
UNSCALABLE_STAGED_PLAN_PATTERN = re.compile(
    r"EvalPython|CartesianProduct|NestedLoopJoin|windowspecdefinition\((?:specified|\S+ \w+ NULLS)"
)


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode=mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        extracts.extract_diagnoses,
        extracts.extract_labs,
        vocabulary.unmapped_code_worklist,
        quality.source_column_profile,
        quality.stay_date_audit,
        analytics.readmissions_30_day,
        analytics.daily_ward_census,
        analytics.lab_monthly_summary,
        analytics.lab_delta_check,
        analytics.admission_baseline_labs,
        analytics.approx_ward_patient_overlap,
    ],
)
def test_plan_has_no_python_udf_cartesian_product_or_single_partition(
    spread_out, messy_dir, plan_of, tmp_path, query
):
    with recorded(spread_out, tmp_path) as staging_run:
        result_df = query(spread_out, messy_dir)
    assert not UNSCALABLE_PLAN_PATTERN.findall(plan_of(result_df))
    # Staged steps may merge partial aggregates in a single partition, but must not
    # shuffle rows to a single partition for a sort or window.
    assert not UNSCALABLE_STAGED_PLAN_PATTERN.findall(
        "\n".join(staging_run.operators())
    )


def test_salted_join_preserves_predicate_pushdown_and_column_pruning(
    spread_out, messy_dir, plan_of
):
    source = HospitalSource(spread_out, messy_dir)
    sketches_df = build_monthly_patient_sketches(
        source["lab_results"], source["lab_demands"]
    )
    plan = plan_of(sketches_df, "formatted")
    assert (
        "struct<demand_id:bigint,concept_id:bigint,date_result:timestamp_ntz>" in plan
    )
    assert re.search(r"PushedFilters: .*IsNotNull\(concept_id\)", plan)


def test_lab_results_with_no_later_admission_are_not_shuffled(spread_out, tmp_path):
    start_dates = {"S1": parse_date("2024-03-10"), "S2": parse_date("2024-03-20")}
    rss = [
        ("P", sej, None, start_date, start_date)
        for sej, start_date in start_dates.items()
    ]
    in_stay_results = [
        (1, test_id, 1, parse_datetime("2024-03-20"), 9.0, None)
        for test_id in range(3_000)
    ]
    test_dates = [
        (1, "2024-03-01"),
        (1, "2024-03-10"),
        (2, "2024-03-09"),
        (3, "2023-12-11"),
    ]
    prior_results = [
        (1, test_id, 1, parse_datetime(result_date), 1.0, None)
        for test_id, result_date in test_dates
    ]
    tables = {
        "rss": rss,
        "lab_demands": [(1, "P", None)],
        "lab_results": in_stay_results + prior_results,
    }
    with recorded(spread_out, tmp_path) as run:
        baseline_df = analytics.admission_baseline_labs(
            spread_out, write_source(tmp_path, **tables)
        )
        actual = collect_sorted_rows(baseline_df, "sej", "test_id", "days_before")
    assert actual == [
        ("S1", 1, 9),
        ("S1", 2, 1),
        ("S1", 3, 90),
        ("S2", 1, 10),
        ("S2", 2, 11),
    ]
    assert sum(run.largest_shuffle()) < 100
