"""Tests for the study datamart export. All secrets here are dummy test values."""

import hashlib
from datetime import timedelta

import pytest
from pyspark.sql.functions import explode, lit, nullif

from careloom import HospitalSource, Warehouse
from careloom.functions.pseudonyms import pseudonymise_id
from careloom.plans import jobs
from careloom.plans.datamart import STUDY_KEYS, select_admission_cohort, export_study
from careloom.plans.queries import study_datamart_export
from careloom.schemas import CLINICAL_TABLES, TARGET_SCHEMAS
from tests.comparison import collect_sorted_rows
from tests.event_log import recorded
from tests.hospitals import parse_date


@pytest.fixture(scope="module")
def target(spark, small_dir):
    return jobs.run_nightly_load(HospitalSource(spark, small_dir), Warehouse(spark))


def test_pseudonyms_are_one_to_one_and_depend_on_secret_and_purpose(spark):
    ids_df = spark.range(20_001).select(nullif("id", lit(0)).alias("id"))
    keys = [("one", "person"), ("two", "person"), ("one", "visit")]
    masked_df = ids_df.select(
        "id", *(pseudonymise_id("id", *key).alias("_".join(key)) for key in keys)
    )
    *rows, null_row = collect_sorted_rows(masked_df)
    assert null_row == (None,) * 4
    assert (
        len({value for row in rows for value in row}) == 80_000
        and min(map(min, rows)) > 0
    )


def test_export_deidentifies_patients_and_preserves_intervals(
    spark, small_dir, target, tmp_path
):
    output_dirs = {
        "export_dir": str(tmp_path / "export"),
        "keys_dir": str(tmp_path / "keys"),
    }
    visits_df = study_datamart_export(
        spark, small_dir, target.root, secret="one", **output_dirs
    )
    later_visit, earlier_visit = visits_df.orderBy("sej").collect()
    assert (later_visit.sej, *later_visit[7:]) == ("S1", 10, 3, 1, 2, 1)
    assert (earlier_visit.sej, *earlier_visit[7:]) == ("S2", 2, 1, 0, 0, None)
    assert later_visit.study_preceding_visit_id == earlier_visit.study_visit_id
    assert (
        earlier_visit.study_preceding_visit_id is None
        and 1 <= later_visit.shift_days <= 365
    )
    assert earlier_visit.visit_start_date == parse_date("2023-06-01") - timedelta(
        later_visit.shift_days
    )

    export = Warehouse(spark, output_dirs["export_dir"]).latest()
    assert export.tables.keys() == set(CLINICAL_TABLES)
    for table in CLINICAL_TABLES:
        assert export.read(table).schema == TARGET_SCHEMAS[table]
        assert not any(
            isinstance(v, str)
            for row in collect_sorted_rows(export.read(table))
            for v in row
        )
    birth_rows = collect_sorted_rows(
        export.read("person"), "year_of_birth", "month_of_birth", "birth_datetime"
    )
    assert birth_rows == [(1980, None, None)]
    assert Warehouse(spark, target.root).latest().number == target.number

    keys_warehouse = Warehouse(spark)
    export_study(target, target.read("person"), "one", Warehouse(spark), keys_warehouse)
    all_study_keys = collect_sorted_rows(keys_warehouse.read(STUDY_KEYS))
    assert all_study_keys[:2] == collect_sorted_rows(
        Warehouse(spark, output_dirs["keys_dir"]).read(STUDY_KEYS)
    )
    assert all_study_keys[-1][:2] == ("P4", None)


def test_export_rejects_missing_secret_and_keys_inside_export_dir(
    spark, small_dir, target, tmp_path
):
    with pytest.raises(ValueError, match="secret of its own"):
        study_datamart_export(spark, small_dir, export_dir=str(tmp_path))
    nested_warehouses = Warehouse(spark, tmp_path), Warehouse(spark, tmp_path / "keys")
    with pytest.raises(ValueError, match="outside it"):
        export_study(
            target, select_admission_cohort(target, 2023), "one", *nested_warehouses
        )


def test_pseudonyms_match_reference_implementation(spark):
    key = hashlib.sha256(b"person:one").hexdigest()[:32]

    def apply_feistel_rounds(state):
        for round_index in range(4):
            high, low = divmod(state, 2**31)
            digest = hashlib.sha256(
                f"{key}{low * 4 + round_index}".encode()
            ).hexdigest()
            state = low * 2**31 + (high ^ int(digest[:15], 16) % 2**31)
        return state

    ids = [0, 1, 2**31, 2**62 - 1]
    df = spark.range(1).select(explode(lit(ids)).alias("id"))
    df = df.select("id", pseudonymise_id("id", "one", "person").alias("masked"))
    assert collect_sorted_rows(df) == [
        (person_id, apply_feistel_rounds(person_id)) for person_id in ids
    ]


def test_export_plan_avoids_interpreted_higher_order_functions(spark, target, tmp_path):
    with recorded(spark, tmp_path) as run:
        export_study(
            target, target.read("person"), "one", Warehouse(spark), Warehouse(spark)
        )
    assert not any("lambdafunction" in operator for operator in run.operators())
