"""Tests for the nightly load, using a hospital dataset small enough to verify by hand."""

import shutil
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, collect_list, sort_array

from careloom import HospitalSource, Warehouse
from careloom.plans import jobs
from careloom.quality.queries import check_target_references
from careloom.schemas import FACT_TABLES, TARGET_SCHEMAS, VOCABULARY_TABLES
from careloom.sources.warehouse import Draft
from tests.comparison import collect_sorted_rows
from tests.hospitals import SMALL_BLOCKLIST, SMALL_HOSPITAL, parse_date, write_source

VISIT_LINK_COLUMNS = [
    "visit_source_value",
    "visit_occurrence_id",
    "preceding_visit_occurrence_id",
]
INVALID_KEY_ROWS = {
    "rss": [
        ("P1", "S9", None, None, None),
        ("P2", "S9", None, None, None),
        (None,) * 5,
    ],
    "rum": [(None,) * 9],
}


def run_load(source, warehouse, **options):
    return jobs.run_nightly_load(
        source, warehouse, blocklist=SMALL_BLOCKLIST, **options
    )


def get_added_row_counts(release):
    counts = {table: release.describe(table).n_added for table in TARGET_SCHEMAS}
    return {table: count for table, count in counts.items() if count}


@pytest.fixture(scope="module")
def source(spark, small_dir):
    return HospitalSource(spark, small_dir)


@pytest.fixture(scope="module")
def loaded(spark, source, tmp_path_factory):
    return run_load(source, Warehouse(spark, tmp_path_factory.mktemp("loaded")))


@pytest.fixture
def warehouse(spark, loaded, tmp_path):
    """Return a copy of the loaded warehouse that a test can safely modify."""
    return Warehouse(spark, shutil.copytree(loaded.root, tmp_path / "warehouse"))


@pytest.fixture
def source_with(spark, tmp_path):
    def build_source(**extra_rows):
        tables = {
            name: rows + extra_rows.get(name, [])
            for name, rows in SMALL_HOSPITAL.items()
        }
        return HospitalSource(spark, write_source(tmp_path / "source", **tables))

    return build_source


@pytest.fixture
def interrupted_run(monkeypatch):
    """Return a nightly load runner that simulates a storage failure when appending measurements."""
    original_append = Draft.append

    def fail_on_measurements(draft, table, df):
        if table == "measurement":
            raise OSError("storage lost")
        return original_append(draft, table, df)

    def run_until_failure(source, warehouse):
        with monkeypatch.context() as patch, pytest.raises(
            OSError, match="storage lost"
        ):
            patch.setattr(Draft, "append", fail_on_measurements)
            run_load(source, warehouse)

    return run_until_failure


def test_loads_persons(loaded):
    columns = [
        "person_source_value",
        "gender_concept_id",
        "gender_source_value",
        "birth_datetime",
    ]
    assert collect_sorted_rows(loaded.read("person"), "person_id", *columns) == [
        (1, "P1", 402, "GENDER:F", datetime(1980, 5, 1)),
        (2, "P2", 0, None, datetime(1990, 12, 31)),
        (3, "P4", 401, "GENDER:M", None),
    ]


def test_loads_visits(loaded):
    columns = ["person_id", "visit_start_date", "visit_end_date"]
    mode_columns = ["admitted_from_source_value", "discharged_to_source_value"]
    assert collect_sorted_rows(
        loaded.read("visit_occurrence"), *VISIT_LINK_COLUMNS, *columns, *mode_columns
    ) == [
        ("S1", 1, 2, 1, parse_date("2024-01-10"), parse_date("2024-01-20"), "8", "8"),
        (
            "S2",
            2,
            None,
            1,
            parse_date("2023-06-01"),
            parse_date("2023-06-03"),
            "8",
            "8",
        ),
        ("S3", 3, None, 2, None, parse_date("2024-02-01"), "7", "9"),
        (
            "S4",
            4,
            None,
            None,
            parse_date("2024-03-01"),
            parse_date("2024-03-02"),
            None,
            None,
        ),
    ]


def test_loads_conditions_and_procedures(loaded):
    key_columns = ["person_id", "visit_occurrence_id"]
    concept_columns = ["condition_concept_id", "condition_status_concept_id"]
    conditions_df = loaded.read("condition_occurrence")
    assert collect_sorted_rows(
        conditions_df, "condition_source_value", *key_columns, *concept_columns
    ) == [
        ("A001", 1, 1, 101, 501),
        ("B002", 1, 1, 102, 502),
        ("B002", 1, 1, 103, 502),
        ("N004", 2, 3, 0, 502),
        ("Q999", 1, 2, 0, 501),
    ]
    columns = [
        "procedure_source_value",
        *key_columns,
        "procedure_concept_id",
        "procedure_date",
    ]
    procedures = collect_sorted_rows(loaded.read("procedure_occurrence"), *columns)
    assert procedures == [("Z511", 1, 1, 201, parse_date("2024-01-10"))]


def test_loads_measurements(loaded):
    columns = [
        "person_id",
        "visit_occurrence_id",
        "measurement_concept_id",
        "unit_concept_id",
    ]
    assert collect_sorted_rows(
        loaded.read("measurement"), "measurement_source_value", *columns
    ) == [
        ("Test A", 1, 1, 601, 701),
        ("Test A", None, None, 601, 701),
        ("Test B", 1, 1, 0, 0),
    ]


def test_local_concept_ids_skip_one_id_before_each_batch(loaded):
    offset = col("concept_id") - 2_000_000_000
    concepts_by_vocabulary = loaded.read_written("concept").groupBy("vocabulary_id")
    assert dict(
        concepts_by_vocabulary.agg(sort_array(collect_list(offset))).collect()
    ) == {
        "None": [1, 7, 9, 19, 26, 35, 40],
        "LV_GENDER": [3, 4, 5],
        "LV_VISIT_FROM": [11, 12, 13],
        "LV_VISIT_TO": [15, 16, 17],
        "LV_DIAGNOSTIC_TYPE": [21, 22, 23, 24],
        "LV_CIM10": [28, 29, 30, 31, 32, 33],
        "LV_MEASUREMENT": [37, 38],
        "LV_UNITS": [42, 43],
    }


def test_all_tables_have_their_declared_schema(spark, loaded):
    for table, schema in TARGET_SCHEMAS.items():
        assert spark.read.parquet(*loaded.paths(table)).schema == schema


def test_reference_check_reports_and_writes_orphan_rows(spark, loaded, tmp_path):
    violations_df = check_target_references(
        spark, "unused", tmp_path, warehouse_dir=loaded.root
    )
    assert collect_sorted_rows(violations_df) == [
        ("measurement", "person_id", None, 1),
        ("measurement", "visit_occurrence_id", None, 1),
        ("visit_occurrence", "person_id", None, 1),
    ]
    orphan_visits_df = Warehouse(spark, tmp_path).read("dangling_visit_occurrence")
    assert collect_sorted_rows(
        orphan_visits_df, "visit_source_value", "child_column"
    ) == [("S4", "person_id")]
    assert Warehouse(spark, loaded.root).latest().number == loaded.number


def test_incremental_load_adds_only_new_rows(loaded, warehouse, source_with):
    updated_source = source_with(
        rss=[
            (
                "P1",
                "S0",
                parse_date("1970-01-01"),
                parse_date("2023-09-01"),
                parse_date("2023-09-02"),
            )
        ],
        rum=[("P0", "S0", 1, None, None, "U1", "8", "8", "HC")],
        diag=[("P1", "S0", "DP", "NEW")],
        lab_results=SMALL_HOSPITAL["lab_results"][:1],
    )
    release = run_load(updated_source, warehouse, truncate=False)
    changed_tables = [
        "concept",
        "person",
        "visit_occurrence",
        "condition_occurrence",
        "measurement",
    ]
    assert get_added_row_counts(release) == dict.fromkeys(changed_tables, 1)
    assert collect_sorted_rows(release.read("person"))[:3] == collect_sorted_rows(
        loaded.read("person")
    )
    new_persons = collect_sorted_rows(
        release.read_written("person"), "person_source_value", "person_id"
    )
    assert new_persons == [("P0", 4)]
    visit_links = collect_sorted_rows(
        release.read("visit_occurrence"), *VISIT_LINK_COLUMNS
    )
    assert visit_links[:3] == [("S0", 5, 2), ("S1", 1, 5), ("S2", 2, None)]
    assert collect_sorted_rows(release.read("measurement"), "measurement_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    assert (
        get_added_row_counts(run_load(updated_source, warehouse, truncate=False)) == {}
    )


def test_interrupted_load_restarts_from_scratch_when_source_changes(
    warehouse, interrupted_run, source_with
):
    interrupted_run(source_with(), warehouse)
    release = run_load(source_with(diag=[("P1", "S1", "DP", "NEW")]), warehouse)
    assert ("NEW",) in collect_sorted_rows(
        release.read("condition_occurrence"), "condition_source_value"
    )


def test_person_refresh_truncates_dependent_tables(source, loaded, warehouse):
    release = jobs.run_person_load(source, warehouse)
    assert collect_sorted_rows(release.read("person")) == collect_sorted_rows(
        loaded.read("person")
    )
    for table in ("visit_occurrence", *FACT_TABLES):
        assert release.read(table).isEmpty()
        assert release.read(table).schema == TARGET_SCHEMAS[table]
    for table in VOCABULARY_TABLES:
        assert release.describe(table).folders == loaded.describe(table).folders


def test_load_fails_on_renamed_source_column(loaded, warehouse, source_with):
    source = source_with()
    path = source.path_of("lab_results")
    pq.write_table(pq.read_table(path).rename_columns({"value": "amount"}), path)
    with pytest.raises(
        ValueError, match=r"lab_results.* lacks the columns \['value'\]"
    ):
        run_load(source, warehouse)
    assert warehouse.latest().number == loaded.number


def test_visits_loaded_without_persons_keep_consistent_ids(
    spark, source, source_with, tmp_path
):
    warehouse = Warehouse(spark, tmp_path / "visits")
    jobs.run_visit_load(source, warehouse)
    # The new patient sorts first, which would shift every rank.
    updated_source = source_with(
        rss=[("P0", "T0", None, None, None), ("P1", "T1", None, None, None)],
        rum=[("P0", *[None] * 8)],
    )
    visits_df = jobs.run_visit_load(updated_source, warehouse, truncate=False).read(
        "visit_occurrence"
    )
    person_ids = dict(collect_sorted_rows(visits_df, "visit_source_value", "person_id"))
    assert (person_ids["S1"], person_ids["T1"], person_ids["T0"]) == (1, 1, 4)
    with pytest.raises(ValueError, match="loaded without person"):
        jobs.run_person_load(updated_source, warehouse, truncate=False)


def test_rows_with_invalid_keys_are_quarantined(loaded, warehouse, source_with):
    release = run_load(source_with(**INVALID_KEY_ROWS), warehouse)
    assert collect_sorted_rows(release.read("quarantined_rum"), "reason") == [
        ("patient_null",)
    ]
    assert collect_sorted_rows(release.read("quarantined_rss"), "idpat", "reason") == [
        ("P1", "stay_shared"),
        ("P2", "stay_shared"),
        (None, "stay_null"),
    ]
    assert collect_sorted_rows(release.read("visit_occurrence")) == collect_sorted_rows(
        loaded.read("visit_occurrence")
    )
