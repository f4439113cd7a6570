"""Tests for fact table full refreshes, incremental loads and remapping after vocabulary updates."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import isnull

from careloom import HospitalSource, Warehouse
from careloom.analytics.queries import lab_monthly_summary
from careloom.plans import jobs
from careloom.plans import queries as loads
from careloom.schemas import FACT_TABLES, literal_table
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.event_log import recorded
from tests.hospitals import SMALL_HOSPITAL, parse_date, parse_datetime, write_source


def make_modified_hospital(spark, source_dir, **extra_rows):
    tables = {
        name: [*SMALL_HOSPITAL.get(name, []), *rows]
        for name, rows in extra_rows.items()
    }
    return HospitalSource(spark, write_source(source_dir, **SMALL_HOSPITAL | tables))


@pytest.mark.parametrize("table", FACT_TABLES)
def test_refresh_matches_load_into_empty_target(spark, tmp_path, table):
    diagnoses = [
        ("P1", stay_id, "DP", code)
        for stay_id in ("S2", "S5")
        for code in ("Z511", "A001")
    ]
    extended_stay = (
        "P1",
        "S1",
        None,
        parse_date("2023-12-01"),
        parse_date("2024-03-30"),
    )
    shared_id_stay = ("P3", "S5", None, None, None)
    initial_source = make_modified_hospital(spark, tmp_path / "before", diag=diagnoses)
    updated_source = make_modified_hospital(
        spark, tmp_path / "after", diag=diagnoses, rss=[extended_stay, shared_id_stay]
    )

    def load_facts(source, warehouse, blocklist):
        release = jobs.run_fact_load(source, warehouse, table, blocklist=blocklist)
        return collect_sorted_rows(release.read(table).drop(f"{table}_id"))

    existing_warehouse = Warehouse(spark)
    initial_rows = load_facts(initial_source, existing_warehouse, [])
    refreshed_rows, expected_rows = (
        load_facts(updated_source, target, [("P1", "S2")])
        for target in (existing_warehouse, Warehouse(spark))
    )
    assert refreshed_rows == expected_rows != initial_rows


def test_refresh_truncates_other_fact_tables_only_if_ids_change(spark, tmp_path):
    def count_procedures_after_load(table, *stays):
        source = make_modified_hospital(spark, tmp_path / str(len(stays)), rss=stays)
        release = jobs.run_fact_load(
            source, Warehouse(spark, tmp_path / "target"), table
        )
        return release.describe("procedure_occurrence").n_rows

    highest_key_stay = ("P9", "S9", None, None, None)
    lowest_key_stay = ("P0", "S0", None, None, None)
    assert count_procedures_after_load("procedure_occurrence") == 1
    assert count_procedures_after_load("measurement", highest_key_stay) == 1
    assert (
        count_procedures_after_load("measurement", highest_key_stay, lowest_key_stay)
        == 0
    )


@pytest.mark.parametrize("query", [loads.measurement_load, lab_monthly_summary])
def test_renamed_source_column_fails_job_before_publish(spark, tmp_path, query):
    source_dir = write_source(tmp_path, **SMALL_HOSPITAL)
    results_path = tmp_path / "lab_results.parquet"
    pq.write_table(
        pq.read_table(results_path).rename_columns({"value": "valeur"}), results_path
    )
    target_args = [tmp_path / "target"] if query is loads.measurement_load else []
    with pytest.raises(ValueError, match=r"lacks the columns \['value'\]"):
        query(spark, source_dir, *target_args)
    assert "measurement" not in Warehouse(spark, tmp_path / "target").latest().tables


def test_incremental_load_shuffles_only_changed_days(spread_out, tmp_path):
    lab_results = [
        (1, 1, 1, parse_datetime(f"2024-01-{10 + n % 9}"), float(n), None)
        for n in range(9_000)
    ]
    source = make_modified_hospital(spread_out, tmp_path, lab_results=lab_results)
    warehouse = Warehouse(spread_out)
    initial_release = jobs.run_nightly_load(source, warehouse)

    late_results = [
        (1, 1, 1, parse_datetime("1999-01-01"), 1.0, None),
        (2, 1, 1, None, None, None),
    ]
    updated_source = make_modified_hospital(
        spread_out, tmp_path / "later", lab_results=lab_results + late_results
    )
    with recorded(spread_out, tmp_path) as run:
        new_release = jobs.run_nightly_load(updated_source, warehouse, truncate=False)
    inserted_rows = collect_sorted_rows(
        new_release.read_written("measurement"), "measurement_date"
    )
    assert inserted_rows == [(parse_date("1999-01-01"),), (None,)]
    assert sum(run.largest_shuffle()) < 200
    assert new_release.paths("visit_occurrence") == initial_release.paths(
        "visit_occurrence"
    )


def test_incremental_load_skips_unchanged_visits_on_changed_day(spread_out, tmp_path):
    lab_results = [
        (1, 1, 1, parse_datetime("2024-04-01"), float(n), None) for n in range(3_000)
    ]
    warehouse = Warehouse(spread_out)
    source = make_modified_hospital(spread_out, tmp_path, lab_results=lab_results)
    n_existing = (
        jobs.run_fact_load(source, warehouse, "measurement")
        .describe("measurement")
        .n_rows
    )

    late_results = [SMALL_HOSPITAL["lab_results"][2], (2, 1, 1, None, 8.0, None)]
    updated_source = make_modified_hospital(
        spread_out, tmp_path / "later", lab_results=lab_results + late_results
    )
    with recorded(spread_out, tmp_path) as run:
        new_release = jobs.run_fact_load(
            updated_source, warehouse, "measurement", truncate=False
        )
    inserted_rows = collect_sorted_rows(
        new_release.read_written("measurement"), "measurement_id", "value_as_number"
    )
    assert inserted_rows == [(n_existing + 1, 8.0), (n_existing + 2, 7.0)]
    assert sum(run.largest_shuffle()) < 200


def test_incremental_load_rescans_lab_results_only_once(spread_out, tmp_path):
    existing_results = [
        (1, 1, 1, parse_datetime("2024-04-01"), float(n), None) for n in range(5_000)
    ]
    warehouse = Warehouse(spread_out)
    source = make_modified_hospital(spread_out, tmp_path, lab_results=existing_results)
    jobs.run_fact_load(source, warehouse, "measurement")

    late_results = [SMALL_HOSPITAL["lab_results"][2], (2, 1, 1, None, 8.0, None)]
    updated_source = make_modified_hospital(
        spread_out, tmp_path / "later", lab_results=existing_results + late_results
    )
    with recorded(spread_out, tmp_path) as run:
        new_release = jobs.run_fact_load(
            updated_source, warehouse, "measurement", truncate=False
        )
    assert new_release.describe("measurement").n_added == 2
    # Source and target are each scanned twice: once for checksums and once for the changed rows.
    assert run.n_passes(len(existing_results)) <= 4


def test_incremental_load_preserves_nulls_and_duplicates_with_consecutive_ids(
    spark, tmp_path
):
    duplicate_rows = {
        "lab_demands": [(3, None, None)] * 2,
        "dict_lab_units": [(1, "mmol/L")],
    }
    undated_result = (3, 1, 1, None, None, None)
    warehouse = Warehouse(spark)
    source = make_modified_hospital(
        spark, tmp_path, lab_results=[undated_result], **duplicate_rows
    )
    jobs.run_fact_load(source, warehouse, "measurement")

    new_day_result = (3, 1, 1, parse_datetime("2024-05-01"), 1.0, None)
    invalid_results = [(None, 1, 1, None, 2.0, None), (3, None, 1, None, 3.0, None)]
    lab_results = [
        undated_result,
        undated_result,
        new_day_result,
        new_day_result,
        *invalid_results,
    ]
    updated_source = make_modified_hospital(
        spark, tmp_path / "later", lab_results=lab_results, **duplicate_rows
    )
    new_release = jobs.run_fact_load(
        updated_source, warehouse, "measurement", truncate=False
    )
    inserted_rows = collect_sorted_rows(
        new_release.read_written("measurement"),
        "value_as_number",
        "visit_occurrence_id",
    )
    assert_same_rows(inserted_rows, [(1.0, None)] * 8 + [(None, None)] * 4)
    ids = [
        measurement_id
        for (measurement_id,) in collect_sorted_rows(
            new_release.read("measurement"), "measurement_id"
        )
    ]
    assert sorted(ids) == list(range(1, len(ids) + 1))


def test_remapping_skips_row_comparison_for_fully_remapped_group(spark, tmp_path):
    lab_results = [
        (1, 1, 1, parse_datetime("2024-01-11"), float(n), None) for n in range(3_000)
    ]
    source = make_modified_hospital(spark, tmp_path, lab_results=lab_results)
    warehouse = Warehouse(spark)
    initial_release = jobs.run_nightly_load(source, warehouse)
    warehouse.save(concept=initial_release.read("concept").filter("concept_id != 701"))
    with recorded(spark, tmp_path) as run:
        new_release = jobs.run_fact_remapping(source, warehouse)
    assert collect_sorted_rows(
        new_release.read("measurement").groupBy("unit_concept_id").count()
    ) == [(0, 3_003)]
    assert sum(run.largest_shuffle()) < 200


def test_remapping_scans_lab_results_only_twice(spark, tmp_path):
    unaffected_results = [
        (1, 25, 2, parse_datetime("2024-01-11"), float(n), None) for n in range(5_000)
    ]
    source = make_modified_hospital(spark, tmp_path, lab_results=unaffected_results)
    warehouse = Warehouse(spark)
    initial_release = jobs.run_fact_load(source, warehouse, "measurement")
    warehouse.save(concept=initial_release.read("concept").filter("concept_id != 701"))
    with recorded(spark, tmp_path) as run:
        new_release = jobs.run_fact_remapping(source, warehouse)
    assert new_release.describe("measurement").n_added == 2
    # The other three scans read the target table: to find its groups, compute checksums and copy it.
    assert run.n_passes(len(unaffected_results)) <= 5


def test_remapping_inserts_and_deletes_group_with_nulls_and_duplicates(spark, tmp_path):
    edge_cases = {"lab_demands": [(3, None, None)] * 2, "dict_lab_units": [(3, None)]}
    source = make_modified_hospital(spark, tmp_path, **edge_cases)
    warehouse = Warehouse(spark)
    initial_rows = collect_sorted_rows(
        jobs.run_fact_load(source, warehouse, "measurement").read("measurement")
    )

    lab_results = [(3, 1, 3, None, None, None)] * 2 + [(None, 1, 3, None, 1.0, None)]
    updated_source = make_modified_hospital(
        spark, tmp_path / "later", lab_results=lab_results, **edge_cases
    )
    remapped_df = jobs.run_fact_remapping(updated_source, warehouse).read("measurement")
    inserted_df = remapped_df.filter(isnull("unit_source_value"))
    assert collect_sorted_rows(inserted_df, "measurement_id", "person_id") == [
        (n, None) for n in range(4, 8)
    ]
    assert (
        collect_sorted_rows(
            jobs.run_fact_remapping(source, warehouse).read("measurement")
        )
        == initial_rows
    )


def test_remapping_detects_reassigned_order_and_ignores_unknown_order(spark, tmp_path):
    source = make_modified_hospital(
        spark, tmp_path, lab_results=[(9, 25, 1, None, 1.0, None)]
    )
    warehouse = Warehouse(spark)
    initial_df = jobs.run_nightly_load(source, warehouse).read("measurement")
    orders_df = literal_table(
        spark, [(1, "P9", "S1"), (2, "P2", "S1")], source["lab_demands"].schema
    )
    updated_source = source.replacing(lab_demands=orders_df)
    remapped_df = jobs.run_fact_remapping(updated_source, warehouse).read("measurement")
    assert collect_sorted_rows(
        remapped_df.exceptAll(initial_df), "measurement_id", "value_as_number"
    ) == [(4, 7.0)]
    assert collect_sorted_rows(remapped_df, "visit_occurrence_id") == [(1,)] * 3
    assert jobs.run_fact_remapping(updated_source, warehouse).written == []
