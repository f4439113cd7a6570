"""Tests for the side outputs of quality checks and exports."""

import json
from collections import Counter

import pyarrow.parquet as pq
import pytest

from careloom import Warehouse
from careloom.analytics import queries as analytics
from careloom.extracts.queries import extract_stays
from careloom.quality import queries as quality
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.hospitals import SMALL_BLOCKLIST, parse_date, parse_datetime, write_source


def test_dropped_diagnoses_are_written_with_their_reason(spark, small_dir, tmp_path):
    quality.diagnosis_row_reconciliation(
        spark, small_dir, tmp_path, blocklist=SMALL_BLOCKLIST
    )
    assert collect_sorted_rows(
        Warehouse(spark, tmp_path).read("dropped_diagnoses"), "sej", "diag", "fate"
    ) == [
        ("S2", "A001", "unknown_type"),
        ("S3", "R003", "other_domain"),
        ("S4", "A001", "no_segment"),
        ("S5", "A001", "no_stay"),
    ]


def test_dropped_lab_results_match_monthly_counts(spark, messy_dir, tmp_path):
    monthly_df = quality.lab_row_reconciliation(spark, messy_dir, tmp_path)
    totals = dict(monthly_df.groupBy("fate").sum("n_rows").collect())
    dropped_counts = Counter(
        collect_sorted_rows(
            Warehouse(spark, tmp_path).read("dropped_lab_results"), "fate"
        )
    )
    assert dropped_counts == {
        (reason,): totals[reason] for reason in ("no_order", "no_test", "no_unit")
    }


def test_stay_extract_is_sorted_across_part_files(spread_out, messy_dir, tmp_path):
    n_stays = extract_stays(spread_out, messy_dir, tmp_path).count()
    part_files = sorted(tmp_path.glob("stay_extract/*/part-*.parquet"))
    positions = [
        row["row_position"]
        for path in part_files
        for row in pq.read_table(path).to_pylist()
    ]
    assert len(part_files) > 1
    assert positions == list(range(1, n_stays + 1))


def test_document_export_is_partitioned_by_start_year(spark, small_dir, tmp_path):
    export_dir = tmp_path / "export"
    analytics.stay_document_export(spark, small_dir, str(export_dir))
    partitions = sorted(path.name for path in export_dir.glob("start_year=*"))
    assert partitions == ["start_year=2023", "start_year=2024", "start_year=undated"]
    (undated_file,) = export_dir.glob("start_year=undated/part-*")
    assert json.loads(undated_file.read_text()) == {
        "idpat": "P2",
        "sej": "S3",
        "start_date": None,
        "end_date": "2024-02-01",
        "wards": ["U1", "U3"],
        "diagnoses": [{"code": "N004", "kind": "DAS"}, {"code": "R003", "kind": "DAD"}],
        "n_lab_results": 0,
    }


def test_open_ended_segments_are_not_exploded_into_daily_rows(spark, tmp_path):
    max_date_range = parse_date("0001-01-01"), parse_date("9999-12-31")
    source_dir = write_source(
        tmp_path,
        rum=[
            ("P", f"S{i}", 1, *max_date_range, "U1", None, None, None)
            for i in range(2_000)
        ],
        lab_demands=[(1, "P", "S1"), (2, "P", "S2")],
        lab_results=[
            (1, 1, 1, parse_datetime("0001-01-02 08:00"), 1.0, None),
            (2, 1, 1, parse_datetime("9999-12-30 08:00"), 1.0, None),
        ],
    )
    assert (
        collect_sorted_rows(analytics.lab_ward_attribution(spark, source_dir), "ward")
        == [("U1",)] * 2
    )


def test_values_are_converted_only_when_factor_can_be_inferred(spark, tmp_path):
    values_by_unit = {
        "mg": [2.0] * 9,
        "µg": [2100.0] * 5,
        "rare": [2000.0] * 4,
        "mmol": [36.0] * 8,
    }
    source_dir = write_source(
        tmp_path,
        dict_lab_units=list(enumerate(values_by_unit)),
        lab_results=[
            (1, 1, unit_id, None, value, None)
            for unit_id, values in enumerate(values_by_unit.values())
            for value in values
        ],
    )
    converted_df = analytics.lab_value_harmonisation(spark, source_dir).distinct()
    assert collect_sorted_rows(
        converted_df, "unit_name", "usual_value", "usual_unit"
    ) == [
        ("mg", 2.0, "mg"),
        ("mmol", None, "mg"),
        ("rare", None, "mg"),
        ("µg", 2.1, "mg"),
    ]


def test_units_convert_by_powers_of_ten_within_same_dimension(spark, tmp_path):
    samples_by_unit = {
        "g/dL": (1, 13.0, 9),
        "g/L": (1, 130.0, 5),
        " MG/DL": (1, 13_000.0, 5),
        "kg/L": (1, 0.13, 4),
        "mmol/L": (2, 5.9, 9),
        "mg/L": (2, 5.9, 5),
        "mol/L": (2, 0.0059, 5),
        "µmol/L": (2, 5.9, 5),
        "index": (3, 2.0, 9),
        "points": (3, 210.0, 5),
        "score": (3, 230.0, 5),
    }
    source_dir = write_source(
        tmp_path,
        dict_lab_units=list(enumerate(samples_by_unit)),
        lab_results=[
            (1, test_id, unit_id, None, value, None)
            for unit_id, (test_id, value, count) in enumerate(samples_by_unit.values())
            for _ in range(count)
        ],
    )
    converted_df = analytics.lab_value_harmonisation(spark, source_dir).distinct()
    expected = [
        ("g/dL", 13.0, 1.0, 1.0),
        ("g/L", 13.0, 0.1, 0.1),
        (" MG/DL", 13.0, 0.001, 0.001),
        ("kg/L", None, None, 100.0),
        ("mmol/L", 5.9, 1.0, 1.0),
        ("mg/L", None, None, None),
        ("mol/L", 5.9, 1000.0, 1000.0),
        ("µmol/L", None, None, 0.001),
        ("index", 2.0, 1.0, 1.0),
        ("points", 2.1, 0.01, None),
        ("score", None, None, None),
    ]
    actual = collect_sorted_rows(
        converted_df, "unit_name", "usual_value", "factor", "named_factor"
    )
    assert_same_rows(actual, expected)
