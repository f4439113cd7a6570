"""Tests for the mapping CSV and bulk text formats. All malformed content here is synthetic."""

import csv
from datetime import datetime

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from careloom.schemas import (
    DATETIME,
    DOUBLE,
    LONG,
    SOURCE_SCHEMAS,
    TEXT,
    literal_table,
    schema_of,
)
from careloom.sources.bulk_text import read_bulk_text, write_bulk_text
from careloom.sources.mapping_files import read_mapping_files
from tests.comparison import collect_sorted_rows
from tests.hospitals import INFINITY, NAN, EDGE_CASE_TEXTS

COLUMNS = SOURCE_SCHEMAS["code_mappings"].names
HEADER = ",".join(COLUMNS)
VALID_LINE = "1\t2\t3\t2024-01-02 03:04:05\t1.5\ta\\tb\n"

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def write(path, text):
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(text.encode())
    return path


def test_mapping_columns_are_resolved_by_trimmed_name(spark, tmp_path, caplog):
    write(tmp_path / "plain.csv", f'{HEADER}\n007,V,1,\n\n007,V,1,\n"a,""b""",V,,T\n')
    reordered_header = (
        'target_concept_id , note, "vocabulary_id",target_vocabulary_id,source_concept'
    )
    write(
        tmp_path / "other.csv",
        f"\N{BYTE ORDER MARK}{reordered_header}\r\n 2 ,x,W,T, µ\r\n",
    )
    write(tmp_path / "header-only.csv", HEADER + "\n")
    write(tmp_path / "blank.csv", "")
    assert collect_sorted_rows(read_mapping_files(spark, [tmp_path])) == [
        (" µ", "W", 2, "T"),
        ("007", "V", 1, None),
        ("007", "V", 1, None),
        ('a,"b"', "V", None, "T"),
    ]
    assert "header-only.csv has no mapping records" in caplog.text
    assert "blank.csv has no mapping records" in caplog.text


def test_header_only_file_returns_empty_dataframe(spark, tmp_path):
    mappings_df = read_mapping_files(spark, [write(tmp_path / "a.csv", HEADER)])
    assert (mappings_df.columns, mappings_df.count()) == (COLUMNS, 0)


@few_examples
@given(
    codes=st.lists(
        st.text('a" ,\r\n\t\\#é', min_size=1, max_size=6), min_size=20, max_size=40
    )
)
def test_standard_csv_round_trip_preserves_values(spark, tmp_path_factory, codes):
    rows = [(code, code, concept_id, code) for concept_id, code in enumerate(codes)]
    path = tmp_path_factory.mktemp("csv") / "mappings.csv"
    with path.open("w", encoding="utf-8", newline="") as file:
        csv.writer(file, lineterminator="\n").writerows([COLUMNS, *rows])
    assert collect_sorted_rows(read_mapping_files(spark, [path])) == sorted(rows)


@pytest.mark.parametrize(
    ("content", "message"),
    [
        ("source_concept,vocabulary_id\na,b\n", "lacks or repeats the columns"),
        (f"{HEADER},vocabulary_id\na,b,1,c,d\n", "lacks or repeats the columns"),
        (f"{HEADER}\na,b,1.5,c\n", "no whole number"),
        (f"{HEADER}\na,b,twelve,c\n", "no whole number"),
        (f"{HEADER}\na,b,{2**63},c\n", "no whole number"),
    ],
)
def test_malformed_mapping_file_raises(spark, tmp_path, content, message):
    with pytest.raises(ValueError, match=message):
        read_mapping_files(spark, [write(tmp_path / "a.csv", content)])


def test_missing_mapping_file_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_mapping_files(spark, [tmp_path / "absent.csv"])


@few_examples
@given(
    texts=st.lists(
        st.none() | st.text("\\Ntnr_\t\n\r é", max_size=8), min_size=30, max_size=60
    )
)
@example(texts=[None, *EDGE_CASE_TEXTS, "long\\\n" * 20_000])
def test_bulk_text_round_trip_preserves_strings(spark, tmp_path_factory, texts):
    rows = list(enumerate(texts))
    schema = schema_of(number=LONG, text=TEXT)
    output_dir = str(tmp_path_factory.mktemp("bulk") / "text")
    write_bulk_text(literal_table(spark, rows, schema), output_dir)
    assert collect_sorted_rows(read_bulk_text(spark, output_dir, schema)) == rows


def test_bulk_text_round_trip_preserves_numbers_and_timestamps(spread_out, tmp_path):
    paris_dst_gap_time = datetime(2024, 3, 31, 2, 30, 0, 1)
    values = [0.1 + 0.2, -0.0, 5e-324, 1.7e308, NAN, INFINITY, -INFINITY, None]
    rows = [
        (number, value, paris_dst_gap_time)
        for number, value in enumerate(values, -(2**63))
    ]
    schema = schema_of(number=LONG, value=DOUBLE, time=DATETIME)
    output_dir = str(tmp_path / "text")
    write_bulk_text(literal_table(spread_out, rows, schema), output_dir)
    assert repr(
        collect_sorted_rows(read_bulk_text(spread_out, output_dir, schema))
    ) == repr(rows)
