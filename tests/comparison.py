"""Helpers for comparing a job's output with reference SQL run by DuckDB on the same data."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from careloom.schemas import SOURCE_SCHEMAS


def run_sql(source_dir: str | Path, sql: str):
    """Run ``sql`` against the source tables in ``source_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in SOURCE_SCHEMAS:
            connection.sql(
                f"CREATE VIEW {table} AS FROM '{source_dir}/{table}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(source_dir: str | Path, sql: str) -> list[tuple]:
    """Run ``sql`` and return the rows as tuples."""
    return _to_tuples(run_sql(source_dir, sql))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls last."""
    return sorted(_to_tuples(df.select(*columns or "*").toArrow()), key=_sort_key)


def assert_matches_sql(result: DataFrame, source_dir: str | Path, sql: str) -> None:
    """Assert that the schema and rows match ``sql``, in any row order and with float tolerance."""
    expected = run_sql(source_dir, sql)
    assert expected.num_rows > 0, "an empty result would prove nothing"
    schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert result.schema.simpleString() == schema.simpleString()
    assert_same_rows(collect_sorted_rows(result), _to_tuples(expected))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal within floating-point tolerance, ignoring order."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    pairs = zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    )
    for actual_row, expected_row in pairs:
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def _to_tuples(table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so that floating-point error cannot reorder the rows."""
    exact_key = [
        (value is None, repr(value) if isinstance(value, list) else value)
        for value in (0.0 if isinstance(value, float) else value for value in row)
    ]
    floats = [value for value in row if isinstance(value, float)]
    return exact_key, [
        (True, 0.0) if math.isnan(value) else (False, value) for value in floats
    ]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
