"""Read manually curated code mappings from CSV files."""

import csv
import logging
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from careloom.functions.text import clean_text
from careloom.operators.joins import union_all
from careloom.schemas import (
    SOURCE_SCHEMAS,
    TEXT,
    conform_to_schema,
    literal_table,
    schema_of,
)
from careloom.sources import files

log = logging.getLogger(__name__)

_SCHEMA = SOURCE_SCHEMAS["code_mappings"]

# Standard CSV: quotes are escaped by doubling, and surrounding whitespace is preserved.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_mapping_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read CSV files or directories into a DataFrame with the ``code_mappings`` schema.

    Columns are matched by header name, so their order may vary between files. Strings are returned
    as is and cleaned by the loads. A missing file, missing column or non-integer target id raises
    an error. A file without records only logs a warning.
    """
    paths_by_header = defaultdict(list)
    for path in (file for path in paths for file in files.list_files(spark, path)):
        header, has_records = _peek_header(spark, path)
        if invalid_columns := [
            name for name in _SCHEMA.names if header and header.count(name) != 1
        ]:
            raise ValueError(f"{path} lacks or repeats the columns {invalid_columns}")
        if has_records:
            paths_by_header[header].append(path)
        else:
            log.warning("%s has no mapping records", path)
    if not paths_by_header:
        return literal_table(spark, [], _SCHEMA)

    records = union_all(
        _read_csv_group(spark, *group) for group in paths_by_header.items()
    )
    records = records.withColumn("target_concept_id", clean_text("target_concept_id"))
    target_id = col("target_concept_id")
    if malformed := records.filter(
        target_id.isNotNull() & target_id.try_cast("long").isNull()
    ).first():
        raise ValueError(
            f"{malformed.file}: {malformed.target_concept_id!r} is no whole number"
        )
    return conform_to_schema(records, _SCHEMA)


def _peek_header(spark: SparkSession, path: str) -> tuple[tuple[str, ...], bool]:
    """Return a file's trimmed column names and whether any records follow the header."""
    with files.open_lines(spark, path) as lines:
        nonblank_lines = filter(
            str.strip, (line.removeprefix("\N{BYTE ORDER MARK}") for line in lines)
        )
        names = next(csv.reader(nonblank_lines, skipinitialspace=True), [])
        return tuple(map(str.strip, names)), next(nonblank_lines, None) is not None


def _read_csv_group(
    spark: SparkSession, header: Sequence[str], paths: list[str]
) -> DataFrame:
    """Read a group of CSV files. They must share a header, as Spark maps columns by position."""
    names = [
        name if name in _SCHEMA.names else f"_{index}"
        for index, name in enumerate(header)
    ]
    schema = schema_of(**dict.fromkeys(names, TEXT))
    records = spark.read.csv(paths, schema, multiLine=True, **CSV_DIALECT)
    return records.select(*_SCHEMA.names, col("_metadata.file_path").alias("file"))
