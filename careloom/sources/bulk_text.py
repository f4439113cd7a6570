r"""Read and write the tab-separated text format used for database bulk exports and loads.

Files have one line per row and no header. Null is ``\N``; backslash, tab, line feed and carriage
return are escaped as ``\\``, ``\t``, ``\n`` and ``\r``. Null, the empty string and the literal
string ``\N`` stay distinct. Because line breaks are escaped, large files are splittable.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    raise_error,
    regexp_replace,
    replace,
    size,
    split,
    when,
)
from pyspark.sql.types import StructField, StructType

from careloom.schemas import TEXT

_NULL_MARKER = r"\N"
_ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r"}

# This sequence is never a valid escape, so it can stand in for a backslash during unescaping.
_BACKSLASH_PLACEHOLDER = r"\_"


def write_bulk_text(df: DataFrame, path: str) -> None:
    """Write ``df`` as bulk text to a new directory."""
    line = concat_ws("\t", *map(_encode, df.schema))
    df.select(line).write.text(path, lineSep="\n")


def read_bulk_text(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read bulk text files with the given ``schema``.

    A wrong field count, unknown escape sequence or malformed value raises an error when an action
    evaluates it, regardless of ANSI mode. The error includes the file path but no file content.
    """
    lines = spark.read.text(path).select(
        split("value", "\t").alias("fields"), col("_metadata.file_path").alias("file")
    )
    valid_fields = when(size("fields") == len(schema), col("fields"))
    validated = lines.withColumn(
        "fields", valid_fields.otherwise(_raise_parse_error("a wrong field count"))
    )
    raw_values = col("fields")
    return validated.select(
        [_decode(raw_values[index], field) for index, field in enumerate(schema)]
    )


def _encode(field: StructField) -> Column:
    text = col(field.name).cast("string")
    if field.dataType == TEXT:
        text = _replace_all(text, {"\\": r"\\", **_ESCAPES})
    return coalesce(text, lit(_NULL_MARKER))


def _decode(text: Column, field: StructField) -> Column:
    value = _unescape(text) if field.dataType == TEXT else text.try_cast(field.dataType)
    value = coalesce(value, _raise_parse_error(f"a malformed {field.name}"))
    return when(text != _NULL_MARKER, value).alias(field.name)


def _unescape(text: Column) -> Column:
    """Unescape ``text``, returning null if it contains an unknown escape sequence."""
    unescape_map = {escape: character for character, escape in _ESCAPES.items()}
    has_unknown_escape = regexp_replace(text, r"\\[\\tnr]", "").contains("\\")
    return when(~text.contains("\\"), text).when(
        ~has_unknown_escape,
        _replace_all(
            text,
            {
                r"\\": _BACKSLASH_PLACEHOLDER,
                **unescape_map,
                _BACKSLASH_PLACEHOLDER: "\\",
            },
        ),
    )


def _replace_all(text: Column, replacements: dict[str, str]) -> Column:
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text


def _raise_parse_error(reason: str) -> Column:
    return raise_error(concat(lit(f"A line has {reason} in "), "file"))
