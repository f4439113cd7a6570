"""Exact column-level profiling for a set of tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, zeroifnull

from careloom.operators.joins import union_all
from careloom.schemas import INT, TEXT, literal_table, schema_of


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and distinct counts, top value frequency and string lengths per column.

    Each column is aggregated separately. Parquet is columnar, so the data is still read only
    once, and values are compared using their native type.
    """
    columns = [(table, *column) for table, df in tables.items() for column in df.dtypes]
    value_counts = union_all(
        _value_counts(tables[table], name, dtype, column_index)
        for column_index, (table, name, dtype) in enumerate(columns)
    )
    frequency = col("frequency")
    non_null_frequency = when(col("is_present"), frequency)
    count_exprs = {
        "n_rows": F.sum(frequency),
        "n_null": F.sum(when(~col("is_present"), frequency)),
        "n_distinct": count(non_null_frequency),
        "top_count": F.max(non_null_frequency),
    }
    column_stats = value_counts.groupBy("place").agg(
        *(expr.alias(name) for name, expr in count_exprs.items()),
        F.sum(when(col("length") == 0, frequency)).alias("n_empty"),
        F.max("length").alias("max_length"),
    )
    # Left join from the column metadata so that columns of empty tables appear in the output.
    column_metadata = literal_table(
        value_counts.sparkSession,
        [(column_index, *column) for column_index, column in enumerate(columns)],
        schema_of(place=INT, table_name=TEXT, column_name=TEXT, kind=TEXT),
    )
    return column_metadata.join(column_stats, "place", "left").select(
        "table_name",
        "column_name",
        *(zeroifnull(name).alias(name) for name in count_exprs),
        when(col("kind") == "string", zeroifnull("n_empty")).alias("n_empty"),
        "max_length",
    )


def _value_counts(
    df: DataFrame, column: str, dtype: str, column_index: int
) -> DataFrame:
    length_expr = "length(cell)" if dtype == "string" else "CAST(NULL AS INT)"
    counts = df.groupBy(col(column).alias("cell")).count()
    return counts.selectExpr(
        f"{column_index} AS place",
        "cell IS NOT NULL AS is_present",
        f"{length_expr} AS length",
        "count AS frequency",
    )
