"""Referential integrity checks for null or dangling foreign keys in source and target tables."""

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from careloom.operators.joins import filter_by_keys, union_all
from careloom.schemas import FACT_TABLES

TableReader = Callable[[str], DataFrame]


@dataclass(frozen=True)
class ForeignKey:
    """A child column whose values must all exist in a column of the parent table."""

    table: str
    column: str
    parent_table: str
    parent_column: str


SOURCE_FOREIGN_KEYS = (
    ForeignKey("rum", "sej", "rss", "sej"),
    ForeignKey("diag", "sej", "rss", "sej"),
    ForeignKey("lab_demands", "sej", "rss", "sej"),
    ForeignKey("rss", "sej", "rum", "sej"),
    ForeignKey("rss", "idpat", "rum", "idpat"),
    ForeignKey("rum", "rummodeentree", "dict_mode_ent", "code"),
    ForeignKey("rum", "rummodesortie", "dict_mode_sor", "code"),
    ForeignKey("lab_results", "demand_id", "lab_demands", "id"),
    ForeignKey("lab_results", "concept_id", "dict_lab_concepts", "id"),
    ForeignKey("lab_results", "unit_id", "dict_lab_units", "id"),
)

TARGET_FOREIGN_KEYS = (
    ForeignKey("visit_occurrence", "person_id", "person", "person_id"),
    *(ForeignKey(table, "person_id", "person", "person_id") for table in FACT_TABLES),
    *(
        ForeignKey(
            table, "visit_occurrence_id", "visit_occurrence", "visit_occurrence_id"
        )
        for table in FACT_TABLES
    ),
    ForeignKey("concept_relationship", "concept_id_1", "concept", "concept_id"),
    ForeignKey("concept_relationship", "concept_id_2", "concept", "concept_id"),
    ForeignKey("source_to_concept_map", "target_concept_id", "concept", "concept_id"),
)


def find_dangling_keys(
    read_table: TableReader, keys: Sequence[ForeignKey], value_type: str
) -> DataFrame:
    """Return the row count ``n_rows`` per ``child_table``, ``child_column`` and ``missing`` value.

    Each check scans only its key column and aggregates by value before joining to the parent.
    All checks then share a single anti join, with values cast to ``value_type``.
    """
    child_counts = union_all(
        read_table(key.table)
        .groupBy(key.column)
        .count()
        .select(
            lit(key.table).alias("child_table"),
            lit(key.column).alias("child_column"),
            *_parent_lookup_columns(
                key.parent_table, key.parent_column, col(key.column).cast(value_type)
            ),
            col("count").alias("n_rows"),
        )
        for key in keys
    )
    parent_keys = union_all(
        read_table(table).select(
            *_parent_lookup_columns(table, column, col(column).cast(value_type))
        )
        for table, column in sorted(
            {(key.parent_table, key.parent_column) for key in keys}
        )
    )
    dangling = child_counts.join(
        parent_keys.distinct(), ["parent", "missing"], "left_anti"
    )
    return dangling.select("child_table", "child_column", "missing", "n_rows")


def find_dangling_rows(
    read_table: TableReader, keys: Sequence[ForeignKey], dangling: DataFrame
) -> dict[str, DataFrame]:
    """Return each child table's rows with a key reported by :func:`find_dangling_keys`.

    ``child_column`` identifies the violated foreign key.
    """
    orphans_by_table = defaultdict(list)
    for key in keys:
        matches_key = (col("child_table") == key.table) & (
            col("child_column") == key.column
        )
        child_df = read_table(key.table)
        value = (
            col("missing").cast(child_df.schema[key.column].dataType).alias(key.column)
        )
        orphans = filter_by_keys(
            child_df, dangling.filter(matches_key).select(value), [key.column]
        )
        orphans_by_table[key.table].append(
            orphans.withColumn("child_column", lit(key.column))
        )
    return {table: union_all(dfs) for table, dfs in orphans_by_table.items()}


def _parent_lookup_columns(
    parent_table: str, parent_column: str, value: Column
) -> tuple[Column, Column]:
    return lit(f"{parent_table}.{parent_column}").alias("parent"), value.alias(
        "missing"
    )
