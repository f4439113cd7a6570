"""Upgrade a populated target to a newer edition of the standard vocabularies."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnull,
    least,
    lit,
    struct,
    when,
)

from careloom.functions.concepts import LOCAL_ID_FLOOR
from careloom.operators.joins import lookup, filter_new_rows
from careloom.vocabulary.mappings import EDGE_KEY, build_bidirectional_edges

# The ``invalid_reason`` of a concept that was withdrawn without a replacement.
WITHDRAWN = "D"


def upgrade_concepts(
    existing: DataFrame, edition: DataFrame, release_date: date
) -> DataFrame:
    """Upsert the edition's standard concepts into the existing concepts.

    Concepts in the local id range are left unchanged. A concept missing from the edition is
    soft-deleted, because stored facts may reference it: it becomes non-standard and is valid only
    until the day before ``release_date``.
    """
    is_local = col("concept_id") >= LOCAL_ID_FLOOR
    edition_concepts = edition.filter(~is_local)
    last_valid_date = greatest("valid_start_date", lit(release_date - timedelta(1)))
    retired = filter_new_rows(
        existing.filter(~is_local), edition_concepts, "concept_id"
    ).withColumns(
        {
            "standard_concept": lit(None).cast("string"),
            "valid_end_date": least("valid_end_date", last_valid_date),
            "invalid_reason": coalesce("invalid_reason", lit(WITHDRAWN)),
        }
    )
    return edition_concepts.unionByName(retired).unionByName(existing.filter(is_local))


def upgrade_edges(
    existing: DataFrame, edition: DataFrame, source_to_concept_map: DataFrame
) -> DataFrame:
    """Preserve site-specific edges and replace all others with the edition's.

    An edge is site-specific if it involves a local concept or was created by a manual mapping.
    """
    is_local = greatest("concept_id_1", "concept_id_2") >= LOCAL_ID_FLOOR
    mapping_keys = build_bidirectional_edges(source_to_concept_map).select(*EDGE_KEY)
    manual_edges = lookup(
        existing.filter(~is_local), mapping_keys, EDGE_KEY, "left_semi"
    )
    edition_edges = filter_new_rows(edition.filter(~is_local), manual_edges, *EDGE_KEY)
    return edition_edges.unionByName(manual_edges).unionByName(
        existing.filter(is_local)
    )


def diff_concepts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return concepts that were ``added``, ``retired``, ``reinstated`` or otherwise ``revised``."""
    return _diff_tables(before, after, ["concept_id"]).select(
        "concept_id", "new.vocabulary_id", "new.concept_code", "change"
    )


def diff_edges(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return changed edges, using the change types of :func:`diff_concepts` plus ``removed``."""
    return _diff_tables(before, after, EDGE_KEY).select(*EDGE_KEY, "change")


def _diff_tables(
    before: DataFrame, after: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    old, new = (
        df.select(*join_keys, struct(*after.columns).alias(name))
        for df, name in [(before, "old"), (after, "new")]
    )
    was_valid = isnull("old.invalid_reason")
    is_valid = isnull("new.invalid_reason")
    change_type = (
        when(isnull("old"), "added")
        .when(isnull("new"), "removed")
        .when(was_valid & ~is_valid, "retired")
        .when(~was_valid & is_valid, "reinstated")
        .when(col("old") != col("new"), "revised")
    )
    return (
        old.join(new, list(join_keys), "full")
        .withColumn("change", change_type)
        .dropna(subset="change")
    )
