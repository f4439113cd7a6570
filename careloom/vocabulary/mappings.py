"""Build ``source_to_concept_map`` rows and concept graph edges from manual mappings.

Mappings are append-only: editing one adds a second target for its code.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from careloom.functions.concepts import validity_period
from careloom.functions.text import clean_text
from careloom.operators.joins import lookup, filter_new_rows
from careloom.schemas import conform_to_target

# The two directions of a local mapping in ``concept_relationship``.
MAPS_TO = "Maps to"
IS_MAPPED_TO = "Is mapped to"

EDGE_KEY = ("concept_id_1", "concept_id_2", "relationship_id")


def clean_mappings(code_mappings: DataFrame) -> DataFrame:
    """Strip the surrounding whitespace and quotes left in mapping records by manual editing.

    Not idempotent: a second pass would also strip whitespace that was inside the quotes.
    """
    text_cols = ["source_concept", "vocabulary_id", "target_vocabulary_id"]
    return code_mappings.withColumns(
        {column: clean_text(column) for column in text_cols}
    )


def get_mapped_targets(mappings: DataFrame) -> DataFrame:
    """Return one row per ``vocabulary_id``, ``source_code`` and non-null ``mapped_concept_id``."""
    return (
        mappings.dropna(subset="target_concept_id")
        .groupBy(
            "vocabulary_id",
            col("source_concept").alias("source_code"),
            col("target_concept_id").alias("mapped_concept_id"),
        )
        .agg(F.min("target_vocabulary_id").alias("target_vocabulary_id"))
    )


def resolve_mappings(mappings: DataFrame, concept: DataFrame) -> DataFrame:
    """Convert cleaned mappings to one ``source_to_concept_map`` row per source and target concept.

    Mappings whose source code has no concept are dropped. Targets are not validated.
    """
    source_concepts = concept.select(
        "vocabulary_id",
        col("concept_code").alias("source_code"),
        col("concept_id").alias("source_concept_id"),
    )
    resolved = (
        lookup(
            get_mapped_targets(mappings),
            source_concepts,
            ["vocabulary_id", "source_code"],
        )
        .withColumnsRenamed(
            {
                "vocabulary_id": "source_vocabulary_id",
                "mapped_concept_id": "target_concept_id",
            }
        )
        .withColumns(validity_period())
    )
    return conform_to_target("source_to_concept_map", resolved)


def new_map_rows(resolved: DataFrame, source_to_concept_map: DataFrame) -> DataFrame:
    """Return the resolved mappings whose source and target pair is not stored yet."""
    return filter_new_rows(
        resolved, source_to_concept_map, "source_concept_id", "target_concept_id"
    )


def build_bidirectional_edges(resolved: DataFrame) -> DataFrame:
    """Build forward and reverse ``concept_relationship`` rows for each resolved mapping."""
    edge_pair = array(
        _build_edge("source_concept_id", "target_concept_id", MAPS_TO),
        _build_edge("target_concept_id", "source_concept_id", IS_MAPPED_TO),
    )
    return conform_to_target(
        "concept_relationship",
        resolved.select(inline(edge_pair)).withColumns(validity_period()),
    )


def new_edges(resolved: DataFrame, concept_relationship: DataFrame) -> DataFrame:
    """Return the edges from :func:`build_bidirectional_edges` that are not in the graph yet."""
    return filter_new_rows(
        build_bidirectional_edges(resolved), concept_relationship, *EDGE_KEY
    )


def _build_edge(origin_col: str, destination_col: str, relationship_id: str) -> Column:
    return struct(
        col(origin_col).alias("concept_id_1"),
        col(destination_col).alias("concept_id_2"),
        lit(relationship_id).alias("relationship_id"),
    )
