"""Code maps from the hospital's source codes to standard concepts.

A code map has one row per code and target, and fact rows fan out accordingly. Maps are not
deduplicated by code unless a function says so. Edges are followed regardless of their validity.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from careloom.functions.concepts import is_standard
from careloom.functions.text import strip_code_dots
from careloom.operators.joins import lookup
from careloom.vocabulary.catalog import LocalVocabulary, expected_domain
from careloom.vocabulary.mappings import MAPS_TO, get_mapped_targets

CIM10 = "CIM10"


def maps_to_edges(concept_relationship: DataFrame, origin_col: str) -> DataFrame:
    """Return mapping edges from ``origin_col`` to ``mapped_concept_id``, with validity dates."""
    return concept_relationship.filter(col("relationship_id") == MAPS_TO).select(
        col("concept_id_1").alias(origin_col),
        col("concept_id_2").alias("mapped_concept_id"),
        "valid_start_date",
        "valid_end_date",
    )


def registered_codes(concept: DataFrame, vocabulary: LocalVocabulary) -> DataFrame:
    """Return ``vocabulary_id``, ``source_code`` and ``source_concept_id`` per registered code."""
    return (
        concept.filter(col("vocabulary_id") == vocabulary.vocabulary_id)
        .groupBy("vocabulary_id", col("concept_code").alias("source_code"))
        .agg(F.min("concept_id").alias("source_concept_id"))
    )


def registered_code_map(
    concept: DataFrame, concept_relationship: DataFrame, vocabulary: LocalVocabulary
) -> DataFrame:
    """Map each registered code to its targets in the concept graph.

    ``target_concept_id`` is null if the code is unmapped, or if the mapping's target is not a
    standard concept in the vocabulary's expected domain.
    """
    edges = maps_to_edges(concept_relationship, "source_concept_id")
    mapped = lookup(
        registered_codes(concept, vocabulary), edges, "source_concept_id", "left"
    )
    return _with_expected_target(mapped, concept).select(
        "source_code", "source_concept_id", "target_concept_id"
    )


def proposed_code_map(
    codes: DataFrame, mappings: DataFrame, concept: DataFrame
) -> DataFrame:
    """Preview :func:`registered_code_map` as if the codes and cleaned mappings were loaded."""
    mapped = lookup(
        codes, get_mapped_targets(mappings), ["vocabulary_id", "source_code"], "left"
    )
    return _with_expected_target(mapped, concept).select(
        *codes.columns, "mapped_concept_id", "target_concept_id"
    )


def cim10_concepts(concept: DataFrame) -> DataFrame:
    """Return each ``cim10_concept_id`` and its dotless ``source_code``, as in discharge records."""
    return concept.filter(col("vocabulary_id") == CIM10).select(
        strip_code_dots("concept_code").alias("source_code"),
        col("concept_id").alias("cim10_concept_id"),
    )


def standard_targets(
    concept: DataFrame, concept_relationship: DataFrame, origin_col: str
) -> DataFrame:
    """Return mapping edges from ``origin_col``, adding the id and domain of standard targets."""
    return _with_standard_target(
        maps_to_edges(concept_relationship, origin_col), concept
    )


def route_diagnosis_codes(
    codes: DataFrame, concept: DataFrame, concept_relationship: DataFrame
) -> DataFrame:
    """Map each ``source_code`` through CIM10 to its targets and assign each a ``route``.

    Condition targets and rows without a standard target are routed to ``condition``, procedure
    targets to ``procedure``, and all other domains to ``none``.
    """
    with_cim10 = lookup(codes, cim10_concepts(concept), "source_code", "left")
    targets = standard_targets(concept, concept_relationship, "cim10_concept_id")
    domain = col("target_domain_id")
    route = (
        when(isnull("target_concept_id") | (domain == "Condition"), "condition")
        .when(domain == "Procedure", "procedure")
        .otherwise("none")
    )
    return lookup(with_cim10, targets, "cim10_concept_id", "left").select(
        *codes.columns,
        "cim10_concept_id",
        "mapped_concept_id",
        "target_concept_id",
        "target_domain_id",
        route.alias("route"),
    )


def map_codes_to_conditions(
    concept: DataFrame, concept_relationship: DataFrame
) -> DataFrame:
    """Return the distinct mappings from ``diag`` code to standard ``condition_concept_id``."""
    targets = standard_targets(concept, concept_relationship, "cim10_concept_id")
    return (
        lookup(targets, cim10_concepts(concept), "cim10_concept_id")
        .filter(col("target_domain_id") == "Condition")
        .select(
            col("source_code").alias("diag"),
            col("target_concept_id").alias("condition_concept_id"),
        )
        .distinct()
    )


def _with_standard_target(mapped: DataFrame, concept: DataFrame) -> DataFrame:
    standard_concepts = concept.filter(is_standard()).select(
        col("concept_id").alias("mapped_concept_id"),
        col("concept_id").alias("target_concept_id"),
        col("domain_id").alias("target_domain_id"),
    )
    return lookup(mapped, standard_concepts, "mapped_concept_id", "left")


def _with_expected_target(mapped: DataFrame, concept: DataFrame) -> DataFrame:
    is_expected_domain = col("target_domain_id") == expected_domain()
    return _with_standard_target(mapped, concept).withColumn(
        "target_concept_id", when(is_expected_domain, col("target_concept_id"))
    )
