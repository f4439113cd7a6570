"""Concept graph traversals over the ancestor hierarchy and replacement chains."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    explode,
    isnotnull,
    isnull,
    least,
    left,
    length,
    lit,
    rank,
    sequence,
    when,
    zeroifnull,
)

from careloom.functions.text import tidy_code
from careloom.operators.graphs import (
    find_nearest_targets,
    shortest_distances,
    with_self_loops,
)
from careloom.operators.joins import lookup
from careloom.scratch import materialize, materialize_concurrently
from careloom.vocabulary.code_maps import cim10_concepts, standard_targets

# Standard vocabulary relationship ids: child to parent, and retired concept to replacement.
IS_A = "Is a"
REPLACED_BY = "Concept replaced by"


def valid_edges(concept_relationship: DataFrame, relationship_id: str) -> DataFrame:
    """Return the valid edges of one relationship type as ``origin`` and ``destination``."""
    is_valid_edge = (col("relationship_id") == relationship_id) & isnull(
        "invalid_reason"
    )
    return concept_relationship.filter(is_valid_edge).select(
        col("concept_id_1").alias("origin"), col("concept_id_2").alias("destination")
    )


def concept_ancestors(concept: DataFrame, concept_relationship: DataFrame) -> DataFrame:
    """Pair each concept with itself and all its ancestors, with minimum levels of separation."""
    edges = _filter_by_concepts(
        valid_edges(concept_relationship, IS_A), origin=concept, destination=concept
    )
    return with_self_loops(
        shortest_distances(edges), concept.select("concept_id")
    ).select(
        col("destination").alias("ancestor_concept_id"),
        col("origin").alias("descendant_concept_id"),
        col("distance").alias("min_levels_of_separation"),
    )


def current_replacements(
    concept: DataFrame, concept_relationship: DataFrame
) -> DataFrame:
    """Return each retired concept with its nearest valid replacement, if any."""
    retired = concept.filter(isnotnull("invalid_reason"))
    valid = concept.filter(isnull("invalid_reason"))
    # The shortest path to the nearest valid concept passes only through retired concepts.
    edges = _filter_by_concepts(
        valid_edges(concept_relationship, REPLACED_BY), origin=retired
    )
    nearest = find_nearest_targets(edges, valid.select("concept_id"), keep_ties=False)
    return retired.join(nearest, col("concept_id") == col("origin"), "left").select(
        col("concept_id").alias("retired_concept_id"),
        col("destination").alias("current_concept_id"),
        col("distance").alias("n_steps"),
    )


def fallback_targets(
    code_usage: DataFrame, concept: DataFrame, concept_relationship: DataFrame
) -> DataFrame:
    """Return the targets of the nearest mapped ancestor for each unmapped diagnosis code."""
    targets = standard_targets(concept, concept_relationship, "concept_id")
    code_usage, targets = materialize_concurrently(
        code_usage, targets.select("concept_id", "target_concept_id").dropna()
    )
    cim10 = cim10_concepts(concept).withColumnRenamed("cim10_concept_id", "origin")
    unmapped = code_usage.join(
        _filter_by_concepts(cim10, origin=targets), "source_code", "left_anti"
    )

    parent_edges = valid_edges(concept_relationship, IS_A)
    mapped_ancestors = find_nearest_targets(
        parent_edges, targets.select("concept_id"), keep_ties=True
    )
    reachable_targets = lookup(
        with_self_loops(mapped_ancestors, cim10.select("origin")),
        targets.withColumnRenamed("concept_id", "destination"),
        "destination",
    )
    # Each window partition contains only the mapped ancestors of one code.
    distance_rank = rank().over(Window.partitionBy("source_code").orderBy("distance"))
    nearest = (
        lookup(_match_longest_prefix(unmapped, cim10), reachable_targets, "origin")
        .withColumn("nearness", distance_rank)
        .filter(col("nearness") == 1)
        .select("source_code", "target_concept_id", col("distance").alias("levels_up"))
        .distinct()
    )
    return unmapped.join(nearest, "source_code", "left").select(
        *nearest.columns, "n_rows"
    )


def rolled_up_counts(
    diag: DataFrame, conditions: DataFrame, ancestors: DataFrame
) -> DataFrame:
    """Count diagnoses and distinct patients per concept, including all its descendants.

    The hierarchy is resolved per code first, so a row is counted once per concept even if it
    rolls up through multiple conditions or paths.
    """
    code_ancestors = materialize(
        lookup(
            conditions.withColumnRenamed(
                "condition_concept_id", "descendant_concept_id"
            ),
            ancestors,
            "descendant_concept_id",
        )
        .groupBy("diag", col("ancestor_concept_id").alias("concept_id"))
        .agg((F.min("min_levels_of_separation") == 0).alias("is_direct"))
    )
    patient_code_counts = (
        diag.filter(isnotnull("idpat")).groupBy("idpat", "diag").count()
    )
    return (
        lookup(patient_code_counts, code_ancestors, "diag")
        .groupBy("concept_id")
        .agg(
            F.sum(when(col("is_direct"), col("count")).otherwise(0)).alias(
                "n_direct_rows"
            ),
            F.sum("count").alias("n_rows"),
            count_distinct("idpat").alias("n_patients"),
        )
    )


def _filter_by_concepts(df: DataFrame, **concepts_by_column: DataFrame) -> DataFrame:
    """Keep rows where each named column matches a ``concept_id`` in the corresponding DataFrame."""
    for column, concepts in concepts_by_column.items():
        df = lookup(
            df, concepts.select(col("concept_id").alias(column)), column, "left_semi"
        )
    return df


def _match_longest_prefix(codes: DataFrame, cim10: DataFrame) -> DataFrame:
    """Match each normalised ``source_code`` to the CIM10 concepts with the longest prefix match.

    Exploding the prefixes, up to the maximum CIM10 code length, makes this an equi-join.
    """
    (max_length,) = cim10.agg(zeroifnull(F.max(length("source_code")))).first()
    prefix_lengths = sequence(lit(0), least(length("tidied"), lit(max_length)))
    prefixes = (
        codes.select("source_code", tidy_code("source_code").alias("tidied"))
        .withColumn("length", explode(prefix_lengths))
        .filter(col("length") > 0)
        .select("source_code", "length", left("tidied", "length").alias("beginning"))
    )
    length_window = Window.partitionBy("source_code").orderBy(desc("length"))
    return (
        lookup(
            prefixes, cim10.withColumnRenamed("source_code", "beginning"), "beginning"
        )
        .withColumn("place", rank().over(length_window))
        .filter(col("place") == 1)
        .select("source_code", "origin")
    )
