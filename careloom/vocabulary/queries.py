"""Code mapping, curation and graph traversal queries over a source directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from careloom.extracts.stays import aggregate_stays
from careloom.site import BLOCKLIST, Blocklist
from careloom.sources.hospital import HospitalSource
from careloom.sources.warehouse import Warehouse
from careloom.vocabulary import catalog, curation, hierarchy
from careloom.vocabulary.code_maps import (
    map_codes_to_conditions,
    route_diagnosis_codes,
    proposed_code_map,
)
from careloom.vocabulary.mappings import clean_mappings


def diagnosis_code_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map each diagnosis code through CIM10 to its standard concepts and target table."""
    source = HospitalSource(spark, source_dir)
    codes = catalog.distinct_source_codes(source, [catalog.DIAGNOSIS_CODES]).select(
        "source_code"
    )
    return route_diagnosis_codes(codes, *source.concept_graph())


def local_code_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map gender, visit mode, diagnosis type, lab test and unit codes to standard concepts.

    Gender codes without a standard target are excluded because they never appear in ``person``.
    """
    source = HospitalSource(spark, source_dir)
    code_map = _build_proposed_map(
        source,
        catalog.distinct_source_codes(source, catalog.DIRECTLY_MAPPED_VOCABULARIES),
    )
    is_gender = col("vocabulary_id") == catalog.GENDER.vocabulary_id
    return code_map.filter(~is_gender | isnotnull("target_concept_id"))


def mapping_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report mapping coverage for diagnoses, lab tests and units, in codes and source rows."""
    return curation.summarise_coverage(
        _get_used_code_status(HospitalSource(spark, source_dir))
    )


def unmapped_code_worklist(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank codes without a standard concept by usage, most frequent first."""
    return curation.rank_unmapped_codes(
        _get_used_code_status(HospitalSource(spark, source_dir))
    )


def mapping_file_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate each mapping, since the load drops unknown codes and never checks targets."""
    source = HospitalSource(spark, source_dir)
    return curation.validate_mappings(
        clean_mappings(source["code_mappings"]),
        catalog.distinct_source_codes(source, catalog.FILE_MAPPED_VOCABULARIES),
        source["concept"],
    )


def expired_mapping_usage(
    spark: SparkSession, source_dir: str, *, blocklist: Blocklist = BLOCKLIST
) -> DataFrame:
    """Find mapping edges used by diagnoses dated outside the edge's validity period."""
    source = HospitalSource(spark, source_dir)
    stays = aggregate_stays(source["rss"], blocklist)
    return curation.find_uses_outside_validity(
        stays, source["diag"], *source.concept_graph()
    )


def concept_ancestor_load(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write ``concept_ancestor``: every concept with all its ancestors and their distance."""
    ancestors = hierarchy.concept_ancestors(
        *HospitalSource(spark, source_dir).concept_graph()
    )
    return Warehouse(spark, target_dir).store("concept_ancestor", ancestors)


def concept_replacement_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resolve each retired concept to its current valid replacement."""
    return hierarchy.current_replacements(
        *HospitalSource(spark, source_dir).concept_graph()
    )


def diagnosis_fallback_mapping(spark: SparkSession, source_dir: str) -> DataFrame:
    """Propose standard concepts for unmapped diagnosis codes from the nearest mapped ancestor."""
    source = HospitalSource(spark, source_dir)
    code_counts = curation.count_diagnosis_code_usage(source["diag"])
    return hierarchy.fallback_targets(code_counts, *source.concept_graph())


def condition_hierarchy_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count diagnoses and patients per concept, including descendants, for cohort building."""
    source = HospitalSource(spark, source_dir)
    graph = source.concept_graph()
    return hierarchy.rolled_up_counts(
        source["diag"],
        map_codes_to_conditions(*graph),
        hierarchy.concept_ancestors(*graph),
    )


def _build_proposed_map(source: HospitalSource, codes: DataFrame) -> DataFrame:
    return proposed_code_map(
        codes, clean_mappings(source["code_mappings"]), source["concept"]
    )


def _get_used_code_status(source: HospitalSource) -> DataFrame:
    diagnoses = curation.count_diagnosis_code_usage(source["diag"]).withColumn(
        "vocabulary_id", lit(catalog.DIAGNOSIS_CODES.vocabulary_id)
    )
    lab_codes = curation.count_lab_code_usage(
        source["lab_results"], source["dict_lab_concepts"], source["dict_lab_units"]
    )
    return curation.mapping_status(
        route_diagnosis_codes(diagnoses, *source.concept_graph()).unionByName(
            _build_proposed_map(source, lab_codes), allowMissingColumns=True
        )
    )
