"""Reports that show curators where mappings are missing, wrong or out of date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from careloom.extracts import labs
from careloom.functions.concepts import is_standard
from careloom.operators.joins import lookup
from careloom.operators.sequences import with_window_columns
from careloom.vocabulary import catalog
from careloom.vocabulary.code_maps import cim10_concepts, maps_to_edges

_CODE_KEYS = ["vocabulary_id", "source_code"]


def count_diagnosis_code_usage(diag: DataFrame) -> DataFrame:
    """Count rows (``n_rows``) per diagnosis ``source_code``."""
    by_code = diag.filter(isnotnull("diag")).groupBy(col("diag").alias("source_code"))
    return by_code.agg(count("*").alias("n_rows"))


def count_lab_code_usage(
    lab_results: DataFrame, dict_lab_concepts: DataFrame, dict_lab_units: DataFrame
) -> DataFrame:
    """Count rows (``n_rows``) per test code and per unit code in a single scan of the results."""
    pair_counts = labs.select_results(lab_results).groupBy("test_id", "unit_id").count()
    tests = labs.select_tests(dict_lab_concepts).select(
        "test_id", col("test_id").cast("string").alias("test_code")
    )
    codes_by_vocabulary = create_map(
        lit(catalog.LAB_TESTS.vocabulary_id),
        "test_code",
        lit(catalog.LAB_UNITS.vocabulary_id),
        "unit_name",
    )
    with_test_codes = lookup(pair_counts, tests, "test_id", "left")
    return (
        lookup(with_test_codes, labs.select_units(dict_lab_units), "unit_id", "left")
        .select(explode(codes_by_vocabulary).alias(*_CODE_KEYS), "count")
        .filter(isnotnull("source_code"))
        .groupBy(*_CODE_KEYS)
        .agg(F.sum("count").alias("n_rows"))
    )


def mapping_status(code_map: DataFrame) -> DataFrame:
    """Aggregate a code map with ``n_rows`` to one row per code, with an ``is_mapped`` flag."""
    return code_map.groupBy(*_CODE_KEYS, "n_rows").agg(
        bool_or(isnotnull("target_concept_id")).alias("is_mapped")
    )


def summarise_coverage(status: DataFrame) -> DataFrame:
    """Count the codes and source rows that map to a standard concept, per vocabulary."""
    n_mapped_rows = F.sum(when(col("is_mapped"), col("n_rows")).otherwise(0))
    return status.groupBy("vocabulary_id").agg(
        count("*").alias("n_codes"),
        count_if("is_mapped").alias("n_mapped_codes"),
        F.sum("n_rows").alias("n_rows"),
        n_mapped_rows.alias("n_mapped_rows"),
        (n_mapped_rows / F.sum("n_rows")).alias("mapped_share"),
    )


def rank_unmapped_codes(status: DataFrame) -> DataFrame:
    """Rank unmapped codes by usage per vocabulary, with their cumulative share of unmapped rows."""
    return with_window_columns(
        status.filter(~col("is_mapped")),
        per=["vocabulary_id"],
        order=[desc("n_rows"), "source_code"],
        running_sum={"priority": lit(1), "rows_so_far": "n_rows"},
        total={"all_rows": "n_rows"},
    ).select(
        *_CODE_KEYS,
        "n_rows",
        "priority",
        (col("rows_so_far") / col("all_rows")).alias("cumulative_share"),
    )


def validate_mappings(
    mappings: DataFrame, codes: DataFrame, concept: DataFrame
) -> DataFrame:
    """Label each distinct cleaned mapping with its first validation failure, or ``ok``."""
    mapping_counts = (
        mappings.withColumnRenamed("source_concept", "source_code")
        .groupBy(*_CODE_KEYS, "target_concept_id")
        .agg(count("*").alias("n_rows"))
    )
    targets = concept.select(
        col("concept_id").alias("target_concept_id"),
        "domain_id",
        coalesce(is_standard(), lit(False)).alias("is_standard"),
    )
    known_vocabulary_ids = [
        vocab.vocabulary_id for vocab in catalog.FILE_MAPPED_VOCABULARIES
    ]
    is_incomplete = (
        isnull("vocabulary_id") | isnull("source_code") | isnull("target_concept_id")
    )
    validation_status = (
        when(is_incomplete, "incomplete")
        .when(~col("vocabulary_id").isin(known_vocabulary_ids), "unknown_vocabulary")
        .when(isnull("is_listed"), "unknown_code")
        .when(isnull("is_standard"), "unknown_target")
        .when(~col("is_standard"), "not_standard")
        .when(col("domain_id") != catalog.expected_domain(), "wrong_domain")
        .otherwise("ok")
    )
    joined = lookup(
        mapping_counts, codes.withColumn("is_listed", lit(True)), _CODE_KEYS, "left"
    )
    joined = lookup(joined, targets, "target_concept_id", "left")
    return joined.select(*mapping_counts.columns, validation_status.alias("verdict"))


def find_uses_outside_validity(
    stays: DataFrame,
    diag: DataFrame,
    concept: DataFrame,
    concept_relationship: DataFrame,
) -> DataFrame:
    """Find CIM10 mapping edges used by stays that started outside the edge's validity period."""
    stay_starts = (
        stays.filter(isnotnull("start_date")).groupBy("sej", "start_date").count()
    )
    code_counts = diag.groupBy("sej", col("diag").alias("source_code")).agg(
        count("*").alias("n")
    )
    code_usage = (
        lookup(code_counts, stay_starts, "sej")
        .groupBy("source_code", "start_date")
        .agg(F.sum(col("n") * col("count")).alias("n"))
    )
    edges = maps_to_edges(concept_relationship, "cim10_concept_id")
    edges = lookup(edges, cim10_concepts(concept), "cim10_concept_id")
    start_date = col("start_date")
    is_out_of_date = ~start_date.between(col("valid_start_date"), col("valid_end_date"))
    return (
        lookup(code_usage, edges, "source_code")
        .withColumnRenamed("mapped_concept_id", "target_concept_id")
        .groupBy("cim10_concept_id", "target_concept_id", "source_code")
        .agg(
            F.sum("n").alias("n_uses"),
            F.sum(when(is_out_of_date, col("n"))).alias("n_out_of_date"),
            F.min(when(is_out_of_date, start_date)).alias("first_out_of_date"),
        )
        .filter(col("n_out_of_date") > 0)
    )
