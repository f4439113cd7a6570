"""Entry points that run the extracts against a source directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from careloom.extracts import labs
from careloom.extracts.stays import (
    STAY_KEY,
    get_stay_diagnoses,
    aggregate_stays,
    with_ward_summary,
)
from careloom.functions.dates import day_of
from careloom.operators.sequences import number_rows
from careloom.site import BLOCKLIST, Blocklist
from careloom.sources.hospital import HospitalSource
from careloom.sources.warehouse import Warehouse

_STAY_DATES = {"start_date": "date_debut_venue", "end_date": "date_fin_venue"}


def extract_stays(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    blocklist: Blocklist = BLOCKLIST,
) -> DataFrame:
    """Write one cleaned row per stay, in key order, with admission and discharge details."""
    source = HospitalSource(spark, source_dir)
    stays = with_ward_summary(
        aggregate_stays(source["rss"], blocklist), source["rum"]
    ).select(
        *STAY_KEY,
        *_STAY_DATES,
        "um_entree",
        "mode_entree",
        "mode_sortie",
        "um_mode_hospitalisation",
    )
    extract = number_rows(
        stays.withColumnsRenamed(_STAY_DATES), "row_position", order=STAY_KEY
    )
    return Warehouse(spark, target_dir).store("stay_extract", extract)


def extract_diagnoses(
    spark: SparkSession, source_dir: str, *, blocklist: Blocklist = BLOCKLIST
) -> DataFrame:
    """Return each diagnosis with the patient id and repaired dates of its stay."""
    source = HospitalSource(spark, source_dir)
    return (
        get_stay_diagnoses(
            aggregate_stays(source["rss"], blocklist), source["rum"], source["diag"]
        )
        .select(*STAY_KEY, *_STAY_DATES, "diag", "rsstypediagnostic")
        .withColumnsRenamed(_STAY_DATES)
    )


def extract_procedures(
    spark: SparkSession, source_dir: str, *, blocklist: Blocklist = BLOCKLIST
) -> DataFrame:
    """Return each diagnosis code as a candidate procedure, dated at the start of its stay.

    The source has no procedure table, so procedures come from diagnosis codes that map to one.
    """
    diagnoses = extract_diagnoses(spark, source_dir, blocklist=blocklist)
    return diagnoses.select(
        *STAY_KEY, "diag", col("date_debut_venue").alias("date_acte")
    )


def extract_labs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each lab result with its order, unit, test name and normal range."""
    source = HospitalSource(spark, source_dir)
    return labs.enrich_results(
        labs.select_results(source["lab_results"]),
        labs.select_orders(source["lab_demands"]),
        labs.select_tests(source["dict_lab_concepts"]),
        labs.select_units(source["dict_lab_units"]),
    ).select(
        *STAY_KEY,
        day_of("date_result").alias("date_result"),
        "value",
        "unit_name",
        "norm_lower",
        "norm_upper",
        col("test_name").alias("source_concept_name"),
        "verbatim",
        col("test_id").cast("string").alias("source_concept_code"),
    )
