"""Run checks and audits on a source directory. Reports are written to ``report_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from careloom.extracts.stays import (
    get_single_patient_stays,
    aggregate_stays,
    clean_stay_fragments,
    get_stay_patients,
)
from careloom.plans.jobs import run_nightly_load
from careloom.quality import audits, integrity, reconciliation
from careloom.quality.profile import profile_columns
from careloom.scratch import checkpoint, materialize, materialize_concurrently
from careloom.site import BLOCKLIST, Blocklist
from careloom.sources.hospital import HospitalSource
from careloom.sources.warehouse import Warehouse
from careloom.vocabulary import catalog
from careloom.vocabulary.code_maps import route_diagnosis_codes, proposed_code_map
from careloom.vocabulary.mappings import clean_mappings

_LARGE_TABLES = ("rss", "rum", "diag", "lab_demands", "lab_results")


def check_source_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return dangling source foreign keys that would drop or orphan rows in a load."""
    source = HospitalSource(spark, source_dir)
    dangling = integrity.find_dangling_keys(
        lambda table: source[table], integrity.SOURCE_FOREIGN_KEYS, "string"
    )
    return dangling.withColumnRenamed("missing", "missing_value")


def check_target_references(
    spark: SparkSession,
    source_dir: str,
    report_dir: str | None = None,
    *,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Report null or dangling foreign keys in a warehouse, and the rows that contain them.

    Without ``warehouse_dir`` this is a dry run: the source is loaded into a new warehouse first.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if warehouse_dir is None:
        run_nightly_load(HospitalSource(spark, source_dir), warehouse)
    read_table = warehouse.latest().read
    dangling = materialize(
        integrity.find_dangling_keys(
            read_table, integrity.TARGET_FOREIGN_KEYS, "bigint"
        )
    )
    orphans_by_table = integrity.find_dangling_rows(
        read_table, integrity.TARGET_FOREIGN_KEYS, dangling
    )
    report = Warehouse(spark, report_dir).save(
        dangling_ids=dangling.withColumnRenamed("missing", "missing_id"),
        **{f"dangling_{table}": df for table, df in orphans_by_table.items()},
    )
    return report.read("dangling_ids")


def diagnosis_row_reconciliation(
    spark: SparkSession,
    source_dir: str,
    report_dir: str | None = None,
    *,
    blocklist: Blocklist = BLOCKLIST,
) -> DataFrame:
    """Count diagnoses by load outcome and write the dropped rows to a report."""
    source = HospitalSource(spark, source_dir)
    codes = catalog.distinct_source_codes(source, [catalog.DIAGNOSIS_CODES])
    types = catalog.distinct_source_codes(source, [catalog.DIAGNOSIS_TYPES])
    mappings = clean_mappings(source["code_mappings"])
    lookups = materialize_concurrently(
        reconciliation.flag_stay_issues(
            get_stay_patients(source["rss"], blocklist), source["rum"]
        ),
        reconciliation.count_targets_per_code(
            route_diagnosis_codes(codes, *source.concept_graph())
        ),
        reconciliation.count_mappings_per_type(
            proposed_code_map(types, mappings, source["concept"])
        ),
    )
    outcomes = reconciliation.classify_diagnosis_outcomes(source["diag"], *lookups)
    is_dropped = col("fate") != reconciliation.LOADED
    dropped = outcomes.filter(is_dropped).drop("n_conditions", "n_procedures")
    Warehouse(spark, report_dir).save(dropped_diagnoses=dropped)
    return outcomes.groupBy("fate").agg(
        count("*").alias("n_source_rows"),
        F.sum("n_conditions").alias("n_conditions"),
        F.sum("n_procedures").alias("n_procedures"),
    )


def lab_row_reconciliation(
    spark: SparkSession,
    source_dir: str,
    report_dir: str | None = None,
    *,
    blocklist: Blocklist = BLOCKLIST,
) -> DataFrame:
    """Count lab results by month and load outcome, and write the dropped rows to a report."""
    source = HospitalSource(spark, source_dir)
    visits = get_single_patient_stays(source["rss"], blocklist)
    linkage = reconciliation.classify_order_linkage(
        source["lab_demands"], visits, source["rum"]
    )
    results = reconciliation.flag_missing_dictionary_ids(
        source["lab_results"], source["dict_lab_concepts"], source["dict_lab_units"]
    )
    outcomes = checkpoint(reconciliation.count_outcomes_per_order(results, linkage))
    dropped = reconciliation.find_dropped_results(results, outcomes)
    Warehouse(spark, report_dir).save(dropped_lab_results=dropped)
    return outcomes.groupBy("result_month", "fate").agg(F.sum("n_rows").alias("n_rows"))


def stay_date_audit(
    spark: SparkSession, source_dir: str, *, blocklist: Blocklist = BLOCKLIST
) -> DataFrame:
    """Return stays with reversed or missing dates, or with gaps between fragments."""
    fragments = clean_stay_fragments(
        HospitalSource(spark, source_dir)["rss"], blocklist
    )
    return audits.find_stay_date_defects(fragments)


def demographic_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return patients whose records conflict on birth date or sex."""
    source = HospitalSource(spark, source_dir)
    return audits.find_demographic_conflicts(source["rss"], source["rum"])


def lab_date_plausibility(
    spark: SparkSession, source_dir: str, *, blocklist: Blocklist = BLOCKLIST
) -> DataFrame:
    """Return stays with lab results dated outside the stay or before the patient's birth."""
    source = HospitalSource(spark, source_dir)
    rss = source["rss"]
    return audits.find_misdated_results(
        aggregate_stays(rss, blocklist),
        rss,
        source["lab_demands"],
        source["lab_results"],
    )


def lab_unit_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return lab tests reported in multiple units, comparing median values across units."""
    source = HospitalSource(spark, source_dir)
    usage = audits.summarise_unit_usage(source["lab_results"], source["dict_lab_units"])
    return usage.filter(col("n_units") > 1).drop("n_units")


def source_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile nulls, cardinality, skew and string length per column of the large source tables."""
    source = HospitalSource(spark, source_dir)
    return profile_columns({table: source[table] for table in _LARGE_TABLES})
