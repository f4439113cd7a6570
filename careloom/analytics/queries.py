"""Entry points that run each report against a source directory."""

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from careloom.analytics import (
    conditions,
    documents,
    labs,
    patients,
    sketches,
    stays,
    wards,
)
from careloom.extracts.conditions import get_conditions_by_key
from careloom.extracts.stays import get_dated_stays, aggregate_stays
from careloom.operators.joins import salted_lookup
from careloom.quality.audits import summarise_unit_usage
from careloom.scratch import new_scratch_path, materialize
from careloom.site import BLOCKLIST, PLACEHOLDER_PATIENT, Blocklist
from careloom.sources.hospital import HospitalSource
from careloom.sources.warehouse import Warehouse


def hospital_episodes(
    spark: SparkSession, source_dir: str, *, blocklist: Blocklist = BLOCKLIST
) -> DataFrame:
    """Merge each patient's overlapping or adjacent stays into continuous episodes."""
    return stays.build_episodes(
        get_dated_stays(HospitalSource(spark, source_dir)["rss"], blocklist)
    )


def readmissions_30_day(
    spark: SparkSession, source_dir: str, *, blocklist: Blocklist = BLOCKLIST
) -> DataFrame:
    """Return each stay with the patient's next admission and a 30-day readmission flag."""
    dated_stays = get_dated_stays(HospitalSource(spark, source_dir)["rss"], blocklist)
    return stays.with_next_admission(dated_stays, within_days=30).drop("start_date")


def stay_activity_totals(
    spark: SparkSession, source_dir: str, *, blocklist: Blocklist = BLOCKLIST
) -> DataFrame:
    """Aggregate stays, patients and length of stay by year and admitting ward, with subtotals."""
    source = HospitalSource(spark, source_dir)
    return stays.compute_activity_totals(
        get_dated_stays(source["rss"], blocklist), source["rum"]
    )


def stay_document_export(
    spark: SparkSession,
    source_dir: str,
    export_dir: str | None = None,
    *,
    blocklist: Blocklist = BLOCKLIST,
) -> DataFrame:
    """Export each stay as a JSON document to a new directory and return the documents."""
    source = HospitalSource(spark, source_dir)
    export_dir = export_dir or new_scratch_path(spark, "stay-documents")
    stay_documents = documents.build_stay_documents(
        aggregate_stays(source["rss"], blocklist),
        source["rum"],
        source["diag"],
        source["lab_demands"],
        source["lab_results"],
    )
    documents.write_documents(stay_documents, export_dir)
    return documents.read_documents(spark, export_dir)


def daily_ward_census(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the active stays in each ward at the end of each day."""
    return wards.compute_midnight_census(
        wards.get_ward_segments(HospitalSource(spark, source_dir)["rum"])
    )


def ward_transfer_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise ward-to-ward transfers within stays and the nights spent before transfer."""
    return wards.compute_transfer_flows(
        wards.get_ward_segments(HospitalSource(spark, source_dir)["rum"])
    )


def lab_ward_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attribute each lab result to the patient's ward on the result date."""
    source = HospitalSource(spark, source_dir)
    segments = wards.get_ward_segments(source["rum"])
    return wards.assign_results_to_wards(
        source["lab_results"], source["lab_demands"], segments
    )


def incident_condition_cohorts(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    blocklist: Blocklist = BLOCKLIST,
    washout_days: int = 365,
) -> DataFrame:
    """Write each condition's cases first diagnosed after the washout period to ``cohort``."""
    source = HospitalSource(spark, source_dir)
    cases = conditions.find_incident_cases(
        get_dated_stays(source["rss"], blocklist),
        get_conditions_by_key("sej", source),
        washout_days=washout_days,
    )
    return Warehouse(spark, target_dir).store("cohort", cases)


def comorbidity_pairs(
    spark: SparkSession, source_dir: str, *, min_patients: int = 5
) -> DataFrame:
    """Find pairs of standard conditions that co-occur in patients, with their lift."""
    patient_conditions = get_conditions_by_key(
        "idpat", HospitalSource(spark, source_dir)
    )
    return conditions.compute_comorbidities(
        patient_conditions, min_patients=min_patients
    )


def frequent_diagnosis_sets(
    spark: SparkSession,
    source_dir: str,
    *,
    min_codes: int = 2,
    max_codes: int = 4,
    min_stays: int = 5,
    min_share: Fraction = Fraction(1, 1000),
) -> DataFrame:
    """Find sets of diagnosis codes that frequently co-occur in the same stay."""
    return conditions.find_frequent_code_sets(
        HospitalSource(spark, source_dir)["diag"],
        min_codes=min_codes,
        max_codes=max_codes,
        min_stays=min_stays,
        min_share=min_share,
    )


def stay_lab_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise results per stay, test and unit: first, last, min, max and abnormal count."""
    source = HospitalSource(spark, source_dir)
    return labs.summarise_by_stay(
        source["lab_results"], source["lab_demands"], source["dict_lab_concepts"]
    )


def lab_monthly_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise each test's values and out-of-range counts by month to detect drift."""
    source = HospitalSource(spark, source_dir)
    return labs.summarise_by_month(source["lab_results"], source["dict_lab_concepts"])


def lab_verbatim_recovery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse numbers and comparison operators from the verbatim text of null-valued results."""
    return labs.recover_missing_values(HospitalSource(spark, source_dir)["lab_results"])


def lab_value_harmonisation(
    spark: SparkSession, source_dir: str, *, min_results: int = 5
) -> DataFrame:
    """Convert numeric results to each test's usual unit, which the measurement load does not do."""
    source = HospitalSource(spark, source_dir)
    tables = source["lab_results"], source["dict_lab_units"]
    return labs.harmonise_values(
        *tables, summarise_unit_usage(*tables), min_results=min_results
    )


def lab_delta_check(
    spark: SparkSession, source_dir: str, *, within_hours: int = 48, factor: float = 2.0
) -> DataFrame:
    """Find sharp changes from a patient's previous result, which may indicate a sample mix-up."""
    source = HospitalSource(spark, source_dir)
    within = timedelta(hours=within_hours)
    return labs.detect_sharp_changes(
        source["lab_results"], source["lab_demands"], within=within, factor=factor
    )


def admission_baseline_labs(
    spark: SparkSession,
    source_dir: str,
    *,
    blocklist: Blocklist = BLOCKLIST,
    lookback_days: int = 90,
) -> DataFrame:
    """Return the patient's latest result per test in the lookback window before each admission."""
    source = HospitalSource(spark, source_dir)
    return labs.get_admission_baselines(
        aggregate_stays(source["rss"], blocklist),
        source["lab_results"],
        source["lab_demands"],
        lookback_days=lookback_days,
    )


def approx_patients_per_test(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Store patient sketches per test and month, and use them to estimate distinct patients."""
    source = HospitalSource(spark, source_dir)
    monthly = sketches.build_monthly_patient_sketches(
        source["lab_results"], source["lab_demands"]
    )
    stored = Warehouse(spark, target_dir).store("monthly_patient_sketches", monthly)
    return sketches.roll_up_patient_sketches(stored)


def approx_lab_reference_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate each test's median and central 95% range, with the dictionary's normal range."""
    source = HospitalSource(spark, source_dir)
    return sketches.estimate_reference_ranges(
        source["lab_results"], source["dict_lab_concepts"]
    )


def approx_ward_patient_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the number of patients shared by each pair of wards."""
    return sketches.estimate_ward_overlaps(HospitalSource(spark, source_dir)["rum"])


def patient_identity_groups(
    spark: SparkSession, source_dir: str, *, placeholder: str = PLACEHOLDER_PATIENT
) -> DataFrame:
    """Group patient IDs that share stays and may therefore refer to the same person."""
    source = HospitalSource(spark, source_dir)
    tables = (source[table] for table in ("rss", "rum", "diag", "lab_demands"))
    return patients.find_identity_groups(
        patients.get_patient_stay_pairs(*tables, placeholder=placeholder)
    )
