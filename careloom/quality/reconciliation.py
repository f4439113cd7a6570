"""Classify source row outcomes to reconcile source and target row counts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from careloom.extracts import labs
from careloom.functions.dates import month_of
from careloom.operators.joins import lookup, salted_lookup, sample_for_skew
from careloom.scratch import materialize

LOADED = "loaded"
NO_ORDER = "no_order"


def flag_stay_issues(stay_patients: DataFrame, rum: DataFrame) -> DataFrame:
    """Return ``is_shared`` (multiple patients) and ``has_segment`` flags for each known ``sej``."""
    stays_with_segments = (
        rum.select("sej").distinct().withColumn("has_segment", lit(True))
    )
    return (
        stay_patients.select("sej", "is_shared")
        .join(stays_with_segments, "sej", "left")
        .fillna(False)
    )


def count_targets_per_code(routes: DataFrame) -> DataFrame:
    """Count the condition and procedure targets for each ``diag`` code."""
    return routes.groupBy(col("source_code").alias("diag")).agg(
        count_if(col("route") == "condition").alias("condition_targets"),
        count_if(col("route") == "procedure").alias("procedure_targets"),
    )


def count_mappings_per_type(status_map: DataFrame) -> DataFrame:
    """Count status mappings per known diagnosis type, the fan-out factor for its conditions."""
    grouped_by_type = status_map.groupBy(col("source_code").alias("rsstypediagnostic"))
    return grouped_by_type.agg(count("*").alias("statuses"))


def classify_diagnosis_outcomes(
    diag: DataFrame,
    stay_flags: DataFrame,
    target_counts: DataFrame,
    mapping_counts: DataFrame,
) -> DataFrame:
    """Add each diagnosis's outcome (``fate``) and its ``n_conditions`` and ``n_procedures``.

    The last three arguments come from :func:`flag_stay_issues`, :func:`count_targets_per_code`
    and :func:`count_mappings_per_type`, respectively.
    """
    joined = salted_lookup(diag, stay_flags, "sej", "left")
    joined = lookup(
        lookup(joined, target_counts, "diag", "left"),
        mapping_counts,
        "rsstypediagnostic",
        "left",
    )
    no_procedure = col("procedure_targets") == 0
    outcome = (
        when(isnull("is_shared"), "no_stay")
        .when(col("is_shared"), "shared_stay")
        .when(~col("has_segment"), "no_segment")
        .when(isnull("diag"), "no_code")
        .when(no_procedure & (col("condition_targets") == 0), "other_domain")
        .when(no_procedure & isnull("statuses"), "unknown_type")
        .otherwise(LOADED)
    )
    is_loaded = col("fate") == LOADED
    n_conditions = col("condition_targets") * zeroifnull("statuses")
    return joined.withColumn("fate", outcome).select(
        *diag.columns,
        "fate",
        when(is_loaded, n_conditions).otherwise(0).alias("n_conditions"),
        when(is_loaded, col("procedure_targets")).otherwise(0).alias("n_procedures"),
    )


def classify_order_linkage(
    lab_demands: DataFrame, single_patient_stays: DataFrame, rum: DataFrame
) -> DataFrame:
    """Return the order-to-person ``linkage`` status for each ``demand_id``."""
    persons = rum.select("idpat").distinct().withColumn("is_person", lit(True))
    visits = salted_lookup(
        single_patient_stays, persons, "idpat", "left", sample=sample_for_skew(rum)
    )
    visits = visits.withColumnRenamed("idpat", "owner")
    linkage = (
        when(isnull("owner"), "no_visit")
        .when(isnull("is_person"), "no_person")
        .when(col("idpat") != col("owner"), "other_patient")
        .otherwise("linked")
    )
    orders = salted_lookup(labs.select_orders(lab_demands), visits, "sej", "left")
    return orders.select("demand_id", linkage.alias("linkage"))


def flag_missing_dictionary_ids(
    lab_results: DataFrame, tests: DataFrame, units: DataFrame
) -> DataFrame:
    """Add ``gap``, identifying the first failed dictionary lookup, or null if both match."""
    tests = tests.select(col("id").alias("concept_id"), lit(True).alias("has_test"))
    units = units.select(col("id").alias("unit_id"), lit(True).alias("has_unit"))
    failed_lookup = when(isnull("has_test"), "no_test").when(
        isnull("has_unit"), "no_unit"
    )
    joined = lookup(
        lookup(lab_results, tests, "concept_id", "left"), units, "unit_id", "left"
    )
    return joined.select(*lab_results.columns, failed_lookup.alias("gap"))


def count_outcomes_per_order(results: DataFrame, linkage: DataFrame) -> DataFrame:
    """Count results per ``demand_id``, ``result_month`` and ``fate``, aggregating before the join."""
    month = month_of("date_result").alias("result_month")
    counts = results.groupBy("demand_id", "gap", month).agg(count("*").alias("n_rows"))
    outcome = when(isnull("linkage"), NO_ORDER).otherwise(coalesce("gap", "linkage"))
    return lookup(counts, linkage, "demand_id", "left").select(
        "demand_id", "result_month", outcome.alias("fate"), "n_rows"
    )


def find_dropped_results(results: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the results that the load drops, with the reason in ``fate``.

    Results are joined only to the ids with no matching order. As long as that set is small
    enough to broadcast, the results are not shuffled.
    """
    unmatched_ids = (
        outcomes.filter(col("fate") == NO_ORDER).select("demand_id", "fate").distinct()
    )
    drop_reason = when(isnull("demand_id"), NO_ORDER).otherwise(coalesce("fate", "gap"))
    classified = lookup(
        results, materialize(unmatched_ids), "demand_id", "left"
    ).withColumn("fate", drop_reason)
    return classified.filter(isnotnull("fate")).drop("gap")
