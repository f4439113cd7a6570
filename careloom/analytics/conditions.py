"""Condition epidemiology: prevalence, incidence and co-occurrence."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    isnotnull,
    lit,
    struct,
    unix_date,
    when,
    year,
)

from careloom.functions.dates import floor_to_tens
from careloom.operators.itemsets import find_frequent_itemsets
from careloom.operators.joins import lookup, union_all
from careloom.scratch import checkpoint


def compute_prevalence(
    stays_with_birth: DataFrame, stay_conditions: DataFrame
) -> DataFrame:
    """Compute the share of patients with each condition, by year and ten-year age band."""
    age = year("start_date") - year("ddn")
    # Use a struct as the join key so that rows with a null age band still match.
    stratum = struct(
        year("start_date").alias("stay_year"),
        when(age >= 0, floor_to_tens(age)).alias("age_band"),
    )
    admissions = stays_with_birth.filter(isnotnull("start_date"))
    stratified = checkpoint(admissions.select("idpat", "sej", stratum.alias("stratum")))
    population = stratified.groupBy("stratum").agg(
        count_distinct("idpat").alias("n_population")
    )
    cases = (
        lookup(stratified, stay_conditions, "sej")
        .groupBy("condition_concept_id", "stratum")
        .agg(count_distinct("idpat").alias("n_patients"))
    )
    return lookup(cases, population, "stratum").select(
        "condition_concept_id",
        "stratum.*",
        "n_patients",
        "n_population",
        (col("n_patients") / col("n_population")).alias("prevalence"),
    )


def find_incident_cases(
    dated_stays: DataFrame, stay_conditions: DataFrame, *, washout_days: int
) -> DataFrame:
    """Find first diagnoses of a condition with at least ``washout_days`` of prior history."""
    stays = checkpoint(dated_stays.withColumnRenamed("start_date", "index_date"))
    first_diagnoses = (
        lookup(stays, stay_conditions, "sej")
        .groupBy("condition_concept_id", "idpat")
        .agg(F.min("index_date").alias("index_date"))
    )
    # Aggregate to one row per patient and admission date to bound the window partition size.
    daily_stays = stays.groupBy("idpat", "index_date").agg(
        count("*").alias("n_stays"), F.max("end_date").alias("end_date")
    )
    patient_window = Window.partitionBy("idpat").orderBy(unix_date("index_date"))
    full_window = patient_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    washout_window = patient_window.rangeBetween(-washout_days, -1)
    history = daily_stays.select(
        "idpat",
        "index_date",
        datediff("index_date", F.min("index_date").over(full_window)).alias(
            "history_days"
        ),
        coalesce(F.sum("n_stays").over(washout_window), lit(0)).alias("n_prior_stays"),
        F.max("end_date").over(full_window).alias("cohort_end_date"),
    ).filter(col("history_days") >= washout_days)
    cases = lookup(first_diagnoses, history, ["idpat", "index_date"])
    return cases.select("condition_concept_id", *history.columns)


def compute_comorbidities(
    patient_conditions: DataFrame, *, min_patients: int
) -> DataFrame:
    """Return condition pairs shared by at least ``min_patients`` patients, with their lift."""
    itemsets = find_frequent_itemsets(
        patient_conditions,
        "idpat",
        "condition_concept_id",
        max_size=2,
        min_baskets=min_patients,
    )
    pairs = itemsets.by_size[2].toDF("concept_id_a", "concept_id_b", "n_both")
    for suffix in "ab":
        condition_counts = itemsets.by_size[1].toDF(
            f"concept_id_{suffix}", f"n_{suffix}"
        )
        pairs = lookup(pairs, condition_counts, f"concept_id_{suffix}")
    lift = (
        col("n_both")
        * float(itemsets.n_baskets)
        / (col("n_a").cast("double") * col("n_b"))
    )
    return pairs.select(
        "concept_id_a", "concept_id_b", "n_both", "n_a", "n_b", lift.alias("lift")
    )


def find_frequent_code_sets(
    diag: DataFrame,
    *,
    min_codes: int,
    max_codes: int,
    min_stays: int,
    min_share: Fraction,
) -> DataFrame:
    """Find sets of diagnosis codes that co-occur in stays and meet the support thresholds."""
    valid_diagnoses = diag.filter(isnotnull("sej") & (col("diag") != ""))
    itemsets = find_frequent_itemsets(
        valid_diagnoses,
        "sej",
        "diag",
        max_size=max_codes,
        min_baskets=min_stays,
        min_share=min_share,
    )
    return union_all(
        code_sets.select(
            array(*code_sets.drop("n").columns).alias("codes"),
            lit(size).alias("n_codes"),
            col("n").alias("n_stays"),
            (col("n") / itemsets.n_baskets).alias("support"),
        )
        for size, code_sets in itemsets.by_size.items()
        if size >= min_codes
    )
