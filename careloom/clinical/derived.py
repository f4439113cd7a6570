"""OMOP tables derived from full patient history: observation periods, condition eras and deaths."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    greatest,
    isnotnull,
    least,
    struct,
    when,
)

from careloom.extracts import labs
from careloom.extracts.stays import get_principal_diagnoses, summarise_stay_wards
from careloom.operators.intervals import merge_intervals
from careloom.operators.joins import lookup

# The value of ``rum.rummodesortie`` for a patient who died.
DEATH_DISCHARGE_MODE = "9"


def build_observation_periods(
    stays: DataFrame, lab_demands: DataFrame, lab_results: DataFrame
) -> DataFrame:
    """Build one period per patient, spanning all dates of their stays and linked lab results."""
    result_periods = labs.get_result_periods(lab_results, lab_demands)
    period_start = F.min(least("start_date", "end_date", "first_result"))
    period_end = F.max(greatest("start_date", "end_date", "last_result"))
    return (
        lookup(stays, result_periods, "sej", "left")
        .groupBy("idpat")
        .agg(
            period_start.alias("period_start_date"),
            period_end.alias("period_end_date"),
            (datediff(period_end, period_start) + 1).alias("n_days"),
            count("*").alias("n_stays"),
        )
        .filter(isnotnull("period_start_date"))
    )


def build_condition_eras(
    dated_stays: DataFrame, stay_conditions: DataFrame, *, max_gap_days: int
) -> DataFrame:
    """Merge stays into eras per patient and condition, allowing gaps of up to ``max_gap_days``."""
    group_keys = ["idpat", "condition_concept_id"]
    intervals = lookup(dated_stays, stay_conditions, "sej")
    return merge_intervals(intervals, group_keys, max_gap_days=max_gap_days).select(
        *group_keys,
        col("start_date").alias("era_start_date"),
        col("end_date").alias("era_end_date"),
        col("n_intervals").alias("n_stays"),
    )


def build_deaths(stays: DataFrame, rum: DataFrame, diag: DataFrame) -> DataFrame:
    """Return each patient's first fatal stay, its principal diagnosis and the later stay count."""
    fatal_stays = (
        summarise_stay_wards(rum)
        .filter(col("mode_sortie") == DEATH_DISCHARGE_MODE)
        .select("sej")
    )
    deaths = (
        lookup(stays.filter(isnotnull("end_date")), fatal_stays, "sej")
        .groupBy("idpat")
        .agg(F.min(struct(col("end_date").alias("death_date"), "sej")).alias("stay"))
        .select("idpat", "stay.sej", "stay.death_date")
    )
    admissions = stays.groupBy("idpat", "start_date").count()
    n_after_death = when(col("start_date") > col("death_date"), col("count")).otherwise(
        0
    )
    deaths_with_counts = (
        lookup(admissions, deaths, "idpat")
        .groupBy("idpat", "sej", "death_date")
        .agg(F.sum(n_after_death).alias("n_later_stays"))
    )
    return lookup(
        deaths_with_counts, get_principal_diagnoses(diag), "sej", "left"
    ).select(
        *deaths.columns,
        col("principal_code").alias("cause_source_value"),
        "n_later_stays",
    )
