"""Patient timelines and activity metrics for stays with both a start and an end date.

Timelines are aggregated to one row per day before applying window functions. This bounds the
window partition size, even for the skewed placeholder ID shared by all unidentified patients.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    grouping_id,
    isnotnull,
    last,
    lit,
    median,
    stack,
    struct,
    when,
    year,
)

from careloom.extracts.stays import with_ward_summary
from careloom.operators.intervals import merge_intervals
from careloom.operators.joins import lookup
from careloom.scratch import checkpoint


def build_episodes(dated_stays: DataFrame) -> DataFrame:
    """Merge each patient's nested, overlapping and next-day stays into episodes."""
    return merge_intervals(
        dated_stays, ["idpat"], max_gap_days=1, label="sej"
    ).withColumnsRenamed(
        {"span_number": "episode_number", "n_intervals": "n_stays", "sej": "first_sej"}
    )


def with_next_admission(dated_stays: DataFrame, *, within_days: int) -> DataFrame:
    """Add ``next_sej`` (the first stay after discharge), ``days_to_next`` and ``readmitted``."""
    events = dated_stays.select(
        "idpat",
        stack(lit(2), "start_date", "sej", "end_date", lit(None)).alias("day", "sej"),
    )
    daily_events = events.groupBy("idpat", "day").agg(F.min("sej").alias("sej"))
    admission = when(isnotnull("sej"), struct("day", "sej"))
    # Sort descending to get an expanding window frame, which Spark evaluates in linear time.
    descending_window = Window.partitionBy("idpat").orderBy(desc("day"))
    lookahead_window = descending_window.rowsBetween(Window.unboundedPreceding, -1)
    next_admissions = daily_events.select(
        "idpat",
        col("day").alias("end_date"),
        last(admission, ignorenulls=True).over(lookahead_window).alias("next"),
    )
    days_to_next = datediff("next.day", "end_date")
    return lookup(dated_stays, next_admissions, ["idpat", "end_date"]).select(
        *dated_stays.columns,
        col("next.sej").alias("next_sej"),
        days_to_next.alias("days_to_next"),
        coalesce(days_to_next <= within_days, lit(False)).alias("readmitted"),
    )


def compute_activity_totals(dated_stays: DataFrame, rum: DataFrame) -> DataFrame:
    """Aggregate stays, patients and nights by year and admitting ward, with all subtotals."""
    stays = checkpoint(
        with_ward_summary(dated_stays, rum).select(
            "idpat",
            year("start_date").alias("start_year"),
            col("um_entree").alias("ward"),
            datediff("end_date", "start_date").alias("nights"),
        )
    )
    grain = lit(["year_ward", "year", "ward", "all"])[grouping_id().cast("int")].alias(
        "grain"
    )
    cube = stays.cube("start_year", "ward")
    # Nights are integers, so the median's aggregation buffer holds one counter per length of stay.
    # Compute it separately from the distinct count, which would otherwise keep a buffer per patient.
    stay_stats = cube.agg(
        grain,
        count("*").alias("n_stays"),
        F.sum("nights").alias("total_nights"),
        median("nights").alias("median_nights"),
    )
    patient_counts = cube.agg(grain, count_distinct("idpat").alias("n_patients"))
    measures = ["n_stays", "n_patients", "total_nights", "median_nights"]
    return (
        stay_stats.unionByName(patient_counts, allowMissingColumns=True)
        .groupBy("grain", "start_year", "ward")
        .agg(*(F.max(measure).alias(measure) for measure in measures))
    )
