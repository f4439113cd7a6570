"""Audits for source data defects that the loads silently repair or resolve."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    desc,
    first,
    greatest,
    isnotnull,
    least,
    lit,
    row_number,
    try_divide,
    when,
)

from careloom.extracts import labs
from careloom.extracts.patients import with_birth_date
from careloom.extracts.stays import STAY_KEY, date_bounds
from careloom.functions.dates import day_of
from careloom.operators import distributions
from careloom.operators.joins import lookup


def find_stay_date_defects(fragments: DataFrame) -> DataFrame:
    """Return stays with reversed or missing dates, or with days that no fragment covers."""
    start = col("start_date")
    end = col("end_date")
    is_complete = start.isNotNull() & end.isNotNull()
    # Pre-aggregate by start date so the number of distinct dates bounds each window partition.
    by_first_day = fragments.groupBy(
        *STAY_KEY, when(is_complete, start).alias("first_day")
    ).agg(
        *date_bounds(),
        count("*").alias("n_fragments"),
        count_if(col("rssdentree") > col("rssdsortie")).alias("n_reversed"),
        count_if(~is_complete).alias("n_undated"),
    )
    last_day = when(isnotnull("first_day"), end)
    stay_window = Window.partitionBy(*STAY_KEY).orderBy("first_day")
    covered_until = F.max(last_day).over(
        stay_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    newly_covered = datediff(
        last_day, greatest(date_sub("first_day", 1), covered_until)
    )

    count_columns = ["n_fragments", "n_reversed", "n_undated"]
    uncovered_days = when(start <= end, datediff(end, start) + 1 - col("covered"))
    return (
        by_first_day.withColumn("covered", greatest(newly_covered, lit(0)))
        .groupBy(*STAY_KEY)
        .agg(
            *date_bounds(),
            *(F.sum(name).alias(name) for name in [*count_columns, "covered"]),
        )
        .withColumn("uncovered_days", uncovered_days)
        .drop("covered")
        .filter(greatest("n_reversed", "n_undated", "uncovered_days") > 0)
    )


def find_demographic_conflicts(rss: DataFrame, rum: DataFrame) -> DataFrame:
    """Return patients with conflicting birth dates or sexes, or with a stay before their birth."""
    first_seen = F.min(least("rssdentree", "rssdsortie")).alias("first_seen")
    birth_dates = rss.groupBy("idpat", "ddn").agg(first_seen)
    demographics = birth_dates.unionByName(
        rum.select("idpat", "rumsexe").distinct(), allowMissingColumns=True
    )
    return (
        demographics.dropna(subset="idpat")
        .groupBy("idpat")
        .agg(
            count("ddn").alias("n_birth_dates"),
            count("rumsexe").alias("n_sexes"),
            F.min("ddn").alias("earliest_birth"),
            F.max("ddn").alias("latest_birth"),
            coalesce(F.min("ddn") > F.min("first_seen"), lit(False)).alias(
                "born_after_stay"
            ),
        )
        .filter((greatest("n_birth_dates", "n_sexes") > 1) | col("born_after_stay"))
    )


def find_misdated_results(
    stays: DataFrame, rss: DataFrame, lab_demands: DataFrame, lab_results: DataFrame
) -> DataFrame:
    """Return stays with lab results dated before admission, after discharge or before birth."""
    per_order = lab_results.groupBy(
        "demand_id", day_of("date_result").alias("day")
    ).count()
    per_day = (
        labs.with_stay_id(per_order, lab_demands)
        .groupBy("sej", "day")
        .agg(F.sum("count").alias("count"))
    )

    def count_results_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    day = col("day")
    return (
        lookup(with_birth_date(stays, rss), per_day, "sej")
        .groupBy(*STAY_KEY)
        .agg(
            F.sum("count").alias("n_results"),
            count_results_if(day < col("start_date")).alias("n_before_start"),
            count_results_if(day > col("end_date")).alias("n_after_end"),
            count_results_if(day < col("ddn")).alias("n_before_birth"),
        )
        .filter(greatest("n_before_start", "n_after_end", "n_before_birth") > 0)
    )


def summarise_unit_usage(
    lab_results: DataFrame, dict_lab_units: DataFrame
) -> DataFrame:
    """Summarise results by test and unit, comparing each unit with the test's most frequent one."""
    group_keys = ["test_id", "unit_name"]
    per_unit = (
        distributions.ranked_values(
            labs.with_unit_names(lab_results, dict_lab_units), group_keys
        )
        .groupBy(*group_keys)
        .agg(
            distributions.size().alias("n_results"),
            distributions.median().alias("median_value"),
        )
    )
    # These window partitions stay small: at most one row per unit in the dictionary.
    test_window = Window.partitionBy("test_id")
    frequency_window = test_window.orderBy(desc("n_results"), "unit_name")
    return per_unit.select(
        *group_keys,
        "n_results",
        (col("n_results") / F.sum("n_results").over(test_window)).alias("share"),
        "median_value",
        (row_number().over(frequency_window) == 1).alias("is_usual"),
        try_divide("median_value", first("median_value").over(frequency_window)).alias(
            "median_ratio"
        ),
        count("*").over(test_window).alias("n_units"),
    )
