"""Ward analytics: occupancy, transfers, and attribution of lab results to wards."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    datediff,
    explode,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    sequence,
    stack,
    struct,
    unix_date,
    when,
)

from careloom.extracts import labs
from careloom.functions.dates import day_of
from careloom.operators.intervals import merge_intervals
from careloom.operators.joins import lookup, salted_lookup
from careloom.operators.sequences import with_window_columns
from careloom.scratch import materialize


def get_ward_segments(rum: DataFrame) -> DataFrame:
    """Return each segment's ``sej``, ``ward``, ``start_date`` and ``end_date`` if none is null."""
    has_dates = isnotnull("rumdentree") & isnotnull("rumdsortie")
    return rum.filter(isnotnull("sej") & isnotnull("um") & has_dates).select(
        "sej",
        col("um").alias("ward"),
        least("rumdentree", "rumdsortie").alias("start_date"),
        greatest("rumdentree", "rumdsortie").alias("end_date"),
    )


def compute_midnight_census(segments: DataFrame) -> DataFrame:
    """Count the stays in each ward at the end of each day, and the new arrivals among them.

    Occupancy is a running sum of arrivals and departures. It is expanded to daily rows per ward
    only in the last step, so the cost does not grow with the length of the stays.
    """
    overnight = segments.filter(col("start_date") < col("end_date"))
    intervals = merge_intervals(overnight, ["ward", "sej"], max_gap_days=0)
    events = stack(lit(2), "start_date", lit(1), "end_date", lit(-1))
    daily_changes = (
        intervals.select("ward", events.alias("day", "step"))
        .groupBy("ward", "day")
        .agg(F.sum("step").alias("change"), count_if(col("step") > 0).alias("arrivals"))
    )
    window = Window.partitionBy("ward").orderBy("day")
    occupancy = daily_changes.withColumns(
        {
            "n_stays": F.sum("change").over(window),
            "next_change": lead("day").over(window),
        }
    )
    arrivals = when(col("census_date") == col("day"), col("arrivals")).otherwise(0)
    return (
        occupancy.filter(col("n_stays") > 0)
        .withColumn("census_date", explode(sequence("day", date_sub("next_change", 1))))
        .select("ward", "census_date", "n_stays", arrivals.alias("n_arrivals"))
    )


def compute_transfer_flows(segments: DataFrame) -> DataFrame:
    """Aggregate within-stay transfers by ward pair, with the mean nights before transfer."""
    with_nights = segments.distinct().withColumn(
        "nights", datediff("end_date", "start_date")
    )
    transfers = with_window_columns(
        with_nights.withColumnRenamed("ward", "to_ward"),
        per=["sej"],
        order=["start_date", "end_date", "to_ward"],
        previous={"from_ward": "to_ward", "nights_before": "nights"},
    ).filter(col("from_ward") != col("to_ward"))
    flows = transfers.groupBy("from_ward", "to_ward").agg(
        count("*").alias("n_transfers"),
        count_distinct("sej").alias("n_stays"),
        avg("nights_before").alias("mean_nights_before"),
    )
    total_outgoing = F.sum("n_transfers").over(Window.partitionBy("from_ward"))
    return flows.select(
        "from_ward",
        "to_ward",
        "n_transfers",
        "n_stays",
        (col("n_transfers") / total_outgoing).alias("share"),
        "mean_nights_before",
    )


def assign_results_to_wards(
    lab_results: DataFrame, lab_demands: DataFrame, segments: DataFrame
) -> DataFrame:
    """Assign each result to its stay's ward on that day, using the new ward on transfer days.

    The ward is precomputed per stay and day. This turns a range join into an equi-join, which
    avoids both duplicating results and comparing each one with every segment of a long stay.
    """
    # Clip segments to the stay's first and last result dates, so an open-ended segment (ending
    # in the year 9999) costs no more to explode than any other.
    start = greatest("start_date", "first_result")
    end = least("end_date", "last_result")
    periods = labs.get_result_periods(lab_results, lab_demands).filter(
        isnotnull("first_result")
    )
    precedence = struct(-unix_date("start_date"), -unix_date("end_date"), "ward")
    ward_days = materialize(
        lookup(segments.distinct(), periods, "sej")
        .filter(start <= end)
        .withColumn("day", explode(sequence(start, end)))
        .groupBy("sej", "day")
        .agg(F.min(precedence)["ward"].alias("ward"))
    )
    results = labs.select_results(lab_results).withColumn("day", day_of("date_result"))
    with_orders = salted_lookup(results, labs.select_orders(lab_demands), "demand_id")
    sample = labs.sample_results_with_orders(results, lab_demands)
    return salted_lookup(
        with_orders, ward_days, ["sej", "day"], "left", sample=sample
    ).select("demand_id", "test_id", "date_result", "sej", "ward")
