"""Summaries and alerts over numeric lab results."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    log10,
    sequence,
    size,
    sort_array,
    struct,
    unix_date,
    when,
)

from careloom.extracts.labs import (
    select_tests,
    select_orders,
    select_results,
    join_orders,
    with_unit_names,
)
from careloom.functions.dates import day_of, month_of
from careloom.functions.labs import (
    is_abnormal,
    is_finite,
    is_high,
    is_low,
    latest_result,
    parse_verbatim_number,
)
from careloom.functions.units import is_known_unit, metric_power
from careloom.operators import distributions
from careloom.operators.joins import lookup, bloom_prefilter, salted_lookup
from careloom.operators.sequences import with_window_columns
from careloom.scratch import materialize

_BIN_DAYS = 32


def filter_valid_results(lab_results: DataFrame) -> DataFrame:
    """Keep results that have a test ID, a timestamp and a finite value."""
    is_valid = isnotnull("test_id") & isnotnull("date_result") & is_finite("value")
    return select_results(lab_results).filter(is_valid)


def summarise_by_stay(
    lab_results: DataFrame, lab_demands: DataFrame, dict_lab_concepts: DataFrame
) -> DataFrame:
    """Compute first, last, min and max values and abnormal counts per stay, test and unit."""
    results = join_orders(
        filter_valid_results(lab_results).filter(isnotnull("unit_id")),
        lab_demands,
        "sej",
    )
    timestamped_value = struct("date_result", "value")
    return (
        lookup(results, select_tests(dict_lab_concepts), "test_id")
        .groupBy("sej", "test_id", "unit_id")
        .agg(
            count("*").alias("n_results"),
            F.min("date_result").alias("first_time"),
            F.min(timestamped_value)["value"].alias("first_result"),
            F.max(timestamped_value)["value"].alias("last_result"),
            F.min("value").alias("min_result"),
            F.max("value").alias("max_result"),
            count_if(is_abnormal()).alias("n_abnormal"),
        )
    )


def summarise_by_month(
    lab_results: DataFrame, dict_lab_concepts: DataFrame
) -> DataFrame:
    """Compute mean, stddev, exact median and out-of-range counts per test, unit and month."""
    group_cols = ["test_id", "unit_id", "result_month"]
    results = filter_valid_results(lab_results).filter(isnotnull("unit_id"))
    values = distributions.ranked_values(
        results.withColumn("result_month", month_of("date_result")), group_cols
    )
    return (
        lookup(values, select_tests(dict_lab_concepts), "test_id")
        .groupBy(*group_cols)
        .agg(
            distributions.size().alias("n_results"),
            distributions.mean().alias("mean_value"),
            distributions.sample_stddev().alias("stddev_value"),
            distributions.median().alias("median_value"),
            distributions.count_where(is_low()).alias("n_low"),
            distributions.count_where(is_high()).alias("n_high"),
        )
    )


def recover_missing_values(lab_results: DataFrame) -> DataFrame:
    """Return null-valued results with any operator and number parsed from ``verbatim``."""
    operator_sign, number = parse_verbatim_number("verbatim")
    return (
        select_results(lab_results)
        .filter(isnull("value"))
        .select("demand_id", "test_id", "date_result", "verbatim")
        .withColumns({"operator_sign": operator_sign, "recovered_value": number})
    )


def harmonise_values(
    lab_results: DataFrame,
    dict_lab_units: DataFrame,
    unit_usage: DataFrame,
    *,
    min_results: int
) -> DataFrame:
    """Convert finite results to each test's usual unit, with the ``factor`` and its evidence.

    The conversion factor is the power of ten that aligns a unit's median with the usual unit's;
    ``median_ratio`` is the ratio of the two. Conversion requires ``n_results >= min_results``.
    If the unit names differ only in metric prefixes, the factor must equal ``named_factor`` and
    align the medians within 25%. If neither name is a known unit, the tolerance is 10%. All other
    unit pairs are treated as incompatible. Without a factor, ``usual_value`` stays null so that a
    guess is not mistaken for a measurement.
    """
    is_usual, named_factor, ratio = map(
        col, ["is_usual", "named_factor", "median_ratio"]
    )
    usual_unit = F.max(when(is_usual, col("unit_name"))).over(
        Window.partitionBy("test_id")
    )
    inferred_factor = F.pow(10.0, -F.round(log10(ratio)))
    both_unknown = (
        named_factor.isNull()
        & ~is_known_unit("unit_name")
        & ~is_known_unit("usual_unit")
    )
    factor = (
        when(is_usual, 1.0)
        .when(col("n_results") < min_results, None)
        .when((ratio * named_factor).between(0.75, 1.25), named_factor)
        .when(
            both_unknown & (ratio * inferred_factor).between(0.9, 1.1), inferred_factor
        )
    )
    conversion_cols = [
        "usual_unit",
        "factor",
        "named_factor",
        "median_ratio",
        "n_results",
    ]
    factors = (
        unit_usage.withColumn("usual_unit", usual_unit)
        .withColumn(
            "named_factor", F.pow(10.0, metric_power("unit_name", "usual_unit"))
        )
        .withColumn("factor", factor)
        .select("test_id", "unit_name", *conversion_cols)
    )
    results = with_unit_names(lab_results, dict_lab_units)
    return lookup(results, materialize(factors), ["test_id", "unit_name"]).select(
        "demand_id",
        "test_id",
        "date_result",
        "value",
        "unit_name",
        (col("value") * col("factor")).alias("usual_value"),
        *conversion_cols,
    )


def detect_sharp_changes(
    lab_results: DataFrame, lab_demands: DataFrame, *, within: timedelta, factor: float
) -> DataFrame:
    """Find positive results that differ at least ``factor``-fold from the patient's previous one.

    Duplicates never count as a change, so results are deduplicated before sorting.
    """
    partition_cols = ["idpat", "test_id", "unit_id"]
    positive_results = filter_valid_results(lab_results).filter(
        isnotnull("unit_id") & (col("value") > 0)
    )
    patient_results = join_orders(positive_results, lab_demands, "idpat")
    with_previous = with_window_columns(
        patient_results.select(*partition_cols, "date_result", "value").distinct(),
        per=partition_cols,
        order=["date_result", "value"],
        previous={"previous_time": "date_result", "previous_value": "value"},
    )
    value = col("value")
    previous = col("previous_value")
    is_recent = col("date_result") - col("previous_time") <= lit(within)
    is_sharp_change = (value != previous) & (
        greatest(value, previous) >= least(value, previous) * factor
    )
    return with_previous.filter(is_recent & is_sharp_change).withColumn(
        "ratio", value / previous
    )


def get_admission_baselines(
    stays: DataFrame,
    lab_results: DataFrame,
    lab_demands: DataFrame,
    *,
    lookback_days: int
) -> DataFrame:
    """Return the patient's latest result per test in the ``lookback_days`` before each admission.

    This is an as-of join. Each (order, day) key is first matched to upcoming admissions, so results
    outside every lookback window can be filtered at scan time. Each remaining result applies to its
    matched admissions until a later result supersedes it.
    """
    admissions = stays.filter(isnotnull("start_date")).select(
        "idpat", "sej", "start_date"
    )
    admissions = materialize(admissions)
    join_keys = ["demand_id", "day"]
    results = filter_valid_results(lab_results).withColumn("day", day_of("date_result"))
    order_days = lookup(
        results.select(*join_keys).distinct(), select_orders(lab_demands), "demand_id"
    )
    matched_days = materialize(
        _join_upcoming_admissions(order_days, admissions, lookback_days)
    )
    candidates = (
        salted_lookup(
            bloom_prefilter(results, matched_days, join_keys), matched_days, join_keys
        )
        .groupBy("idpat", "test_id", "starts")
        .agg(latest_result().alias("result"))
    )

    day = day_of("result.date_result")
    next_result_day = lead(day).over(
        Window.partitionBy("idpat", "test_id").orderBy(day)
    )
    valid_starts = F.filter(
        "starts", lambda start: start <= coalesce("superseded", start)
    )
    baselines = candidates.withColumn("superseded", next_result_day).select(
        "idpat", "test_id", "result", explode(valid_starts).alias("start_date")
    )
    return lookup(baselines, admissions, ["idpat", "start_date"]).select(
        "idpat",
        "sej",
        "test_id",
        "result.*",
        datediff("start_date", day).alias("days_before"),
    )


def _join_upcoming_admissions(
    order_days: DataFrame, stays: DataFrame, lookback_days: int
) -> DataFrame:
    """Keep order days with admissions in the next ``lookback_days``, listing dates in ``starts``.

    Binning by date turns the range join into an equi-join. Deduplicating dates bounds array size.
    """
    start, day = col("start_date"), col("day")
    binned_starts = (
        stays.select(
            "idpat", start, _explode_date_bins(start - lookback_days, start - 1)
        )
        .groupBy("idpat", "block")
        .agg(sort_array(collect_set(start)).alias("starts"))
    )
    starts_in_range = F.filter(
        "starts", lambda x: x.between(day + 1, day + lookback_days)
    )
    return (
        lookup(
            order_days.withColumn("block", _date_bin(day)),
            binned_starts,
            ["idpat", "block"],
        )
        .select("demand_id", "day", "idpat", starts_in_range.alias("starts"))
        .filter(size("starts") > 0)
    )


def _date_bin(day: Column) -> Column:
    return floor(unix_date(day) / _BIN_DAYS)


def _explode_date_bins(first_day: Column, last_day: Column) -> Column:
    """Explode a date range into one row per bin that it overlaps."""
    return explode(sequence(_date_bin(first_day), _date_bin(last_day))).alias("block")
