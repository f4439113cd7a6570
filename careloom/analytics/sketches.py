"""Approximate aggregations using mergeable, bounded-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    least,
    lit,
    percentile_approx,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    when,
    xxhash64,
)

from careloom.extracts.labs import select_tests, select_results, join_orders
from careloom.functions.dates import month_of
from careloom.functions.labs import is_finite
from careloom.operators.sequences import number_rows
from careloom.session import get_shuffle_partitions

# Relative error is about 0.8% with 2^14 HyperLogLog registers and 1.1% with 2^13 theta entries.
_HLL_PRECISION = 14
_THETA_PRECISION = 13

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5_000

_WARDS_PER_TILE = 16


def build_monthly_patient_sketches(
    lab_results: DataFrame, lab_demands: DataFrame
) -> DataFrame:
    """Compute exact ``n_results`` and an HLL sketch of distinct ``patients`` per test and month."""
    results = select_results(lab_results).filter(
        isnotnull("test_id") & isnotnull("date_result")
    )
    # Hash the IDs first because the sketch ignores empty strings.
    patient_sketch = hll_sketch_agg(xxhash64("idpat"), _HLL_PRECISION)
    return (
        join_orders(results, lab_demands, "idpat")
        .groupBy("test_id", month_of("date_result").alias("result_month"))
        .agg(count("*").alias("n_results"), patient_sketch.alias("patients"))
    )


def roll_up_patient_sketches(sketches: DataFrame) -> DataFrame:
    """Roll up result counts and patient estimates per test and month, per test, and overall."""
    grain = (
        when(grouping("test_id") == 1, "all")
        .when(grouping("result_month") == 1, "test")
        .otherwise("test_month")
    )
    totals = sketches.rollup("test_id", "result_month").agg(
        grain.alias("grain"),
        F.sum("n_results").alias("n_results"),
        hll_sketch_estimate(hll_union_agg("patients")).alias("approx_patients"),
    )
    return totals.select(
        "grain", "test_id", "result_month", "n_results", "approx_patients"
    )


def estimate_reference_ranges(
    lab_results: DataFrame, dict_lab_concepts: DataFrame
) -> DataFrame:
    """Estimate the median and central 95% range per test and unit, alongside the normal range."""
    quantiles = {"p025": 0.025, "p500": 0.5, "p975": 0.975}
    estimates = (
        select_results(lab_results)
        .filter(isnotnull("unit_id") & is_finite("value"))
        .groupBy("test_id", "unit_id")
        .agg(
            count("*").alias("n_results"),
            percentile_approx("value", [*quantiles.values()], _QUANTILE_ACCURACY).alias(
                "found"
            ),
        )
    )
    return estimates.join(select_tests(dict_lab_concepts), "test_id").select(
        "test_id",
        "unit_id",
        "n_results",
        "norm_lower",
        "norm_upper",
        *(col("found")[index].alias(name) for index, name in enumerate(quantiles)),
    )


def estimate_ward_overlaps(rum: DataFrame) -> DataFrame:
    """Estimate the size of the patient union and intersection for each pair of wards.

    Segments are aggregated to one sketch per ward, so the self-join pairs wards, not patients.
    The triangular pair matrix is split into tiles, which an equi-join distributes over the cluster.
    """
    sketches = (
        rum.filter(isnotnull("idpat") & isnotnull("um"))
        .groupBy("um")
        .agg(theta_sketch_agg(xxhash64("idpat"), _THETA_PRECISION).alias("patients"))
    )
    wards = number_rows(sketches, "number", order=["um"])
    band = floor(col("number") / _WARDS_PER_TILE)
    last_band = lit(wards.count() // _WARDS_PER_TILE)
    left = wards.select("um", "patients", band, explode(sequence(band, last_band)))
    right = wards.select("um", "patients", explode(sequence(lit(0), band)), band)
    # Tiles are small but compute-heavy, so set the partition count to prevent AQE coalescing.
    tile_keys = ["band_a", "band_b"]
    pairs = (
        left.toDF("ward_a", "a", *tile_keys)
        .repartition(get_shuffle_partitions(rum.sparkSession), *tile_keys)
        .join(right.toDF("ward_b", "b", *tile_keys).hint("shuffle_hash"), tile_keys)
    )
    n_union = theta_sketch_estimate(theta_union("a", "b", _THETA_PRECISION))
    n_intersection = theta_sketch_estimate(theta_intersection("a", "b"))
    return (
        pairs.filter(col("ward_a") < col("ward_b"))
        .select(
            "ward_a",
            "ward_b",
            n_union.alias("approx_either"),
            n_intersection.alias("approx_both"),
        )
        .withColumn("approx_both", least("approx_both", "approx_either"))
    )
