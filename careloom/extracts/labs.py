"""Join lab results to their orders and to the test and unit lookup tables.

``lab_results`` is by far the largest table and is skewed: the standing order for control samples
accounts for a large share of its rows. Every join of results to orders is therefore salted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull

from careloom.functions.dates import day_of
from careloom.functions.labs import is_finite
from careloom.operators.joins import lookup, salted_lookup, sample_for_skew


def select_results(lab_results: DataFrame) -> DataFrame:
    """Rename the results' ``concept_id`` to ``test_id`` to avoid confusion with OMOP concepts."""
    return lab_results.withColumnRenamed("concept_id", "test_id")


def select_orders(lab_demands: DataFrame) -> DataFrame:
    """Return the ``demand_id``, ``idpat`` and ``sej`` of each order."""
    return lab_demands.withColumnRenamed("id", "demand_id")


def select_tests(dict_lab_concepts: DataFrame) -> DataFrame:
    """Return the ``test_id``, ``test_name``, ``norm_lower`` and ``norm_upper`` of each test."""
    return dict_lab_concepts.withColumnsRenamed(
        {"id": "test_id", "concept_name": "test_name"}
    )


def select_units(dict_lab_units: DataFrame) -> DataFrame:
    """Return the ``unit_id`` and ``unit_name`` of each unit."""
    return dict_lab_units.withColumnRenamed("id", "unit_id")


def join_orders(results: DataFrame, lab_demands: DataFrame, column: str) -> DataFrame:
    """Add the order's ``idpat`` or ``sej``, keeping only the results whose order has one."""
    return salted_lookup(results, _get_order_lookup(column, lab_demands), "demand_id")


def sample_results_with_orders(results: DataFrame, lab_demands: DataFrame) -> DataFrame:
    """Join a sample of the results to their orders, to detect hot keys in a downstream join."""
    return lookup(sample_for_skew(results), select_orders(lab_demands), "demand_id")


def with_stay_id(order_summaries: DataFrame, lab_demands: DataFrame) -> DataFrame:
    """Add ``sej`` to results that are pre-aggregated by order and so have no hot keys."""
    return order_summaries.join(_get_order_lookup("sej", lab_demands), "demand_id")


def get_result_periods(lab_results: DataFrame, lab_demands: DataFrame) -> DataFrame:
    """Return the ``first_result`` and ``last_result`` dates for each ``sej``."""
    result_date = day_of("date_result")
    order_periods = lab_results.groupBy("demand_id").agg(
        F.min(result_date).alias("first_result"),
        F.max(result_date).alias("last_result"),
    )
    return (
        with_stay_id(order_periods, lab_demands)
        .groupBy("sej")
        .agg(
            F.min("first_result").alias("first_result"),
            F.max("last_result").alias("last_result"),
        )
    )


def with_unit_names(lab_results: DataFrame, dict_lab_units: DataFrame) -> DataFrame:
    """Add ``unit_name``, keeping only results with a test id, a finite value and a named unit."""
    results = select_results(lab_results).filter(
        isnotnull("test_id") & is_finite("value")
    )
    return lookup(
        results, select_units(dict_lab_units).filter(isnotnull("unit_name")), "unit_id"
    )


def enrich_results(
    results: DataFrame, orders: DataFrame, tests: DataFrame, units: DataFrame
) -> DataFrame:
    """Inner-join results to their order, test and unit.

    Orders are joined first, so that the rows are still narrow when they are shuffled.
    """
    with_orders = salted_lookup(results, orders, "demand_id")
    return lookup(lookup(with_orders, tests, "test_id"), units, "unit_id")


def _get_order_lookup(column: str, lab_demands: DataFrame) -> DataFrame:
    return (
        select_orders(lab_demands).filter(isnotnull(column)).select("demand_id", column)
    )
