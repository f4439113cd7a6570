"""Streaming lab monitoring tables. See ``runner.start`` for ``interval``.

Each micro-batch is joined with the orders and lookup tables currently in the source directory.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    current_timestamp,
    flatten,
    isnotnull,
    lit,
    nanvl,
    sha2,
    size,
    sort_array,
    unhex,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from careloom.analytics.labs import filter_valid_results
from careloom.extracts.labs import (
    select_tests,
    select_orders,
    select_results,
    join_orders,
)
from careloom.functions.dates import day_of
from careloom.functions.labs import is_abnormal, latest_result
from careloom.operators.intervals import assign_span_numbers
from careloom.operators.joins import lookup
from careloom.sources.hospital import HospitalSource
from careloom.sources.keyed_table import KeyedTable
from careloom.sources.warehouse import Warehouse
from careloom.streaming import runner

DAILY_COUNTS = KeyedTable("lab_daily_counts", ["result_date", "test_id"])
LATEST_VALUES = KeyedTable("latest_lab_values", ["idpat", "test_id"])
ABNORMAL_EPISODES = KeyedTable("abnormal_episodes", ["idpat"])
ORDER_STATUS = KeyedTable("lab_order_status", ["demand_id"])


def count_daily_results(
    lab_results: DataFrame,
    source: HospitalSource,
    warehouse: Warehouse,
    *,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``lab_daily_counts``: total and abnormal result counts per day and test.

    Results are deduplicated however late a duplicate arrives. The state stores the first and last
    batch in which each result appeared. Unlike ``dropDuplicates``, this uses partial aggregation,
    so heavily duplicated rows are combined map-side instead of being shuffled to one task. The
    verbatim text is hashed to keep state keys small and fixed in size.
    """
    results = select_results(lab_results).filter(isnotnull("date_result"))
    # State keys are compared as bytes, so normalise -0.0 and NaN to one representation each.
    normalised_value = nanvl(col("value") + 0.0, lit(float("nan")))
    digest = unhex(sha2("verbatim", 256))
    # In a stream, current_timestamp() is the batch timestamp, which is stable across replays.
    new_results = (
        results.withColumns({"value": normalised_value, "verbatim": digest})
        .withColumn("batch", current_timestamp())
        .groupBy(*results.columns)
        .agg((F.min("batch") == F.max("batch")).alias("is_new"))
        .filter("is_new")
    )

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        return (
            lookup(
                batch, select_tests(source.reopened()["dict_lab_concepts"]), "test_id"
            )
            .groupBy(day_of("date_result").alias("result_date"), "test_id")
            .agg(
                count("*").alias("n_results"),
                count_if(is_abnormal()).alias("n_abnormal"),
            )
        )

    def merge_counts(partial_counts: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("n_results", "n_abnormal"))
        return partial_counts.groupBy(*DAILY_COUNTS.key).agg(*sums)

    return runner.start_upsert_stream(
        DAILY_COUNTS, new_results, warehouse, aggregate_batch, merge_counts, interval
    )


def track_latest_values(
    lab_results: DataFrame,
    source: HospitalSource,
    warehouse: Warehouse,
    *,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``latest_lab_values``: the most recent value per patient and test.

    Results are ordered by event time, so a late-arriving older result never overwrites a newer one.
    """

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        return select_latest(
            join_orders(
                filter_valid_results(batch), source.reopened()["lab_demands"], "idpat"
            )
        )

    def select_latest(results: DataFrame) -> DataFrame:
        latest = results.groupBy(*LATEST_VALUES.key).agg(latest_result().alias("best"))
        return latest.select(*LATEST_VALUES.key, "best.*")

    return runner.start_upsert_stream(
        LATEST_VALUES, lab_results, warehouse, aggregate_batch, select_latest, interval
    )


def track_abnormal_episodes(
    lab_results: DataFrame,
    source: HospitalSource,
    warehouse: Warehouse,
    *,
    quiet_days: int = 2,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``abnormal_episodes``: abnormal results sessionised with a ``quiet_days`` gap.

    A late result can merge two stored episodes, which Spark's session windows support only within
    the watermark. Instead, each batch is merged with its patients' stored episodes, and the result
    replaces all episodes for those patients.
    """
    if quiet_days < 1:
        raise ValueError(
            "quiet_days must be at least 1, as a day's results are merged at once"
        )

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        current_source = source.reopened()
        enriched = lookup(
            filter_valid_results(batch),
            select_tests(current_source["dict_lab_concepts"]),
            "test_id",
        )
        return (
            join_orders(
                enriched.filter(is_abnormal()), current_source["lab_demands"], "idpat"
            )
            .groupBy("idpat", day_of("date_result").alias("day"))
            .agg(
                F.min("date_result").alias("first_time"),
                F.max("date_result").alias("last_time"),
                count("*").alias("n_results"),
                collect_set("test_id").alias("test_ids"),
            )
            .drop("day")
        )

    merge = partial(_merge_episodes, quiet=timedelta(quiet_days))
    return runner.start_upsert_stream(
        ABNORMAL_EPISODES, lab_results, warehouse, aggregate_batch, merge, interval
    )


def match_orders_with_results(
    lab_demands: DataFrame,
    lab_results: DataFrame,
    warehouse: Warehouse,
    *,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``lab_order_status``: answered orders, waiting orders and results with no order.

    Either side may arrive first, with unbounded delay. A stream-stream join would keep every
    result in state; aggregating the union keeps only one row per order.
    """
    results = lab_results.select(
        "demand_id", "date_result", lit(False).alias("is_order")
    )
    orders = select_orders(lab_demands).withColumn("is_order", lit(True))
    n_results = count_if(~col("is_order"))
    status = (
        when(~bool_or("is_order"), "no_order")
        .when(n_results > 0, "answered")
        .otherwise("waiting")
    )
    order_status = (
        orders.unionByName(results, allowMissingColumns=True)
        .filter(isnotnull("demand_id"))
        .groupBy("demand_id")
        .agg(
            status.alias("status"),
            F.max("idpat").alias("idpat"),
            F.max("sej").alias("sej"),
            n_results.alias("n_results"),
            F.min("date_result").alias("first_time"),
            F.max("date_result").alias("last_time"),
        )
    )
    return runner.start(
        ORDER_STATUS.name, order_status, warehouse, ORDER_STATUS.upsert, interval
    )


def _merge_episodes(pieces: DataFrame, quiet: timedelta) -> DataFrame:
    """Merge daily aggregates and stored episodes; at most two start per patient and day."""
    test_ids = array_distinct(flatten(collect_list("test_ids")))
    return (
        assign_span_numbers(pieces, ["idpat"], "first_time", "last_time", quiet)
        .groupBy("idpat", "span_number")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("n_results").alias("n_results"),
            size(test_ids).cast("long").alias("n_tests"),
            sort_array(test_ids).alias("test_ids"),
        )
        .drop("span_number")
    )
