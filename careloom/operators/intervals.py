"""Merge overlapping or nearby intervals."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, when


def merge_intervals(
    intervals: DataFrame,
    per: Sequence[str],
    *,
    max_gap_days: int,
    label: str | None = None
) -> DataFrame:
    """Merge each group's intervals (``start_date`` to ``end_date``) into spans.

    An interval begins a new span if it starts more than ``max_gap_days`` after the latest end
    of all earlier intervals. Returns ``per``, ``span_number``, ``start_date``, ``end_date`` and
    ``n_intervals``, plus the minimum ``label`` among the intervals that begin the span.
    """
    by_start = intervals.groupBy(*per, "start_date").agg(
        F.max("end_date").alias("end_date"),
        count("*").alias("n_intervals"),
        *([F.min(label).alias(label)] if label else []),
    )
    numbered = assign_span_numbers(
        by_start, per, "start_date", "end_date", timedelta(max_gap_days)
    )
    return numbered.groupBy(*per, "span_number").agg(
        F.min("start_date").alias("start_date"),
        F.max("end_date").alias("end_date"),
        F.sum("n_intervals").alias("n_intervals"),
        *([min_by(label, "start_date").alias(label)] if label else []),
    )


def assign_span_numbers(
    intervals: DataFrame,
    per: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: timedelta,
) -> DataFrame:
    """Add a 1-based ``span_number`` shared by consecutive intervals at most ``max_gap`` apart.

    Each group is one window partition. Pre-aggregate to one or two rows per group and start
    date, so that partition size is bounded by the date range rather than the input row count.
    """
    window = Window.partitionBy(*per).orderBy(start_col, end_col)
    prev_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = col(start_col).cast("timestamp_ntz") - prev_max_end.cast("timestamp_ntz")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        intervals.withColumn("_opens", when(gap <= lit(max_gap), 0).otherwise(1))
        .withColumn("span_number", F.sum("_opens").over(running_window).cast("int"))
        .drop("_opens")
    )
