"""Exact statistics for groups that are too large for a single task.

Spark's built-in exact median holds all distinct values of a group in one task's memory. This
module pre-aggregates to value counts and ranks them across the cluster, so the large input is
scanned once and each task processes only part of a group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, shiftright, sqrt, try_divide, when

from careloom.operators.sequences import with_window_columns


def ranked_values(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return one row per group and distinct ``value``, with its ``frequency`` and rank.

    The grouping columns and ``value`` must be non-null. Group the result by ``group_cols`` again
    to apply this module's aggregate functions.
    """
    value_counts = df.groupBy(*group_cols, "value").agg(count("*").alias("frequency"))
    return with_window_columns(
        value_counts,
        per=group_cols,
        order=["value"],
        running_sum={"last_rank": "frequency"},
        total={"group_size": "frequency", "group_sum": col("value") * col("frequency")},
    )


def size() -> Column:
    """Aggregate function: return the number of rows in the group."""
    return F.sum("frequency")


def count_where(condition: Column) -> Column:
    """Aggregate function: return the number of rows whose value satisfies ``condition``."""
    return F.sum(when(condition, col("frequency")).otherwise(0))


def mean() -> Column:
    """Aggregate function: return the mean."""
    return F.max("group_sum") / size()


def sample_stddev() -> Column:
    """Aggregate function: return the sample standard deviation, or null for a single row."""
    deviation = col("value") - col("group_sum") / col("group_size")
    sum_squares = F.sum(deviation * deviation * col("frequency"))
    # Use zero when all values are equal, so floating-point error in the mean adds no variance.
    return sqrt(
        try_divide(when(count("*") > 1, sum_squares).otherwise(0.0), size() - 1)
    )


def median() -> Column:
    """Aggregate function: return the median, averaging the two middle values for an even count."""
    lower = _value_at_rank(shiftright(col("group_size") + 1, 1))
    upper = _value_at_rank(shiftright("group_size", 1) + 1)
    return lower / 2 + upper / 2


def _value_at_rank(rank: Column) -> Column:
    return F.min(when(col("last_rank") >= rank, col("value")))
