"""Column expressions for correcting and truncating dates."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, pmod, trunc, when


def repair_interval(start_col: str, end_col: str) -> tuple[Column, Column]:
    """Return ``start_date`` and ``end_date``, swapping the inputs unless start <= end.

    If one date is null, the comparison is null and the dates are also swapped. This differs from
    ``least`` and ``greatest``, which would return the non-null date for both columns.
    """
    start, end = col(start_col), col(end_col)
    in_order = start <= end
    return (
        when(in_order, start).otherwise(end).alias("start_date"),
        when(in_order, end).otherwise(start).alias("end_date"),
    )


def day_of(timestamp_col: str) -> Column:
    """Return the date of a timezone-naive timestamp, regardless of the session time zone."""
    return col(timestamp_col).cast("date")


def month_of(timestamp_col: str) -> Column:
    """Truncate a timezone-naive timestamp to the first day of its month."""
    return trunc(day_of(timestamp_col), "month")


def floor_to_tens(value: Column) -> Column:
    """Round a year or age down to a multiple of ten."""
    return value - pmod(value, lit(10))
