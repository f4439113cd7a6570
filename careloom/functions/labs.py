"""Column expressions for lab results (``value``, ``verbatim``) and their reference ranges."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    max_by,
    regexp_extract,
    struct,
    translate,
    when,
)

# Matches a full result string: an optional comparator, then a number with a decimal comma or point.
_VERBATIM_NUMBER_PATTERN = r"\A *+(<=|>=|<|>|=)? *+(-?[0-9]++(?:[.,][0-9]++)?) *+\z"


def is_finite(col_name: str) -> Column:
    """Return false for infinities and NaN (which Spark sorts above infinity), and null for null."""
    return F.abs(col_name) < float("inf")


def is_low() -> Column:
    """Check whether ``value`` is below ``norm_lower`` and both are finite."""
    return (
        is_finite("value")
        & is_finite("norm_lower")
        & (col("value") < col("norm_lower"))
    )


def is_high() -> Column:
    """Check whether ``value`` is above ``norm_upper`` and both are finite."""
    return (
        is_finite("value")
        & is_finite("norm_upper")
        & (col("value") > col("norm_upper"))
    )


def is_abnormal() -> Column:
    """Check whether ``value`` is outside the reference range. Boundary values are normal."""
    return is_low() | is_high()


def latest_result() -> Column:
    """Aggregate to the ``date_result``, ``value`` and ``unit_id`` of the most recent result.

    Ties are broken by highest value, then by smallest unit id, with nulls last.
    """
    # Bitwise NOT reverses the sort order of the ids and, unlike negation, cannot overflow.
    sort_key = struct("date_result", "value", bitwise_not("unit_id").alias("unit_rank"))
    return max_by(struct("date_result", "value", "unit_id"), sort_key)


def parse_verbatim_number(text_col: str) -> tuple[Column, Column]:
    """Parse text such as ``<0,5`` into a comparator and a number, both null if parsing fails."""
    comparator = regexp_extract(text_col, _VERBATIM_NUMBER_PATTERN, 1)
    number_str = regexp_extract(text_col, _VERBATIM_NUMBER_PATTERN, 2)
    is_numeric = number_str != ""
    return (
        when(is_numeric, when(comparator == "", "=").otherwise(comparator)),
        when(is_numeric, translate(number_str, ",", ".").cast("double")),
    )
