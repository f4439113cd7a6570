"""Picking one row per group with an aggregate.

An aggregate reduces each input partition before the shuffle, so unlike a ranking window it
costs the same however the rows are spread over the groups.
"""

from pyspark.sql import Column
from pyspark.sql.functions import isnull, min_by, struct


def first_by(value: Column | str, *keys: Column | str) -> Column:
    """Aggregate: ``value`` from the row that sorts first by ``keys``, with nulls last."""
    parts = [part for key in keys for part in (isnull(key), key)]
    return min_by(value, struct(*parts))
