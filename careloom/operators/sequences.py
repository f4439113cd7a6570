"""Row numbers, lags and sums that scale to groups of any size.

A window processes each group in a single task, or the whole table if it is unpartitioned. This
module instead sorts rows into evenly sized range partitions, so a large group spans many of them.
Each partition is processed independently, then corrected using aggregates from the others.

Spark resamples range boundaries on every evaluation, so the partitions are checkpointed before
anything is derived from them. This also keeps ids stable when an executor is lost.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    lag,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    when,
    zeroifnull,
)

from careloom.schemas import LONG, literal_table, schema_of
from careloom.scratch import COMPRESSION_OPTIONS, checkpoint, materialize

_PARTITION_ID = "_slice"
_ROW_INDEX = "_place"

# ``monotonically_increasing_id`` stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1

SortOrder = Sequence[Column | str]
Measures = Mapping[str, Column | str]


def number_rows(
    df: DataFrame, output_col: str, *, order: SortOrder = (), after: int = 0
) -> DataFrame:
    """Add consecutive row numbers as ``output_col``, starting at ``after + 1``.

    Column names in ``order`` sort ascending with nulls last, and the result keeps that order.
    Without ``order``, rows are numbered in place with no shuffle.
    """
    if not order:
        return _number_by_file(
            materialize(df, **COMPRESSION_OPTIONS), output_col, after
        )
    partitioned = _with_partition_positions(df, order)
    row_number = col(_ROW_INDEX) + (after + 1)
    if _has_multiple_partitions(partitioned):
        partitioned = partitioned.join(
            broadcast(_compute_partition_offsets(partitioned)), _PARTITION_ID
        )
        row_number += col("_rows_before")
    return partitioned.select(*df.columns, row_number.alias(output_col))


def with_window_columns(
    df: DataFrame,
    *,
    per: Sequence[str],
    order: SortOrder,
    previous: Measures | None = None,
    running_sum: Measures | None = None,
    total: Measures | None = None,
) -> DataFrame:
    """Add columns equivalent to window functions partitioned by ``per`` and sorted by ``order``.

    ``previous`` (lag), ``running_sum`` (cumulative sum) and ``total`` (group sum) each map output
    column names to input expressions. Summed values must not be null. Sum the constant 1 to get
    row numbers and group sizes.
    """
    lags = previous or {}
    sums = running_sum or {}
    totals = total or {}
    partitioned = _with_partition_positions(df, [*per, *order])
    local_window = Window.partitionBy(_PARTITION_ID, *per).orderBy(_ROW_INDEX)
    local_results = partitioned.withColumns(
        _build_window_columns(local_window, Window.currentRow, lags, sums, totals)
    )
    if not _has_multiple_partitions(partitioned):
        return local_results.drop(_PARTITION_ID, _ROW_INDEX)

    corrections = _cross_partition_corrections(partitioned, per, lags, sums, totals)
    is_first_row = col(f"own.{_ROW_INDEX}") == 0
    return _join_partition_summary(
        local_results, corrections, [_PARTITION_ID, *per], "left"
    ).select(
        *(f"own.{column}" for column in df.columns),
        *(
            when(is_first_row, col(f"other.{name}"))
            .otherwise(col(f"own.{name}"))
            .alias(name)
            for name in lags
        ),
        *(
            (col(f"own.{name}") + zeroifnull(f"other.{name}")).alias(name)
            for name in [*sums, *totals]
        ),
    )


def _number_by_file(staged: DataFrame, output_col: str, after: int) -> DataFrame:
    """Number rows using only Parquet metadata, treating each file as a partition."""
    position_cols = {
        _PARTITION_ID: col("_metadata.file_name"),
        _ROW_INDEX: col("_metadata.row_index"),
    }
    partitioned = staged.withColumns(position_cols)
    row_number = col("_rows_before") + col(_ROW_INDEX) + (after + 1)
    offsets = broadcast(_compute_partition_offsets(partitioned))
    return partitioned.join(offsets, _PARTITION_ID).select(
        *staged.columns, row_number.alias(output_col)
    )


def _with_partition_positions(df: DataFrame, order: SortOrder) -> DataFrame:
    """Sort the rows, add their partition id and 0-based index within it, and checkpoint."""
    sort_keys = [asc_nulls_last(key) if isinstance(key, str) else key for key in order]
    # Break ties by input partition id so that heavily duplicated rows can also span partitions.
    df = df.withColumn(_PARTITION_ID, spark_partition_id()).orderBy(
        *sort_keys, _PARTITION_ID
    )
    row_index = monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    return checkpoint(
        df.withColumns({_PARTITION_ID: spark_partition_id(), _ROW_INDEX: row_index})
    )


def _has_multiple_partitions(df: DataFrame) -> bool:
    return df.rdd.getNumPartitions() > 1


def _compute_partition_offsets(partitioned: DataFrame) -> DataFrame:
    row_counts = dict(sorted(partitioned.groupBy(_PARTITION_ID).count().collect()))
    offsets = zip(row_counts, accumulate(row_counts.values(), initial=0), strict=False)
    schema = schema_of(
        _slice=partitioned.schema[_PARTITION_ID].dataType, _rows_before=LONG
    )
    return literal_table(partitioned.sparkSession, offsets, schema)


def _build_window_columns(
    window: WindowSpec, frame_end: int, lags: Measures, sums: Measures, totals: Measures
) -> dict[str, Column]:
    running_window = window.rowsBetween(Window.unboundedPreceding, frame_end)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return {
        **{name: lag(value).over(window) for name, value in lags.items()},
        **{name: F.sum(value).over(running_window) for name, value in sums.items()},
        **{name: F.sum(value).over(full_window) for name, value in totals.items()},
    }


def _cross_partition_corrections(
    partitioned: DataFrame,
    per: Sequence[str],
    lags: Measures,
    sums: Measures,
    totals: Measures,
) -> DataFrame:
    """Compute corrections for groups that span partitions, at most two rows per partition.

    A group can span partitions only if it holds the first row of one, so all others are skipped.
    """
    boundary_groups = partitioned.filter(col(_ROW_INDEX) == 0).select(*per)
    partial_aggs = (
        _join_partition_summary(partitioned, boundary_groups, per, "left_semi")
        .groupBy(_PARTITION_ID, *per)
        .agg(
            *(max_by(value, _ROW_INDEX).alias(name) for name, value in lags.items()),
            *(F.sum(value).alias(name) for name, value in {**sums, **totals}.items()),
        )
    )
    group_window = Window.partitionBy(*per).orderBy(_PARTITION_ID)
    partial_measures = (
        {name: name for name in measures} for measures in (lags, sums, totals)
    )
    window_cols = _build_window_columns(group_window, -1, *partial_measures)
    return partial_aggs.withColumns(
        window_cols | {name: window_cols[name] - col(name) for name in totals}
    )


def _join_partition_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Broadcast join (null-safe) to a summary whose size is bounded by the partition count."""
    condition = reduce(
        and_, (col(f"own.{key}").eqNullSafe(col(f"other.{key}")) for key in keys)
    )
    return df.alias("own").join(broadcast(summary.alias("other")), condition, how)
