"""Resample sources to target mixture weights using only DataFrame functions.

Word counts are summed per source to derive a target size and a sampling rate. Each document is
emitted ``floor(rate)`` times, plus once more with probability equal to the rate's fractional part.
The random draw is a hash of the document id, so reruns and task retries are deterministic.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count_if,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from careloom.llm.corpus import text_or_empty, unique_column_name
from careloom.operators.joins import salted_lookup
from careloom.scratch import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``source`` and word count ``size`` (0 for a null text)."""
    size = regexp_count(text_or_empty(), lit(_WORD_PATTERN)).cast("long").alias("size")
    return materialize(docs.select("doc_id", col("source").cast("string"), size))


def compute_source_sizes(doc_sizes: DataFrame) -> DataFrame:
    """Sum word counts per ``source`` as ``source_size``. Null is treated as a separate source."""
    return materialize(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )


def assign_weights_round_robin(
    sources: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Add ``weight`` by cycling through ``weights``, with sources in code point order, nulls last.

    Ranks are computed within sorted partitions, so this scales to any number of sources.
    """
    order = asc_nulls_last("source")
    partitioned = materialize(
        sources.orderBy(order).withColumn("slice", spark_partition_id())
    )
    offset = F.sum("count").over(Window.partitionBy(lit(0)).orderBy("slice")) - col(
        "count"
    )
    partition_offsets = (
        partitioned.groupBy("slice").count().select("slice", offset.alias("earlier"))
    )
    rank = (
        col("earlier")
        + row_number().over(Window.partitionBy("slice").orderBy(order))
        - 1
    )
    weight = get(lit([float(w) for w in weights]), (rank % len(weights)).cast("int"))
    with_offsets = partitioned.join(broadcast(partition_offsets), "slice")
    return with_offsets.select(*sources.columns, weight.alias("weight"))


def compute_sampling_rates(
    sources: DataFrame, *, budget_share: float = 1.0, max_repeats: float = 3.0
) -> DataFrame:
    """Compute each source's ``target`` word count and ``rate`` from ``source_size`` and ``weight``.

    A budget of ``budget_share`` times the total word count is allocated by weight. Each target is
    capped at ``max_repeats`` times its source's size, and the excess is redistributed until no
    target exceeds its cap. Sources with no words, or a null or non-positive weight, get target 0.
    """
    sources = materialize(sources.withColumn("weight", greatest("weight", lit(0.0))))
    size = col("source_size")
    weight = col("weight")
    cap = size * float(max_repeats)
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = cap <= weight * words_per_weight
        n_capped, remaining_budget, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(size) * float(budget_share)
            - F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            break
        words_per_weight = remaining_budget / uncapped_weight
        prev_n_capped = n_capped
    target = least(cap, weight * words_per_weight)
    rate = zeroifnull(try_divide(target, size))
    return sources.select("source", size, target.alias("target"), rate.alias("rate"))


def plan_copies(doc_sizes: DataFrame, rates: DataFrame, *, seed: int = 0) -> DataFrame:
    """Add source statistics and the ``copies`` count to the :func:`compute_document_sizes` output."""
    planned, plan_col = _with_sampling_plan(doc_sizes, rates, seed)
    return planned.select(*doc_sizes.columns, f"{plan_col}.*")


def mix_sources(docs: DataFrame, rates: DataFrame, *, seed: int = 0) -> DataFrame:
    """Resample each row at its source's rate, adding a zero-based ``copy`` index.

    An existing ``copy`` column is replaced; all other columns pass through. Rows whose source has
    no rate are dropped. Rows with the same id, including null, get the same random draw. Empty
    input produces empty output. Texts are shuffled only if there are too many sources to broadcast.
    """
    planned, plan_col = _with_sampling_plan(docs.drop("copy"), rates, seed)
    copies = col(plan_col)["copies"]
    sampled = planned.filter(copies > 0)
    return sampled.withColumn("copy", explode(sequence(lit(0), copies - 1))).drop(
        plan_col
    )


def _with_sampling_plan(
    df: DataFrame, rates: DataFrame, seed: int
) -> tuple[DataFrame, str]:
    """Add a struct of source statistics and copy count; return the result and that column's name."""
    join_key = unique_column_name(df, "source_key")
    plan_col = unique_column_name(df, "plan")
    source = struct(col("source").cast("string").alias("source"))
    source_stats = rates.select(
        source.alias(join_key), struct("source_size", "target", "rate").alias(plan_col)
    )
    joined = salted_lookup(
        df.withColumn(join_key, source), source_stats, join_key
    ).drop(join_key)
    rate = col(plan_col)["rate"]
    copies = floor(rate) + (_seeded_uniform(seed) < rate - floor(rate)).cast("long")
    return (
        joined.withColumn(
            plan_col, col(plan_col).withField("copies", copies.cast("int"))
        ),
        plan_col,
    )


def _seeded_uniform(seed: int) -> Column:
    """Return a uniform value in [0, 1) that depends only on ``seed`` and ``doc_id``."""
    bits = xxhash64(lit(seed), col("doc_id").cast("long"))
    return shiftrightunsigned(bits, 11) / float(1 << 53)
