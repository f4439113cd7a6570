"""Joins and set differences for tables skewed by hot keys or heavily duplicated rows."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bit_or,
    broadcast,
    call_function,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from careloom.scratch import materialize
from careloom.session import get_shuffle_partitions

_SALT_COLUMN = "_route"

# Keys with at least this fraction of the sampled rows are salted, so at most 100 keys qualify.
_HOT_KEY_FRACTION = 0.01
_SAMPLE_FRACTION = 0.01

# The Bloom filter allocates one 64-bit word for this many keys, up to its maximum size.
_KEYS_PER_WORD = 4
_MAX_WORDS = 1 << 20


def lookup(
    rows: DataFrame, parents: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an equi-join that stays eligible for adaptive query execution (AQE) skew handling.

    Spark splits a skewed partition only if both sides were shuffled specifically for this join
    and no downstream step relies on its partitioning. A plain join therefore silently loses
    skew handling when ``parents`` is aggregated on the join key or when such an aggregation
    follows. Joining on both the key and its hash returns the same rows, with a partitioning
    that no other step shares.
    """
    keys = _validate_join_keys(rows, parents, on)
    if _will_be_broadcast(parents):
        return rows.join(parents, keys, how)
    key_hash = xxhash64(*keys)
    return _salted_join(rows, key_hash, parents, key_hash, keys, how)


def salted_lookup(
    rows: DataFrame,
    parents: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Perform a :func:`lookup` that salts hot keys, regardless of Spark's skew thresholds.

    Rows with a hot key, including null, are salted by input partition id, which is stable across
    task retries. Only the ``parents`` rows with hot keys are replicated.

    Sampling ``rows`` to detect hot keys evaluates it an extra time. If it is not read directly
    from storage, pass a ``sample`` taken before the expensive transformations.
    """
    keys = _validate_join_keys(rows, parents, on)
    if _will_be_broadcast(parents):
        return rows.join(parents, keys, how)
    key_hash = xxhash64(*keys)
    sampled_keys = (sample_for_skew(rows) if sample is None else sample).select(
        key_hash.alias("key")
    )
    is_hot = key_hash.isin(
        sampled_keys.freqItems(["key"], _HOT_KEY_FRACTION).first()[0]
    )
    n_salts = get_shuffle_partitions(rows.sparkSession)
    salt = when(is_hot, spark_partition_id() % n_salts).otherwise(0)
    all_salts = explode(sequence(lit(0), when(is_hot, n_salts - 1).otherwise(0)))
    return _salted_join(rows, salt, parents, all_salts, keys, how)


def broadcast_if_small(rows: DataFrame, *, or_bytes: int = -1) -> DataFrame:
    """Add a broadcast hint if the size estimate is within the session threshold or ``or_bytes``."""
    return (
        broadcast(rows)
        if _will_be_broadcast(rows) or _estimate_size_bytes(rows) <= or_bytes
        else rows
    )


def sample_for_skew(rows: DataFrame) -> DataFrame:
    """Sample rows for hot key detection. The choice of rows never affects query results."""
    return rows.sample(_SAMPLE_FRACTION, seed=0)


def hot_key_candidates(key_counts: DataFrame, count_col: str) -> DataFrame:
    """Return the top keys by ``count_col``, which include all hot keys. Usable as a skew sample."""
    return key_counts.orderBy(desc(count_col)).limit(round(1 / _HOT_KEY_FRACTION))


def filter_by_keys(
    rows: DataFrame, keys_df: DataFrame, on: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Keep rows whose key is in ``keys_df`` (null-safe), or exclude them with ``left_anti``."""
    key = struct(*on).alias("_key")
    return lookup(rows.select("*", key), keys_df.select(key), "_key", how).drop("_key")


def bloom_prefilter(
    rows: DataFrame,
    keys_df: DataFrame,
    on: str | Sequence[str],
    *,
    always: bool = False,
) -> DataFrame:
    """Keep rows whose key is in ``keys_df``, plus some false positives, without shuffling them.

    Use before a selective join on a large table; ``keys_df`` should be materialized. The Bloom
    filter's size is capped, so very many keys only raise the false positive rate. Matching is
    null-safe. Filtering is skipped if ``keys_df`` will be broadcast, unless ``always`` is set.
    """
    keys = _validate_join_keys(rows, keys_df, on)
    if not always and _will_be_broadcast(keys_df):
        return rows
    key_hash = xxhash64(*keys)
    n_words = min(keys_df.count() // _KEYS_PER_WORD + 1, _MAX_WORDS)
    word_index = pmod(shiftright(key_hash, 24), n_words)
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (0, 6, 12, 18)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), pos) for pos in bit_positions
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter = materialize(
        keys_df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    # With an inner join here, Spark would push a later semi join and its shuffle below the filter.
    return rows.join(broadcast(bloom_filter), might_contain, "left_semi")


def filter_new_rows(rows: DataFrame, existing: DataFrame, *keys: str) -> DataFrame:
    """Return rows whose key is not in ``existing``, for an insert-only append."""
    return lookup(rows, existing.select(*keys), keys, "left_anti").select(*rows.columns)


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables that have the same column names, keeping duplicates."""
    return reduce(DataFrame.unionByName, tables)


def except_all_chunked(
    rows: DataFrame, existing: DataFrame, *, chunk_size: int = 10_000
) -> DataFrame:
    """Return the multiset difference of ``rows`` minus ``existing``, treating nulls as equal.

    Equivalent to ``exceptAll``, which rebuilds all duplicates of a row in one task's memory.
    Here, full chunks of duplicates are repartitioned and only the remainder is expanded in place.
    """
    columns = rows.columns
    signed = rows.withColumn("_sign", lit(1)).unionByName(
        existing.select(*columns, lit(-1).alias("_sign"))
    )
    copies = col("_copies")
    excess_counts = materialize(
        signed.groupBy(*columns).agg(F.sum("_sign").alias("_copies")).filter(copies > 0)
    )
    remainders = excess_counts.withColumn("_copies", (copies % chunk_size).cast("int"))
    chunks = (
        excess_counts.filter(copies >= chunk_size)
        .withColumn(
            "_chunk", explode(sequence(lit(chunk_size), copies, lit(chunk_size)))
        )
        .repartition(get_shuffle_partitions(rows.sparkSession), "_chunk", "_copies")
        .select(*columns, lit(chunk_size).alias("_copies"))
    )
    return (
        remainders.unionByName(chunks)
        .withColumn("_copy", explode(array_repeat(lit(0), copies)))
        .select(*columns)
    )


def _validate_join_keys(
    rows: DataFrame, parents: DataFrame, on: str | Sequence[str]
) -> list[str]:
    """Return the join keys, requiring matching types because different types hash differently."""
    keys = [on] if isinstance(on, str) else list(on)
    for key in keys:
        if rows.schema[key].simpleString() != parents.schema[key].simpleString():
            raise TypeError(f"The join key {key} must have the same type on both sides")
    return keys


def _will_be_broadcast(rows: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``.

    Such a join shuffles nothing, so no key is hot, and it is fastest on the bare key.
    """
    return (
        _estimate_size_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def _estimate_size_bytes(rows: DataFrame) -> int:
    return int(str(rows._jdf.queryExecution().analyzed().stats().sizeInBytes()))


def _salted_join(
    rows: DataFrame,
    row_salt: Column,
    parents: DataFrame,
    parent_salt: Column,
    keys: Sequence[str],
    how: str,
) -> DataFrame:
    salted_parents = parents.withColumn(_SALT_COLUMN, parent_salt)
    return (
        rows.withColumn(_SALT_COLUMN, row_salt)
        .join(salted_parents, [*keys, _SALT_COLUMN], how)
        .drop(_SALT_COLUMN)
    )
