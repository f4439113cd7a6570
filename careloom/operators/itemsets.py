"""Frequent itemset mining with exact support counts.

Uses the Apriori approach of extending only frequent itemsets, one item at a time (Agrawal and
Srikant, "Fast Algorithms for Mining Association Rules", 1994). Spark's FP-growth is unsuitable
because it cannot limit the itemset size.

A basket of n items yields O(n^2) pairs, so an outlier basket, such as the placeholder patient's,
would cost more than all others combined. However, an itemset with support of at least t occurs in
at least one basket outside the t - 1 largest. Those baskets are therefore never expanded: each
item has a bitmask of the ones that contain it, and an itemset's mask is the bitwise AND of its
items' masks. Other large baskets are split into chunks of bounded work and repartitioned.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    desc,
    element_at,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
)

from careloom.operators.joins import lookup
from careloom.schemas import LONG, literal_table, schema_of
from careloom.scratch import checkpoint, materialize
from careloom.session import run_concurrently, get_shuffle_partitions

_MASK_BITS = 63
_PAIRS_PER_CHUNK = 20_000


@dataclass(frozen=True)
class FrequentItemsets:
    """Itemsets by size: ``by_size[k]`` has sorted ``item_1`` to ``item_k`` and support ``n``."""

    n_baskets: int
    by_size: dict[int, DataFrame]


def find_frequent_itemsets(
    df: DataFrame,
    basket_col: str,
    item_col: str,
    *,
    max_size: int,
    min_baskets: int,
    min_share: Fraction = Fraction(0),
) -> FrequentItemsets:
    """Find the itemsets in at least ``min_baskets`` baskets and ``min_share`` of all baskets.

    ``basket_col`` and ``item_col`` must not contain nulls. Duplicate rows are counted once.
    """
    basket_items = checkpoint(
        df.select(basket_col, item_col).toDF("basket", "item").distinct()
    )
    sizes = basket_items.groupBy("basket").count()
    n_baskets, largest = run_concurrently(
        basket_items.sparkSession,
        sizes.count,
        lambda: sizes.orderBy(desc("count")).take(_MASK_BITS),
    )
    min_support = max(1, min_baskets, math.ceil(n_baskets * min_share))
    basket_items = _assign_basket_bits(
        basket_items, [row.basket for row in largest[: min_support - 1]]
    )

    frequent_items = materialize(
        basket_items.groupBy("item")
        .agg(count("*").alias("n"), bit_or("bit").alias("mask"))
        .filter(col("n") >= min_support)
    )
    by_size = {1: frequent_items.select(col("item").alias("item_1"), "n")}
    baskets = checkpoint(_deduplicate_baskets(basket_items, frequent_items))
    for size in range(2, max_size + 1):
        item_cols = [f"item_{i}" for i in range(1, size + 1)]
        candidates = _explode_item_pairs(baskets, *item_cols[-2:])
        itemsets = (
            candidates.groupBy(*item_cols)
            .agg((F.sum("copies") + bit_count(F.max("mask"))).alias("n"))
            .filter(col("n") >= min_support)
        )
        if size < max_size:
            itemsets = materialize(itemsets)
            frequent = lookup(
                candidates, itemsets.select(*item_cols), item_cols, "left_semi"
            )
            baskets = checkpoint(
                _collect_items(
                    frequent, item_cols[-1], "basket", "copies", *item_cols[:-1]
                )
            )
        by_size[size] = itemsets
    return FrequentItemsets(n_baskets, by_size)


def _assign_basket_bits(basket_items: DataFrame, basket_ids: list) -> DataFrame:
    """Add ``bit``: a unique bit for each of ``basket_ids`` (at most 63), 0 for other baskets."""
    bits = literal_table(
        basket_items.sparkSession,
        [(basket_id, 1 << i) for i, basket_id in enumerate(basket_ids)],
        schema_of(basket=basket_items.schema["basket"].dataType, bit=LONG),
    )
    return basket_items.join(broadcast(bits), "basket", "left").fillna(0, "bit")


def _deduplicate_baskets(
    basket_items: DataFrame, frequent_items: DataFrame
) -> DataFrame:
    """Deduplicate baskets without a mask bit by their frequent items, counting the ``copies``."""
    unmasked = lookup(basket_items.filter(col("bit") == 0), frequent_items, "item")
    return (
        _collect_items(unmasked, "item", "basket")
        .groupBy("items")
        .agg(count("*").alias("copies"))
        .withColumn("basket", monotonically_increasing_id())
    )


def _collect_items(df: DataFrame, item_col: str, *group_cols: str) -> DataFrame:
    """Collect each group's sorted ``items`` and their masks, dropping single-item groups."""
    items = sort_array(collect_list(struct(col(item_col).alias("item"), "mask")))
    return df.groupBy(*group_cols).agg(items.alias("items")).filter(F.size("items") > 1)


def _explode_item_pairs(baskets: DataFrame, first: str, second: str) -> DataFrame:
    """Explode ``items`` into pairs, in columns ``first`` and ``second``, with a combined ``mask``.

    Large baskets are split into n chunks, each generating the pairs that start at every nth item.
    """
    n_items = F.size("items")
    n_chunks = col("n_parts")
    position = col("place")
    target_chunks = ceil(n_items.cast("long") * n_items / (2 * _PAIRS_PER_CHUNK))
    chunks = baskets.withColumn(
        "n_parts", least(target_chunks, n_items - 1).cast("int")
    )
    chunks = chunks.withColumn("part", explode(sequence(lit(1), n_chunks)))
    n_partitions = get_shuffle_partitions(baskets.sparkSession)
    repartitioned = chunks.filter(n_chunks > 1).repartition(
        n_partitions, "basket", "part"
    )
    return (
        chunks.filter(n_chunks == 1)
        .unionByName(repartitioned)
        .withColumn("place", explode(sequence("part", n_items - 1, n_chunks)))
        .withColumn("one", element_at("items", position))
        .withColumn(
            "other", explode(F.slice("items", position + 1, n_items - position))
        )
        .select(
            *baskets.drop("items").columns,
            col("one.item").alias(first),
            col("other.item").alias(second),
            col("one.mask").bitwiseAND(col("other.mask")).alias("mask"),
        )
    )
