import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql.functions import col, explode, lit

from careloom.operators.itemsets import find_frequent_itemsets
from careloom.schemas import LONG, literal_table, schema_of
from tests.comparison import collect_sorted_rows
from tests.event_log import recorded

MEMBERSHIP_SCHEMA = schema_of(owner=LONG, thing=LONG)


@pytest.mark.parametrize(
    ("min_baskets", "min_share", "needed"),
    [(1, Fraction(0), 1), (4, Fraction(1, 100), 4), (2, Fraction(1, 3), 67)],
)
def test_support_counts_match_brute_force(spark, min_baskets, min_share, needed):
    rng = random.Random(0)
    baskets = [
        rng.choices(range(9), range(1, 10), k=rng.randint(1, 16)) for _ in range(199)
    ]
    baskets.append(list(range(20)))
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    itemsets = find_frequent_itemsets(
        literal_table(spark, rows, MEMBERSHIP_SCHEMA),
        "owner",
        "thing",
        max_size=3,
        min_baskets=min_baskets,
        min_share=min_share,
    )
    assert itemsets.n_baskets == 200
    for size, itemsets_df in itemsets.by_size.items():
        counts = Counter(
            subset
            for items in baskets
            for subset in combinations(sorted(set(items)), size)
        )
        assert collect_sorted_rows(itemsets_df) == sorted(
            (*subset, n) for subset, n in counts.items() if n >= needed
        )


def test_baskets_with_all_items_count_toward_support_without_expansion(spark):
    """Expanding the two baskets of 100,000 frequent items would produce five billion pairs each."""
    full_baskets_df = spark.range(100_000).select(explode(lit([-1, -2])), "id")
    small_baskets_df = literal_table(
        spark, [(1, 5), (1, 6), (2, 5), (2, 6), (2, 7)], MEMBERSHIP_SCHEMA
    )
    singleton_baskets_df = spark.range(100_000).select(col("id") + 10, "id")
    baskets_df = small_baskets_df.union(full_baskets_df).union(singleton_baskets_df)
    itemsets = find_frequent_itemsets(
        baskets_df, "owner", "thing", max_size=2, min_baskets=3
    )
    assert collect_sorted_rows(itemsets.by_size[2]) == [(5, 6, 4), (5, 7, 3), (6, 7, 3)]


def test_large_basket_expansion_is_distributed_across_tasks(spark, tmp_path):
    rng = random.Random(0)
    baskets = [sorted(rng.sample(range(700), 600)) for _ in range(20)]
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    baskets_df = literal_table(spark, rows, MEMBERSHIP_SCHEMA)
    with recorded(spark, tmp_path) as run:
        itemsets = find_frequent_itemsets(
            baskets_df, "owner", "thing", max_size=2, min_baskets=18
        )
        actual = collect_sorted_rows(itemsets.by_size[2])
    counts = Counter(pair for items in baskets for pair in combinations(items, 2))
    assert actual == sorted((*pair, n) for pair, n in counts.items() if n >= 18)
    assert max(run.largest_shuffle()) < sum(run.largest_shuffle()) / 3
