import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lag, lit, spark_partition_id

from careloom.operators.sequences import number_rows, with_window_columns
from careloom.schemas import LONG, TEXT, literal_table, schema_of
from tests.comparison import collect_sorted_rows
from tests.fixtures import MULTI_PARTITION_CONF, configured


def with_shuffle_partitions(spark, n_partitions):
    return configured(
        spark,
        {**MULTI_PARTITION_CONF, "spark.sql.shuffle.partitions": str(n_partitions)},
    )


@pytest.fixture(scope="module")
def skewed(spark):
    """Return skewed rows: a third with a hot key, a sixth with a null key, the rest in small groups."""
    rng = random.Random(0)
    groups = (
        ["hot"] * 200 + [None] * 100 + [f"g{rng.randrange(90)}" for _ in range(300)]
    )
    sort_keys = rng.sample(range(600), 600)
    rows = [
        (group, sort_key, rng.choice([None, "a", "b"]), rng.randrange(9))
        for group, sort_key in zip(groups, sort_keys, strict=True)
    ]
    return literal_table(
        spark, rows, schema_of(group=TEXT, turn=LONG, label=TEXT, amount=LONG)
    )


@pytest.mark.parametrize("n_slices", [1, 7, 40])
def test_row_numbers_do_not_depend_on_partitioning(spark, skewed, n_slices):
    with with_shuffle_partitions(spark, n_slices):
        numbered_df = number_rows(skewed, "id", order=["group", "turn"], after=10)
        actual = collect_sorted_rows(numbered_df, "id", "group", "turn")
    sorted_rows = collect_sorted_rows(skewed, "group", "turn")
    assert actual == [
        (row_number, *row) for row_number, row in enumerate(sorted_rows, start=11)
    ]


def test_unordered_numbering_skips_empty_partitions(spark):
    sparse_df = spark.range(0, 100, numPartitions=10).filter("id < 15 OR id > 84")
    assert collect_sorted_rows(number_rows(sparse_df, "n"), "n") == [
        (row_number,) for row_number in range(1, 31)
    ]


def test_number_rows_handles_empty_input(spark, skewed):
    assert (
        collect_sorted_rows(number_rows(skewed.limit(0), "id", order=["group"])) == []
    )


@pytest.mark.parametrize("n_slices", [1, 7, 40])
def test_window_columns_match_native_window_functions(spark, skewed, n_slices):
    window = Window.partitionBy("group").orderBy(desc("turn"))
    expected_df = skewed.select(
        "*",
        lag("label").over(window),
        F.sum("amount").over(window),
        F.row_number().over(window),
        F.sum("amount").over(Window.partitionBy("group")),
    )
    with with_shuffle_partitions(spark, n_slices):
        actual_df = with_window_columns(
            skewed,
            per=["group"],
            order=[desc("turn")],
            previous={"label_before": "label"},
            running_sum={"amount_so_far": "amount", "position": lit(1)},
            total={"whole_amount": "amount"},
        )
        assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_duplicate_rows_are_distributed_across_partitions(spark):
    duplicates_df = spark.range(0, 8000, numPartitions=16).select(
        lit("same").alias("key")
    )
    with with_shuffle_partitions(spark, 8):
        numbered_df = number_rows(duplicates_df, "id", order=["key"])
        partition_sizes = Counter(
            collect_sorted_rows(numbered_df.select(spark_partition_id()))
        )
    assert max(partition_sizes.values()) <= 8000 / 4
