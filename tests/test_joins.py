from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    nullif,
    rand,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from careloom.operators.joins import (
    hot_key_candidates,
    lookup,
    filter_by_keys,
    bloom_prefilter,
    salted_lookup,
    except_all_chunked,
    filter_new_rows,
)
from careloom.schemas import INT, LONG, TEXT, literal_table, schema_of
from careloom.scratch import materialize
from tests.comparison import collect_sorted_rows
from tests.fixtures import configured

# Thresholds low enough for a test table to count as skewed.
SMALL_SCALE_SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
}


def get_executed_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out


@pytest.fixture
def tables(spark):
    fact_rows = [(1, "a"), (1, "a"), (2, "b"), (3, None), (None, "d")]
    lookup_rows = [(1, "x"), (2, "y"), (2, "z"), (None, "w")]
    return (
        literal_table(spark, fact_rows, schema_of(key=LONG, own=TEXT)),
        literal_table(spark, lookup_rows, schema_of(key=LONG, other=TEXT)),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("join", [lookup, salted_lookup])
def test_lookups_match_plain_join(spread_out, tables, join, how):
    facts_df, lookup_df = tables
    facts_df = facts_df.withColumn("copy", explode(sequence(lit(1), lit(500))))
    assert collect_sorted_rows(
        join(facts_df, lookup_df, "key", how)
    ) == collect_sorted_rows(facts_df.join(lookup_df, "key", how))


@pytest.mark.parametrize("threshold", ["-1", "10m"])
@pytest.mark.parametrize("join", [lookup, salted_lookup])
def test_lookups_reject_mismatched_key_types_with_or_without_broadcast(
    spark, tables, join, threshold
):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        with pytest.raises(TypeError, match="same type"):
            join(tables[0], literal_table(spark, [(1,)], schema_of(key=INT)), "key")


def test_salting_distributes_hot_and_null_keys_without_aqe(spark):
    key = when(rand(1) < 1 / 3, 0).when(rand(2) < 1 / 2, col("id")).alias("id")
    facts_df = spark.range(0, 60_000, numPartitions=32).select(key)
    with configured(
        spark, {**SMALL_SCALE_SKEW_CONF, "spark.sql.adaptive.enabled": "false"}
    ):
        joined_df = salted_lookup(facts_df, spark.range(60_000), "id", "left")
        partition_sizes = Counter(
            collect_sorted_rows(joined_df.select(spark_partition_id()))
        )
    assert partition_sizes.total() == 60_000
    assert max(partition_sizes.values()) < 60_000 / 8


def test_salting_distributes_hot_keys_from_precomputed_counts(spread_out):
    key = when(col("id") % 3 == 0, 7).otherwise(col("id")).alias("key")
    facts_df = spread_out.range(9_000, numPartitions=6).select(key)
    lookup_df = spread_out.range(9_000)
    hot_keys = hot_key_candidates(facts_df.groupBy("key").count(), "count")
    with configured(spread_out, {"spark.sql.shuffle.partitions": "12"}):
        joined_df = salted_lookup(
            facts_df, lookup_df.toDF("key"), "key", sample=hot_keys
        )
        partition_sizes = Counter(
            collect_sorted_rows(
                joined_df.filter("key = 7").select(spark_partition_id())
            )
        )
    assert partition_sizes.total() == 3_001
    assert max(partition_sizes.values()) < 3_001 / 2


def test_lookup_triggers_skew_join_when_plain_join_does_not(spark, capsys):
    key = when(rand(1) < 1 / 3, 0).otherwise(col("id")).alias("key")
    facts_df = spark.range(0, 100_000, numPartitions=16).select(
        key, rand(2).alias("value")
    )
    lookup_df = spark.range(100_000).groupBy(F.abs("id").alias("key")).count()

    def get_aggregation_plan(joined_df):
        return get_executed_plan(
            joined_df.groupBy("key").sum().agg(F.max(struct("*"))), capsys
        )

    with configured(spark, SMALL_SCALE_SKEW_CONF):
        assert "skew=true" not in get_aggregation_plan(facts_df.join(lookup_df, "key"))
        assert "skew=true" in get_aggregation_plan(lookup(facts_df, lookup_df, "key"))


def test_materialized_lookup_is_broadcast_only_below_threshold(spark, capsys):
    facts_df = materialize(spark.range(50_000).select("id", rand(1).alias("value")))
    lookup_df = materialize(spark.range(2_000).join(spark.range(2_000), "id"))
    for threshold, strategy in [("100k", "BroadcastHashJoin"), ("1k", "SortMergeJoin")]:
        with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
            lookup(facts_df, lookup_df, "id").explain()
            assert strategy in capsys.readouterr().out


def test_filter_new_rows_keeps_new_keys_and_filter_by_keys_is_null_safe(tables):
    facts_df, lookup_df = tables
    assert collect_sorted_rows(
        filter_new_rows(facts_df.dropna(subset="key"), lookup_df, "key")
    ) == [(3, None)]
    assert collect_sorted_rows(filter_by_keys(facts_df, lookup_df, ["key"])) == [
        (1, "a"),
        (1, "a"),
        (2, "b"),
        (None, "d"),
    ]


@pytest.mark.parametrize("chunk_size", [1, 4, 10_000])
def test_except_all_chunked_returns_multiset_difference(spark, chunk_size):
    incoming = Counter(
        {(1, "a"): 21, (1, None): 5, (None, None): 2, (2, "b"): 1, (3, "c"): 4}
    )
    existing = Counter(
        {(1, "a"): 3, (1, None): 1, (None, None): 2, (2, "b"): 6, (9, "z"): 1}
    )
    schema = schema_of(key=LONG, own=TEXT)
    input_dfs = (
        literal_table(spark, counts.elements(), schema)
        for counts in (incoming, existing)
    )
    assert (
        Counter(
            collect_sorted_rows(except_all_chunked(*input_dfs, chunk_size=chunk_size))
        )
        == incoming - existing
    )


@pytest.mark.parametrize(("max_words", "most_rows"), [(1 << 20, 1_300), (2, 20_000)])
def test_bloom_prefilter_has_no_false_negatives_even_when_saturated(
    spread_out, monkeypatch, max_words, most_rows
):
    monkeypatch.setattr("careloom.operators.joins._MAX_WORDS", max_words)
    facts_df = spread_out.range(20_000).select(nullif("id", lit(0)).alias("key"))
    keys_df = materialize(facts_df.filter("key IS NULL OR key % 20 = 0"))
    filtered_rows = collect_sorted_rows(bloom_prefilter(facts_df, keys_df, "key"))
    assert set(collect_sorted_rows(keys_df)) <= set(filtered_rows)
    assert len(set(filtered_rows)) == len(filtered_rows) <= most_rows
