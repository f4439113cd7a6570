import random
import statistics
from datetime import date

from pyspark.sql.functions import col

from careloom.operators import distributions
from careloom.operators.intervals import merge_intervals
from careloom.schemas import DATE, DOUBLE, TEXT, literal_table, schema_of
from tests.comparison import assert_same_rows, collect_sorted_rows


def january(day):
    return date(2024, 1, day)


def test_merge_intervals_uses_running_max_end_date(spark):
    day_ranges = {
        "b": (1, 10),
        "a": (1, 2),
        "nested": (3, 4),
        "next day": (11, 11),
        "later": (13, 14),
    }
    intervals_df = literal_table(
        spark,
        [
            ("P", name, january(start), january(end))
            for name, (start, end) in day_ranges.items()
        ],
        schema_of(idpat=TEXT, sej=TEXT, start_date=DATE, end_date=DATE),
    )
    assert collect_sorted_rows(
        merge_intervals(intervals_df, ["idpat"], max_gap_days=1, label="sej")
    ) == [
        ("P", 1, january(1), january(11), 4, "a"),
        ("P", 2, january(13), january(14), 1, "later"),
    ]


def test_statistics_are_exact_for_groups_spanning_partitions(spread_out):
    rng = random.Random(0)
    groups = {
        "continuous": [rng.gauss(1e6, 1) for _ in range(500)],
        "ties": [float(rng.randrange(4)) for _ in range(301)],
        "constant": [0.1] * 7,
        "two": [1.0, 4.0],
        "single": [-3.0],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    values_df = literal_table(spread_out, rows, schema_of(name=TEXT, value=DOUBLE))
    actual = collect_sorted_rows(
        distributions.ranked_values(values_df, ["name"])
        .groupBy("name")
        .agg(
            distributions.size(),
            distributions.count_where(col("value") > 1),
            distributions.mean(),
            distributions.median(),
            distributions.sample_stddev(),
        )
    )
    expected = [
        (
            name,
            len(values),
            sum(value > 1 for value in values),
            statistics.fmean(values),
            statistics.median(values),
            statistics.stdev(values) if len(values) > 1 else None,
        )
        for name, values in groups.items()
    ]
    assert_same_rows(actual, expected)
    assert ("constant", 7, 0, 0.1, 0.1, 0.0) in actual
