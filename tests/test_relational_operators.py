"""Compare the share, selection, ordering and timeline operators with plain Python on skewed data."""

import math
import random
from collections import Counter
from datetime import timedelta
from fractions import Fraction
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from curbscore.operators import apportion, ordered, selection, timeline
from curbscore.operators.joins import salted_join
from curbscore.operators.shares import share_of_total
from tests.support import assert_rows, at, collect_rows

pytestmark = pytest.mark.usefixtures("many_partitions")

HOUR = timedelta(hours=1)


def generate_skewed_rows(num_rows, seed=0):
    """Return ``(id, key, time, value)`` rows; about half share a hot key, and times and values repeat."""
    rng = random.Random(seed)
    return [
        (
            row_id,
            rng.choice(["hot", f"k{rng.randrange(12)}"]),
            at(rng.randrange(400) / 4),
            rng.choice([None, 0, 0, rng.randrange(-5, 40)]),
        )
        for row_id in range(num_rows)
    ]


ROWS = generate_skewed_rows(600)
PROBES = [(key, time) for _, key, time, _ in generate_skewed_rows(150, seed=1)] + [
    ("unseen", at(5))
]


@pytest.fixture
def table(spark):
    return spark.createDataFrame(
        ROWS, "id long, key string, time timestamp_ntz, value long"
    )


@pytest.fixture
def probes(spark):
    return spark.createDataFrame(PROBES, "key string, start timestamp_ntz")


def create_values_df(spark, values, data_type="double"):
    return spark.createDataFrame(list(enumerate(values)), f"id long, v {data_type}")


def collect_values_by_id(df, column):
    return [value for _, value in sorted(collect_rows(df.select("id", column)))]


@pytest.mark.parametrize(
    ("data_type", "values", "shares"),
    [
        ("long", [1, 3, None], [25.0, 75.0, None]),
        ("long", [5, -5], [None, None]),
        ("long", [2**63 - 1] * 4, [25.0] * 4),
        ("long", [], []),
        ("double", [0.1, 0.2, -0.3], [None] * 3),
        ("double", [1e300, 3e300], [25.0, 75.0]),
        ("double", [1e-30, 3e-30], [25.0, 75.0]),
    ],
)
def test_share_of_total(spark, data_type, values, shares):
    df = create_values_df(spark, values, data_type)
    assert collect_values_by_id(df, share_of_total(df, "v")) == pytest.approx(shares)


@pytest.mark.parametrize(
    ("size", "expected"), [(0, ""), (1, "a"), (3, "abc"), (9, "abcd")]
)
def test_priority_union_deduplicates_and_limits_rows(spark, size, expected):
    ranked_dfs = {
        name: spark.createDataFrame(list(enumerate(keys)), "pos long, key string")
        for name, keys in (("first", "ab"), ("second", "bcd"))
    }
    result = selection.priority_union(ranked_dfs, "key", size).select("slot", "key")
    assert_rows(result, enumerate(expected, start=1))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, table, how):
    lookup_rows = [
        (0, "zero"),
        (0, "nil"),
        (7, "seven"),
        (99, "unused"),
        (None, "none"),
    ]
    lookup_df = spark.createDataFrame(lookup_rows, "value int, name string")
    expected = collect_rows(table.join(lookup_df, "value", how))
    assert_rows(salted_join(table, lookup_df, ["value"], how), expected)


def test_salted_join_spreads_hot_key_across_partitions(spark):
    facts_df = spark.range(8000).withColumn("key", lit(1) - col("id") * 0)
    lookup_df = spark.range(3).toDF("key").hint("merge")
    joined_df = salted_join(facts_df, lookup_df, ["key"])
    partition_sizes = Counter(collect_rows(joined_df.select(spark_partition_id())))
    assert partition_sizes.total() == 8000 and max(partition_sizes.values()) < 2000


def test_row_numbers_follow_global_sort_order(table):
    numbered_df = ordered.with_row_number(table, [desc("time"), "id"], "position")
    expected = sorted(ROWS, key=lambda row: (at(0) - row[2], row[0]))
    assert collect_rows(numbered_df) == [
        (*row, position) for position, row in enumerate(expected, start=1)
    ]


def test_duplicate_rows_are_numbered_across_multiple_partitions(spark):
    duplicates_df = spark.range(0, 4000, numPartitions=8).select(
        (col("id") * 0).alias("v")
    )
    numbered_df = ordered.with_row_number(duplicates_df, ["v"], "position")
    rows = collect_rows(numbered_df.select("position", spark_partition_id()))
    assert [position for position, _ in rows] == list(range(1, 4001))
    assert max(Counter(partition_id for _, partition_id in rows).values()) <= 1000


def test_running_aggregates_carry_across_range_partitions_of_hot_key(table):
    aggregates = {"total": (F.sum, col("value")), "peak": (F.max, col("value"))}
    expected = []
    for row in ROWS:
        preceding = [
            v for _, key, _, v in ROWS[: row[0]] if key == row[1] and v is not None
        ]
        expected.append(
            (*row, sum(preceding) if preceding else None, max(preceding, default=None))
        )
    assert_rows(
        ordered.with_running_aggregates(table, ["id"], aggregates, ["key"], False),
        expected,
    )


def test_ties_share_a_rank(table):
    values = [row[3] for row in ROWS if row[3] is not None]
    ranks = {
        v: (1 + sum(other > v for other in values), values.count(v)) for v in values
    }
    expected = [
        (row_id, *ranks.get(value, (None, None))) for row_id, _, _, value in ROWS
    ]
    assert_rows(
        ordered.with_rank(table, "value").select("id", "rank", "ties"), expected
    )


def test_exact_percentiles(table):
    histogram_df = table.dropna().groupBy("key", "value").count()
    expected = []
    for key in {row[1] for row in ROWS}:
        values = sorted(
            v for _, row_key, _, v in ROWS if row_key == key and v is not None
        )
        expected.append(
            (key, *(values[math.ceil(len(values) * p / 100) - 1] for p in (50, 99)))
        )
    result = ordered.exact_percentiles(
        histogram_df, "value", {"median": 50, "top": 99}, ["key"]
    )
    assert_rows(result, expected)


def test_as_of_join(table, probes):
    events_df = selection.last_per_key(table, ["key", "time"], ["id"]).drop("value")
    expected = []
    for key, start in PROBES:
        candidates = [
            (t, row_id)
            for row_id, k, t, _ in ROWS
            if k == key and start - HOUR <= t <= start
        ]
        expected.append((key, start, *max(candidates, default=(None, None))))
    assert_rows(
        timeline.as_of_join(probes, events_df, "key", "start", "time", HOUR), expected
    )


@pytest.mark.parametrize("length", [HOUR, HOUR / 4], ids=["overlapping", "on a grid"])
def test_period_aggregates(table, probes, length):
    aggregates = {"events": (F.sum, lit(1)), "last": (F.max, col("id"))}
    expected = []
    for key, start in PROBES:
        event_ids = [
            row_id
            for row_id, k, t, _ in ROWS
            if k == key and start <= t < start + length
        ]
        expected.append(
            (key, start, len(event_ids) or None, max(event_ids, default=None))
        )
    result = timeline.with_period_aggregates(
        probes, table, "key", "start", "time", length, aggregates
    )
    assert_rows(result, expected)


def test_change_points_use_null_safe_comparison(table):
    sorted_rows = sorted(ROWS, key=lambda row: (row[1], row[2], row[0]))
    expected = [
        next(group) for _, group in groupby(sorted_rows, lambda row: (row[1], row[3]))
    ]
    result = timeline.change_points(table, "key", ["time", "id"], ["value"])
    assert_rows(result.drop("previous"), expected)


def test_intervals_merge_across_overlaps_and_short_gaps(spark):
    hour_ranges = [(0, 20), (4, 5), (23, 23), (26.25, 27), (30, 30), (40, 40)]
    schema = "key string, start timestamp_ntz, end timestamp_ntz, n long"
    intervals_df = spark.createDataFrame(
        [("a", at(start), at(end), 1) for start, end in hour_ranges], schema
    )
    merged_df = timeline.merge_intervals(
        intervals_df, "key", "start", "end", 3 * HOUR, {"n": F.sum}
    )
    expected = [(0, 23, 3), (26.25, 30, 2), (40, 40, 1)]
    assert_rows(merged_df, [("a", at(start), at(end), n) for start, end, n in expected])


@pytest.mark.parametrize("values", [[1.0] * 15, [1 / (n + 1) for n in range(300)]])
def test_cumulative_shares_end_at_exactly_100(spark, values):
    result = apportion.with_cumulative_shares(
        create_values_df(spark, values), "v", ["id"]
    )
    cumulative_pcts = collect_values_by_id(result, "cumulative_pct")
    assert cumulative_pcts == pytest.approx(
        [total / sum(values) * 100 for total in accumulate(values)]
    )
    assert cumulative_pcts[-1] == 100


def test_twelve_of_fifteen_equal_rows_sum_to_exactly_80_percent(spark):
    result = apportion.with_cumulative_shares(
        create_values_df(spark, [0.1] * 15), "v", ["id"]
    )
    assert collect_values_by_id(result, "preceding_pct")[12] == 80


@pytest.mark.parametrize("units", [0, 7, 1001])
def test_largest_remainder_allocation(spark, units):
    values = [float(1 + n % 9) ** 2 for n in range(60)]
    quotas = [Fraction(value) / Fraction(sum(values)) * units for value in values]
    expected = [math.floor(quota) for quota in quotas]
    for n in sorted(range(60), key=lambda n: (-(quotas[n] % 1), n))[
        : units - sum(expected)
    ]:
        expected[n] += 1
    result = apportion.allocate_largest_remainder(
        create_values_df(spark, values), "v", units, "id", "whole"
    )
    assert collect_values_by_id(result, "whole") == expected


@pytest.mark.parametrize(
    ("ceiling", "shares"),
    [(90, [80, 16, 3, 1]), (40, [40, 40, 15, 5]), (25, [25, 25, 25, 25])],
)
def test_capped_share_redistributes_excess(spark, ceiling, shares):
    df = create_values_df(spark, [80.0, 16.0, 3.0, 1.0])
    assert collect_values_by_id(
        df, apportion.capped_share(df, "v", lit(ceiling))
    ) == pytest.approx(shares)


def test_capped_share_rejects_cap_below_equal_share(spark):
    df = create_values_df(spark, [3.0, 1.0])
    with pytest.raises(Exception, match="below an equal share"):
        collect_values_by_id(df, apportion.capped_share(df, "v", lit(49)))
