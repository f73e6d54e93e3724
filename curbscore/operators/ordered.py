"""Skew-safe row numbers, ranks and running aggregates.

A plain window sends all rows of a partition key, or with no key the whole table, to one task.
Here the rows are range-partitioned evenly, which may split a hot key. Each partition is
processed independently, starting from a one-row summary of the preceding partitions.

Range partitioning samples its input before the shuffle, so pass inputs that are cheap to read
twice.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from curbscore.execution import materialize
from curbscore.functions.arithmetic import lookup_literal
from curbscore.operators.joins import salted_join

Aggregate = Callable[[Column | str], Column]
_HELPER_COLUMNS = ("_table", "_range", "_seq")


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition and sort, adding the partition ID ``_range`` and a row counter ``_seq``.

    ``_seq`` is consecutive within a partition. The input partition ID breaks ties, so that large
    runs of equal rows are split too. Both columns are materialized immediately because a retried
    task might not reproduce them. The constant ``_table`` is the grouping key for ungrouped input.
    """
    partitioned = (
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .sortWithinPartitions(*order_by)
        .drop("_origin")
    )
    id_columns = {"_range": spark_partition_id(), "_seq": monotonically_increasing_id()}
    return materialize(partitioned.withColumns({"_table": lit(0), **id_columns}))


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add consecutive row numbers starting at 1. The result's partitions are in that order.

    Only one row count per partition is collected to the driver.
    """
    partitioned = _range_partition_and_sort(df, order_by)
    partition_stats = partitioned.groupBy("_range").agg(count("*"), F.min("_seq"))
    offsets, position = [], 1
    for partition_id, row_count, first_seq in sorted(partition_stats.collect()):
        offsets += [None] * (partition_id - len(offsets)) + [position - first_seq]
        position += row_count
    offset = lookup_literal(offsets, "array<long>")[col("_range")]
    return partitioned.withColumn(output_col, col("_seq") + offset).drop(
        *_HELPER_COLUMNS
    )


def with_running_aggregates(
    df: DataFrame,
    order_by: Sequence[Column | str],
    aggregates: Mapping[str, tuple[Aggregate, Column]],
    per: Sequence[str] = (),
    include_current: bool = True,
) -> DataFrame:
    """Add running aggregates over the table, or over each ``per`` group.

    ``aggregates`` maps each new column to ``F.sum``, ``F.min`` or ``F.max`` and its input.
    If ``include_current`` is false, they cover only the preceding rows and start as null.
    """
    agg_inputs = {name: expr for name, (_, expr) in aggregates.items()}
    partitioned = _range_partition_and_sort(df, [*per, *order_by]).withColumns(
        agg_inputs
    )

    def build_window_columns(
        partition_by: Sequence[str], order_col: str, frame_end: int
    ) -> dict[str, Column]:
        window = Window.partitionBy(*partition_by).orderBy(order_col)
        window = window.rowsBetween(Window.unboundedPreceding, frame_end)
        return {
            name: agg_func(name).over(window)
            for name, (agg_func, _) in aggregates.items()
        }

    partition_totals = partitioned.groupBy("_table", *per, "_range").agg(
        *(agg_func(name).alias(name) for name, (agg_func, _) in aggregates.items())
    )
    prefix_totals = (
        partition_totals.withColumns(
            build_window_columns(["_table", *per], "_range", -1)
        )
        .dropna(how="all", subset=list(aggregates))
        .withColumn("_seq", lit(-1))
    )
    return (
        partitioned.unionByName(prefix_totals, allowMissingColumns=True)
        .withColumns(
            build_window_columns([*per, "_range"], "_seq", 0 if include_current else -1)
        )
        .filter(col("_seq") >= 0)
        .drop(*_HELPER_COLUMNS)
    )


def with_rank(df: DataFrame, value_col: str, per: Sequence[str] = ()) -> DataFrame:
    """Add ``rank``, 1 plus the number of higher values, and ``ties``, the number of equal ones.

    Both are null where the value is null. Only distinct values are sorted.
    """
    grouped = df.filter(col(value_col).isNotNull()).groupBy(*per, value_col)
    value_counts = materialize(grouped.agg(count("*").alias("ties")))
    ranks = with_running_aggregates(
        value_counts, [desc(value_col)], {"rank": (F.sum, col("ties"))}, per
    )
    ranks = ranks.withColumn("rank", col("rank") - col("ties") + 1)
    return salted_join(df, ranks, [*per, value_col])


def exact_percentiles(
    histogram: DataFrame,
    value_col: str,
    percentiles: Mapping[str, int],
    per: Sequence[str],
) -> DataFrame:
    """Compute exact nearest-rank percentiles per group.

    Each is the smallest value whose cumulative frequency reaches the given percentage.
    ``histogram`` has one row per group and value, with its frequency in ``count``.
    """
    # The group size row has a null value, so it sorts first and the running max propagates the
    # size to every row in the group.
    group_sizes = histogram.groupBy(*per).agg(F.sum("count").alias("_size"))
    running_aggs = {"_upto": (F.sum, col("count")), "_size": (F.max, col("_size"))}
    rows = histogram.unionByName(group_sizes, allowMissingColumns=True)
    percentile_aggs = (
        F.min(when(col("_upto") * 100 >= col("_size") * pct, col(value_col))).alias(
            name
        )
        for name, pct in percentiles.items()
    )
    return (
        with_running_aggregates(rows, [value_col], running_aggs, per)
        .groupBy(*per)
        .agg(*percentile_aggs)
    )
