"""Totals and percentage shares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from curbscore.functions.arithmetic import exact_sum, percent


def global_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return an aggregate over all of ``df`` as a column usable in any DataFrame.

    It is a scalar subquery, which avoids the shuffle of an unpartitioned window.
    """
    return df.agg(aggregate).scalar()


def exact_sums(df: DataFrame, *columns: str) -> Column:
    """Return a struct aggregate that computes the exact sum of each column in a single pass."""
    return struct(*(exact_sum(col(c), df.schema[c].dataType).alias(c) for c in columns))


def column_total(df: DataFrame, column: str) -> Column:
    """Return the exact sum of a column's non-null values."""
    return global_aggregate(df, exact_sum(col(column), df.schema[column].dataType))


def share_of_total(df: DataFrame, column: str) -> Column:
    """Return each row's unrounded percentage of a column's total, or null if the total is 0.

    The total reads ``df`` a second time, so materialize an input that is expensive to compute.
    """
    return percent(col(column), column_total(df, column))
