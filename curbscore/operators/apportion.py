"""Allocate a total in proportion to a column of positive values.

These operators scan their input several times, so materialize inputs that are expensive to compute.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, least, lit, raise_error, when

from curbscore.functions.arithmetic import percent
from curbscore.operators.ordered import with_row_number, with_running_aggregates
from curbscore.operators.shares import global_aggregate, column_total

_FIXED_POINT_SCALE = float(1 << 62)


def with_cumulative_shares(
    df: DataFrame, value_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``position`` and the cumulative percentage excluding and including each row, in order.

    Shares are accumulated as integers, so ``cumulative_pct`` never decreases and ends at exactly
    100. ``preceding_pct`` is rounded to 12 places to keep floating-point noise out of comparisons.
    """
    shares = df.withColumn(
        "_units",
        ceil(col(value_col) / column_total(df, value_col) * _FIXED_POINT_SCALE),
    )
    running_aggs = {"_covered": (F.sum, col("_units")), "position": (F.sum, lit(1))}
    cumulative_units = col("_covered")
    total_units = global_aggregate(shares, F.sum("_units"))
    return (
        with_running_aggregates(shares, order_by, running_aggs)
        .withColumn("cumulative_pct", percent(cumulative_units, total_units))
        .withColumn(
            "preceding_pct",
            F.round(percent(cumulative_units - col("_units"), total_units), 12),
        )
        .drop("_units", "_covered")
    )


def allocate_largest_remainder(
    df: DataFrame, value_col: str, units: int, tie_break_col: str, output_col: str
) -> DataFrame:
    """Add each row's exact ``quota`` of ``units`` and an integer allocation that sums to ``units``.

    Each row gets the floor of its quota; the remaining units go to the largest remainders.
    """
    if units < 0:
        raise ValueError("cannot divide a negative number of units")
    quotas = df.withColumn(
        "quota", col(value_col) / column_total(df, value_col) * units
    )
    floor_quota = floor("quota")
    ranked = with_row_number(
        quotas, [(col("quota") - floor_quota).desc(), tie_break_col], "_turn"
    )
    remaining_units = units - global_aggregate(ranked, F.sum(floor_quota))
    return ranked.withColumn(
        output_col, floor_quota + (col("_turn") <= remaining_units).cast("long")
    ).drop("_turn")


def capped_share(df: DataFrame, value_col: str, cap_pct: Column) -> Column:
    """Return ``min(cap_pct, f * value)``, where the scale factor ``f`` makes the shares sum to 100.

    Capping the k largest rows and allocating the rest proportionally gives a lower bound on ``f``
    that is exact for the correct k. So ``f`` is the maximum of these bounds, which needs one
    running sum and no iteration.
    """
    running_aggs = {"_below": (F.sum, col(value_col)), "_rows": (F.sum, lit(1))}
    running_totals = with_running_aggregates(
        df.select(value_col), [value_col], running_aggs
    )
    row_count = global_aggregate(df, count("*"))
    factor = (100 - (row_count - col("_rows")) * cap_pct) / col("_below")
    max_factor = global_aggregate(
        running_totals.select(factor.alias("factor")), F.max("factor")
    )
    cap_too_low_error = raise_error(
        "the ceiling is below an equal share, so shares cannot reach 100"
    )
    return when(F.round(cap_pct * row_count, 9) < 100, cap_too_low_error).otherwise(
        least(cap_pct, max_factor * col(value_col))
    )
