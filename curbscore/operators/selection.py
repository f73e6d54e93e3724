"""Row selection: deduplication by key, top-k and priority unions.

Each operator reduces its input map-side before the shuffle, so a hot key contributes only a few
rows per task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, struct

from curbscore.operators.shares import global_aggregate


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    deduplicated = df.groupBy(*keys).agg(
        agg_func(struct(*order_by, *other_cols)).alias("_row")
    )
    return deduplicated.select(
        *(name if name in keys else f"_row.{name}" for name in df.columns)
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the lowest ``order_by`` for each key; the other columns break ties."""
    return _deduplicate_by_key(df, keys, order_by, F.min)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` for each key; nulls sort lowest."""
    return _deduplicate_by_key(df, keys, order_by, F.max)


def first_value(df: DataFrame, column: str, order_by: Sequence[str]) -> Column:
    """Return the value of ``column`` in the first row by ``order_by``, as a scalar subquery."""
    return global_aggregate(df, min_by(column, struct(*order_by)))


def top_k(
    df: DataFrame,
    order_by: Sequence[Column | str],
    k: int,
    position_col: str = "pos",
    per: Sequence[str] = (),
) -> DataFrame:
    """Return the first ``k`` rows of the table, or of each ``per`` group, numbered from 1."""
    candidates = df if per else df.orderBy(*order_by).limit(k)
    row_number = F.row_number().over(Window.partitionBy(*per).orderBy(*order_by))
    top_rows = candidates.withColumn(position_col, row_number).filter(
        col(position_col) <= k
    )
    return top_rows.withColumn(position_col, col(position_col).cast("long"))


def priority_union(
    ranked_lists: Mapping[str, DataFrame], key: str, limit: int, per: Sequence[str] = ()
) -> DataFrame:
    """Concatenate ``top_k`` lists, ordered by ``pos``, and keep the first ``limit`` distinct keys.

    Returns the ``per`` columns, ``key``, ``source`` (the name of the list where the key first
    appears) and ``slot``, numbered from 1.
    """
    entries = union_by_name(
        df.select(*per, key, lit(tier).alias("tier"), "pos", lit(name).alias("source"))
        for tier, (name, df) in enumerate(ranked_lists.items())
    )
    # Ungrouped top-k lists are small, so merge them in one partition to avoid a shuffle.
    entries = entries if per else entries.coalesce(1)
    deduplicated = first_per_key(entries, [*per, key], ["tier", "pos"])
    return top_k(deduplicated, ["tier", "pos"], limit, "slot", per).drop("tier", "pos")
