"""Skyline (Pareto frontier) queries: the rows that no other row dominates."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, desc, lit

from curbscore.execution import materialize, register_pickle_by_value
from curbscore.functions.arithmetic import sum_in_order
from curbscore.operators.selection import union_by_name

register_pickle_by_value(__name__)

INITIAL_PIVOTS = 1024
MAX_PIVOTS = 131_072
_COMPARISONS_PER_STEP = 200_000


def _non_dominated_indices(points: np.ndarray, leaders: np.ndarray) -> np.ndarray:
    """Return the indices of the points that no pivot in ``leaders`` dominates.

    Dominated points are pruned after each batch of pivots.
    """
    remaining = np.arange(len(points))
    while len(remaining) and len(leaders):
        batch_size = max(_COMPARISONS_PER_STEP // len(remaining), 1)
        pivots = leaders[:batch_size]
        candidates = points[remaining, None]
        leaders = leaders[batch_size:]
        remaining = remaining[
            ~(
                (pivots >= candidates).all(axis=2) & (pivots > candidates).any(axis=2)
            ).any(axis=1)
        ]
    return remaining


def _drop_dominated(
    df: DataFrame, columns: Sequence[str], leaders: np.ndarray
) -> DataFrame:
    broadcast_pivots = df.sparkSession.sparkContext.broadcast(leaders)

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = np.column_stack([batch[name].to_numpy() for name in columns])
            yield batch.take(_non_dominated_indices(points, broadcast_pivots.value))

    return df.mapInArrow(filter_batches, df.schema)


def compute_skyline(
    df: DataFrame, columns: Sequence[str], leaders: int = INITIAL_PIVOTS
) -> DataFrame:
    """Return the rows for which no other is at least as high in all ``columns`` and higher in one.

    When sorted by descending sum, a row can only be dominated by an earlier row. Each iteration
    broadcasts the top rows as pivots (initially ``leaders`` of them, growing to at most
    ``MAX_PIVOTS``) and drops every row they dominate. Non-dominated pivots are final; the other
    remaining rows, typically very few, go into the next iteration.
    The columns must be non-null doubles.
    """
    sort_key = array(sum_in_order(map(col, columns)), *columns)
    skyline_parts = []
    while True:
        top_rows = df.select(sort_key.alias("key")).orderBy(desc("key")).limit(leaders)
        pivot_keys = np.array([row.key for row in top_rows.collect()]).reshape(
            -1, len(columns) + 1
        )
        candidates = _drop_dominated(df, columns, pivot_keys[:, 1:])
        if len(pivot_keys) < leaders:
            return union_by_name([*skyline_parts, candidates])
        candidates = materialize(candidates)
        is_pivot = sort_key >= lit(pivot_keys[-1].tolist())
        skyline_parts.append(candidates.filter(is_pivot))
        df = candidates.filter(~is_pivot)
        leaders = min(leaders * 4, MAX_PIVOTS)
