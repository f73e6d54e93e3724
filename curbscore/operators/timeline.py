"""Per-key time series operators that are safe under heavy key skew."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, desc, explode, lit, struct, when

from curbscore.execution import materialize
from curbscore.functions.times import ceil_time, floor_time, interval_literal
from curbscore.operators.joins import salted_join
from curbscore.operators.ordered import Aggregate, with_running_aggregates
from curbscore.operators.selection import last_per_key, union_by_name


def as_of_join(
    probes: DataFrame,
    events: DataFrame,
    key: str,
    probe_time: str,
    event_time: str,
    max_age: timedelta,
) -> DataFrame:
    """Join each probe row to its key's latest event at or before the probe's time.

    The event columns are null if there is no such event or it is older than ``max_age``.
    ``events`` must have one row per key and time. Both sides are unioned into one timeline,
    which avoids a range join.
    """
    event_cols = [
        event_time,
        *(name for name in events.columns if name not in (key, event_time)),
    ]
    timeline = union_by_name(
        [
            probes.withColumns({"_time": col(probe_time), "_is_probe": lit(True)}),
            events.select(
                key,
                col(event_time).alias("_time"),
                lit(False).alias("_is_probe"),
                struct(*event_cols).alias("_event"),
            ),
        ]
    )
    latest_event_agg = {"_latest": (F.max, col("_event"))}
    matched = with_running_aggregates(
        materialize(timeline), ["_time", "_is_probe"], latest_event_agg, per=[key]
    )
    is_recent = col("_latest")[event_time] >= col(probe_time) - interval_literal(
        max_age
    )
    return matched.filter("_is_probe").select(
        *probes.columns,
        *(when(is_recent, col("_latest")[name]).alias(name) for name in event_cols),
    )


def as_of_grid(
    events: DataFrame,
    key: str,
    order_by: Sequence[str],
    step: timedelta,
    max_age: timedelta,
) -> DataFrame:
    """Forward-fill each key's latest event, for up to ``max_age``, onto a regular time grid.

    The grid times ``as_of`` are multiples of ``step``. ``order_by`` must start with the event
    time. Grid-aligned probes can equi-join the result and avoid the sort in ``as_of_join``.
    """
    event_time = col(order_by[0])
    as_of = col("as_of")
    bucketed = events.withColumn("as_of", ceil_time(event_time, step))
    grid_times = array(
        *(as_of + interval_literal(step * n) for n in range(max_age // step + 1))
    )
    forward_filled = last_per_key(bucketed, [key, "as_of"], order_by).withColumn(
        "as_of", explode(grid_times)
    )
    return last_per_key(
        forward_filled.filter(event_time >= as_of - interval_literal(max_age)),
        [key, "as_of"],
        order_by,
    )


def _assign_time_buckets(
    df: DataFrame, time: Column, step: timedelta, is_tail: bool, tie: int = 0
) -> DataFrame:
    """Add each row's time bucket and sort offset: latest first for tails, earliest for heads."""
    offset = time - floor_time(time, step)
    return df.withColumns(
        {
            "_step": floor_time(time, step),
            "_is_tail": lit(is_tail),
            "_offset": -offset if is_tail else offset,
            "_tie": lit(tie),
        }
    )


def _aggregate_overlapping_periods(
    period_starts: DataFrame,
    event_totals: DataFrame,
    duration: timedelta,
    agg_funcs: Mapping[str, Aggregate],
) -> DataFrame:
    """Roll up aggregates per ``(key, _time)`` into aggregates per period ``(key, start)``.

    With time buckets of size ``duration``, a period is the tail of one bucket plus the head of the
    next, and both are running aggregates. Sorted by ``_offset`` and ``_tie``, each comes right
    after the events it covers; an event at the same offset is included in a tail but not a head.
    """
    key, start_col = period_starts.columns
    unaligned_starts = period_starts.filter(
        col(start_col) > floor_time(col(start_col), duration)
    )
    tails = _assign_time_buckets(
        period_starts, col(start_col), duration, is_tail=True, tie=1
    )
    heads = _assign_time_buckets(
        unaligned_starts,
        col(start_col) + interval_literal(duration),
        duration,
        is_tail=False,
        tie=-1,
    )
    boundaries = union_by_name([tails, heads])
    bucket_keys = [key, "_step", "_is_tail"]
    events = union_by_name(
        _assign_time_buckets(event_totals, col("_time"), duration, is_tail)
        for is_tail in (True, False)
    )
    timeline = materialize(
        union_by_name([boundaries, events.join(boundaries, bucket_keys, "left_semi")])
    )
    running_aggs = {name: (agg_func, col(name)) for name, agg_func in agg_funcs.items()}
    return (
        with_running_aggregates(
            timeline, ["_offset", "_tie"], running_aggs, per=bucket_keys
        )
        .filter(col(start_col).isNotNull())
        .groupBy(key, start_col)
        .agg(*(agg_func(name).alias(name) for name, agg_func in agg_funcs.items()))
    )


def with_period_aggregates(
    periods: DataFrame,
    events: DataFrame,
    key: str,
    start_col: str,
    event_time: str,
    duration: timedelta,
    aggregates: Mapping[str, tuple[Aggregate, Column]],
) -> DataFrame:
    """Add aggregates of each key's events in the period ``[start_col, start_col + duration)``.

    They are null for periods without events. Periods may overlap, and no range join is needed.
    If all periods start on a multiple of ``duration``, a plain ``groupBy`` is used.
    """
    agg_exprs = [
        agg_func(expr).alias(name) for name, (agg_func, expr) in aggregates.items()
    ]
    if periods.filter(col(start_col) > floor_time(col(start_col), duration)).isEmpty():
        period_totals = events.groupBy(
            key, floor_time(col(event_time), duration).alias(start_col)
        ).agg(*agg_exprs)
    else:
        event_totals = events.groupBy(key, col(event_time).alias("_time")).agg(
            *agg_exprs
        )
        agg_funcs = {name: agg_func for name, (agg_func, _) in aggregates.items()}
        period_starts = periods.select(key, start_col).distinct()
        period_totals = _aggregate_overlapping_periods(
            period_starts, event_totals, duration, agg_funcs
        )
    return salted_join(periods, period_totals, [key, start_col])


def change_points(
    df: DataFrame, key: str, order_by: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Return each key's first row and every row whose ``values`` differ from the previous row.

    The comparison is null-safe. ``previous`` is a struct of the previous row's values, or null
    for a key's first row.
    """
    current = struct(*values)
    previous_row_agg = {
        "previous": (F.max, struct(*order_by, current.alias("_values")))
    }
    return (
        with_running_aggregates(
            df, order_by, previous_row_agg, per=[key], include_current=False
        )
        .withColumn("previous", col("previous._values"))
        .filter(~current.eqNullSafe(col("previous")))
    )


def with_next_time(
    df: DataFrame, key: str, time_col: str, output_col: str
) -> DataFrame:
    """Add the time of the next row with the same key, or null for the key's last row."""
    next_time_agg = {output_col: (F.min, col(time_col))}
    return with_running_aggregates(
        df, [desc(time_col)], next_time_agg, per=[key], include_current=False
    )


def merge_intervals(
    intervals: DataFrame,
    key: str,
    start_col: str,
    end_col: str,
    max_gap: timedelta,
    aggregates: Mapping[str, Aggregate],
) -> DataFrame:
    """Merge each key's time intervals that overlap or are at most ``max_gap`` apart.

    Intervals that start in the same time bucket of size ``max_gap`` always merge, so they are
    pre-aggregated. The window then sees one row per bucket, even for a hot key.
    """
    agg_exprs = [
        F.min(start_col).alias(start_col),
        F.max(end_col).alias(end_col),
        *(agg_func(name).alias(name) for name, agg_func in aggregates.items()),
    ]
    buckets = intervals.groupBy(
        key, floor_time(col(start_col), max_gap).alias("_step")
    ).agg(*agg_exprs)
    window = Window.partitionBy(key).orderBy("_step")
    previous_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets.withColumn(
            "_after_pause",
            col(start_col) > previous_max_end + interval_literal(max_gap),
        )
        .withColumn("_span", count_if("_after_pause").over(window))
        .groupBy(key, "_span")
        .agg(*agg_exprs)
        .drop("_span")
    )
