"""Arithmetic on UTC timestamps stored as ``timestamp_ntz``.

Most Spark date functions first convert these values through the session time zone, which shifts
timestamps that fall in a daylight-saving gap. These helpers avoid that conversion.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import convert_timezone, expr, hour, lit, unix_micros

from curbscore.functions.arithmetic import floor_divide

HOUR = timedelta(hours=1)
MICROSECOND = timedelta(microseconds=1)
_EPOCH = datetime(1970, 1, 1)
_MIN_DATETIME = datetime.min


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def interval_literal(duration: timedelta) -> Column:
    """Return a day-time interval literal."""
    return expr(f"INTERVAL {duration // MICROSECOND} MICROSECONDS")


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in seconds, as an exact decimal."""
    return (end - start).cast("decimal(20,6)")


def as_utc_time(instant: Column) -> Column:
    """Convert a ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return timestamp_literal(_EPOCH) + interval_literal(MICROSECOND) * unix_micros(
        instant
    )


def floor_time(timestamp: Column, step: timedelta) -> Column:
    """Round down to a multiple of ``step``, a whole number of seconds, counted from midnight."""
    origin = timestamp_literal(_MIN_DATETIME)
    num_steps = floor_divide(
        (timestamp - origin).cast("long"), int(step.total_seconds())
    )
    return origin + interval_literal(step) * num_steps


def ceil_time(timestamp: Column, step: timedelta) -> Column:
    """Round up to a multiple of ``step``."""
    return floor_time(timestamp + interval_literal(step - MICROSECOND), step)


def is_on_days(date_col: Column, days: Iterable[date]) -> Column:
    """Return whether a date is in ``days``. Unlike ``isin``, this is pushed down as time ranges."""
    return reduce(operator.or_, (date_col == day for day in days), lit(False))


def hour_of_day(timestamp: Column, zone: str = "UTC") -> Column:
    """Return the local hour, 0 to 23, of a UTC timestamp in ``zone``."""
    return hour(convert_timezone(lit("UTC"), lit(zone), timestamp)).cast("long")
