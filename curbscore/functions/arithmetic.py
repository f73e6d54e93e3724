"""Overflow-safe arithmetic whose results do not depend on partitioning."""

from __future__ import annotations

import json
import math
import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    from_json,
    lit,
    pmod,
    try_add,
    try_divide,
    when,
)
from pyspark.sql.types import DataType, DoubleType, FloatType

from curbscore.config import ScoreBands

_BAND_OPERATORS = {
    "==": operator.eq,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}


def finite(value: Column) -> Column:
    """Return the value, or null if it is NaN or infinite."""
    return when(F.abs(value) < math.inf, value)


def lookup_literal(values: Sequence | Mapping, data_type: str) -> Column:
    """Build a lookup array or map as one constant; ``F.lit`` would add an expression per entry."""
    return from_json(lit(json.dumps(values)), data_type)


def sum_in_order(terms: Iterable[Column]) -> Column:
    """Add terms from left to right, so the floating-point result is deterministic."""
    return reduce(operator.add, terms)


def checked_sum(*columns: str) -> Column:
    """Sum the named columns row-wise; return null if any is null or an addition overflows."""
    return reduce(try_add, map(col, columns))


def weighted_sum(weights: Mapping[str, float]) -> Column:
    """Sum ``column * weight`` in the order of the mapping."""
    return sum_in_order(col(name) * float(weight) for name, weight in weights.items())


def floor_divide(value: Column, divisor: Column | int) -> Column:
    """Floor-divide an integer, staying exact for values beyond double precision."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def percent(part: Column, total: Column) -> Column:
    """Return ``part / total * 100`` as a double, or null if ``total`` is 0."""
    return try_divide(part.cast("double"), total.cast("double")) * 100


def map_to_band_score(value: Column, score_bands: ScoreBands) -> Column:
    """Return the score of the first band that matches the value, or null for null input."""
    score = when(value.isNull(), None)
    for op, threshold, band_score in score_bands.bands:
        score = score.when(_BAND_OPERATORS[op](value, threshold), band_score)
    return score.otherwise(score_bands.otherwise).cast("long")


def exact_sum(
    value: Column, data_type: DataType, window: WindowSpec | None = None
) -> Column:
    """Return an aggregate sum, as a double, that is independent of row order.

    Values are summed as decimals, so integers cannot overflow and 0.1 + 0.2 - 0.3 is 0. Any part
    of a very large or small double that does not fit the decimal is summed separately, not lost.
    """

    def sum_as_double(term: Column) -> Column:
        return (F.sum(term) if window is None else F.sum(term).over(window)).cast(
            "double"
        )

    if isinstance(data_type, (DoubleType, FloatType)):
        decimal_value = value.try_cast("decimal(28,18)")
        remainder = value - coalesce(decimal_value.cast("double"), lit(0.0))
        return coalesce(sum_as_double(decimal_value), lit(0.0)) + sum_as_double(
            remainder
        )
    return sum_as_double(value.cast(f"decimal(38,{getattr(data_type, 'scale', 0)})"))
