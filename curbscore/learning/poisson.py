"""Poisson regression with per-city fixed effects.

Rides are modelled as ``level(city) * exp(design[cell] @ effects)``, where a cell is a combination
of hourly conditions. The optimal city levels have a closed form given ``effects``, so Newton's
method only optimizes that small vector. Each iteration is one pass over the cities, and the fit
typically converges in a few iterations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct

from curbscore.execution import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

_MAX_ITERATIONS = 200
_MAX_STEP = 3.0
_TOLERANCE = 1e-10
_ROUNDING_TOLERANCE = 1e-12


class _LikelihoodState(NamedTuple):
    """The log-likelihood, gradient and negative Hessian at a given effects vector."""

    likelihood: float
    gradient: np.ndarray
    curvature: np.ndarray


def _compute_batch_sums(
    cities: pa.ListArray, design: np.ndarray, effects: np.ndarray
) -> np.ndarray:
    """Return a batch's log-likelihood, gradient and negative Hessian as one flat vector."""
    cell_idx, counts, rides = (field.to_numpy() for field in cities.flatten().flatten())
    city_idx = cities.value_parent_indices().to_numpy()
    exposure = counts * np.exp(design @ effects)[cell_idx]
    share = exposure / np.bincount(city_idx, exposure)[city_idx]
    city_rides = np.bincount(city_idx, rides)
    expected_rides = np.bincount(cell_idx, city_rides[city_idx] * share, len(design))
    feature_means = np.zeros((len(cities), design.shape[1]))
    np.add.at(feature_means, city_idx, design[cell_idx] * share[:, None])
    gradient = (np.bincount(cell_idx, rides, len(design)) - expected_rides) @ design
    curvature = (design.T * expected_rides) @ design - (
        feature_means.T * city_rides
    ) @ feature_means
    return np.concatenate([[rides @ np.log(share)], gradient, curvature.ravel()])


def _evaluate_likelihood(
    cities: DataFrame, design: np.ndarray, ridge: float, effects: np.ndarray
) -> _LikelihoodState:
    num_effects = len(effects)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        initial = np.zeros(1 + num_effects + num_effects * num_effects)
        total = sum(
            (_compute_batch_sums(batch["cells"], design, effects) for batch in batches),
            initial,
        )
        yield pa.record_batch({"index": np.arange(len(total)), "value": total})

    sums = np.zeros(1 + num_effects + num_effects * num_effects)
    partial_sums = cities.mapInArrow(aggregate_partition, "index long, value double")
    for index, value in partial_sums.groupBy("index").sum("value").collect():
        sums[index] = value
    return _LikelihoodState(
        sums[0] - ridge * effects @ effects / 2,
        sums[1 : num_effects + 1] - ridge * effects,
        sums[num_effects + 1 :].reshape(num_effects, num_effects)
        + ridge * np.eye(num_effects),
    )


def _maximize_likelihood(
    evaluate: Callable[[np.ndarray], _LikelihoodState],
    rides_per_effect: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Run Newton's method with step halving, scaling each effect by its observed ride total."""
    effects = np.zeros(len(rides_per_effect))
    max_step = _MAX_STEP
    scale = np.sqrt(rides_per_effect + 1)
    state = evaluate(effects)
    for _ in range(_MAX_ITERATIONS):
        if (np.abs(state.gradient) <= tolerance * (rides_per_effect + 1)).all():
            return effects
        curvature = state.curvature / np.outer(scale, scale)
        step = (
            np.linalg.lstsq(curvature, state.gradient / scale, rcond=1e-13)[0] / scale
        )
        step *= min(1.0, max_step / np.abs(step).max())
        candidate = evaluate(effects + step)
        if (
            candidate.likelihood
            >= state.likelihood - _ROUNDING_TOLERANCE * rides_per_effect.sum()
        ):
            effects = effects + step
            state = candidate
            max_step = _MAX_STEP
        else:
            max_step = np.abs(step).max() / 2
    raise ArithmeticError(
        f"the Poisson fit did not converge in {_MAX_ITERATIONS} passes"
    )


def fit_effects(
    cells: DataFrame,
    design: np.ndarray,
    ridge: float = 0.0,
    tolerance: float = _TOLERANCE,
) -> np.ndarray:
    """Return the maximum-likelihood effects, with an optional ``ridge`` penalty.

    ``cells`` has one row per ``city`` and ``cell``, with the number of observations (``counts``)
    and their total ``rides``. ``cell`` is a row index into ``design``, which bounds the number of
    rows per city. The fit converges when expected and observed rides agree for every effect
    within the relative ``tolerance``.
    """
    observations = collect_list(struct("cell", "counts", "rides")).alias("cells")
    cities = cells.groupBy("city").agg(observations, F.sum("rides").alias("rides"))
    cities = materialize(cities.filter(col("rides") > 0).select("cells"))
    rides_per_cell = np.zeros(len(design))
    for cell, total in cells.groupBy("cell").sum("rides").collect():
        rides_per_cell[cell] = total
    return _maximize_likelihood(
        partial(_evaluate_likelihood, cities, design, ridge),
        rides_per_cell @ design,
        tolerance,
    )
