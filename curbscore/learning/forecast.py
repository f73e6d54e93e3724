"""Hourly ride forecasting.

A forecast is a city's baseline level multiplied by hour, day-type and weather effects. Cities
with few or no observations are shrunk towards a prior level predicted from their signals.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    exp,
    lit,
    log,
    weekday,
)

from curbscore.config import DEFAULT_MODEL, SIGNALS, DemandModel, ScoreBands
from curbscore.execution import run_concurrently, materialize
from curbscore.functions.arithmetic import lookup_literal
from curbscore.functions.times import timestamp_literal
from curbscore.learning.backtest import read_ride_counts
from curbscore.learning.linear import predict_power_law
from curbscore.learning.poisson import fit_effects
from curbscore.model import rides
from curbscore.model.signals import score_city
from curbscore.model.weather import get_valid_readings
from curbscore.operators.joins import salted_join
from curbscore.plans.market.all_cities import compute_static_signals
from curbscore.sinks.outputs import Dataset, Output, Outputs
from curbscore.sources.inputs import Source
from curbscore.sources.weather_log import read_responses

LEVELS = Dataset("ride_model_levels", "city string, level double")
EFFECTS_FILE = "ride_model_effects.json"

_FEATURES = [f"{signal}_score" for signal in SIGNALS if signal != "weather"]
# Weight of the signal-based prior level, as a pseudo-count of rides.
_PRIOR_RIDES = 4.0
# L2 penalty that shrinks the effects of rare conditions towards zero.
_RIDGE = 10.0


def _get_band_scores(score_bands: ScoreBands) -> list[int]:
    return sorted(
        {score_bands.otherwise, *(score for _, _, score in score_bands.bands)}
    )


def _encode_conditions(model: DemandModel) -> list[tuple[Column, int]]:
    """Return a zero-based category index and a cardinality for each hourly condition.

    Weekdays and weekends have separate hour categories. For weather scores, index 0 means unknown.
    """
    is_weekend = weekday(col("hour_start").cast("date")) >= 5
    conditions = [(F.hour("hour_start") + 24 * is_weekend.cast("int"), 48)]
    for name, score_bands in (
        ("temp_marks", model.temperature_marks),
        ("rain_marks", model.rain_marks),
    ):
        scores = _get_band_scores(score_bands)
        index = coalesce(array_position(lit(scores), col(name)), lit(0))
        conditions.append((index, len(scores) + 1))
    return conditions


def _cell_index(model: DemandModel) -> Column:
    """Combine the encoded conditions into a row index for ``_build_design_matrix``."""
    cell = lit(0)
    for index, cardinality in _encode_conditions(model):
        cell = cell * cardinality + index
    return cell.cast("int")


def _build_design_matrix(model: DemandModel) -> np.ndarray:
    """One-hot encode each cell's hour, weekend flag, hour-weekend interaction and weather scores."""
    cardinalities = [cardinality for _, cardinality in _encode_conditions(model)]
    indices = np.indices(cardinalities).reshape(len(cardinalities), -1)
    weekend, hour = np.divmod(indices[0], 24)
    indicators = [
        np.eye(cardinality)[index] for index, cardinality in zip(indices, cardinalities)
    ]
    return np.column_stack([np.eye(24)[hour], weekend, *indicators])


def train_ride_model(
    hourly_df: DataFrame,
    signals: DataFrame,
    outputs: Outputs,
    model: DemandModel = DEFAULT_MODEL,
) -> None:
    """Fit and save the ride model.

    ``hourly_df`` holds hourly ride counts with weather scores; ``signals`` holds per-city scores.
    """
    cells = hourly_df.groupBy("city", _cell_index(model).alias("cell"))
    cells = materialize(
        cells.agg(F.sum("counts").alias("counts"), F.sum("rides").alias("rides"))
    )
    design = _build_design_matrix(model)
    factors = np.exp(
        design @ fit_effects(cells, design, _RIDGE, tolerance=1e-5)
    ).tolist()

    exposure = col("counts") * lookup_literal(factors, "array<double>")[col("cell")]
    city_totals = cells.groupBy("city").agg(
        F.sum("rides").alias("rides"), F.sum(exposure).alias("exposure")
    )
    cities = materialize(
        signals.join(city_totals, "city", "full")
        .withColumn("observed", col("rides") / col("exposure"))
        .fillna(0.0, subset=["rides", "exposure"])
    )
    prior_level = predict_power_law(cities, _FEATURES, "observed")
    level = (col("rides") + _PRIOR_RIDES) / (
        col("exposure") + _PRIOR_RIDES / prior_level
    )
    levels = outputs.write(LEVELS, cities.withColumn("level", level))
    typical_level = levels.agg(exp(avg(log("level")))).first()[0] or 0.0
    artifact = {
        "model": model.to_dict(),
        "typical_level": typical_level,
        "cell_factors": factors,
    }
    outputs.files.write_json(outputs.path(EFFECTS_FILE), artifact)


def predict_rides(hourly_df: DataFrame, outputs: Outputs) -> DataFrame:
    """Add a ``predicted_rides`` column using the saved model.

    ``hourly_df`` requires ``city``, ``hour_start`` and the nullable ``temp_marks`` and
    ``rain_marks``. Unseen cities fall back to the geometric mean of the city levels.
    """
    artifact = outputs.files.read_json(outputs.path(EFFECTS_FILE))
    cell = _cell_index(DemandModel.from_dict(artifact["model"]))
    factor = lookup_literal(artifact["cell_factors"], "array<double>")[cell]
    level = coalesce("level", lit(artifact["typical_level"]))
    with_levels = hourly_df.join(outputs.read(LEVELS), "city", "left")
    return with_levels.withColumn("predicted_rides", level * factor).drop("level")


def ride_forecast(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    model: DemandModel = DEFAULT_MODEL,
    train_before: datetime | None = None,
) -> DataFrame:
    """Train on the counts before ``train_before``, save the model, and predict the rest.

    By default, the holdout period is the last observed day and the three days before it. Each
    hour uses only weather data fetched by the start of that hour.
    """
    outputs = Outputs.at(spark, output)
    counts = read_ride_counts(spark, source)
    readings = get_valid_readings(read_responses(spark, source))
    hourly_df, cities = run_concurrently(
        spark,
        lambda: materialize(
            rides.with_prior_weather(
                rides.aggregate_hourly_counts(counts), readings, model
            )
        ),
        lambda: materialize(compute_static_signals(spark, source, model)),
    )
    signals = score_city(cities, model).withColumn("city_score", col("city_pct"))
    if train_before is None:
        last_day = (
            hourly_df.agg(F.max(col("hour_start").cast("date"))).first()[0]
            or date.today()
        )
        train_before = datetime.combine(last_day - timedelta(days=3), time())
    is_training = col("hour_start") < timestamp_literal(train_before)
    train_ride_model(
        hourly_df.filter(is_training),
        signals.select("city", *_FEATURES),
        outputs,
        model,
    )

    predictions = predict_rides(
        hourly_df.filter(~is_training).drop("counts", "rides"), outputs
    )
    joined = salted_join(
        counts.filter(~is_training), predictions, ["city", "hour_start"]
    )
    return joined.select(*counts.columns, "predicted_rides")
