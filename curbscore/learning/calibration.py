"""Calibrate the demand model's parameters from observed ride counts.

Each job writes a complete model file, which any demand job can read with ``load_model``.
"""

from __future__ import annotations

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, inline, lit

from curbscore.config import DEFAULT_MODEL, SIGNALS, DemandModel
from curbscore.execution import materialize
from curbscore.functions.arithmetic import lookup_literal
from curbscore.learning.backtest import read_ride_counts
from curbscore.learning.linear import compute_gram_matrices, non_negative_least_squares
from curbscore.learning.poisson import fit_effects
from curbscore.model.rides import with_mean_rides
from curbscore.plans.market.all_cities import score_market
from curbscore.sinks.model_files import save_model
from curbscore.sinks.outputs import Output, Outputs
from curbscore.sources.inputs import Source

WEIGHTS_FILE = "fitted_weights.json"
HOURS_FILE = "fitted_hours.json"


def fit_blend_weights(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    model: DemandModel = DEFAULT_MODEL,
) -> DataFrame:
    """Regress mean rides per city on the six signal scores using non-negative least squares.

    The coefficients are normalized to sum to ``1 - model.time_weight`` and saved as the weights
    in ``fitted_weights.json``. If all are 0, the input model's weights are saved instead.
    """
    cities = with_mean_rides(
        score_market(spark, source, model), read_ride_counts(spark, source)
    )
    terms = [*(col(f"{signal}_score") for signal in SIGNALS), col("mean_rides")]
    gram = compute_gram_matrices(cities, terms, lit(0)).get(
        0, np.zeros((len(terms), len(terms)))
    )
    coefficients = dict(zip(SIGNALS, non_negative_least_squares(gram).tolist()))
    total = sum(coefficients.values())
    weights = {
        s: c / total * (1 - model.time_weight) for s, c in coefficients.items() if total
    }

    fitted_model = replace(model, weights=weights or model.weights)
    save_model(spark, fitted_model, Outputs.at(spark, output).path(WEIGHTS_FILE))
    rows = [
        {"signal": signal, "coefficient": coefficient, "weight": weights.get(signal)}
        for signal, coefficient in coefficients.items()
    ]
    results = lookup_literal(
        rows, "array<struct<signal string, coefficient double, weight double>>"
    )
    return cities.agg(count("*").alias("cities")).select(inline(results), "cities")


def fit_hour_profile(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    model: DemandModel = DEFAULT_MODEL,
) -> DataFrame:
    """Estimate each hour's share of daily rides.

    Per-city fixed effects avoid overestimating hours observed mostly in large cities. The profile
    is saved to ``fitted_hours.json``, with null scores for unobserved hours. If there are no
    rides at all, the input model's profile is saved instead.
    """
    cells = materialize(
        read_ride_counts(spark, source)
        .groupBy("city", F.hour("hour_start").alias("cell"))
        .agg(
            count("*").alias("counts"),
            F.sum(col("rides").cast("double")).alias("rides"),
        )
    )
    nonzero_hours = sorted(
        cells.filter(col("rides") > 0).agg(collect_set("cell")).first()[0]
    )
    observed_hours = cells.agg(collect_set("cell")).first()[0]
    # Exclude hours with no rides from the fit: their factor is 0, which no finite effect produces.
    factors = np.zeros(24)
    effects = fit_effects(
        cells.filter(col("cell").isin(nonzero_hours)), np.eye(24)[:, nonzero_hours]
    )
    factors[nonzero_hours] = np.exp(effects)
    scores = tuple(
        (
            float(factors[hour] / factors.sum() * 100)
            if nonzero_hours and hour in observed_hours
            else None
        )
        for hour in range(24)
    )

    fitted_model = replace(
        model, hour_values=scores if nonzero_hours else model.hour_values
    )
    save_model(spark, fitted_model, Outputs.at(spark, output).path(HOURS_FILE))
    by_hour = cells.groupBy(col("cell").cast("long").alias("hour"))
    return by_hour.agg(F.sum("counts").alias("counts")).withColumn(
        "learned_score", lookup_literal(scores, "array<double>")[col("hour")]
    )
