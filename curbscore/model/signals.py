"""The six city signals, each expressed as a percentage share of its own total.

A feed's total covers all of its rows, including duplicates and unknown cities, because shares are
computed before cities are matched. A row with a null component gets a null score.
"""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_multiply

from curbscore.config import DemandModel
from curbscore.functions.arithmetic import checked_sum, percent
from curbscore.model.weather import comfort_score
from curbscore.operators.shares import exact_sums, global_aggregate, share_of_total
from curbscore.sources.schemas import get_measure_columns

# Maps each feed signal to the column holding its raw value, before conversion to a share.
RAW_COLUMNS = {
    "revenue": "city_revenue",
    "transport": "transport_raw_score",
    "poi": "poi_raw_score",
    "safety": "safety_raw",
}
SIZE_COLUMNS = ("population_L", "tourists_count_cr")


def _with_signal_score(
    df: DataFrame, signal: str, raw_col: str, model: DemandModel
) -> DataFrame:
    shares = df.withColumn(f"{signal}_pct", share_of_total(df, raw_col))
    return shares.withColumn(
        f"{signal}_score", F.round(f"{signal}_pct", model.decimals)
    )


def _score_feed(
    feed: DataFrame, signal: str, raw_value: Column, model: DemandModel
) -> DataFrame:
    return _with_signal_score(
        feed.withColumn(RAW_COLUMNS[signal], raw_value),
        signal,
        RAW_COLUMNS[signal],
        model,
    )


def with_transport_volume(transport: DataFrame, model: DemandModel) -> DataFrame:
    """Add daily passenger volumes for air (``flight_pop``) and rail (``rail_pop``)."""
    return transport.withColumns(
        {
            "flight_pop": try_multiply(
                "flights_per_day", lit(model.passengers_per_flight)
            ),
            "rail_pop": try_multiply("trains_per_day", lit(model.passengers_per_train)),
        }
    )


def city_revenue() -> Column:
    """Return the sum of delivery and ride-sharing revenue."""
    return checked_sum(*get_measure_columns("third_parties"))


def score_revenue(third_parties: DataFrame, model: DemandModel) -> DataFrame:
    """Add ``city_revenue``, its share ``revenue_pct``, and the rounded ``revenue_score``."""
    return _score_feed(third_parties, "revenue", city_revenue(), model)


def score_transport(transport: DataFrame, model: DemandModel) -> DataFrame:
    """Add the air and rail passenger total, its share and the rounded ``transport_score``."""
    return _score_feed(
        transport, "transport", checked_sum("flight_pop", "rail_pop"), model
    )


def score_poi(poi: DataFrame, model: DemandModel) -> DataFrame:
    """Add the number of points of interest, its share and the rounded ``poi_score``."""
    return _score_feed(poi, "poi", checked_sum(*get_measure_columns("poi")), model)


def score_safety(safety: DataFrame, model: DemandModel) -> DataFrame:
    """Add ``(safety_index + 100 - crime_rate) / 2``, its share and the rounded ``safety_score``."""
    component_sum = col("safety_index").cast("decimal(20,0)") - col("crime_rate") + 100
    scored = _score_feed(safety, "safety", component_sum * lit(Decimal("0.5")), model)
    return scored.withColumn("safety_raw", col("safety_raw").cast("double"))


def score_weather(weather: DataFrame, model: DemandModel) -> DataFrame:
    """Add the raw comfort score, its share and the rounded ``weather_score``."""
    raw_scores = weather.withColumn("weather_raw_score", comfort_score())
    return _with_signal_score(raw_scores, "weather", "weather_raw_score", model)


def size_shares(totals: Column | Mapping[str, Column]) -> dict[str, Column]:
    """Return the population and tourist shares and their mean, given the ``SIZE_COLUMNS`` totals."""
    population_pct, tourist_pct = (
        percent(col(name), totals[name]) for name in SIZE_COLUMNS
    )
    return {
        "population_pct": population_pct,
        "tourist_pct": tourist_pct,
        "city_pct": (population_pct + tourist_pct) / 2,
    }


def score_city(dimension: DataFrame, model: DemandModel) -> DataFrame:
    """Add the ``size_shares`` columns and the rounded ``city_score``."""
    shares = size_shares(
        global_aggregate(dimension, exact_sums(dimension, *SIZE_COLUMNS))
    )
    score = F.round("city_pct", model.decimals)
    return dimension.withColumns(shares).withColumn("city_score", score)
