"""Transform stored weather responses into readings with comfort scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from curbscore.config import DemandModel
from curbscore.functions.arithmetic import map_to_band_score
from curbscore.functions.text import city_key
from curbscore.operators.selection import last_per_key

READING_ORDER_COLUMNS = ("fetched_at", "response_id")
MEASUREMENT_COLUMNS = ("temperature", "rainfall_mm")
SCORED_READING_COLUMNS = ("temperature", "temp_marks", "rainfall_mm", "rain_marks")


def with_weather_marks(readings: DataFrame, model: DemandModel) -> DataFrame:
    """Add the banded scores ``temp_marks`` and ``rain_marks``."""
    return readings.withColumns(
        {
            "temp_marks": map_to_band_score(
                col("temperature"), model.temperature_marks
            ),
            "rain_marks": map_to_band_score(col("rainfall_mm"), model.rain_marks),
        }
    )


def comfort_score() -> Column:
    """Return the sum of a reading's temperature and rain marks."""
    return col("temp_marks") + col("rain_marks")


def get_valid_readings(responses: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the valid decoded responses with their city key, keeping duplicate deliveries.

    Skipping deduplication saves a shuffle for any result that duplicates cannot affect.
    """
    return responses.filter(col("temperature").isNotNull()).select(
        "response_id",
        city_key().alias("city"),
        "fetched_at",
        *MEASUREMENT_COLUMNS,
        *extra_cols,
    )


def deduplicate_readings(responses: DataFrame, model: DemandModel) -> DataFrame:
    """Return the distinct valid readings with their marks. ``city`` is null if missing."""
    scored = with_weather_marks(get_valid_readings(responses).distinct(), model)
    return scored.select("response_id", "city", "fetched_at", *SCORED_READING_COLUMNS)


def drop_missing_city(readings: DataFrame) -> DataFrame:
    """Drop readings with a null city."""
    return readings.filter(col("city").isNotNull())


def latest_readings(readings: DataFrame) -> DataFrame:
    """Return each city's most recently fetched reading. Ties go to the highest ``response_id``."""
    return last_per_key(drop_missing_city(readings), ["city"], READING_ORDER_COLUMNS)


def get_latest_weather(responses: DataFrame, model: DemandModel) -> DataFrame:
    """Return each city's latest valid reading with its marks, ignoring later failed responses."""
    return with_weather_marks(latest_readings(get_valid_readings(responses)), model)


def get_latest_geolocated_readings(responses: DataFrame) -> DataFrame:
    """Return each city's latest reading among those with valid coordinates."""
    return latest_readings(
        get_valid_readings(responses, "lat", "lon").dropna(subset="lat")
    )
