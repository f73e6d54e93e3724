"""Schemas of the raw inputs."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TIME = TimestampNTZType()


def _columns(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


# Each feed schema starts with the city column, followed by its measure columns.
FEED_SCHEMAS = {
    "tourism_cities": _columns(city=_TEXT, tourists_count_cr=_DOUBLE),
    "movements": _columns(
        city=_TEXT,
        airport_count=_LONG,
        rail_count=_LONG,
        flights_per_day=_LONG,
        trains_per_day=_LONG,
    ),
    "poi": _columns(
        city=_TEXT,
        office_count=_LONG,
        pg_count=_LONG,
        col_uni_count=_LONG,
        malls_count=_LONG,
    ),
    "safety": _columns(city=_TEXT, safety_index=_LONG, crime_rate=_LONG),
    "third_parties": _columns(
        city=_TEXT, revenue_delivery_apps=_LONG, revenue_ride_sharing=_LONG
    ),
}

INPUT_SCHEMAS = {
    **FEED_SCHEMAS,
    "population_pages": _columns(page_id=_LONG, html=_TEXT),
    "weather_payloads": _columns(
        response_id=_LONG, city=_TEXT, fetched_at=_TIME, stored_at=_TIME, payload=_TEXT
    ),
    "feed_files": _columns(
        file_id=_LONG, file_name=_TEXT, exported_at=_TIME, content=_TEXT
    ),
    "ride_counts": _columns(count_id=_LONG, city=_TEXT, hour_start=_TIME, rides=_LONG),
}


def get_measure_columns(feed: str) -> list[str]:
    """Return a feed's column names in schema order, excluding the city."""
    return FEED_SCHEMAS[feed].names[1:]
