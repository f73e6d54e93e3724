"""Geospatial distance functions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Return the great-circle distance between two points given in degrees."""
    lat_term = F.pow(sin(radians(lat2 - lat1) / 2), 2)
    lon_term = F.pow(sin(radians(lon2 - lon1) / 2), 2)
    half_chord = sqrt(lat_term + cos(radians(lat1)) * cos(radians(lat2)) * lon_term)
    return 2 * EARTH_RADIUS_KM * asin(when(half_chord > 1, 1.0).otherwise(half_chord))


def cartesian_km(lat: Column, lon: Column) -> dict[str, Column]:
    """Return Earth-centred ``x``, ``y`` and ``z``, which are continuous across the antimeridian."""
    axis_distance = EARTH_RADIUS_KM * cos(radians(lat))
    return {
        "x": axis_distance * cos(radians(lon)),
        "y": axis_distance * sin(radians(lon)),
        "z": EARTH_RADIUS_KM * sin(radians(lat)),
    }


def chord_km(distance_km: float) -> float:
    """Convert a great-circle distance to the straight-line chord length."""
    return (
        2 * EARTH_RADIUS_KM * math.sin(min(distance_km / EARTH_RADIUS_KM, math.pi) / 2)
    )
