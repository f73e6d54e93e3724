"""Names and schemas of the datasets written by a demand run.

Datasets bounded by the shortlist size or the hours in a day are single CSV files. Datasets that
grow with the input are tables, written in parallel.
"""

from __future__ import annotations

from curbscore.config import SIGNALS
from curbscore.sinks.outputs import Dataset

_DIMENSION_SCHEMA = "city string, tourists_count_cr double, population_L long"
_VOLUMES_SCHEMA = (
    "city string, airport_count long, rail_count long, flights_per_day long, "
    "trains_per_day long, flight_pop long, rail_pop long"
)

POPULATION = Dataset("most_pop_cities", "pos long, city string, population long")
TOURISM = Dataset("tourism_city", "city string, tourists_count_cr double")
SHORTLIST = Dataset("final_city_list", "city string, slot long")
CITIES = Dataset("cities", _DIMENSION_SCHEMA)
CITIES_FILE = Dataset("cities.csv", _DIMENSION_SCHEMA, order_by=("city",))
WEATHER_FILE = Dataset(
    "weather.csv",
    "city string, temperature double, temp_marks long, rainfall_mm double, rain_marks long",
    order_by=("city",),
)
WEATHER_FAILURES = Dataset(
    "weather_failures",
    "response_id long, city string, fetched_at timestamp_ntz, reason string, code string, "
    "payload string",
)
TRANSPORT = Dataset("transport", _VOLUMES_SCHEMA, csv_parts=True)
TRANSPORT_VOLUMES = Dataset("transport_volumes", _VOLUMES_SCHEMA)
TRANSPORT_FILE = Dataset("transport.csv", _VOLUMES_SCHEMA)
POI = Dataset(
    "points_of_interest",
    "city string, office_count long, pg_count long, col_uni_count long, malls_count long",
)
HOUR_PROFILE_FILE = Dataset(
    "time_value.csv", "hour long, time_value double", order_by=("hour",)
)

SCORES = {
    signal: Dataset(f"silver_{signal}_score", f"city string, {signal}_score double")
    for signal in SIGNALS
}
TIME_SCORES = Dataset("silver_time_score", "hour long, time_score double")
MATRIX_FILE = Dataset(
    "silver_all_scores.csv",
    "city string, city_score double, revenue_score double, weather_score double, "
    "transport_score double, poi_score double, safety_score double",
    order_by=("city",),
)
MATRIX_WITH_NULLS = Dataset(
    "shortlist_scores.csv", MATRIX_FILE.schema, order_by=("city",)
)

DEMAND_FILE = Dataset(
    "final_expected_demand.csv",
    "city string, expected_demand double, demand_rank long",
    order_by=("demand_rank",),
)
REPORT = Dataset(
    "silver_all_scores",
    "city string, city_score double, transport_score double, poi_score double, "
    "revenue_score double, weather_score double, safety_score double, time_score double, "
    "expected_demand double",
)
CONTRIBUTION_FILE = Dataset(
    "gold_contribution.csv", "city string, contribution double", order_by=("city",)
)
