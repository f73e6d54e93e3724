"""Spelling suggestions for city names, and alias groups derived from weather responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from curbscore.execution import materialize
from curbscore.model.cities import normalize_city_key, filter_valid_rows
from curbscore.model.weather import get_valid_readings
from curbscore.operators.components import with_component
from curbscore.operators.joins import salted_join
from curbscore.operators.selection import union_by_name
from curbscore.operators.spelling import nearest_spelling
from curbscore.plans.population.listing import population_rows
from curbscore.sources.inputs import Source, read_inputs
from curbscore.sources.schemas import FEED_SCHEMAS
from curbscore.sources.weather_log import read_responses


def city_name_suggestions(spark: SparkSession, source: Source) -> DataFrame:
    """Suggest the closest listed city, within edit distance 2, for each unlisted feed name.

    The search is exhaustive within that distance. Unmatched names are kept with a null suggestion.
    """
    listed = filter_valid_rows(population_rows(spark, source)).select(
        "city", lit(True).alias("listed")
    )
    feeds = [
        df.select("city") for df in read_inputs(spark, source, FEED_SCHEMAS).values()
    ]
    by_city = normalize_city_key(union_by_name([listed, *feeds])).groupBy("city")
    names = materialize(by_city.agg((count("listed") > 0).alias("listed")))
    unlisted = names.filter("NOT listed").select("city")
    return unlisted.join(
        nearest_spelling(unlisted, names.filter("listed"), "city"), "city", "left"
    )


def city_alias_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group city names into connected components by the weather place IDs they share.

    A group with multiple cities suggests a former name; one with multiple places suggests a
    mismatch. Only a city with more than one place ID can connect two places, so only those cities
    contribute edges.
    """
    readings = get_valid_readings(
        read_responses(spark, source, with_place=True), "place_id"
    )
    city_places = materialize(readings.select("city", "place_id").dropna().distinct())
    min_place_ids = city_places.groupBy("city").agg(F.min("place_id").alias("home"))
    city_places = materialize(salted_join(city_places, min_place_ids, ["city"]))
    city_places = materialize(
        with_component(city_places, "home", city_places.select("home", "place_id"))
    )
    is_min_place = col("place_id") == col("home")
    groups = city_places.groupBy("component").agg(
        F.min("city").alias("group_city"),
        count_if(is_min_place).alias("group_cities"),
        count_distinct("place_id").alias("group_places"),
    )
    city_components = city_places.filter(is_min_place).select("city", "component")
    return salted_join(city_components, groups, ["component"]).drop("component")
