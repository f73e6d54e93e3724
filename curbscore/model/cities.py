"""City dimension tables, shortlist selection, and population and tourism metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc_nulls_last,
    get,
    lit,
    nullif,
    size,
    trim,
    when,
)

from curbscore.config import DemandModel
from curbscore.functions.arithmetic import finite, floor_divide
from curbscore.functions.text import clean_label, normalize_key, parse_grouped_int
from curbscore.operators.joins import filter_by_keys
from curbscore.operators.selection import first_per_key, priority_union, top_k

LIST_ORDER = ("page_id", "row_pos")

# Zero-based cell indices in a population list row, and the minimum cell count of a valid row.
CITY_CELL, STATE_CELL, POPULATION_CELL = 1, 2, 3
MIN_CELLS = 5


def normalize_city_key(df: DataFrame) -> DataFrame:
    """Normalize ``city`` into a join key and drop rows where it is null or blank."""
    return df.filter(trim("city") != "").withColumn("city", normalize_key("city"))


def parse_population(table_rows: DataFrame) -> DataFrame:
    """Parse city, state and population from the cells of each population list row.

    ``status`` is ``short``, ``bad_population`` or ``valid``; no rows are dropped.
    """
    has_min_cells = size("cells") >= MIN_CELLS

    def get_cell(index: int) -> Column:
        return when(has_min_cells, get("cells", index))

    parsed = table_rows.select(
        *LIST_ORDER,
        clean_label(get_cell(CITY_CELL)).alias("city"),
        nullif(get_cell(STATE_CELL), lit("")).alias("state"),
        parse_grouped_int(get_cell(POPULATION_CELL)).alias("population"),
    )
    return parsed.withColumn(
        "status",
        when(col("city").isNull(), "short")
        .when(col("population").isNull(), "bad_population")
        .otherwise("valid"),
    )


def filter_valid_rows(population: DataFrame) -> DataFrame:
    """Return the parsed rows with a non-null population."""
    return population.filter(col("population").isNotNull()).drop("status")


def get_first_valid_rows(population: DataFrame, model: DemandModel) -> DataFrame:
    """Return ``(pos, city, population)`` for the first valid rows, by list order rather than size."""
    first_rows = top_k(
        filter_valid_rows(population), LIST_ORDER, model.population_picks
    )
    return first_rows.select("pos", "city", "population")


def get_first_listings(
    population: DataFrame, order_by: Sequence[str] = LIST_ORDER
) -> DataFrame:
    """Deduplicate by city, keeping the first valid row and dropping empty city names."""
    return first_per_key(
        filter_valid_rows(population).filter(col("city") != ""), ["city"], order_by
    )


def standardize_tourism(tourism_cities: DataFrame) -> DataFrame:
    """Normalize city names and set non-finite tourist counts to null; no rows are dropped."""
    return tourism_cities.select(
        normalize_key("city").alias("city"),
        finite(col("tourists_count_cr")).alias("tourists_count_cr"),
    )


def get_max_tourists(tourism: DataFrame) -> DataFrame:
    """Return the maximum tourist count per non-empty city name, or null if all counts are null."""
    with_city = tourism.filter(col("city") != "")
    return with_city.groupBy("city").agg(
        F.max("tourists_count_cr").alias("tourists_count_cr")
    )


def tourism_rank_order() -> list[Column]:
    """Return the sort order for the tourism ranking."""
    return [desc_nulls_last("tourists_count_cr"), asc("city")]


def select_shortlist(
    tourism: DataFrame, first_rows: DataFrame, model: DemandModel
) -> DataFrame:
    """Return ``(city, slot)`` for the most visited cities, filling spare slots from ``first_rows``."""
    has_city = col("city") != ""
    candidates_by_source = {
        "tourism": top_k(
            tourism.filter(has_city), tourism_rank_order(), model.tourism_picks
        ),
        "population": first_rows.filter(has_city),
    }
    return priority_union(candidates_by_source, "city", model.shortlist_size).select(
        "city", "slot"
    )


def on_shortlist(df: DataFrame, shortlist: DataFrame, model: DemandModel) -> DataFrame:
    """Normalize ``city`` and filter to shortlisted cities."""
    keyed = df.withColumn("city", normalize_key("city"))
    return filter_by_keys(keyed, shortlist, "city", at_most=model.shortlist_size)


def size_columns(model: DemandModel) -> dict[str, Column]:
    """Return ``population_L`` and ``tourists_count_cr``, filling nulls with the model's defaults."""
    population_lakhs = floor_divide(col("population"), model.population_unit)
    return {
        "population_L": coalesce(population_lakhs, lit(model.default_population)),
        "tourists_count_cr": coalesce("tourists_count_cr", lit(model.default_tourists)),
    }


def build_shortlist_dimension(
    shortlist: DataFrame, first_rows: DataFrame, tourism: DataFrame, model: DemandModel
) -> DataFrame:
    """Build size metrics for each shortlisted city. Population comes only from ``first_rows``."""
    return (
        shortlist.join(get_first_listings(first_rows, ["pos"]), "city", "left")
        .join(get_max_tourists(on_shortlist(tourism, shortlist, model)), "city", "left")
        .withColumns(size_columns(model))
        .select("city", "tourists_count_cr", "population_L")
    )


def merge_city_sources(population: DataFrame, tourism: DataFrame) -> DataFrame:
    """Full outer join the population list and the tourism feed into one row per city.

    Returns the columns of the city's first valid population row, its maximum
    ``tourists_count_cr``, and ``in_tourism``. Values missing from a source are null.
    """
    max_tourists = get_max_tourists(tourism).withColumn("in_tourism", lit(True))
    return (
        get_first_listings(population)
        .join(max_tourists, "city", "full")
        .fillna({"in_tourism": False})
    )


def build_full_dimension(cities: DataFrame, model: DemandModel) -> DataFrame:
    """Build the dimension of all known cities: state, size metrics and flags for defaulted values."""
    return cities.select(
        "city",
        coalesce("state", lit("unknown")).alias("state"),
        *(value.alias(name) for name, value in size_columns(model).items()),
        cities["population"].isNull().alias("population_defaulted"),
        cities["tourists_count_cr"].isNull().alias("tourists_defaulted"),
    )
