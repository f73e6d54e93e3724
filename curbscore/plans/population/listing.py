"""Readers for the population list and the tourism feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from curbscore.execution import materialize
from curbscore.functions.arithmetic import percent
from curbscore.model import cities
from curbscore.operators.selection import first_value
from curbscore.sources.html_tables import extract_table_rows
from curbscore.sources.inputs import Source, read_input


def html_table_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the cell text of the population table from every stored HTML page."""
    return extract_table_rows(read_input(spark, source, "population_pages"))


def population_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Parse every row of the population list, with a status giving the reason for any rejection."""
    return cities.parse_population(html_table_rows(spark, source))


def population_vs_first(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each valid row's population as a percentage of the first valid row's population."""
    valid_rows = materialize(
        cities.filter_valid_rows(population_rows(spark, source)).drop("state")
    )
    first_population = first_value(valid_rows, "population", cities.LIST_ORDER)
    return valid_rows.withColumns(
        {
            "first_population": first_population,
            "pct_of_first": percent(col("population"), first_population),
        }
    )


def read_tourism(spark: SparkSession, source: Source) -> DataFrame:
    """Read and standardize the tourism feed."""
    return cities.standardize_tourism(read_input(spark, source, "tourism_cities"))


def read_known_cities(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per city found in the population list or the tourism feed."""
    return cities.merge_city_sources(
        population_rows(spark, source), read_tourism(spark, source)
    )
