"""Entity resolution: map the city names in all inputs to one canonical key per city.

Names are first normalized with ``fold_name``. A normalized name is *established* if it is in the
population list, is a place name returned by the weather service, or occurs in most inputs. Every
other name is mapped to at most one established name, using the highest-priority match.
Established names are never merged with each other, so one incorrect weather response cannot merge
two real cities. Listed cities with the same normalized name in different states also stay separate.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    length,
    lit,
    min_by,
    regexp_extract,
    size,
    sort_array,
    split,
    struct,
    when,
)

from curbscore.config import DEFAULT_MODEL, DemandModel
from curbscore.execution import run_concurrently, materialize
from curbscore.functions.text import normalize_name, clean_label, fold_name
from curbscore.model import cities, demand, weather
from curbscore.operators.joins import salted_join
from curbscore.operators.selection import first_per_key, last_per_key, union_by_name
from curbscore.operators.spelling import nearest_spelling
from curbscore.plans.population.listing import html_table_rows, read_tourism
from curbscore.plans.shortlist.scores import score_feeds
from curbscore.sources.inputs import Source, read_inputs
from curbscore.sources.schemas import FEED_SCHEMAS
from curbscore.sources.weather_log import read_responses

# Normalized names that indicate a missing city.
PLACEHOLDER_NAMES = ("", "unknown")
# A name found in at least this many of the seven inputs is assumed not to be a typo.
MIN_ESTABLISHED_SOURCES = 4
# Minimum name length per edit in a fuzzy match; short names are prone to false positives.
CHARACTERS_PER_EDIT = 5


class _CityMentions(NamedTuple):
    """All inputs that contain city names, parsed once for reuse."""

    list_rows: DataFrame
    answers: DataFrame
    feeds: dict[str, DataFrame]


def _read_city_mentions(spark: SparkSession, source: Source) -> _CityMentions:
    """Read all inputs; ``answers`` holds the latest weather reading per city and place name."""
    rows = html_table_rows(spark, source).filter(size("cells") >= cities.MIN_CELLS)
    responses = read_responses(spark, source, with_place=True)
    readings = weather.drop_missing_city(
        weather.get_valid_readings(responses, "place_name")
    )
    latest_readings = last_per_key(
        readings, ["city", "place_name"], weather.READING_ORDER_COLUMNS
    )
    return _CityMentions(
        *run_concurrently(
            spark,
            lambda: materialize(rows),
            lambda: materialize(latest_readings),
            lambda: read_inputs(spark, source, FEED_SCHEMAS),
        )
    )


def _build_name_variants(inputs: Sequence[DataFrame]) -> DataFrame:
    """Return each ``city`` key with its normalized ``name`` and an ``inputs`` source bitmask."""
    rows = union_by_name(
        df.select("city", lit(1 << bit).alias("bit")) for bit, df in enumerate(inputs)
    )
    keys = (
        cities.normalize_city_key(rows)
        .groupBy("city")
        .agg(bit_or("bit").alias("inputs"))
    )
    variants = materialize(keys.withColumn("name", fold_name("city")))
    is_symbols_only = (col("name") == "") & col("city").rlike(r"(?U)\S")
    variants = variants.withColumn(
        "name", when(is_symbols_only, col("city")).otherwise(col("name"))
    )
    return variants.filter(~col("name").isin(*PLACEHOLDER_NAMES))


def _is_listed() -> Column:
    return col("inputs") % 2 == 1


def _normalize_name_pairs(
    df: DataFrame, name: Column | str, target: Column | str
) -> DataFrame:
    return materialize(
        df.select(fold_name(name).alias("name"), fold_name(target).alias("target"))
    )


def _filter_unambiguous_pairs(pairs: DataFrame) -> DataFrame:
    """Keep the ``(name, target)`` pairs whose name maps to exactly one target."""
    unique_target = when(F.min("target") == F.max("target"), F.min("target"))
    return pairs.groupBy("name").agg(unique_target.alias("target")).dropna()


def _match_misspellings(names: DataFrame, established: DataFrame) -> DataFrame:
    """Fuzzy-match ``(name, target)`` pairs with a length-based limit. Anagrams count as one edit."""
    name_chars, target_chars = (
        sort_array(split(name, "")) for name in ("name", "suggestion")
    )
    edit_count = when(name_chars == target_chars, 1).otherwise(col("distance"))
    return (
        nearest_spelling(names, established, "name")
        .filter(length("suggestion") >= edit_count * CHARACTERS_PER_EDIT)
        .select("name", col("suggestion").alias("target"))
    )


def _flag_established_names(
    variants: DataFrame, weather_aliases: DataFrame
) -> DataFrame:
    """Return ``(name, established)`` for every normalized name."""
    places = weather_aliases.select(
        col("target").alias("name"), lit(True).alias("is_place")
    )
    is_established = (
        _is_listed()
        | col("is_place")
        | (bit_count("inputs") >= MIN_ESTABLISHED_SOURCES)
    )
    return materialize(
        union_by_name([variants, places])
        .groupBy("name")
        .agg(
            bit_or("inputs").alias("inputs"), (count("is_place") > 0).alias("is_place")
        )
        .dropna(subset="inputs")
        .select("name", is_established.alias("established"))
    )


def _map_to_canonical_names(
    names: DataFrame, former_names: DataFrame, weather_aliases: DataFrame
) -> DataFrame:
    """Map each normalized ``name`` to its canonical ``target``, with the ``match`` type."""
    established = names.filter("established").select("name")
    unestablished = names.filter("NOT established").select("name")
    matches_by_priority = {
        "former_name": _filter_unambiguous_pairs(former_names),
        "weather_alias": _filter_unambiguous_pairs(weather_aliases),
        "misspelling": _match_misspellings(unestablished, established),
    }
    candidates = (
        union_by_name(
            pairs.withColumns({"order": lit(priority), "match": lit(match_type)})
            for priority, (match_type, pairs) in enumerate(matches_by_priority.items())
        )
        .join(unestablished, "name", "left_semi")
        .join(established.toDF("target"), "target", "left_semi")
    )
    default_match = when(col("established"), "established").otherwise("unresolved")
    return names.join(
        first_per_key(candidates, ["name"], ["order"]), "name", "left"
    ).select(
        "name",
        coalesce("target", "name").alias("target"),
        coalesce("match", default_match).alias("match"),
    )


def _canonical_key() -> Column:
    """Select the group's key found in the most inputs; ties prefer listed, then shorter keys."""
    sort_key = struct(-bit_count("inputs"), ~_is_listed(), length("city"), "city")
    return min_by("city", sort_key).alias("identity")


def _find_homonyms(variants: DataFrame, list_rows: DataFrame) -> DataFrame:
    """Return ``(name, city, identity)`` for listed keys whose normalized name is in multiple states."""
    listings = cities.normalize_city_key(cities.parse_population(list_rows)).dropna(
        subset="state"
    )
    first_listings = first_per_key(
        listings.dropna(subset="population"), ["city"], ["page_id", "row_pos"]
    )
    by_state = variants.join(first_listings.select("city", "state"), "city").groupBy(
        "name", "state"
    )
    places = by_state.agg(_canonical_key(), collect_list("city").alias("keys"))
    places = places.withColumn("states", count("*").over(Window.partitionBy("name")))
    homonyms = places.filter("states > 1")
    return materialize(
        homonyms.select("name", explode("keys").alias("city"), "identity")
    )


def _disambiguate_homonyms(resolved: DataFrame, homonyms: DataFrame) -> DataFrame:
    """Resolve keys that map to multiple homonyms by exact key, then by accent-sensitive name.

    A key that is still ambiguous remains unresolved and is its own identity.
    """
    if homonyms.isEmpty():
        return resolved
    ambiguous_targets = homonyms.select(col("name").alias("target"))
    accented_pairs = homonyms.select(normalize_name("city"), "identity").toDF(
        "name", "target"
    )
    accent_lookup = _filter_unambiguous_pairs(accented_pairs)
    matched_key = coalesce("listed_as", "spelt_as")
    match_type = when(matched_key == col("city"), "established").when(
        matched_key.isNotNull(), "variant"
    )
    disambiguated = (
        resolved.join(ambiguous_targets, "target", "left_semi")
        .join(
            homonyms.select("city", col("identity").alias("listed_as")), "city", "left"
        )
        .join(
            accent_lookup.toDF("bare", "spelt_as"),
            normalize_name("city") == col("bare"),
            "left",
        )
        .withColumn("identity", coalesce(matched_key, "city"))
        .withColumn("match", match_type.otherwise("unresolved"))
    )
    unambiguous = resolved.join(ambiguous_targets, "target", "left_anti")
    return unambiguous.unionByName(disambiguated.select(resolved.columns))


def _resolve_identities(mentions: _CityMentions) -> DataFrame:
    label = get("cells", cities.CITY_CELL)
    former_name = regexp_extract(label, r"(?is)\(formerly\s(.*)\)", 1)
    listed = mentions.list_rows.select(clean_label(label).alias("city"))
    variants, former_names, weather_aliases = run_concurrently(
        listed.sparkSession,
        lambda: _build_name_variants(
            [listed, mentions.answers, *mentions.feeds.values()]
        ),
        lambda: _normalize_name_pairs(
            mentions.list_rows.filter(former_name != ""), former_name, label
        ),
        lambda: _normalize_name_pairs(mentions.answers, "city", "place_name"),
    )
    name_mapping, homonyms = run_concurrently(
        listed.sparkSession,
        lambda: _map_to_canonical_names(
            _flag_established_names(variants, weather_aliases),
            former_names,
            weather_aliases,
        ),
        lambda: _find_homonyms(variants, mentions.list_rows),
    )

    identities = variants.groupBy(col("name").alias("target")).agg(_canonical_key())
    is_variant = (col("name") == col("target")) & (col("city") != col("identity"))
    resolved = salted_join(variants, name_mapping.join(identities, "target"), ["name"])
    resolved = resolved.withColumn(
        "match", when(is_variant, "variant").otherwise(col("match"))
    )
    return _disambiguate_homonyms(resolved, homonyms).select(
        "city",
        "identity",
        "match",
        bit_count("inputs").cast("long").alias("source_count"),
    )


def city_identity_resolution(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve the city keys in all seven inputs to one canonical key per city.

    Returns one row per city key found in any input. ``identity`` is the city's canonical key, and
    ``source_count`` is the number of inputs that contain the key. ``match`` is one of:

    * ``established``: the key is the canonical key of a known city;
    * ``variant``: it differs in accents, spacing, punctuation, a footnote or a suffix;
    * ``former_name``: the population list gives it as the city's former name;
    * ``weather_alias``: the weather service always resolves it to that city;
    * ``misspelling``: it is one or two edits from that city's name;
    * ``unresolved``: no match was found, so the key is its own identity.
    """
    return _resolve_identities(_read_city_mentions(spark, source))


def resolved_city_demand(
    spark: SparkSession, source: Source, model: DemandModel = DEFAULT_MODEL
) -> DataFrame:
    """Score and rank every city after resolving its name variants to one canonical key.

    This prevents missing signals and duplicate rows when inputs spell a city differently.
    """
    mentions = _read_city_mentions(spark, source)
    identities = materialize(_resolve_identities(mentions).select("city", "identity"))

    def canonicalize_city(df: DataFrame) -> DataFrame:
        joined = salted_join(
            cities.normalize_city_key(df), identities, ["city"], "inner"
        )
        return joined.withColumn("city", col("identity")).drop("identity")

    known_cities = cities.merge_city_sources(
        canonicalize_city(cities.parse_population(mentions.list_rows)),
        canonicalize_city(cities.get_max_tourists(read_tourism(spark, mentions.feeds))),
    )
    shares = materialize(
        demand.get_max_feed_shares(score_feeds(spark, mentions.feeds, model))
    )
    static_scores = cities.build_full_dimension(known_cities, model).join(
        demand.get_max_scores_per_city(canonicalize_city(shares)), "city", "left"
    )
    latest_weather = weather.with_weather_marks(
        weather.latest_readings(canonicalize_city(mentions.answers)), model
    )
    return demand.with_demand_rank(
        demand.build_market_matrix(static_scores, latest_weather, model)
    )
