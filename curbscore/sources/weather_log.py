"""Decode the stored JSON responses from the weather service."""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    from_json,
    get,
    json_object_keys,
    lit,
    schema_of_variant,
    size,
    transform,
    when,
)
from pyspark.sql.types import StructType

from curbscore.execution import repartition_small_scan, with_column_once
from curbscore.functions.arithmetic import finite
from curbscore.sources.inputs import Source, has_explicit_input, read_input

DECODED_LOG_INPUT = "decoded_weather"
_DECODED_SCHEMA = (
    "response_id long, city string, fetched_at timestamp_ntz, stored_at timestamp_ntz, "
    "payload string, temperature double, rainfall_mm double, reason string, "
    "lat double, lon double, place_id long, place_name string"
)
_MEASUREMENT_FIELDS = "main struct<temp double>, rain struct<`1h` double>"
_LOCATION_FIELDS = "coord struct<lat double, lon double>, id long, name string"
# Randomize the wrapper's keys so that a payload cannot spoof them.
_ITEMS, _END = (f"{prefix}{secrets.token_hex(6)}" for prefix in "ie")
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def _parse_json_strict(payload: Column, *fields: str) -> Column:
    """Parse a payload as the first element of a JSON array whose second element is a sentinel.

    ``from_json`` stops after the first complete value and would accept trailing content.
    The sentinel is only parsed as the second element if the payload is exactly one value.
    """
    wrapped_json = concat(
        lit(f'{{"{_ITEMS}":['), payload, lit(f',{{"{_END}":true}}]}}')
    )
    item_schema = ", ".join([*fields, f"{_END} boolean"])
    return from_json(
        wrapped_json,
        f"{_ITEMS} array<struct<{item_schema}>>, fault string",
        _STRICT_JSON_OPTIONS,
    )


def _is_valid_json_object(parsed: Column) -> Column:
    items = parsed[_ITEMS]
    has_sentinel = (size(items) == 2) & get(items, 1)[_END]
    return (
        parsed["fault"].isNull() & get(items, 0).isNotNull() & has_sentinel
    ).eqNullSafe(True)


def _extract_json_fields(payload: Column, *fields: str) -> Column:
    """Extract the given fields as a struct, or null unless the payload is one valid JSON object.

    Individual fields are null on a type mismatch.
    """

    def extract_body(parsed: Column) -> Column:
        # A type mismatch also marks the record as corrupt, so re-parse those few payloads
        # to check their syntax only.
        is_object = _is_valid_json_object(parsed) | _is_valid_json_object(
            _parse_json_strict(payload)
        )
        return when(is_object, get(parsed[_ITEMS], 0))

    return transform(array(_parse_json_strict(payload, *fields)), extract_body)[0]


def decode_responses(responses_df: DataFrame, with_place: bool = False) -> DataFrame:
    """Add ``temperature``, ``rainfall_mm`` and ``reason`` to every stored response.

    A response is a valid reading if its payload is a single valid JSON object with a finite
    number at ``main.temp``. Its rainfall is the finite number at ``rain.1h``, defaulting to 0, and
    its ``reason`` is null. All other responses have null measurements and a rejection reason:
    ``empty``, ``not_object``, ``no_main`` or ``no_temperature``.

    ``with_place`` adds the location that the service resolved the city to: ``place_id``,
    ``place_name``, and ``lat`` and ``lon`` if both are valid.
    """
    payload, body = col("payload"), col("_body")
    fields = (
        [_MEASUREMENT_FIELDS, _LOCATION_FIELDS] if with_place else [_MEASUREMENT_FIELDS]
    )
    temperature = finite(body["main"]["temp"])
    rainfall = coalesce(finite(body["rain"]["1h"]), lit(0.0))
    columns = {
        "temperature": temperature,
        "rainfall_mm": when(temperature.isNotNull(), rainfall),
        "reason": when(temperature.isNotNull(), None)
        .when(payload.isNull() | (payload == ""), "empty")
        .when(body.isNull(), "not_object")
        .when(array_contains(json_object_keys(payload), "main"), "no_temperature")
        .otherwise("no_main"),
    }
    if with_place:
        lat = body["coord"]["lat"]
        lon = body["coord"]["lon"]
        has_valid_coords = lat.between(-90, 90) & lon.between(-180, 180)
        columns["lat"], columns["lon"] = when(has_valid_coords, lat), when(
            has_valid_coords, lon
        )
        columns["place_id"], columns["place_name"] = body["id"], body["name"]
    parsed_df = with_column_once(
        responses_df, "_body", _extract_json_fields(payload, *fields)
    )
    return parsed_df.withColumns(columns).drop("_body")


def read_responses(
    spark: SparkSession,
    source: Source,
    with_place: bool = False,
    wanted: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Read and decode the source's weather log, applying the ``wanted`` filter before parsing.

    If the source explicitly lists a ``decoded_weather`` input, read that and skip parsing.
    """
    if has_explicit_input(source, DECODED_LOG_INPUT):
        return wanted(
            read_input(
                spark, source, DECODED_LOG_INPUT, StructType.fromDDL(_DECODED_SCHEMA)
            )
        )
    raw_df = read_input(spark, source, "weather_payloads")
    return decode_responses(
        repartition_small_scan(wanted(raw_df), sized_like=raw_df), with_place
    )


def drop_valid_payloads(decoded_df: DataFrame) -> DataFrame:
    """Null out the raw payloads of valid readings, which account for most of the log's size."""
    return decoded_df.withColumn(
        "payload", when(col("temperature").isNull(), col("payload"))
    )


def get_rejected_responses(decoded_df: DataFrame) -> DataFrame:
    """Return the decoded responses that are not valid readings, with their raw payloads.

    ``code`` is the service's status code from the ``cod`` field, if it is a string or an integer.
    """
    payload = when(col("reason").isin("no_main", "no_temperature"), col("payload"))
    raw_code = from_json(payload, "cod string")["cod"]
    is_string = schema_of_variant(from_json(payload, "cod variant")["cod"]) == "STRING"
    code = when(raw_code.rlike(r"\A-?[0-9]+\z") | is_string, raw_code)
    return decoded_df.filter(col("temperature").isNull()).select(
        "response_id", "city", "fetched_at", "reason", code.alias("code"), "payload"
    )
