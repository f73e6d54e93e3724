"""Test column expressions on boundary values and edge cases."""

import math
from datetime import UTC, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from curbscore.config import (
    RAIN_BANDS,
    TEMPERATURE_BANDS,
    Clock,
    DemandModel,
    ScoreBands,
)
from curbscore.functions import arithmetic, geo, text, times
from tests.support import collect_rows

MAX_LONG = 2**63 - 1
NEW_YORK_DST_GAP = datetime(2024, 3, 10, 2, 30)

CASES = {
    "temperature marks": (
        "double",
        lambda v: arithmetic.map_to_band_score(v, TEMPERATURE_BANDS),
        {19.99: 25, 20.0: 50, 30.0: 50, 30.01: 10, None: None},
    ),
    "rain marks": (
        "double",
        lambda v: arithmetic.map_to_band_score(v, RAIN_BANDS),
        {
            -1.0: 40,
            0.0: 50,
            0.01: 40,
            2.0: 40,
            2.01: 25,
            5.0: 25,
            5.01: 10,
            10.0: 10,
            10.01: 0,
        },
    ),
    "finite": (
        "double",
        arithmetic.finite,
        {1e308: 1e308, math.inf: None, -math.inf: None, math.nan: None},
    ),
    "whole units": (
        "long",
        lambda v: arithmetic.floor_divide(v, 100_000),
        {99_999: 0, 199_999: 1, -1: -1, 10**18 - 1: 10**13 - 1},
    ),
    "percent": (
        "long",
        lambda v: arithmetic.percent(lit(1), v),
        {4: 25.0, 0: None, None: None},
    ),
    "city key": (
        "string",
        text.city_key,
        {
            " ÉLM ": "élm",
            "Elm\t": "elm\t",
            "Elm\xa0": "elm\xa0",
            "  ": None,
            None: None,
        },
    ),
    "label": (
        "string",
        text.clean_label,
        {" Oak (West) ": "oak", "Oak[a]": "oak[a]", "Oak\xa0(x)": "oak", "(none)": ""},
    ),
    "folded name": (
        "string",
        text.fold_name,
        {"Mt. Cédre[b]\t": "mt cedre", "Ce\u0301dre (Urban)": "cedre", "पुणे": "पुणे"},
    ),
    "grouped digits": (
        "string",
        text.parse_grouped_int,
        {
            "1,23,456": 123456,
            "12.5": 125,
            "-5": None,
            "": None,
            "9" * 20: None,
            "१२": None,
        },
    ),
    "integer": (
        "string",
        text.parse_long,
        {
            "+7": 7,
            "-07": -7,
            str(-MAX_LONG - 1): -MAX_LONG - 1,
            "7\n": None,
            "7.0": None,
        },
    ),
    "decimal": (
        "string",
        text.parse_double,
        {
            "-.5": -0.5,
            "1E3": 1000.0,
            "1e999": None,
            "NaN": None,
            "1d": None,
            "0x1p3": None,
        },
    ),
    "local hour": (
        "timestamp_ntz",
        lambda v: times.hour_of_day(v, "Asia/Kolkata"),
        {
            datetime(2024, 1, 1, 3, 30): 9,
            datetime(2024, 1, 1, 3, 29, 59): 8,
            NEW_YORK_DST_GAP: 8,
        },
    ),
    "floor to the hour": (
        "timestamp_ntz",
        lambda v: times.floor_time(v, times.HOUR),
        {
            NEW_YORK_DST_GAP: datetime(2024, 3, 10, 2),
            datetime(1969, 12, 31, 23, 59, 59, 999_999): datetime(1969, 12, 31, 23),
        },
    ),
    "ceiling to the hour": (
        "timestamp_ntz",
        lambda v: times.ceil_time(v, times.HOUR),
        {
            datetime(2024, 1, 1, 5): datetime(2024, 1, 1, 5),
            datetime(2024, 1, 1, 5, 0, 0, 1): datetime(2024, 1, 1, 6),
        },
    ),
    "time of an instant": (
        "timestamp",
        times.as_utc_time,
        {NEW_YORK_DST_GAP.replace(tzinfo=UTC): NEW_YORK_DST_GAP},
    ),
    "kilometres along the equator": (
        "double",
        lambda v: F.round(geo.haversine_km(lit(0), lit(179.5), lit(0), v), 1),
        {179.5: 0.0, -179.5: 111.2, -0.5: 20015.1, None: None},
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_expression(spark, case):
    data_type, expression, expected = CASES[case]
    df = spark.createDataFrame([(value,) for value in expected], f"v {data_type}")
    assert collect_rows(df.select(expression(col("v")))) == [
        (e,) for e in expected.values()
    ]


def test_checked_sum_returns_null_on_intermediate_overflow(spark):
    rows = [(5, 1, -1), (MAX_LONG, 1, -1), (MAX_LONG, -1, 1), (5, None, 1)]
    df = spark.createDataFrame(rows, "a long, b long, c long")
    sums_df = df.select(arithmetic.checked_sum("a", "b", "c"))
    assert collect_rows(sums_df) == [(5,), (None,), (MAX_LONG,), (None,)]


def test_clock_normalizes_to_utc_and_reports_local_hour():
    noon_utc_plus_2 = datetime(2024, 7, 1, 12, tzinfo=timezone(timedelta(hours=2)))
    clock = Clock(noon_utc_plus_2, "America/New_York")
    assert (clock.as_of, clock.hour) == (datetime(2024, 7, 1, 10), 6)


def test_model_round_trips_through_dict():
    model = DemandModel(
        rain_marks=ScoreBands(((">", 1, 3),), 9), hour_values=(None, 1.5) * 12
    )
    assert DemandModel.from_dict(model.to_dict()) == model


@pytest.mark.parametrize(
    "mistake",
    [{"weights": {"city": 1.0}}, {"hour_values": (1,)}, {"shortlist_size": -1}],
)
def test_model_rejects_invalid_parameters(mistake):
    with pytest.raises(ValueError):
        DemandModel(**mistake)
