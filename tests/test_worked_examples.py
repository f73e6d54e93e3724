"""Test jobs on small synthetic inputs against hand-computed results, covering ties, nulls and boundaries."""

import math
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pytest

from curbscore import Clock, DemandModel
from curbscore.jobs import JOBS
from tests.support import (
    assert_rows,
    at,
    make_population_page,
    make_payload,
    make_response,
    write_inputs,
)


class Example(NamedTuple):
    inputs: dict
    rows: list
    arguments: dict = {}


MILD = make_payload(25)
COOL = make_payload(15)
HOT = make_payload(35)
FAILED = '{"cod":500}'
REVENUE_HEADER = "city,revenue_delivery_apps,revenue_ride_sharing\n"
SAFETY_HEADER = "city,safety_index,crime_rate\n"
TIED_CITIES = [("Alder", 1.0), ("Birch", 1.0)]
CORRECTED_REVENUE = {
    "third_parties": [
        ("Alder", 10, 5),
        ("alder", 10, None),
        ("ALDER", None, 99),
        ("Birch", 20, None),
        ("Cedar", 10, 5),
        ("Dogwood", 5, 5),
        (None, 1, 1),
    ],
    "feed_files": [
        (
            1,
            "third_parties.csv",
            at(2),
            REVENUE_HEADER + "Alder,2,2\nElm,10,5\nCedar,x,1",
        ),
        (
            2,
            "third_parties.csv",
            at(2),
            REVENUE_HEADER + "Alder,30,3\nAlder,10,10\nBirch,20,\nDogwood,,5",
        ),
        (3, "third_parties.csv", at(1), REVENUE_HEADER + "Alder,1,1"),
    ],
}
MIXED_TYPES_CSV = f' A ,"B,b",c,d,e\n 1 ,1e3,x,,{2**63}\n+2,2,3, ,1\n\nx\n"x,x,x,x,x'
PAGE_WITH_ONE_VALID_ROW = make_population_page(("Alder", "N", "1"), ("Birch", "N", "x"))

EXAMPLES = {
    "weather_gaps": Example(
        {
            "weather_payloads": [
                *(
                    make_response(n, "Alder", hour, MILD)
                    for n, hour in enumerate([30, 0, 6, 12.5, 12.5])
                ),
                *(
                    make_response(n, " ALDER", hour, FAILED)
                    for n, hour in enumerate([6, 7, 12, 12.5, 40], 10)
                ),
                make_response(11, " ALDER", 7, FAILED),
                *(
                    make_response(n, city, 9 * n, MILD)
                    for n, city in enumerate([None, " "] * 2, 20)
                ),
            ]
        },
        [("alder", at(6), at(12.5), 2), ("alder", at(12.5), at(30), 0)],
    ),
    "state_shortlists": Example(
        {
            "population_pages": [
                (2, make_population_page(("Solo", "S", "1"), ("Lost", "N", "1"))),
                (
                    1,
                    make_population_page(
                        ("Solo", "N", "x"), ("Solo", "n", "1"), ("Lost", "", "1")
                    ),
                ),
                (
                    3,
                    make_population_page(
                        *((city, "N", "1") for city in "lkjihgfedcba")
                    ),
                ),
            ],
            "tourism_cities": [
                *zip("abccdefg", [1, 1, 0.5, 9, None, 2, 3, 1]),
                ("Lost", 99),
            ],
        },
        [
            *(("N", rank, city, "tourism") for rank, city in enumerate("cfeab", 1)),
            *(("N", rank, city, "population") for rank, city in enumerate("lkjih", 6)),
            ("n", 1, "solo", "population"),
        ],
    ),
    "city_priority_order": Example(
        {
            "tourism_cities": [
                *zip([*"ÉBaa", "nil", None, " "], [2, 2, 1, 2, None, 9, 9])
            ],
            "population_pages": [
                (2, make_population_page(("X", "N", "9"), ("Y", "N", "1"))),
                (
                    1,
                    make_population_page(
                        ("X", "N", "many"), ("Y", "N", "1"), ("B", "N", "1")
                    ),
                ),
            ],
        },
        [
            *(
                (city, rank, "tourism")
                for rank, city in enumerate(["a", "b", "é", "nil"], 1)
            ),
            ("y", 5, "population"),
            ("x", 6, "population"),
        ],
    ),
    "share_reconciliation": Example(
        {
            "tourism_cities": TIED_CITIES,
            "third_parties": [
                ("Alder", 10, 10),
                ("alder ", 5, 5),
                ("Alder", None, 1),
                ("Birch", None, 1),
                ("Fir", 20, 0),
                (None, 5, 0),
                (" ", 5, 0),
            ],
            "poi": [("Alder", 0, 0, 0, 0)] * 2,
        },
        [
            ("revenue", "used", 2, 100 / 3, 33.33),
            ("revenue", "repeat", 2, 100 / 6, 16.67),
            ("revenue", "off_shortlist", 1, 100 / 3, 33.33),
            ("revenue", "no_city", 2, 100 / 6, 16.66),
            ("poi", "used", 1, 0.0, 0.0),
            ("poi", "repeat", 1, 0.0, 0.0),
        ],
    ),
    "revenue_upsert": Example(
        CORRECTED_REVENUE,
        [
            ("alder", 10, 10, 2, "updated"),
            ("birch", 20, None, 2, "unchanged"),
            ("cedar", 10, 5, None, "unchanged"),
            ("dogwood", None, 5, 2, "updated"),
            ("elm", 10, 5, 1, "inserted"),
        ],
    ),
    "revenue_score_refresh": Example(
        CORRECTED_REVENUE,
        [
            ("alder", 37.5, 40.0, 1, 1),
            ("birch", None, None, None, None),
            ("cedar", 37.5, 30.0, 1, 2),
            ("dogwood", 25.0, None, 3, None),
            ("elm", None, 30.0, None, 2),
        ],
    ),
    "safety_history": Example(
        {
            "feed_files": [
                (1, "safety.csv", at(4), SAFETY_HEADER + "Alder,1,"),
                (2, "safety.csv", at(2), SAFETY_HEADER + "Alder,1,"),
                (3, "safety.csv", at(3), SAFETY_HEADER + "Alder,7,7"),
                (4, "safety.csv", at(3), SAFETY_HEADER + "Alder,9,9\nALDER,2,2"),
                (5, "safety.csv", at(1), SAFETY_HEADER + "Alder,1,"),
            ]
        },
        [
            ("alder", at(1), at(3), 1, None),
            ("alder", at(3), at(4), 2, 2),
            ("alder", at(4), None, 1, None),
        ],
    ),
    "csv_schema_inference": Example(
        {
            "feed_files": [
                (1, "a.tmp", at(0), MIXED_TYPES_CSV),
                (2, "poi.csv", at(0), "a\n1\na"),
                *(
                    (n, "poi.csv", at(0), text)
                    for n, text in enumerate([None, "\na", '"a\n1'], 3)
                ),
            ]
        },
        [
            (1, 1, "a", "long", 2),
            (1, 2, "b,b", "double", 2),
            (1, 3, "c", "string", 2),
            (1, 4, "d", "string", 0),
            (1, 5, "e", "double", 2),
            (2, 1, "a", "string", 2),
        ],
    ),
    "hourly_demand_backfill": Example(
        {
            "tourism_cities": TIED_CITIES,
            "weather_payloads": [
                make_response(1, "alder", 6.5, MILD),
                make_response(3, "birch", 9, HOT),
                make_response(2, "birch", 9, MILD),
            ],
        },
        [
            (at(7), "alder", 100.0, 20.33, 66.31),
            (at(7), "birch", 0.0, 10.33, 33.69),
            (at(8), "alder", 100.0, 20.5, 66.13),
            (at(8), "birch", 0.0, 10.5, 33.87),
            (at(9), "alder", 62.5, 17.08, 53.95),
            (at(9), "birch", 37.5, 14.58, 46.05),
        ],
    ),
    "signal_sensitivity": Example(
        {
            "tourism_cities": TIED_CITIES,
            "poi": [("Birch", 1, 1, 1, 1)],
            "third_parties": [("Alder", 1, 1)],
            "safety": [("Alder", 1, 1)],
        },
        [
            *(
                (empty_signal, "alder", 35.0, 1, 0)
                for empty_signal in ("transport", "weather")
            ),
            *(
                (empty_signal, "birch", 25.0, 2, 0)
                for empty_signal in ("transport", "weather")
            ),
            ("city", "alder", 25.0, 1, 0),
            ("city", "birch", 15.0, 2, 0),
            ("poi", "alder", 35.0, 1, 0),
            ("poi", "birch", 10.0, 2, 0),
            ("revenue", "alder", 20.0, 2, -1),
            ("revenue", "birch", 25.0, 1, 1),
            ("safety", "alder", 25.0, 1, 0),
            ("safety", "birch", 25.0, 2, 0),
        ],
    ),
    "demand_backtest": Example(
        {
            "tourism_cities": [(city, 1.0) for city in "abcd"],
            "poi": [(city, 1, 1, 1, 1) for city in "bc"],
            "ride_counts": [
                (row_id, city, at(0), rides)
                for row_id, (city, rides) in enumerate(
                    zip("aAbccdx", [0, 2, 2, 6, -1, None, 5])
                )
            ],
        },
        [
            *(
                (constant_signal, 3, None, None)
                for constant_signal in "city transport revenue weather safety".split()
            ),
            *(
                (signal, 3, math.sqrt(3 / 7), math.sqrt(3) / 2)
                for signal in ("poi", "blend")
            ),
        ],
    ),
    "stream_marks_changes": Example(
        {
            "weather_payloads": [
                make_response(5, "alder", 500, MILD),
                *[make_response(4, "Alder", 2, HOT)] * 2,
                make_response(3, "alder", 2, COOL),
                make_response(2, "alder", 1, MILD),
                make_response(1, "alder", 0, MILD),
                make_response(6, "alder", 3, FAILED),
                make_response(7, "birch", 3, HOT),
                make_response(8, None, 3, HOT),
                make_response(9, None, 4, MILD),
            ]
        },
        [
            (3, "alder", at(2), 100, 75),
            (4, "alder", at(2), 75, 60),
            (5, "alder", at(500), 60, 100),
        ],
    ),
    "stream_reject_rate": Example(
        {
            "weather_payloads": [
                *[make_response(1, "alder", 1, MILD)] * 2,
                make_response(2, None, 1.25, None),
            ]
        },
        [
            (at(0.25), 1, 0, 0.0),
            *((at(window_start), 2, 1, 50.0) for window_start in (0.5, 0.75, 1)),
            (at(1.25), 1, 1, 100.0),
        ],
    ),
    "shortlist_review": Example(
        {"tourism_cities": [*zip("abcd", [2, 1, 1, 0])], "poi": [("c", 1, 1, 1, 1)]},
        [
            ("c", 20.0, 1, None, "overlooked"),
            ("a", 7.5, 2, 1, "confirmed"),
            ("b", 5.0, 3, 2, "overrated"),
        ],
        {"model": DemandModel(tourism_picks=2, shortlist_size=2)},
    ),
    "weather_poll_plan": Example(
        {
            "tourism_cities": [
                (city, 1.0) for city in ("stale", "flaky", "fresh", "unseen")
            ],
            "weather_payloads": [
                make_response(1, "stale", 0, MILD),
                make_response(2, "stale", 101, HOT),
                make_response(3, "flaky", 88, MILD),
                *[make_response(4, "flaky", 90, FAILED)] * 2,
                make_response(5, "fresh", 100, MILD),
                make_response(6, "unseen", 101, FAILED),
            ],
        },
        [
            ("stale", 25 / 3, at(0), 1.0, 1.0, 25 / 3, 1),
            ("unseen", 5.0, None, 1.0, 1.0, 5.0, 2),
            ("flaky", 25 / 3, at(88), 2 / 3, 0.5, 25 / 9, 3),
        ],
        {"clock": Clock(at(100))},
    ),
    "population_page_audit": Example(
        {
            "population_pages": [
                *enumerate(
                    [
                        None,
                        "",
                        "<p>",
                        "<p>",
                        PAGE_WITH_ONE_VALID_ROW,
                        PAGE_WITH_ONE_VALID_ROW,
                    ]
                ),
                (6, make_population_page(("Birch", "N", "x"))),
            ]
        },
        [
            (0, 0, 0, None, "blank"),
            (1, 0, 0, None, "blank"),
            (2, 0, 0, None, "no_list"),
            (3, 0, 0, 2, "no_list"),
            (4, 2, 1, None, "ok"),
            (5, 2, 1, 4, "repeat"),
            (6, 1, 0, None, "no_valid_rows"),
        ],
    ),
    "feed_header_drift": Example(
        {
            "feed_files": [
                (1, "safety.csv", at(5), SAFETY_HEADER),
                (2, "safety.csv", at(1), "\ufeff" + SAFETY_HEADER.upper()),
                (3, "safety.csv", at(2), "note, City ,crime_rate\r\nx,Alder,1"),
                (4, "safety.csv", at(3), None),
                (5, "safety.csv", at(4), '"city'),
                (6, "safety.csv.tmp", at(4), SAFETY_HEADER),
            ]
        },
        [
            ("safety", SAFETY_HEADER.strip(), 2, at(1), at(5), "", ""),
            ("safety", "note,city,crime_rate", 1, at(2), at(2), "safety_index", "note"),
            ("safety", None, 2, at(3), at(4), SAFETY_HEADER.strip(), ""),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Yield a future for each job's result. Jobs run concurrently because small jobs leave cores idle."""
    base_dir = tmp_path_factory.mktemp("examples")

    def run_example(name):
        inputs, _, job_kwargs = EXAMPLES[name]
        return JOBS[name](
            spark, write_inputs(base_dir / name, inputs), **job_kwargs
        ).toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_example, name) for name in EXAMPLES}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(name, results):
    assert_rows(results[name].result(), EXAMPLES[name].rows)
