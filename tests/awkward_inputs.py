"""A small set of raw inputs in which nearly every row is an edge case.

All data, including the corrupted pages, payloads and files, is synthetic.
"""

from __future__ import annotations

import math

from tests.support import at, make_population_page, make_payload, make_response

MAX_LONG = 2**63 - 1
# Hours from the start of 2024 to the New York DST transition from 02:00 to 03:00.
DST_GAP_HOUR = (31 + 29 + 9) * 24 + 2
FRESHNESS_CUTOFF_HOUR = 13 * 24 + 9


def _location_fields(lat: object, lon: object, place_id: object) -> dict:
    return {"coord": {"lat": lat, "lon": lon}, "id": place_id}


PAGES = [
    (
        7,
        make_population_page(
            ("Gum", "South", "99,999"), ("Alder", "South", "5"), ("Hazel", "all", "0")
        ),
    ),
    (-1, None),
    (0, ""),
    (1, "<table class='wikitable-key'><tr><td>1</td></tr></table><p>No list</p>"),
    (
        3,
        make_population_page(
            ("Alder (Old Town)", "North", "1,23,45,678"),
            ("<a href='#'>Birch</a>&nbsp;", "North", "9.876.543"),
            ("", "North", "800,000"),
            ("Noted", "North", "3,000,000[2]"),
            ("C&#233;dre[b]", "", "4,199,999"),
            ("Birch", "South", "1,000"),
            ("Huge", "north", "9" * 20),
            ("Dogwood, &quot;East&quot;", "north", "12.5"),
            ("Ivy", "unknown", "2,500,000<td><table><tr><td>wards<td>5</table>"),
        ),
    ),
    (
        9,
        "<TABLE CLASS=wikitable><TR><TH>No.<TR><TD>1<TD>Juniper<TD>South<TD>700000<TD><TR><TD>2",
    ),
]

TOURISM = [
    ("Elm", 9.0),
    (" ELM ", 9.0),
    ("Fir", 2.0),
    ("Alder", 2.0),
    ("Alder", math.nan),
    ("Alder", math.nan),
    ("Birch\t", 2.0),
    ("Gum", None),
    ("Kapok", math.inf),
    ("Larch", -1.0),
    ("Ivy", 0.0),
    ("ivy", -0.0),
    (None, 50.0),
    ("  ", 40.0),
]

MOVEMENTS = [
    ("Alder", 2, 9, 900, 310),
    ("Alder", 2, 9, 900, 310),
    (" BIRCH", None, None, 420, 1_431_656),
    ("Elm", 1, 1, None, 5),
    ("Fir", 0, 0, MAX_LONG, 1),
    ("Larch", 0, 0, -1, -900_000),
    ('Dogwood, "East"', 0, 0, 0, 0),
    ("", 1, 1, 1, 1),
    (None, None, None, None, None),
]

POI = [
    ("Alder", 4100, 9000, 510, 150),
    ("Adler", 1, 2, 3, 4),
    ("Cedre[b]", 900, 2500, 120, 30),
    ("Elm", 400, 1800, 90, 10),
    ("elm", 100, 200, 10, 5),
    ("elm", None, 200, 10, 5),
    ("Fir", MAX_LONG, 1, -5, 0),
    ("G", 0, 0, 0, 0),
    (None, 7, 7, 7, 7),
]

SAFETY = [
    ("Alder", 40, 70),
    ("Birch", 55, 36),
    ("Elm", 10, 646),
    ("Fir", None, 20),
    ("Fir", 30, None),
    ("Gum", 98, -1),
    ("Nowhere", 900, 0),
]

THIRD_PARTIES = [
    ("Alder", 7_000_000_000, 5_000_000_000),
    ("alder ", 7_000_000_000, None),
    ("Birch", 400, 600),
    ("Gum", 600, 400),
    ("Elm", None, None),
    ("Fir", MAX_LONG, 1),
    ("Larch", -5_000_000_000, 0),
    ('two\r\nlines, "quoted" ', 1, 1),
    ("", 3, 3),
    (None, 3, 3),
    (None, 3, 3),
]

WEATHER = [
    make_response(
        1, "alder", 0, make_payload(20, 0, **_location_fields(10, 179.99, 1))
    ),
    make_response(
        1, "alder", 0, make_payload(20, 0, **_location_fields(10, 179.99, 1))
    ),
    make_response(
        2, "Alder ", 6, make_payload(30.01, 2, **_location_fields(10, 179.99, 2))
    ),
    make_response(
        3, "alder", 6, make_payload(19.99, 5.01, **_location_fields(91, 0, "3"))
    ),
    make_response(4, "alder", 6, '{"cod":429}'),
    make_response(5, "alder", 7, '{"cod":"404","main":null}'),
    make_response(5, "alder", 7, '{"cod":"404","main":null}'),
    make_response(6, "alder", 9, make_payload(25, 10.5)),
    make_response(7, "alder", 12.5, None),
    make_response(8, "alder", 23.75, make_payload(295.15, -1)),
    make_response(9, "alder", 24, make_payload(22, 0.5)),
    make_response(10, "alder", 24.5, make_payload(22, "heavy")),
    make_response(11, "alder", 40, make_payload(22)[:-1]),
    make_response(
        12,
        "birch",
        FRESHNESS_CUTOFF_HOUR,
        make_payload(30, 10, **_location_fields(10, -179.99, 2)),
    ),
    make_response(13, "elm", 2, make_payload(22) + "x"),
    make_response(14, "elm", 3, make_payload("22", cod=4.5)),
    make_response(15, "elm", 4, ""),
    make_response(16, "elm", 5, "[]"),
    make_response(
        17,
        "fir",
        DST_GAP_HOUR + 0.5,
        make_payload(1e2, 3, **_location_fields(10, -179.99, 4)),
    ),
    make_response(18, "fir", DST_GAP_HOUR - 2.5, make_payload(-4, 3, id=4.5)),
    make_response(19, "gum", 1, make_payload(21, **_location_fields(89.99, 0, 4))),
    make_response(
        20, "ivy", 2, make_payload(21, **_location_fields(89.99, 180, 2**63))
    ),
    make_response(21, "nowhere", 3, '{ "rain": {"3h": 9},\n "main": {"temp": 0} }\n'),
    make_response(22, None, 3, make_payload(21, 1, **_location_fields(0, 0, 1))),
    make_response(23, " ", 3, make_payload(21, 1, **_location_fields(0, 0, 4))),
    (24, "gum", at(30), at(29.5), "null"),
    (25, "gum", at(31), at(100), make_payload(True, cod=True)),
]

REVENUE_HEADER = "city,revenue_delivery_apps,revenue_ride_sharing\n"
SAFETY_HEADER = "city,safety_index,crime_rate\n"

FEED_FILES = [
    (1, "poi.csv", at(0), None),
    (2, "poi.csv", at(0), ""),
    (3, "poi.csv", at(0), "city,office_count"),
    (
        4,
        "poi.csv",
        at(0),
        '\ufeff" MALLS_COUNT ",City,office_count,pg_count,col_uni_count,city\r\n'
        '1,"Dogwood, ""East""", +2 ,-3,"4",x\r\n\r\n'
        '1,"open,2,3,4,x\n1,"a"b,2,3,4,x\n1,O"Hara,2.0,1e3,99999999999999999999,x\n'
        '1,"",,,,\n1,Elm\n1,Fir,2,3,4,x,surplus\n \n,Gum,,,,',
    ),
    (5, "poi.csv", at(1), "\ncity,office_count\nAlder,1\n"),
    (6, "poi.csv", at(1), '"city,office_count\nAlder,1\n'),
    (7, "poi.csv.tmp", at(1), "a,b,c,\n1,.5,x,\n2,1e999,3,\n"),
    (
        8,
        "tourism_cities.csv",
        at(1),
        "city,tourists_count_cr\nA,1e999\nB,NaN\nC,-.5\nD,1d\nE,7.",
    ),
    (
        9,
        "third_parties.csv",
        at(5),
        f"{REVENUE_HEADER}Birch,400,600\nNew,1,\nGum,1,1\nGUM,2,2",
    ),
    (
        10,
        "third_parties.csv",
        at(2),
        f"{REVENUE_HEADER}Birch,9,9\nElm,,\nOak,{2**53 + 1},0",
    ),
    (11, "safety.csv", at(1), f"{SAFETY_HEADER}Alder,1,\nBirch,,\n{SAFETY_HEADER}"),
    (12, "safety.csv", at(3), f"{SAFETY_HEADER}Alder,1,\nBirch,,\n"),
    (13, "safety.csv", at(2), f"{SAFETY_HEADER}Alder,9,9\nAlder,2,2\n"),
    (14, "safety.csv", at(2), f"{SAFETY_HEADER}Alder,3,3\n"),
    (15, "movements.csv", at(2), "city,airport_count\nAlder,1\n"),
]

RIDE_COUNTS = [
    (1, "Alder", at(0), 10),
    (2, "alder", at(0), 20),
    (3, "alder", at(3), 0),
    (4, "alder", at(4), 7),
    (5, "alder", at(6), 90),
    (6, "alder", at(23), 5),
    (7, "alder", at(23.5), 6),
    (8, "alder", at(23.75), 6),
    (9, "birch", at(FRESHNESS_CUTOFF_HOUR), 40),
    (10, "fir", at(DST_GAP_HOUR), 40),
    (11, "gum", at(1), 3),
    (12, "stranger", at(400), 8),
    (13, "elm", at(1), -1),
    (14, "elm", at(1), None),
    (15, None, at(3), 4),
    (16, " ", at(3), 4),
]

EDGE_CASE_INPUTS = {
    "population_pages": PAGES,
    "tourism_cities": TOURISM,
    "movements": MOVEMENTS,
    "poi": POI,
    "safety": SAFETY,
    "third_parties": THIRD_PARTIES,
    "weather_payloads": WEATHER,
    "feed_files": FEED_FILES,
    "ride_counts": RIDE_COUNTS,
}
