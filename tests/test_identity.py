"""Tests for city identity resolution, using synthetic names with known ground truth."""

import random
import string
from itertools import combinations

from curbscore.plans.names.identity import (
    city_identity_resolution,
    resolved_city_demand,
)
from tests.support import (
    assert_rows,
    make_population_page,
    make_payload,
    make_response,
    collect_rows,
    run_reference_sql,
    write_inputs,
)

LISTED_CITIES = [
    "Alderton (formerly Oakhollow)",
    "Aldertown",
    "Cédarville[b]",
    "Elm",
    "Birchington",
]
WEATHER_NAME_PAIRS = [
    ("alderton", "Alderton"),
    ("aldertown", "Alderton"),
    ("old birch", "Birchington"),
    ("crossroads", "Birchington"),
    ("crossroads", "Elm"),
    ("birchingdon", "Birchingdon"),
]
FEED_NAMES = [
    " ALDERTON ",
    "Alderton (Urban)",
    "Oakhollow",
    "Cedarville",
    "Ce\u0301darville\t",
    "Cedarvlile",
    "Elk",
    "Unknown",
    None,
]
IDENTITY_INPUTS = {
    "population_pages": [
        (
            1,
            make_population_page(
                *((name, "North", "500000") for name in LISTED_CITIES)
            ),
        )
    ],
    "weather_payloads": [
        make_response(
            response_id, city, response_id, make_payload(20, name=reported_name)
        )
        for response_id, (city, reported_name) in enumerate(WEATHER_NAME_PAIRS)
    ],
    "tourism_cities": [(name, 1.0) for name in FEED_NAMES],
    "safety": [("Cedarville", 50, 50)],
}


def test_resolves_each_match_type(spark, tmp_path):
    result = city_identity_resolution(spark, write_inputs(tmp_path, IDENTITY_INPUTS))
    assert_rows(
        result.select("city", "identity", "match"),
        [
            ("alderton", "alderton", "established"),
            ("alderton (urban)", "alderton", "variant"),
            ("oakhollow", "alderton", "former_name"),
            ("aldertown", "aldertown", "established"),
            ("cedarville", "cedarville", "established"),
            ("cédarville[b]", "cedarville", "variant"),
            ("ce\u0301darville\t", "cedarville", "variant"),
            ("cedarvlile", "cedarville", "misspelling"),
            ("birchington", "birchington", "established"),
            ("birchingdon", "birchingdon", "established"),
            ("old birch", "birchington", "weather_alias"),
            ("crossroads", "crossroads", "unresolved"),
            ("elm", "elm", "established"),
            ("elk", "elk", "unresolved"),
        ],
    )


def test_distinct_cities_with_similar_or_bracketed_names_are_not_merged(
    spark, tmp_path
):
    population_rows = [
        ("Sāra", "North", "900000"),
        ("Sara", "South", "300000"),
        ("Birch", "North", "1"),
    ]
    tourism_names = ["Sāra (Urban)", "Sàra", "(Old) Birch", "Birch (East) End", "???"]
    source = write_inputs(
        tmp_path,
        {
            "population_pages": [
                (
                    1,
                    make_population_page(
                        *population_rows, ("Sara[a]", "South", "300000")
                    ),
                )
            ],
            "tourism_cities": [(name, 1.0) for name in tourism_names],
        },
    )
    canonical_names = [
        "sāra",
        "sara",
        "sàra",
        "birch",
        "(old) birch",
        "birch (east) end",
        "???",
    ]
    variants = {"sāra (urban)": "sāra", "sara[a]": "sara"}
    identities_df = city_identity_resolution(spark, source).select("city", "identity")
    assert (
        dict(collect_rows(identities_df))
        == dict(zip(canonical_names, canonical_names)) | variants
    )
    assert_rows(
        resolved_city_demand(spark, source).select("city"),
        [(name,) for name in canonical_names],
    )


def test_resolves_synthetic_variants_with_high_precision_and_recall(spark, tmp_path):
    rng = random.Random(3)
    cities = [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(7, 12)))
        for _ in range(300)
    ]
    cities += [f"{city}a" for city in cities[:30]]
    ground_truth = {}
    for city in cities:
        pos = rng.randrange(len(city) - 3)
        transposed = city[:pos] + city[pos + 1] + city[pos] + city[pos + 2 :]
        missing_char = city[:pos] + city[pos + 1 :]
        accented = city.replace("e", "é")
        for name in (
            city,
            transposed,
            missing_char,
            accented,
            f"{city} (urban)",
            f"{city}\t",
        ):
            ground_truth[name] = city
    tables = {
        "population_pages": [
            (1, make_population_page(*((city, "North", "500000") for city in cities)))
        ],
        "tourism_cities": [(name, 1.0) for name in ground_truth],
    }
    result = city_identity_resolution(spark, write_inputs(tmp_path, tables))
    predicted = dict(collect_rows(result.select("city", "identity")))
    true_pairs, predicted_pairs = (
        {(a, b) for a, b in combinations(ground_truth, 2) if identity[a] == identity[b]}
        for identity in (ground_truth, predicted)
    )
    assert len(true_pairs & predicted_pairs) >= 0.99 * len(predicted_pairs)
    assert len(true_pairs & predicted_pairs) >= 0.97 * len(true_pairs)


def test_resolved_demand_matches_demand_from_clean_inputs(spark, tmp_path):
    def build_inputs(
        population_city, tourism_city, movements_city, safety_city, weather_city
    ):
        return {
            "population_pages": [
                (
                    1,
                    make_population_page(
                        (population_city, "N", "900000"), ("Birch", "N", "300000")
                    ),
                )
            ],
            "tourism_cities": [(tourism_city, 4.0), ("Alderton", 3.0), ("Birch", 1.0)],
            "movements": [
                (movements_city, 1, 1, 5, 5),
                ("Birch", 1, 1, 2, 2),
                (None, 1, 1, 9, 9),
            ],
            "safety": [(safety_city, 80, 10), ("Alderton", 20, 70), ("Birch", 50, 50)],
            "weather_payloads": [
                make_response(1, "Alderton", 1, make_payload(35, name="Alderton")),
                make_response(2, weather_city, 2, make_payload(25, name="Alderton")),
                make_response(3, "Birch", 2, make_payload(15, name="Birch")),
            ],
        }

    name_variants = [
        "Alderton[a] (formerly Oak)",
        "Aldérton",
        "Oak",
        "Aldreton",
        "Crossroads",
    ]
    dirty_source = write_inputs(tmp_path / "messy", build_inputs(*name_variants))
    clean_source = write_inputs(tmp_path / "clean", build_inputs(*["Alderton"] * 5))
    columns = ["city", "state", "base_demand", "demand_rank"]
    expected = collect_rows(
        run_reference_sql("all_city_demand", clean_source).select(columns)
    )
    assert_rows(resolved_city_demand(spark, dirty_source).select(columns), expected)


def test_every_name_maps_to_one_canonical_identity(spark, sample):
    result = city_identity_resolution(spark, sample).toPandas()
    identity = result.set_index("city", verify_integrity=True).identity
    source_names = set(
        run_reference_sql("source_coverage_audit", sample)["city"].to_pylist()
    )
    assert {name.strip() for name in source_names - set(identity.index)} <= {
        "unknown",
        "",
    }
    assert identity.map(identity).equals(identity)
    assert (result.match == "unresolved").mean() < 0.02
