"""Check the operators that avoid all-pairs comparison against brute-force references."""

import random
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest

from curbscore.operators import components, spelling
from curbscore.operators.components import connected_components
from curbscore.operators.neighbours import nearest_neighbours
from curbscore.operators.skyline import compute_skyline
from curbscore.operators.spatial import nearest_site, with_cluster
from curbscore.operators.spelling import nearest_spelling
from tests.support import assert_rows, collect_rows

pytestmark = pytest.mark.usefixtures("many_partitions")

PLACES_SCHEMA = "name long, lat double, lon double"


def group_by_label(labelled_rows):
    groups = defaultdict(set)
    for member, label in labelled_rows:
        groups[label].add(member)
    return set(map(frozenset, groups.values()))


def brute_force_components(edges):
    component_by_node = {}
    for a, b in edges:
        if b not in component_by_node.get(a, ()):
            merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(map(frozenset, component_by_node.values()))


def edit_distance(a, b):
    row = range(len(b) + 1)
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, start=1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def generate_places(seed):
    """Generate places near the antimeridian, a pole and dense clusters, with some duplicates."""
    rng = random.Random(seed)
    coords = [
        (rng.uniform(-0.2, 0.2), rng.uniform(-0.2, 0.2) % 360 - 180) for _ in range(120)
    ]
    coords += [(rng.uniform(89.85, 90), rng.uniform(-180, 180)) for _ in range(60)]
    for lon in (20, 20.033, 20.075):
        coords += [(rng.gauss(40, 0.001), rng.gauss(lon, 0.001)) for _ in range(40)]
    return [
        (name, *coord)
        for name, coord in enumerate([*coords, *coords[:10], (-50.0, seed * 1.0)])
    ]


def haversine_distances_km(origins, destinations):
    lat1, lon1 = np.radians(np.array(origins)[:, 1:]).T[:, :, None]
    lat2, lon2 = np.radians(np.array(destinations)[:, 1:]).T
    lon_term = np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * np.arcsin(np.sqrt(np.sin((lat2 - lat1) / 2) ** 2 + lon_term))


@pytest.mark.parametrize("last_edges", [0, 200, 10_000])
def test_connected_components_on_chain_star_and_random_graphs(spark, last_edges):
    rng = random.Random(0)
    edges = list(pairwise(rng.sample(range(1500), 1500)))
    edges += [(2000, leaf) for leaf in range(2001, 3000)]
    edges += [tuple(rng.sample(range(4000, 4600), 2)) for _ in range(300)]
    edges_df = spark.createDataFrame([*edges, (9999, 9999)], "a long, b long")
    labels_df = connected_components(edges_df, last_edges=last_edges)
    assert group_by_label(collect_rows(labels_df)) == brute_force_components(edges)


def test_final_chunk_receives_only_cross_range_edges(spark, monkeypatch):
    local_roots = components._local_roots
    final_chunk_sizes = []

    def spy_local_roots(edges, seed, batches_per_chunk):
        if batches_per_chunk is None:
            final_chunk_sizes.append(edges.count())
        return local_roots(edges, seed, batches_per_chunk)

    monkeypatch.setattr(components, "_local_roots", spy_local_roots)
    edges = [(node, node + 1) for node in range(0, 2000, 2)]
    labels_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert group_by_label(collect_rows(labels_df)) == brute_force_components(edges)
    assert final_chunk_sizes == [0]
    assert connected_components(spark.createDataFrame([], "a long, b long")).isEmpty()


@pytest.mark.parametrize("sparse_limit", [8, 1000])
def test_nearest_site_matches_brute_force(spark, sparse_limit):
    points = generate_places(1)
    sites = generate_places(2)
    points.append((-1, *sites[3][1:]))
    dfs = [
        spark.createDataFrame(points, PLACES_SCHEMA),
        spark.createDataFrame(sites, PLACES_SCHEMA).withColumnRenamed("name", "site"),
    ]
    expected = [
        (point[0], int(distances.argmin()), pytest.approx(distances.min()))
        for point, distances in zip(points, haversine_distances_km(points, sites))
        if distances.min() <= 10
    ]
    assert sorted(collect_rows(nearest_site(*dfs, "name", 10, sparse_limit))) == sorted(
        expected
    )


@pytest.mark.parametrize("sparse_limit", [8, 1000])
def test_clusters_match_brute_force(spark, sparse_limit):
    places = generate_places(3)
    clustered_df = with_cluster(
        spark.createDataFrame(places, PLACES_SCHEMA), 3, sparse_limit
    )
    expected = brute_force_components(
        np.argwhere(haversine_distances_km(places, places) <= 3).tolist()
    )
    assert (
        group_by_label(collect_rows(clustered_df.select("name", "cluster"))) == expected
    )


@pytest.mark.parametrize("block_limit", [2, 1000])
def test_nearest_spelling_finds_all_matches_within_two_edits(spark, block_limit):
    rng = random.Random(0)

    def generate_strings(count):
        stems = (
            "".join(rng.choices("abé𝔸", k=rng.randint(1, 9))) for _ in range(count)
        )
        return {
            stem + rng.choice(["", "", " and its adjoining wards"]) for stem in stems
        }

    words = generate_strings(120)
    names = generate_strings(150) - words
    nearest = {
        name: min((edit_distance(name, word), word) for word in words) for name in names
    }
    expected = [
        (name, word, edits) for name, (edits, word) in nearest.items() if edits <= 2
    ]
    dfs = [
        spark.createDataFrame([(t,) for t in side], "name string")
        for side in (names, words)
    ]
    assert 0 < len(expected) < len(names)
    assert_rows(nearest_spelling(*dfs, "name", block_limit), expected)


def test_nearest_spelling_handles_two_edits_at_any_position(spark):
    def generate_single_edits(text):
        splits = [(text[:index], text[index:]) for index in range(len(text) + 1)]
        return {
            a + inserted + b[deleted:]
            for a, b in splits
            for inserted in ("", "#")
            for deleted in (0, 1)
        }

    words = ["abcdefghijklmn", "vwxyz"]
    variants = {
        (edit2, word)
        for word in words
        for edit1 in generate_single_edits(word)
        for edit2 in generate_single_edits(edit1)
    }
    names_df = spark.createDataFrame([(name,) for name, _ in variants], "name string")
    vocabulary_df = spark.createDataFrame([(word,) for word in words], "name string")
    expected = [(name, word, edit_distance(name, word)) for name, word in variants]
    assert_rows(nearest_spelling(names_df, vocabulary_df, "name"), expected)


def test_spelling_blocking_keys_are_bounded_and_unique(spark, monkeypatch):
    join_inputs, original_pairs = [], spelling._pairs
    monkeypatch.setattr(
        spelling,
        "_pairs",
        lambda *sides: join_inputs.extend(sides) or original_pairs(*sides),
    )
    word, name = "abcdefghijklmnopqrst", "abcdefghijklmnopqrs#"
    dfs = [spark.createDataFrame([(text,)], "name string") for text in (name, word)]
    assert_rows(nearest_spelling(*dfs, "name"), [(name, word, 1)])
    name_blocks, word_blocks = (
        collect_rows(side.select("block")) for side in join_inputs
    )
    assert len(name_blocks) == len(set(name_blocks)) <= 74
    assert len(word_blocks) == len(set(word_blocks)) <= 10


@pytest.mark.parametrize("block_limit", [1, 1000])
def test_nearest_spelling_handles_null_empty_short_and_duplicate_values(
    spark, block_limit
):
    names = [None, "", "b", "xy", "xy", "alde", "aldershot"]
    words = [None, "ab", "ab", "cb", "wxyz", "alder"]
    dfs = [
        spark.createDataFrame([(t,) for t in side], "name string")
        for side in (names, words)
    ]
    expected = [("", "ab", 2), ("b", "ab", 1), ("xy", "ab", 2), ("alde", "alder", 1)]
    assert_rows(nearest_spelling(*dfs, "name", block_limit), expected)


def test_skyline_matches_brute_force_across_multiple_passes(spark):
    rng = np.random.default_rng(0)
    trade_offs = rng.dirichlet([1, 1, 1], 150) * 12
    points = np.vstack(
        [trade_offs, rng.integers(0, 6, (250, 3)), np.full((30, 3), 5.0)]
    )
    rows = [(row_id, *point) for row_id, point in enumerate(points.tolist())]
    dominated = [
        ((points >= p).all(axis=1) & (points > p).any(axis=1)).any() for p in points
    ]
    df = spark.createDataFrame(rows, "id long, a double, b double, c double")
    expected = [row for row, is_dominated in zip(rows, dominated) if not is_dominated]
    assert_rows(compute_skyline(df, ["a", "b", "c"], leaders=8), expected)


def find_neighbours(spark, points):
    df = spark.createDataFrame(
        list(enumerate(points.tolist())), "name long, v array<double>"
    )
    return collect_rows(nearest_neighbours(df, "name", "v", 5))


@pytest.mark.parametrize("count", [0, 1, 3, 200])
def test_neighbours_are_exact_within_one_chunk_with_duplicate_points(spark, count):
    points = np.random.default_rng(0).geometric(0.6, (count, 3)).astype(float)
    expected = []
    for name, point in enumerate(points):
        distances = np.linalg.norm(points - point, axis=1).tolist()
        nearest = sorted(
            (distance, neighbour)
            for neighbour, distance in enumerate(distances)
            if neighbour != name
        )
        for rank, (distance, neighbour) in enumerate(nearest[:5], start=1):
            expected.append((name, rank, neighbour, distance))
    assert sorted(find_neighbours(spark, points)) == expected


def test_neighbour_recall_at_5_is_at_least_90_percent(spark):
    points = np.random.default_rng(0).normal(size=(6000, 6))
    points[:2000] = 0
    kth_distances = [
        np.partition(np.linalg.norm(points - point, axis=1), 5)[5] for point in points
    ]
    actual = find_neighbours(spark, points)
    assert len(
        {(name, neighbour) for name, _, neighbour, _ in actual if name != neighbour}
    ) == 5 * len(points)
    assert (
        np.mean(
            [distance <= kth_distances[name] + 1e-12 for name, _, _, distance in actual]
        )
        >= 0.9
    )
