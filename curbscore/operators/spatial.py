"""Exact geospatial distance searches without a cross join.

Points are indexed in a 3D Cartesian grid, which needs no special case for the poles or the date
line. A query point probes only the cells within its search radius. It is compared with every
site in a sparse cell. In a dense cell it is compared with one sample, which prunes the search,
and then probes the subcells still in range. A dense cluster therefore costs more iterations
rather than more candidate pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
    struct,
)

from curbscore.execution import materialize, repartition_small_scan
from curbscore.functions.arithmetic import sum_in_order
from curbscore.functions.geo import (
    EARTH_RADIUS_KM,
    cartesian_km,
    chord_km,
    haversine_km,
)
from curbscore.operators.components import with_component
from curbscore.operators.joins import salted_join
from curbscore.operators.selection import first_per_key, union_by_name

MAX_SPARSE_CELL_SITES = 64
_SUBDIVISIONS_PER_EDGE = 4
# One micrometre: well above the rounding error of coordinates. Also the minimum cell size.
_TOLERANCE_KM = 1e-9
_AXES = ("x", "y", "z")
_CELL_COLUMNS = ["cube_x", "cube_y", "cube_z"]


def _euclidean_norm(*components: Column) -> Column:
    return sqrt(sum_in_order(F.pow(component, 2) for component in components))


def _with_cartesian_coords(points: DataFrame) -> DataFrame:
    return points.withColumns(cartesian_km(col("lat"), col("lon")))


def _grid_cell_columns(cell_size: float) -> dict[str, Column]:
    return {
        cell_col: floor(col(axis) / cell_size)
        for axis, cell_col in zip(_AXES, _CELL_COLUMNS)
    }


def _explode_candidate_cells(
    queries: DataFrame, cell_size: float, index_ranges: list[tuple[Column, Column]]
) -> DataFrame:
    """Return one row per query and candidate cell in ``index_ranges``.

    A candidate cell is within the search radius ``reach`` and may intersect the Earth's surface.
    """
    for cell_col, (low, high) in zip(_CELL_COLUMNS, index_ranges):
        queries = queries.withColumn(cell_col, explode(sequence(low, high)))
    centre = [(col(cell_col) + 0.5) * cell_size for cell_col in _CELL_COLUMNS]
    axis_distances = [
        greatest(F.abs(col(a) - c) - cell_size / 2, lit(0.0))
        for a, c in zip(_AXES, centre)
    ]
    on_surface = (
        F.abs(_euclidean_norm(*centre) - EARTH_RADIUS_KM)
        <= cell_size * math.sqrt(3) / 2 + _TOLERANCE_KM
    )
    return queries.filter(
        on_surface & (_euclidean_norm(*axis_distances) <= col("reach") + _TOLERANCE_KM)
    )


def _explode_neighbour_cells(
    points: DataFrame, cell_size: float, max_km: float
) -> DataFrame:
    index_ranges = [
        (
            floor((col(axis) - max_km) / cell_size),
            floor((col(axis) + max_km) / cell_size),
        )
        for axis in _AXES
    ]
    return _explode_candidate_cells(
        points.withColumn("reach", lit(float(max_km))), cell_size, index_ranges
    )


def _find_sites_in_range(
    queries: DataFrame,
    sites: DataFrame,
    cell_size: float,
    max_km: float,
    prune: Callable[[DataFrame], DataFrame],
    sparse_limit: int,
) -> DataFrame:
    """Return ``(id, site, distance_km)`` for the sites within ``max_km`` that the queries visit.

    ``prune`` receives the queries joined to the sample of each dense cell they probe. It may
    drop queries or reduce their search radius ``reach``.
    """
    site = col("site")
    distance = haversine_km(col("lat"), col("lon"), site["lat"], site["lon"])
    candidates = []
    while True:
        indexed_sites = sites.withColumns(
            {**_grid_cell_columns(cell_size), "site": struct(*sites.columns)}
        )
        cells = indexed_sites.groupBy(_CELL_COLUMNS).agg(
            count("*").alias("sites"), F.min("site").alias("site")
        )
        is_dense = (col("sites") > sparse_limit) & lit(cell_size > _TOLERANCE_KM)
        samples = materialize(cells.filter(is_dense).drop("sites"))
        candidate_sites = (
            indexed_sites.join(samples, _CELL_COLUMNS, "left_anti")
            .select(samples.columns)
            .union(samples)
        )
        pairs = salted_join(queries, candidate_sites, _CELL_COLUMNS, "inner")
        candidates.append(
            pairs.select("id", site["id"].alias("site"), distance.alias("distance_km"))
        )
        if samples.isEmpty():
            return union_by_name(candidates).filter(col("distance_km") <= max_km)

        sites = materialize(
            indexed_sites.join(samples, _CELL_COLUMNS, "left_semi").select(
                sites.columns
            )
        )
        sample_pairs = salted_join(queries, samples, _CELL_COLUMNS, "inner").withColumn(
            "distance_km", distance
        )
        cell_size /= _SUBDIVISIONS_PER_EDGE
        subcell_starts = [
            col(cell_col) * _SUBDIVISIONS_PER_EDGE for cell_col in _CELL_COLUMNS
        ]
        subcell_ranges = [
            (start, start + _SUBDIVISIONS_PER_EDGE - 1) for start in subcell_starts
        ]
        queries = materialize(
            _explode_candidate_cells(
                prune(sample_pairs).select(queries.columns), cell_size, subcell_ranges
            )
        )


def nearest_site(
    points: DataFrame,
    sites: DataFrame,
    key: str,
    max_km: float,
    sparse_limit: int = MAX_SPARSE_CELL_SITES,
) -> DataFrame:
    """Return ``(key, site, distance_km)`` for each point's nearest site within ``max_km``, if any.

    Both tables have ``lat`` and ``lon``. Points have a unique ``key``, and sites have a ``site``
    column of any sortable type; ties go to the lowest ``site``.
    """

    def shrink_search_radius(sample_pairs: DataFrame) -> DataFrame:
        sample_distance = _euclidean_norm(
            *(col(axis) - col("site")[axis] for axis in _AXES)
        )
        min_distance = F.min(sample_distance).over(Window.partitionBy("id"))
        return sample_pairs.withColumn("reach", least("reach", min_distance))

    _require_positive_distance(max_km)
    site_locations = _with_cartesian_coords(
        sites.groupBy("lat", "lon").agg(F.min("site").alias("id"))
    )
    query_points = _with_cartesian_coords(
        points.select(col(key).alias("id"), "lat", "lon")
    )
    queries = _explode_neighbour_cells(query_points, max_km, max_km)
    matches = _find_sites_in_range(
        queries, site_locations, max_km, max_km, shrink_search_radius, sparse_limit
    )
    return first_per_key(matches, ["id"], ["distance_km", "site"]).withColumnRenamed(
        "id", key
    )


def with_cluster(
    points: DataFrame, max_km: float, sparse_limit: int = MAX_SPARSE_CELL_SITES
) -> DataFrame:
    """Add a single-linkage ``cluster`` ID, shared by points linked by hops of at most ``max_km``.

    Cells are small enough that all points in a cell are connected. One close pair is therefore
    enough to link two cells, and connected components are computed over cells instead of points.
    """

    def drop_linked_cell_pairs(sample_pairs: DataFrame) -> DataFrame:
        sample_pairs = sample_pairs.withColumn("other", col("site.id"))
        linked = (
            sample_pairs.filter(col("distance_km") <= max_km)
            .select("id", "other")
            .distinct()
        )
        flagged = salted_join(
            sample_pairs, linked.withColumn("linked", lit(True)), ["id", "other"]
        )
        return flagged.filter(col("linked").isNull())

    _require_positive_distance(max_km)
    cell_size = (chord_km(max_km) - _TOLERANCE_KM) / math.sqrt(3)
    indexed_points = _with_cartesian_coords(points).withColumn(
        "_cube", concat_ws(" ", *_grid_cell_columns(cell_size).values())
    )
    locations = materialize(
        indexed_points.select(col("_cube").alias("id"), "lat", "lon", *_AXES).distinct()
    )
    queries = _explode_neighbour_cells(
        repartition_small_scan(locations), cell_size, max_km
    )
    forward_queries = queries.filter(
        array(*_CELL_COLUMNS) > array(*_grid_cell_columns(cell_size).values())
    )
    edges = _find_sites_in_range(
        forward_queries,
        locations,
        cell_size,
        max_km,
        drop_linked_cell_pairs,
        sparse_limit,
    ).select("id", "site")
    clustered = with_component(indexed_points.drop(*_AXES), "_cube", edges)
    return clustered.select(*points.columns, col("component").alias("cluster"))


def _require_positive_distance(max_km: float) -> None:
    if max_km <= _TOLERANCE_KM:
        raise ValueError("the distance must be positive")
