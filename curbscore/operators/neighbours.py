"""Approximate nearest neighbour search for low-dimensional vectors.

Points are sorted along a Z-order curve, which mostly preserves locality, and split into chunks
of equal size; neighbours are searched within each chunk. Several shifted curves put the
discontinuities in different places, and their candidates are merged. Work per point is constant
however the points cluster, and the result does not depend on partitioning.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    arrow_udf,
    col,
    collect_list,
    explode,
    flatten,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
)

from curbscore.execution import materialize, register_pickle_by_value
from curbscore.functions.arithmetic import floor_divide
from curbscore.operators.joins import salted_join
from curbscore.operators.ordered import with_row_number
from curbscore.operators.selection import top_k

register_pickle_by_value(__name__)

NUM_CURVES = 5
POINTS_PER_CHUNK = 512
_BITS_PER_AXIS = 20


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _z_order_key(dimensions: int, low: float, high: float, num_curves: int) -> Column:
    """Return the Z-order key of ``vector`` on the curve with index ``curve``, as sortable bytes."""
    rng = np.random.default_rng(0)
    shifts = rng.random((num_curves, dimensions))
    axis_orders = rng.permuted(np.tile(np.arange(dimensions), (num_curves, 1)), axis=1)
    bit_positions = np.arange(_BITS_PER_AXIS)[::-1, None]

    @arrow_udf("binary")
    def z_order(curve: pa.Array, vector: pa.Array) -> pa.Array:
        curve_ids = curve.to_numpy()
        shifted = (
            (_to_matrix(vector) - low) / (high - low or 1) + shifts[curve_ids]
        ) / 2
        cells = np.take_along_axis(
            shifted * 2**_BITS_PER_AXIS, axis_orders[curve_ids], axis=1
        )
        bits = (cells.astype(np.int32)[:, None, :] >> bit_positions) & 1
        packed = np.packbits(bits.reshape(len(curve_ids), -1), axis=1)
        return pa.array([z_key.tobytes() for z_key in packed], pa.binary())

    return z_order("curve", "vector")


def _knn_in_chunk(chunk: pa.Table, k: int) -> pa.Table:
    chunk = chunk.sort_by("id")
    points = _to_matrix(chunk["vector"].combine_chunks())
    rows = np.arange(len(chunk))
    distances = np.sqrt(sum((axis[:, None] - axis) ** 2 for axis in points.T))
    distances[rows, rows] = np.inf
    num_neighbours = min(k, len(rows) - 1)
    knn_indices = np.empty((len(rows), num_neighbours), np.int64)
    knn_distances = np.empty((len(rows), num_neighbours))
    for rank in range(num_neighbours):
        knn_indices[:, rank] = distances.argmin(axis=1)
        knn_distances[:, rank] = distances[rows, knn_indices[:, rank]]
        distances[rows, knn_indices[:, rank]] = np.inf
    neighbours = chunk["id"].combine_chunks().take(knn_indices.ravel())
    candidates = pa.StructArray.from_arrays(
        [knn_distances.ravel(), neighbours], ["distance", "neighbour"]
    )
    offsets = np.arange(len(rows) + 1) * num_neighbours
    return pa.table(
        {"id": chunk["id"], "finds": pa.ListArray.from_arrays(offsets, candidates)}
    )


def _find_knn_candidates(
    points: DataFrame, k: int, num_curves: int, chunk_size: int
) -> DataFrame:
    """Return ``(id, finds)``: up to ``k`` (distance, neighbour) candidates per point and curve."""
    count, dimensions, low, high = points.agg(
        F.count("*"),
        F.max(size("vector")),
        F.min(array_min("vector")),
        F.max(array_max("vector")),
    ).first()
    curve_points = points.withColumn(
        "curve", explode(sequence(lit(0), lit(num_curves - 1)))
    )
    curve_points = curve_points.withColumn(
        "place", _z_order_key(dimensions or 1, low, high, num_curves)
    )
    ordered = with_row_number(
        curve_points, ["curve", "place", "vector", "id"], "position"
    )
    chunks_per_curve = math.ceil(count / max(chunk_size, 2 * (k + 1)))
    chunk_id = floor_divide((col("position") - 1) * chunks_per_curve, max(count, 1))
    id_type = points.schema["id"].dataType.simpleString()
    return (
        ordered.select(chunk_id.alias("chunk"), "id", "vector")
        .groupBy("chunk")
        .applyInArrow(
            lambda table: _knn_in_chunk(table, k),
            f"id {id_type}, finds array<struct<distance double, neighbour {id_type}>>",
        )
    )


def nearest_neighbours(
    df: DataFrame,
    key: str,
    vector_col: str,
    k: int,
    num_curves: int = NUM_CURVES,
    chunk_size: int = POINTS_PER_CHUNK,
) -> DataFrame:
    """Find ``k`` approximate nearest neighbours for every row.

    Returns ``(key, neighbour_rank, neighbour, distance)``. Distances are exact and Euclidean, and
    ties go to the lowest key. Increasing ``num_curves`` or ``chunk_size`` improves recall.
    ``df`` is read several times.
    """
    rows = df.select(col(key).alias("id"), col(vector_col).alias("vector"))
    # Among duplicate vectors, only the first k + 1 can be returned as a neighbour.
    points = materialize(top_k(rows, ["id"], k + 1, "copy", per=["vector"]))
    exact_match = struct(lit(0.0).alias("distance"), col("id").alias("neighbour"))
    exact_matches = points.groupBy("vector").agg(
        collect_list(exact_match).alias("finds")
    )
    excess_duplicates = materialize(rows.join(points.select("id"), "id", "left_anti"))
    candidates = _find_knn_candidates(
        points.drop("copy"), k, num_curves, chunk_size
    ).unionByName(
        salted_join(excess_duplicates, exact_matches, ["vector"], "inner").drop(
            "vector"
        )
    )
    nearest = F.slice(sort_array(array_distinct(flatten(collect_list("finds")))), 1, k)
    return (
        candidates.groupBy(col("id").alias(key))
        .agg(nearest.alias("nearest"))
        .select(key, posexplode("nearest").alias("index", "find"))
        .select(
            key,
            (col("index") + 1).cast("long").alias("neighbour_rank"),
            "find.neighbour",
            "find.distance",
        )
    )
