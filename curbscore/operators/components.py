"""Connected components by iterative graph contraction."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from curbscore.execution import materialize, register_pickle_by_value
from curbscore.operators.joins import salted_join

register_pickle_by_value(__name__)

# With Spark's default of 10,000 rows per Arrow batch, a task holds a million edges at a time.
BATCHES_PER_CHUNK = 100
EDGES_PER_CHUNK = 1_000_000


def _find_component_roots(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """Return the lowest node reachable via edges ``a - b`` from each node ``0 .. size - 1``."""
    root = np.arange(size)
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return root


def _contract_chunk(edges: pa.Table) -> pa.RecordBatch:
    """Map each node in a chunk of edges to the connected node with the lowest hash (``lot``)."""
    endpoints = pa.concat_arrays(edges["high"].chunks + edges["low"].chunks)
    hash_order = np.argsort(endpoints.field("lot").to_numpy(), kind="stable")
    encoded = endpoints.field("node").take(hash_order).dictionary_encode()
    node_indices = np.empty(len(endpoints), np.int64)
    node_indices[hash_order] = encoded.indices.to_numpy()
    nodes = encoded.dictionary
    roots = _find_component_roots(*np.split(node_indices, 2), len(nodes))
    return pa.record_batch({"node": nodes, "root": nodes.take(roots)})


def _local_roots(
    edges: DataFrame, seed: int, batches_per_chunk: int | None
) -> DataFrame:
    """Return ``(node, root)`` for each chunk of edges that contains the node.

    If ``batches_per_chunk`` is ``None``, all edges are processed as a single chunk.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, batches_per_chunk or EDGES_PER_CHUNK):
            yield _contract_chunk(pa.Table.from_batches(chunk))

    endpoints = [
        struct(xxhash64(name, lit(seed)).alias("lot"), col(name).alias("node"))
        for name in edges.columns
    ]
    node_type = edges.schema[0].dataType.simpleString()
    oriented = edges.select(
        greatest(*endpoints).alias("high"), least(*endpoints).alias("low")
    )
    partitioned = oriented.repartitionByRange(
        "high.node", "low.node"
    ).sortWithinPartitions("high.node")
    chunks = partitioned if batches_per_chunk else oriented.coalesce(1)
    return chunks.mapInArrow(contract_partition, f"node {node_type}, root {node_type}")


def connected_components(
    edges: DataFrame,
    batches_per_chunk: int = BATCHES_PER_CHUNK,
    last_edges: int = EDGES_PER_CHUNK,
) -> DataFrame:
    """Return ``(node, component)`` for every node linked to another in the two-column ``edges``.

    ``component`` is one of the component's nodes. Each iteration gives every node a hash priority,
    range-partitions the edges evenly (which splits high-degree nodes), and contracts the connected
    nodes within each partition. The next iteration sees only cross-partition edges. Each one
    removes a constant fraction of the nodes, so even a long chain takes a logarithmic number of
    iterations. Once at most ``last_edges`` edges remain, they are contracted as a single chunk.
    """
    src, dst = edges.columns
    edges = materialize(edges.filter(col(src) != col(dst)).distinct())
    mappings = []
    while not mappings or edges.count() > last_edges:
        roots = materialize(_local_roots(edges, len(mappings), batches_per_chunk))
        priority = xxhash64("root", lit(len(mappings)))
        mappings.append(
            roots.groupBy("node").agg(min_by("root", priority).alias("component"))
        )
        cross_edges = roots.join(mappings[-1], "node").filter(
            col("root") != col("component")
        )
        edges = materialize(cross_edges.select("root", "component").distinct())

    labels = materialize(
        _local_roots(edges, len(mappings), None).toDF("node", "component")
    )
    while mappings:
        final_labels = labels.select(
            col("node").alias("component"), col("component").alias("final")
        )
        joined = salted_join(mappings.pop(), final_labels, ["component"])
        labels = materialize(
            joined.select("node", coalesce("final", "component").alias("component"))
        )
    return labels


def with_component(df: DataFrame, node: str, edges: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's node; a node without edges is its own component."""
    labels = connected_components(edges).withColumnRenamed("node", node)
    return salted_join(df, labels, [node]).withColumn(
        "component", coalesce("component", node)
    )
