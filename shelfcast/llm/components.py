"""Connected components, computed with union-find within tasks and pointer jumping across them."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.joins import broadcast_if_small
from shelfcast.sources.scratch import materialize

FOREST_SCHEMA = "node long, root long"

# Approximate number of edges a task reduces at a time, regardless of partition size.
MAX_EDGES_PER_BATCH = 2_000_000


def union_find(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce edges to ``(nodes, roots)``, mapping each non-root id to the smallest id in its component."""
    ids, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(ids))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = parent != np.arange(len(ids))
    return ids[is_child], ids[parent[is_child]]


def connected_components(
    edges: DataFrame, batch_size: int = MAX_EDGES_PER_BATCH
) -> DataFrame:
    """Reduce edges between ``node`` and ``root`` to one row per id that is not the smallest in its component.

    In the result, ``root`` is that smallest id. Rows are partitioned by ``node`` and each task reduces a node's edges
    to one, so a large component is spread across all tasks. Each iteration is materialized to the shared folder.
    """
    while True:
        partitioned = (
            edges.select("node", "root")
            .repartition("node")
            .sortWithinPartitions("node")
        )
        forest = materialize(
            partitioned.mapInArrow(
                lambda batches: _reduce_edge_batches(batches, batch_size), FOREST_SCHEMA
            ),
            "forest",
        )
        children = forest.select(
            F.col("node").alias("id"), F.col("root").alias("parent")
        )
        endpoints = children.unionByName(
            forest.select(F.col("root").alias("id")), allowMissingColumns=True
        )
        node_stats = endpoints.groupBy("id").agg(
            F.min("parent").alias("parent"), F.count("*").alias("mentions")
        )
        # A converged node appears exactly once: it has a single parent and is not the root of another node.
        unconverged = materialize(
            node_stats.filter("parent is not null and mentions > 1"), "unsettled"
        )
        if unconverged.isEmpty():
            return forest
        root_parents = broadcast_if_small(
            unconverged.select(F.col("id").alias("root"), "parent")
        )
        edges = forest.join(root_parents, "root", "left").select(
            "node", F.coalesce("parent", "root").alias("root")
        )


def with_component_id(df: DataFrame, key: str, forest: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest id connected to ``key``, including ``key`` itself."""
    roots = broadcast_if_small(
        forest.select(F.col("node").alias(key), F.col("root").alias("component_id"))
    )
    return df.join(roots, key, "left").withColumn(
        "component_id", F.coalesce("component_id", key)
    )


def _reduce_edge_batches(
    batches: Iterator[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Reduce edges sorted by node in chunks, carrying the edge of each chunk's last node over to the next chunk."""
    buffer, count = [], 0
    for batch in batches:
        buffer.append(np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()]))
        count += len(batch)
        if count >= batch_size:
            edges = np.hstack(buffer)
            forest = np.stack(union_find(*edges))
            is_carryover = forest[0] == edges[0, -1]
            yield pa.record_batch(list(forest[:, ~is_carryover]), ["node", "root"])
            buffer, count = [forest[:, is_carryover]], 0
    if buffer:
        yield pa.record_batch(list(union_find(*np.hstack(buffer))), ["node", "root"])
