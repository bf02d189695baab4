"""Cluster near-duplicate embeddings by cosine similarity.

Identical vectors are deduplicated first. Spherical k-means then partitions the space into cells, and each vector is
assigned to its few nearest cells, so that similar vectors on opposite sides of a boundary are still compared. Cells of
any size are split into blocks, and each task multiplies two blocks. Tasks emit link counts and a spanning forest, never
the individual pairs.

The vectors in a cell's core are close enough to its centroid that they are all linked to each other. They are counted
rather than compared, which keeps the cost of a large cluster of near duplicates linear in its size. Vectors with the
same nearest cell are compared only in that cell, regardless of how many other cells they share.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.components import connected_components, union_find, with_component_id
from shelfcast.llm.rows import join_summary, deduplicate_by_id
from shelfcast.llm.spherical_kmeans import to_scaled_matrix
from shelfcast.llm.vector_cells import (
    CELL_KEY,
    NO_CORE,
    CellIndexSettings,
    assign_cells,
)
from shelfcast.operators.joins import broadcast_if_small, hint_sort_merge
from shelfcast.sources.scratch import materialize


def cluster_embeddings(
    embeddings: DataFrame,
    min_cosine: float = 0.95,
    index: CellIndexSettings = CellIndexSettings(),
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (the smallest connected id) and ``kept`` per ``embedding``.

    Vectors that share a cell are linked if their double-precision cosine similarity is at least ``min_cosine``.
    Identical vectors are always linked, and vectors of different dimensions never are. A vector that is null, empty or
    all zeros, or contains a null or non-finite value, has no links. Empty input returns no rows. With
    ``vector_cells.EXACT_SEARCH`` as the index, all vectors of the same dimension share one cell, which is equivalent to
    an all-pairs comparison.
    """
    vectors = deduplicate_by_id(
        embeddings.select(F.col("vec_id").cast("long"), "embedding"),
        "vec_id",
        "embedding",
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    fingerprint = F.struct(F.xxhash64("embedding"), F.xxhash64(F.lit(1), "embedding"))
    valid_vectors = vectors.filter(
        is_finite & F.exists("embedding", lambda value: value != 0)
    ).withColumn("key", fingerprint)
    deduplicated = valid_vectors.groupBy("key").agg(
        F.min("vec_id").alias("node"),
        F.count("*").alias("copies"),
        F.first("embedding").alias("embedding"),
    )
    distinct_vectors = materialize(deduplicated, "vectors")

    cell_assignments = assign_cells(distinct_vectors.drop("key"), min_cosine, index)
    block_edges = _compare_blocks(
        _assign_block_pairs(cell_assignments, index), min_cosine
    )
    edges = materialize(
        block_edges.unionByName(_build_core_edges(cell_assignments)), "links"
    )
    neighbor_counts = edges.groupBy("node").agg(F.sum("partners").alias("partners"))
    forest = connected_components(edges.filter("node != root"))
    node_components = with_component_id(
        distinct_vectors.drop("embedding").join(
            hint_sort_merge(neighbor_counts), "node", "left"
        ),
        "node",
        forest,
    )

    vector_components = join_summary(
        valid_vectors.select("vec_id", "key"), node_components, "key"
    )
    component_id = F.coalesce("component_id", "vec_id")
    return vectors.join(hint_sort_merge(vector_components), "vec_id", "left").select(
        "vec_id",
        (F.zeroifnull(F.col("copies") - 1) + F.zeroifnull("partners")).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("vec_id")).alias("kept"),
    )


def _build_core_edges(vectors: DataFrame) -> DataFrame:
    """Return each ``node`` that shares a core, with its neighbor count (``partners``) and the core's ``root``."""
    core_members = vectors.filter(F.col("core") != NO_CORE).select(
        F.struct("width", "core").alias("core"), "node", "copies"
    )
    cores = core_members.groupBy("core").agg(
        F.min("node").alias("root"), F.sum("copies").alias("total")
    )
    neighbor_count = (F.col("total") - F.col("copies")).alias("partners")
    return (
        join_summary(core_members, cores, "core")
        .select("node", "root", neighbor_count)
        .filter("partners > 0")
    )


def _assign_block_pairs(vectors: DataFrame, index: CellIndexSettings) -> DataFrame:
    """Return one row per vector, cell and block pair (``left``, ``right``) that the vector belongs to.

    A ``party`` is a group of vectors that need not be compared in this cell: they form its core, or share a different
    nearest cell. A cell's largest group gets dedicated blocks if it exceeds one block. Those blocks are paired with
    the remaining blocks but not with each other.
    """
    nearest_cell = F.col("cells")[0]
    group_id = F.when(F.col("cell") == nearest_cell, F.col("core")).otherwise(
        nearest_cell
    )
    members = (
        vectors.withColumn("cell", F.explode("cells"))
        .withColumn("party", group_id)
        .drop("core")
    )
    is_large_group = (F.col("party") != NO_CORE) & (
        F.col("count") > index.block_vectors
    )
    main_group = F.max(F.when(is_large_group, F.struct("count", "party")))
    main_size = F.zeroifnull(main_group["count"])
    group_sizes = members.groupBy(*CELL_KEY, "party").count()
    layouts = group_sizes.groupBy(*CELL_KEY).agg(
        main_group["party"].alias("main"),
        F.ceil(main_size / index.block_vectors).alias("main_blocks"),
        F.ceil((F.sum("count") - main_size) / index.block_vectors).alias(
            "outsider_blocks"
        ),
    )
    is_main = F.col("party") == F.col("main")
    node_hash = F.xxhash64("node")
    n_other_blocks = F.col("outsider_blocks")
    n_main_blocks = F.col("main_blocks")
    block = F.when(
        is_main, n_other_blocks + F.pmod(node_hash, n_main_blocks)
    ).otherwise(F.pmod(node_hash, n_other_blocks))
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(is_main, n_other_blocks).otherwise(n_other_blocks + n_main_blocks) - 1,
    )
    padded_cells = F.concat(
        "cells", F.array_repeat("cell", index.probes - F.size("cells"))
    )
    return (
        members.join(
            broadcast_if_small(
                materialize(layouts.filter(n_other_blocks > 0), "layouts")
            ),
            CELL_KEY,
        )
        .select(
            *members.columns,
            block.alias("block"),
            F.explode(paired_blocks).alias("other")
        )
        .withColumns(
            {
                "left": F.least("block", "other"),
                "right": F.greatest("block", "other"),
                "cells": padded_cells,
            }
        )
        .drop("other")
    )


def _compare_blocks(seats: DataFrame, min_cosine: float) -> DataFrame:
    """For each block pair, return every linked ``node`` with its neighbor count (``partners``) and local ``root``.

    Links between vectors in the same ``party`` are excluded.
    """

    def compare_tile(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        cell, dimension, left_block, right_block = (part.as_py() for part in key)
        ids, copies, block, group_ids = (
            tile[name].to_numpy() for name in ("node", "copies", "block", "party")
        )
        matrix = to_scaled_matrix(tile["embedding"], dimension)
        norms = np.linalg.norm(matrix, axis=1)
        rows = np.flatnonzero(block == left_block)
        columns = np.flatnonzero(block == right_block)
        is_similar = (
            matrix[rows] @ matrix[columns].T / np.outer(norms[rows], norms[columns])
            >= min_cosine
        )
        is_similar &= (group_ids[rows, None] != group_ids[columns]) | (
            group_ids[columns] == NO_CORE
        )
        row, column = np.nonzero(
            np.triu(is_similar, 1) if left_block == right_block else is_similar
        )
        left, right = rows[row], columns[column]

        # Count a pair that shares several cells only once: in their common nearest cell, or else the lowest-numbered.
        cells = pc.list_flatten(tile["cells"]).to_numpy().reshape(len(tile), -1)
        for earlier_cells in np.where(cells < cell, cells, -1).T:
            is_new = (cells[left, 0] == cells[right, 0]) | (
                earlier_cells[left, None] != cells[right]
            ).all(axis=1)
            left, right = left[is_new], right[is_new]

        neighbor_counts = np.zeros(len(tile), np.int64)
        np.add.at(
            neighbor_counts,
            np.concatenate([left, right]),
            copies[np.concatenate([right, left])],
        )
        roots, (children, parents) = ids.copy(), union_find(left, right)
        roots[children] = ids[parents]
        return pa.table(
            {"node": ids, "root": roots, "partners": neighbor_counts}
        ).filter(neighbor_counts > 0)

    return seats.groupBy("cell", "width", "left", "right").applyInArrow(
        compare_tile, "node long, root long, partners long"
    )
