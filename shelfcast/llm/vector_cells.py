"""Assign each vector to its nearest cells using hierarchical spherical k-means.

Vectors of the same dimension start in one cell. At each level, every oversized cell is split in its own task by fitting
k-means to a bounded sample of its vectors, using all their components. Small tables need one level and very large ones
four or five. Every level works the same way, so cell sizes stay balanced. Vectors of different dimensions are clustered
independently.
"""

import math
import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.columns import record
from shelfcast.llm.spherical_kmeans import (
    to_scaled_matrix,
    fit_centroids,
    find_nearest_cells,
    normalize_rows,
)
from shelfcast.operators.joins import broadcast_if_small, hint_sort_merge
from shelfcast.sources.scratch import materialize

NO_CORE = -1

# Cell ids are only unique within a vector dimension (``width``).
CELL_KEY = ["width", "cell"]

# Safety margin, well above the rounding error of a double-precision cosine similarity.
_CORE_MARGIN = 1e-9

# Approximate number of vector components per batch when a task assigns a cell's members.
_BATCH_VALUES = 2**20


@dataclass(frozen=True)
class CellIndexSettings:
    """Settings for the cell index used in approximate nearest neighbor search.

    Cells are split, into at most ``max_parts`` subcells each, until there is about one cell per ``cell_vectors``
    distinct vectors. Each fit samples ``sample_per_cell`` vectors per centroid, capped at about ``sample_values``
    components in total. Each vector is assigned to its ``probes`` nearest cells, and vectors are compared in blocks of
    ``block_vectors``.
    """

    probes: int = 4
    cell_vectors: int = 128
    max_parts: int = 256
    sample_per_cell: int = 20
    sample_values: int = 8_000_000
    iterations: int = 8
    block_vectors: int = 1024
    seed: int = 42


# Never splits a cell, so all pairs are compared and no match is missed. The cost is quadratic in the number of rows.
EXACT_SEARCH = CellIndexSettings(cell_vectors=sys.maxsize)


def assign_cells(
    vectors: DataFrame, min_cosine: float, settings: CellIndexSettings
) -> DataFrame:
    """Add ``width``, ``cells`` and ``core`` to a materialized table of unique ``node`` and finite, non-zero ``embedding``.

    ``cells`` is ordered nearest first. A cell's core is the region within half the angle of ``min_cosine`` of its
    centroid, so any two vectors in the same core have a cosine similarity of at least ``min_cosine``. ``core`` is the
    nearest cell if the vector lies in that cell's core, and ``NO_CORE`` otherwise.
    """
    vectors_with_dim = vectors.withColumn("width", F.size("embedding"))
    num_levels = F.ceil(
        F.log(F.count("*") / settings.cell_vectors) / F.log(_max_subcells(settings))
    )
    depths = materialize(
        vectors_with_dim.groupBy("width").agg(num_levels.alias("levels")), "depths"
    )
    assigned_df = vectors_with_dim.withColumn(
        "nearest", F.array(record(cosine=F.lit(-1.0), cell=F.lit(0).cast("long")))
    )
    for level in range(depths.agg(F.zeroifnull(F.max("levels"))).first()[0]):
        remaining_depths = depths.filter(F.col("levels") > level).withColumn(
            "levels", F.col("levels") - level
        )
        assigned_df = materialize(
            vectors_with_dim.join(
                hint_sort_merge(
                    _split_oversized_cells(
                        assigned_df, remaining_depths, min_cosine, settings
                    )
                ),
                "node",
            ),
            "cells",
        )

    primary = F.col("nearest")[0]
    core = F.when(
        primary.cosine >= math.sqrt((1 + min_cosine) / 2) + _CORE_MARGIN, primary.cell
    ).otherwise(NO_CORE)
    return assigned_df.select(
        *vectors_with_dim.columns,
        F.col("nearest.cell").alias("cells"),
        core.alias("core"),
    )


def _max_subcells(settings: CellIndexSettings) -> Column:
    max_within_budget = F.floor(
        settings.sample_values / settings.sample_per_cell / F.col("width")
    )
    return F.greatest(F.least(max_within_budget, F.lit(settings.max_parts)), F.lit(2))


def _split_oversized_cells(
    assigned_df: DataFrame,
    depths: DataFrame,
    min_cosine: float,
    settings: CellIndexSettings,
) -> DataFrame:
    """Split oversized cells and return each ``node`` with its ``nearest`` among its new subcells and unsplit cells."""
    members = assigned_df.select(
        "node", "width", "embedding", F.posexplode("nearest").alias("rank", "place")
    ).withColumns(
        {
            "cell": F.col("place.cell"),
            "draw": F.xxhash64("node", "place.cell", F.lit(settings.seed)),
        }
    )
    centroids_df = materialize(
        _fit_subcell_centroids(members, depths, min_cosine, settings), "centroids"
    )

    def assign_subcells(
        key: tuple[pa.Scalar, ...], rows: pa.Table, model: pa.Table
    ) -> pa.Table:
        dim, cell, _ = (scalar.as_py() for scalar in key)
        centroids = np.frombuffer(model["centroids"][0].as_py()).reshape(-1, dim)
        subcells, cosines = find_nearest_cells(
            normalize_rows(to_scaled_matrix(rows["embedding"], dim)),
            centroids,
            settings.probes,
        )
        cell_ids = (cell + 1) * settings.max_parts + subcells
        assignments = pa.StructArray.from_arrays(
            [cosines.ravel(), cell_ids.ravel()], ["cosine", "cell"]
        )
        offsets = np.arange(len(cell_ids) + 1) * cell_ids.shape[1]
        return pa.table(
            {
                "node": rows["node"],
                "places": pa.ListArray.from_arrays(offsets, assignments),
            }
        )

    members = members.join(
        broadcast_if_small(centroids_df.select(*CELL_KEY, "batches")), CELL_KEY, "left"
    )
    batch_id = F.pmod("draw", "batches").alias("batch")
    to_reassign = members.filter("batches is not null").select(
        *CELL_KEY, batch_id, "node", "embedding"
    )
    models = centroids_df.select(
        *CELL_KEY,
        F.explode(F.sequence(F.lit(0), F.col("batches") - 1)).alias("batch"),
        "centroids",
    )
    cogrouped = to_reassign.groupBy(*CELL_KEY, "batch").cogroup(
        models.groupBy(*CELL_KEY, "batch")
    )
    reassigned = cogrouped.applyInArrow(
        assign_subcells, "node long, places array<struct<cosine double, cell long>>"
    )
    candidates = (
        members.filter("batches is null")
        .select("node", "place")
        .union(reassigned.select("node", F.explode("places")))
    )
    nearest = F.slice(
        F.sort_array(F.collect_list("place"), asc=False), 1, settings.probes
    )
    return candidates.groupBy("node").agg(nearest.alias("nearest"))


def _fit_subcell_centroids(
    members: DataFrame,
    depths: DataFrame,
    min_cosine: float,
    settings: CellIndexSettings,
) -> DataFrame:
    """Return subcell ``centroids`` for each oversized cell, and the number of ``batches`` needed to assign its members.

    A cell is oversized if it is the nearest cell of too many vectors. Its branching factor is chosen to reach the
    target cell size if each of the remaining ``levels`` splits by the same factor.
    """
    cell_sizes = members.groupBy(*CELL_KEY).agg(
        F.count_if(F.col("rank") == 0).alias("residents"),
        F.ceil(F.count("*") * F.col("width") / _BATCH_VALUES).alias("batches"),
    )
    branching_factor = F.least(
        F.ceil((F.col("residents") / settings.cell_vectors) ** (1 / F.col("levels"))),
        _max_subcells(settings),
    )
    oversized_cells = (
        cell_sizes.join(hint_sort_merge(depths), "width")
        .withColumn("parts", branching_factor)
        .filter("parts > 1")
    )
    is_sampled = F.col("draw") / 2.0**64 + 0.5 <= F.col(
        "parts"
    ) * settings.sample_per_cell / F.col("residents")
    sample = (
        members.filter("rank = 0")
        .join(broadcast_if_small(materialize(oversized_cells, "crowded")), CELL_KEY)
        .filter(is_sampled)
    )

    def fit_cell(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        dim, _, num_subcells, _ = (scalar.as_py() for scalar in key)
        points = to_scaled_matrix(rows.sort_by("draw")["embedding"], dim)
        centroids = fit_centroids(
            points, num_subcells, settings.iterations, min_cosine
        ).tobytes()
        return rows.select([*CELL_KEY, "batches"])[:1].append_column(
            "centroids", [[centroids]]
        )

    schema = "width int, cell long, batches long, centroids binary"
    return sample.groupBy(*CELL_KEY, "parts", "batches").applyInArrow(fit_cell, schema)
