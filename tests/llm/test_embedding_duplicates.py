import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm import embedding_duplicates
from shelfcast.llm.embedding_duplicates import cluster_embeddings
from shelfcast.llm.vector_cells import EXACT_SEARCH, CellIndexSettings, assign_cells
from tests.builders import collect_sorted_tuples
from tests.llm.corpus import reference_connected_components, with_conflicting_columns

# Each fit on 64-dimensional vectors yields only 12 centroids, so a few thousand vectors need three levels of cells.
SMALL_CELL_INDEX = CellIndexSettings(cell_vectors=20, sample_values=12 * 20 * 64)


def embeddings(spark, vectors, ids=None):
    ids = pa.array(ids or range(len(vectors)), pa.int64())
    arrow_table = pa.table(
        {"vec_id": ids, "embedding": pa.array(list(vectors), pa.list_(pa.float64()))}
    )
    return with_conflicting_columns(spark.createDataFrame(arrow_table))


def reference_duplicate_clusters(vectors):
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (normalized @ normalized.T >= 0.95) & ~np.eye(
        len(normalized), dtype=bool
    )
    roots = reference_connected_components(
        range(len(normalized)), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, adjacency[vec_id].sum(), root, vec_id == root)
        for vec_id, root in roots.items()
    ]


def test_dense_cell_split_into_blocks_matches_brute_force(spark):
    """Assign every vector to every cell, so no pair is missed and each must still be counted only once."""
    rng = np.random.default_rng(0)
    random_vectors = rng.normal(size=(60, 6))
    dense_cluster = random_vectors[0] + rng.normal(0, 0.1, (50, 6))
    vectors = np.vstack(
        [
            random_vectors,
            dense_cluster,
            random_vectors[[0] * 20],
            3 * random_vectors[:9],
        ]
    )
    rng.shuffle(vectors)
    index = CellIndexSettings(probes=3, cell_vectors=40, block_vectors=40)
    assert collect_sorted_tuples(
        cluster_embeddings(embeddings(spark, vectors), index=index)
    ) == reference_duplicate_clusters(vectors)


@pytest.mark.parametrize(
    ("noise", "index"),
    [
        (0.02, CellIndexSettings()),
        (0.23, CellIndexSettings()),
        (0.21, SMALL_CELL_INDEX),
    ],
)
def test_finds_all_links_when_a_third_of_rows_are_near_duplicates(spark, noise, index):
    rng = np.random.default_rng(2)
    vectors = np.vstack(
        [rng.normal(size=(1600, 64)), 1 + rng.normal(0, noise, (800, 64))]
    )
    rng.shuffle(vectors)
    assert collect_sorted_tuples(
        cluster_embeddings(embeddings(spark, vectors), index=index)
    ) == reference_duplicate_clusters(vectors)


@pytest.fixture
def seats(monkeypatch):
    """Capture the DataFrames of block-pair assignments passed to ``_compare_blocks``."""
    original_compare = embedding_duplicates._compare_blocks
    captured_dfs = []
    monkeypatch.setattr(
        embedding_duplicates,
        "_compare_blocks",
        lambda *args: captured_dfs.append(args[0]) or original_compare(*args),
    )
    return captured_dfs


def test_tight_cluster_avoids_pairwise_self_comparison(spark, seats):
    rng = np.random.default_rng(3)
    vectors = np.vstack(
        [1 + rng.normal(0, 0.02, (600, 16)), 1 + rng.normal(0, 0.3, (15, 16))]
    )
    index = CellIndexSettings(block_vectors=20)
    assert collect_sorted_tuples(
        cluster_embeddings(embeddings(spark, vectors), index=index)
    ) == reference_duplicate_clusters(vectors)
    assert seats[0].count() <= index.probes * len(vectors)


def test_exact_search_compares_every_pair(spark, seats):
    vectors = np.random.default_rng(5).normal(size=(1100, 6))
    assert collect_sorted_tuples(
        cluster_embeddings(embeddings(spark, vectors), index=EXACT_SEARCH)
    ) == reference_duplicate_clusters(vectors)
    assert collect_sorted_tuples(
        seats[0].select("cell", "left", "right").distinct()
    ) == [(0, 0, 0), (0, 0, 1), (0, 1, 1)]


def test_cell_assignment_is_unaffected_by_vectors_of_other_dimensions(spark):
    rng = np.random.default_rng(6)
    high_dim = list(rng.normal(size=(200, 64)))
    low_dim = list(rng.normal(size=(4000, 4)))
    baseline_df, mixed_df = (
        assign_cells(
            embeddings(spark, vectors).selectExpr("vec_id as node", "embedding"),
            0.95,
            SMALL_CELL_INDEX,
        )
        for vectors in (high_dim, high_dim + low_dim)
    )
    assert collect_sorted_tuples(
        mixed_df.filter("width = 64"), "node", "cells", "core"
    ) == collect_sorted_tuples(baseline_df, "node", "cells", "core")


def test_cell_size_is_bounded_when_one_fit_yields_too_few_centroids(spark):
    vectors_df = embeddings(
        spark, np.random.default_rng(4).normal(size=(2400, 64))
    ).select("vec_id", "embedding")
    assignments = assign_cells(
        vectors_df.toDF("node", "embedding"), 0.95, SMALL_CELL_INDEX
    ).collect()
    assert sorted(row.node for row in assignments) == list(range(2400))
    assert {len(set(row.cells)) for row in assignments} == {SMALL_CELL_INDEX.probes}
    assert (
        max(Counter(row.cells[0] for row in assignments).values())
        <= 3 * SMALL_CELL_INDEX.cell_vectors
    )


@pytest.mark.parametrize(
    ("index", "recall"), [(CellIndexSettings(), 0.99), (SMALL_CELL_INDEX, 0.97)]
)
def test_high_recall_and_no_false_positives_near_threshold(spark, index, recall):
    rng = np.random.default_rng(1)
    base, orthogonal = np.linalg.qr(rng.normal(size=(2000, 64, 2))).Q.transpose(2, 0, 1)
    cosines = np.resize([0.9501, 0.9499], (2000, 1))
    vectors = np.vstack([base, cosines * base + np.sqrt(1 - cosines**2) * orthogonal])
    clusters_df = cluster_embeddings(embeddings(spark, vectors), index=index)
    link_counts = np.array(
        [count for _, count in collect_sorted_tuples(clusters_df, "vec_id", "n_links")]
    )
    assert link_counts[::2].mean() > recall
    assert (link_counts.max(), link_counts[1::2].max()) == (1, 0)


def test_handles_edge_case_vectors(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    valid = [
        [3.0, 4.0],
        [3e200, 4e200],
        [3e-200, 4e-200],
        [0.0, 1.0],
        [3.0, 4.0, 0.0],
        [1.0] * 5000,
        [2.0] * 5000,
    ]
    ids = [*range(100, 112), *range(1, 8), 1, None]
    assert collect_sorted_tuples(
        cluster_embeddings(
            embeddings(spark, [*invalid, *valid, *valid[:1] * 2], ids), min_cosine=0.75
        )
    ) == [
        *[(vec_id, 3, 1, vec_id == 1) for vec_id in range(1, 5)],
        (5, 0, 5, True),
        (6, 1, 6, True),
        (7, 1, 6, False),
        *[(vec_id, 0, vec_id, True) for vec_id in range(100, 112)],
    ]


def test_cosine_threshold_is_inclusive(spark):
    clusters_df = cluster_embeddings(
        embeddings(spark, [[19, 5, 3, 2, 1], [1, 0, 0, 0, 0]])
    )
    assert collect_sorted_tuples(clusters_df) == [(0, 1, 0, True), (1, 1, 0, False)]


@pytest.mark.parametrize("vectors", [[], [None]])
def test_handles_input_without_valid_vectors(spark, vectors):
    assert collect_sorted_tuples(cluster_embeddings(embeddings(spark, vectors))) == [
        (0, 0, 0, True)
    ] * len(vectors)
