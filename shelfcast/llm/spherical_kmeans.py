"""Spherical k-means: fit centroids to a sample and find each vector's nearest cells."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Maximum number of vector-centroid dot products computed per chunk.
_MAX_CHUNK_PRODUCTS = 2**22


def to_scaled_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """Convert vectors of dimension ``dim`` to a float64 matrix with one row per vector.

    Each row is scaled by a power of two, which preserves cosine similarity and keeps its squared norm from overflowing.
    """
    matrix = pc.list_flatten(vectors).to_numpy().astype(float).reshape(-1, dim)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def find_nearest_cells(
    points: np.ndarray, centroids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and cosine similarities of each unit vector's ``k`` nearest centroids, nearest first."""
    shape = (len(points), min(k, len(centroids)))
    indices = np.empty(shape, np.int64)
    cosines = np.empty(shape)
    chunk_size = max(1, _MAX_CHUNK_PRODUCTS // len(centroids))
    for start in range(0, len(points), chunk_size):
        similarities = points[start : start + chunk_size] @ centroids.T
        rows = np.arange(len(similarities))
        for best_idx, cosine in zip(
            indices[start : start + chunk_size].T, cosines[start : start + chunk_size].T
        ):
            best_idx[:] = similarities.argmax(axis=1)
            cosine[:] = similarities[rows, best_idx]
            similarities[rows, best_idx] = -np.inf
    return indices, cosines


def fit_centroids(
    sample: np.ndarray, num_cells: int, iterations: int, max_cosine: float
) -> np.ndarray:
    """Run Lloyd's algorithm with cosine similarity, initialized from the first rows of a shuffled sample.

    An empty cell keeps its previous centroid. A large group of near-duplicates attracts many centroids, which would
    split most of its pairs across cells. Among centroids with a cosine similarity of at least ``max_cosine``, only the
    first is kept, so that such a group maps to a single cell.
    """
    points = normalize_rows(sample).astype(np.float32)
    centroids = points[:num_cells]
    for _ in range(iterations):
        sums = np.zeros_like(centroids)
        assignments, _ = find_nearest_cells(points, centroids, 1)
        np.add.at(sums, assignments[:, 0], points)
        centroids = _deduplicate_centroids(
            np.where(sums.any(axis=1, keepdims=True), normalize_rows(sums), centroids),
            max_cosine,
        )
    return normalize_rows(centroids.astype(float))


def _deduplicate_centroids(centroids: np.ndarray, max_cosine: float) -> np.ndarray:
    unique, num_unique = np.empty_like(centroids), 0
    for centroid in centroids:
        if (unique[:num_unique] @ centroid < max_cosine).all():
            unique[num_unique] = centroid
            num_unique += 1
    return unique[:num_unique]
