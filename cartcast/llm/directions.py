"""Unit-length centroids that partition vectors into Voronoi cells.

Centroids are only used to prune the search. The derived bounds hold for any centroids, so a poor sample affects
performance but never correctness.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of vectors, and of dimensions per vector, used to fit the centroids.
SAMPLE_VECTORS, SAMPLE_COMPONENTS = 2048, 2048
_KMEANS_ITERATIONS = 4


def vectors_to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors of equal dimension to a matrix with one row per vector."""
    combined = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return combined.flatten().to_numpy().reshape(len(combined), len(combined[0]))


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row. A zero row becomes the unit vector along the first axis."""
    max_abs = np.abs(matrix).max(axis=1, keepdims=True, initial=0)
    scaled = np.where(
        max_abs > 0,
        matrix / np.where(max_abs > 0, max_abs, 1),
        np.eye(1, matrix.shape[1]),
    )
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def resize_centroids(centroids: np.ndarray, dim: int) -> np.ndarray:
    """Truncate or zero-pad the centroids to ``dim`` dimensions and renormalize them."""
    return normalize_rows(np.pad(centroids, [(0, 0), (0, dim)])[:, :dim])


def apply_by_dimension(
    vectors: pa.Array, func: Callable[[np.ndarray], np.ndarray], output_dim: int
) -> np.ndarray:
    """Apply ``func`` to one matrix per distinct vector dimension, returning ``output_dim`` values per vector."""
    dims = vectors.value_lengths().to_numpy()
    results = np.zeros((len(vectors), output_dim))
    for dim in np.unique(dims):
        results[dims == dim] = func(vectors_to_matrix(vectors.filter(dims == dim)))
    return results


def fit_centroids(df: DataFrame, num_centroids: int) -> np.ndarray:
    """Fit centroids to a sample of the ``vector`` column using spherical k-means with farthest-first initialization."""
    sample_df = df.sample(
        SAMPLE_VECTORS / max(df.count(), SAMPLE_VECTORS), seed=0
    ).limit(SAMPLE_VECTORS)
    (vectors,) = (
        sample_df.select(F.slice("vector", 1, SAMPLE_COMPONENTS))
        .coalesce(1)
        .toArrow()
        .columns
    )
    points = np.zeros((max(len(vectors), 1), max([1, *map(len, vectors)])))
    for point, vector in zip(points, vectors):
        point[: len(vector)] = vector.values
    points = normalize_rows(points)

    initial_centroids = []
    max_similarity = np.full(len(points), -np.inf)
    for _ in range(num_centroids):
        initial_centroids.append(points[max_similarity.argmin()])
        max_similarity = np.maximum(max_similarity, points @ initial_centroids[-1])
    centroids = np.array(initial_centroids)
    for _ in range(_KMEANS_ITERATIONS):
        np.add.at(centroids, (points @ centroids.T).argmax(axis=1), points)
        centroids = normalize_rows(centroids)
    return centroids
