"""NumPy helpers for batches of feature vectors inside Spark tasks."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa


def to_matrix(columns: Iterable[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    """Convert Arrow columns to a float64 matrix of shape (rows, columns). Nulls become NaN."""
    return np.array(
        [column.to_numpy(zero_copy_only=False) for column in columns], dtype=np.float64
    ).T


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row. NaNs become null."""
    n_rows, n_cols = matrix.shape
    offsets = np.arange(n_rows + 1, dtype=np.int32) * n_cols
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel(), from_pandas=True))


def squared_norms(points: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", points, points)


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return pairwise squared Euclidean distances, with shape ``(len(points), len(others))``."""
    distances = points @ (-2 * others.T)
    distances += squared_norms(points)[:, None]
    distances += squared_norms(others)
    return np.maximum(distances, 0, out=distances)


def distance_error_bound(points: np.ndarray) -> np.ndarray:
    """Return an upper bound on the floating-point error of ``squared_distances`` near each point."""
    return 1e-14 * (1 + squared_norms(points))


def nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centre, breaking ties by lowest index."""
    distances = squared_distances(centres, points)
    return (distances <= distances.min(axis=0) + distance_error_bound(points)).argmax(
        axis=0
    )
