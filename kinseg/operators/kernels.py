"""NumPy kernels that run inside Spark tasks, on one Arrow batch or one bounded group at a time."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Process rows in slices whose distance matrix has about this many cells, so that it fits in the CPU cache.
_CELLS_PER_SLICE = 1 << 17


def register_pickle_by_value(module_name: str) -> None:
    """Serialise a module's functions by value, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def to_matrix(vectors: pa.Array | pa.ChunkedArray, n_dims: int) -> np.ndarray:
    """Convert an Arrow column of equal-length, non-null arrays to a NumPy matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, n_dims)


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Compute the (points, centres) squared distance matrix, accumulating per feature to preserve exact ties."""
    sq_distances = np.zeros(
        (len(points), len(centres)), dtype=np.result_type(points, centres)
    )
    diffs = np.empty_like(sq_distances)
    for point_coords, centre_coords in zip(
        points.T, np.ascontiguousarray(centres.T), strict=True
    ):
        np.subtract(point_coords[:, None], centre_coords, out=diffs)
        sq_distances += np.square(diffs, out=diffs)
    return sq_distances


def _iter_slices(points: np.ndarray, centres: np.ndarray) -> Iterator[slice]:
    step = max(1, _CELLS_PER_SLICE // len(centres))
    return (slice(start, start + step) for start in range(0, len(points), step))


def _pop_smallest_indices(scores: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of each row's ``count`` smallest scores, smallest first. Overwrites those scores in place."""
    rows = np.arange(len(scores))
    indices = np.empty((len(scores), count), dtype=np.int64)
    for rank in range(count):
        indices[:, rank] = scores.argmin(axis=1)
        scores[rows, indices[:, rank]] = np.inf
    return indices


def find_nearest_centres(
    points: np.ndarray, centres: np.ndarray, count: int = 1, fast: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and squared distances of each point's ``count`` nearest centres.

    Results are sorted by distance, with ties broken by lowest index. With ``fast``, centres are selected by matrix
    multiplication, where rounding error may break ties differently; the returned distances are still exact.
    """
    count = min(count, len(centres))
    indices = np.empty((len(points), count), dtype=np.int64)
    origin = centres.mean(axis=0)
    shifted_centres = centres - origin
    half_sq_norms = np.square(shifted_centres).sum(axis=1) / 2
    for row_slice in _iter_slices(points, centres):
        chunk = points[row_slice]
        scores = (
            half_sq_norms - (chunk - origin) @ shifted_centres.T
            if fast
            else squared_distances(chunk, centres)
        )
        indices[row_slice] = _pop_smallest_indices(scores, count)
    sq_distances = sum(
        np.square(x[:, None] - c[indices])
        for x, c in zip(points.T, centres.T, strict=True)
    )
    return indices, sq_distances


def sum_by_index(indices: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    """Return the column sums of ``values`` grouped by ``indices``, for each index from 0 to ``n_groups - 1``."""
    return np.column_stack(
        [np.bincount(indices, column, n_groups) for column in values.T]
    )


register_pickle_by_value(__name__)
