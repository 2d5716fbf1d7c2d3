"""k-means with explicit initial centres, fitting multiple models in shared passes over the data.

Spark ML's ``KMeans`` supports neither: it chooses its own initial centres and fits one model at a time.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np

from kinseg.operators.kernels import (
    find_nearest_centres,
    register_pickle_by_value,
    sum_by_index,
)
from kinseg.operators.points import WeightedPoints

MAX_PASSES = 1000
# Each seeding pass samples _OVERSAMPLING points per requested centre.
_OVERSAMPLING, _SEEDING_PASSES = 8, 4
_RESTARTS = 8


class ClusterStats(NamedTuple):
    """Per-centre statistics from one pass: row count, sum of squared distances and offset to the cluster mean."""

    centres: np.ndarray
    n_rows: np.ndarray
    within_ss: np.ndarray
    steps: np.ndarray

    @property
    def means(self) -> np.ndarray:
        """The mean of each cluster. An empty cluster keeps its current centre."""
        return self.centres + self.steps

    @property
    def cost(self) -> float:
        """The sum of squared distances from all rows to their centres."""
        return float(self.within_ss.sum())

    @property
    def gain(self) -> float:
        """The cost reduction from updating the centres to the cluster means."""
        return float(self.n_rows @ np.square(self.steps).sum(axis=1))

    def has_settled(self, tolerance: float) -> bool:
        """Check convergence: the relative gain is at most ``tolerance``, or the update is below double precision."""
        return self.gain <= tolerance * self.cost or np.array_equal(
            self.means, self.centres
        )


def _compute_cluster_sums(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    indices, sq_distances = find_nearest_centres(points, centres)
    labels = indices[:, 0]
    columns = np.column_stack(
        [np.ones(len(points)), sq_distances, points - centres[labels]]
    )
    return sum_by_index(labels, columns * weights[:, None], len(centres))


def _build_cluster_stats(centres: np.ndarray, sums: np.ndarray) -> ClusterStats:
    return ClusterStats(
        centres, sums[:, 0], sums[:, 1], sums[:, 2:] / np.maximum(sums[:, :1], 1)
    )


def compute_cluster_stats(
    points: WeightedPoints, models: Sequence[np.ndarray]
) -> list[ClusterStats]:
    """Compute every model's statistics in one pass, assigning points to the nearest centre (the first on ties)."""
    end_offsets = np.cumsum([len(centres) for centres in models])
    sums = points.total(
        lambda batch, weights: np.vstack(
            [_compute_cluster_sums(batch, weights, centres) for centres in models]
        ),
        (int(end_offsets[-1]), len(points.features) + 2),
    )
    return [
        _build_cluster_stats(*pair)
        for pair in zip(models, np.split(sums, end_offsets[:-1]), strict=True)
    ]


def run_iterations(
    points: WeightedPoints, initial_centres: np.ndarray, n_passes: int
) -> ClusterStats:
    """Run up to ``n_passes`` passes of Lloyd's algorithm and return the statistics of the last one."""
    (stats,) = compute_cluster_stats(points, [initial_centres])
    for _ in range(n_passes - 1):
        if stats.gain > 0:
            (stats,) = compute_cluster_stats(points, [stats.means])
    return stats


def fit_until_converged(
    points: WeightedPoints,
    initial_centres: Sequence[np.ndarray],
    tolerance: float,
    max_passes: int = MAX_PASSES,
) -> list[ClusterStats]:
    """Iterate each model until its relative gain is at most ``tolerance``. Raise if ``max_passes`` is exceeded."""
    fits = compute_cluster_stats(points, initial_centres)
    n_passes = 1
    while unconverged := [
        i for i, fit in enumerate(fits) if not fit.has_settled(tolerance)
    ]:
        if (n_passes := n_passes + 1) > max_passes:
            raise ArithmeticError(f"k-means has not settled after {max_passes} passes")
        for i, fit in zip(
            unconverged,
            compute_cluster_stats(points, [fits[i].means for i in unconverged]),
            strict=True,
        ):
            fits[i] = fit
    return fits


def _compute_point_costs(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (
        find_nearest_centres(points, centres)[1][:, 0]
        if len(centres)
        else np.ones(len(points))
    )


def sample_candidate_centres(
    points: WeightedPoints, k: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidates for up to ``k`` centres and their assigned row counts (k-means||, Bahmani et al., 2012).

    Each pass samples from all points, weighted by squared distance to the nearest existing candidate, so a small
    but distant cluster is found regardless of table size.
    """
    candidates = np.empty((0, len(points.features)))
    for pass_index in range(_SEEDING_PASSES):
        sampled = points.draw(
            _OVERSAMPLING * k,
            partial(_compute_point_costs, centres=candidates),
            seed + pass_index,
        )
        candidates = np.vstack([candidates, sampled])
    return candidates, compute_cluster_stats(points, [candidates])[0].n_rows


def add_centre(
    candidates: np.ndarray,
    weights: np.ndarray,
    centres: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    """Return ``centres`` plus one candidate, sampled in proportion to its current weighted cost (k-means++)."""
    costs = weights * _compute_point_costs(candidates, centres)
    return np.vstack(
        [centres, candidates[rng.choice(len(candidates), p=costs / costs.sum())]]
    )


def init_centres(
    candidates: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Cluster the weighted candidates into ``k`` centres, keeping the lowest-cost result of several restarts."""
    fits = []
    for _ in range(_RESTARTS):
        centres = candidates[:0]
        while len(centres) < k:
            centres = add_centre(candidates, weights, centres, rng)
        while not (
            fit := _build_cluster_stats(
                centres, _compute_cluster_sums(candidates, weights, centres)
            )
        ).has_settled(1e-9):
            centres = fit.means
        fits.append(fit)
    return min(fits, key=lambda fit: fit.cost).means


register_pickle_by_value(__name__)
