"""Geometric medians: for each label, the point that minimises the total distance to its rows.

Each pass evaluates several step sizes from each label's current best point, using both the Weiszfeld step (with
the Vardi-Zhang correction for coincident data points) and the Newton step. Each trial also yields a lower bound
on the minimum, so the search stops on a guaranteed error bound rather than after a fixed number of passes.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from kinseg.operators.kernels import register_pickle_by_value
from kinseg.operators.moments import Moments, compute_group_moments
from kinseg.operators.points import WeightedPoints, cached_points

MAX_PASSES = 200
_WEISZFELD_LENGTHS = (1, 3, 16, 256)
_NEWTON_LENGTHS = (1, 0.3, 0.02)


class GeometricMedian(NamedTuple):
    """A label's geometric median and the sum of the distances from its rows."""

    label: int
    n_rows: int
    total_distance: float
    point: np.ndarray


def _compute_trial_stats(
    rows: np.ndarray, weights: np.ndarray, point: np.ndarray, radius: float
) -> np.ndarray:
    """Compute partial sums for ``_MedianSearch.consider``. Rows within ``radius`` of ``point`` count as coincident."""
    deltas = rows - point
    distances = np.sqrt(np.einsum("ij,ij->i", deltas, deltas))
    coincident = distances <= radius
    inv_distances = np.divide(
        1.0, distances, out=np.zeros_like(distances), where=~coincident
    )
    directions = deltas * inv_distances[:, None]
    coeffs = weights * inv_distances
    scalars = [
        weights @ distances,
        weights[coincident] @ distances[coincident],
        weights[coincident].sum(),
        coeffs.sum(),
    ]
    return np.concatenate(
        [scalars, weights @ directions, ((directions.T * coeffs) @ directions).ravel()]
    )


class _MedianSearch:
    """Search state for one label: the current best point, the best lower bound and the next trial points."""

    def __init__(self, moments: Moments, tolerance: float):
        self.moments, self.tolerance = moments, tolerance
        self.point = moments.means
        self.total = np.inf
        self.lower_bound = 0.0
        self.radius = 0.0
        self.trials = [moments.means]

    @property
    def done(self) -> bool:
        return self.total <= self.lower_bound * (1 + self.tolerance)

    def consider(self, point: np.ndarray, sums: np.ndarray) -> None:
        dim, n_rows = len(point), self.moments.n_rows
        (total, coincident_total, coincident_weight, coeff_sum), neg_grad, outer_sum = (
            np.split(sums, [4, 4 + dim])
        )
        # Vardi-Zhang correction: coincident rows reduce the gradient norm by up to their total weight.
        grad_norm = np.linalg.norm(neg_grad)
        neg_grad = (
            neg_grad * (1 - coincident_weight / grad_norm)
            if grad_norm > coincident_weight
            else np.zeros(dim)
        )

        # The row directions, shifted to sum to zero and scaled to at most unit length, are a feasible dual solution.
        dual = total - 2 * coincident_total - neg_grad @ (self.moments.means - point)
        self.lower_bound = max(
            self.lower_bound, dual / (1 + np.linalg.norm(neg_grad) / n_rows)
        )
        if total > self.total:
            return
        self.point, self.total, self.radius = (
            point,
            total,
            self.tolerance / 4 * total / n_rows,
        )
        weiszfeld_step = neg_grad / (coeff_sum or 1.0)
        newton_step = np.linalg.lstsq(
            coeff_sum * np.eye(dim) - outer_sum.reshape(dim, dim), neg_grad, rcond=1e-12
        )[0]
        self.trials = [
            point + step_size * weiszfeld_step for step_size in _WEISZFELD_LENGTHS
        ]
        self.trials += [
            point + step_size * newton_step for step_size in _NEWTON_LENGTHS
        ]


def _evaluate_trials(
    points: WeightedPoints, searches: dict[int, _MedianSearch]
) -> None:
    """Evaluate the trials of all active searches in one pass. The first column of ``points`` is the label."""
    trial_specs = [
        (label, search.trials, search.radius) for label, search in searches.items()
    ]
    dim = len(points.features) - 1

    def summarise_batch(batch: np.ndarray, weights: np.ndarray) -> np.ndarray:
        sums = []
        for label, trials, radius in trial_specs:
            label_mask = batch[:, 0] == label
            rows = batch[label_mask, 1:]
            sums.append(
                [
                    _compute_trial_stats(rows, weights[label_mask], trial, radius)
                    for trial in trials
                ]
            )
        return np.array(sums)

    totals = points.total(
        summarise_batch, (len(trial_specs), len(trial_specs[0][1]), 4 + dim + dim * dim)
    )
    for (label, trials, _), label_totals in zip(trial_specs, totals, strict=True):
        for trial, sums in zip(trials, label_totals, strict=True):
            searches[label].consider(trial, sums)


def compute_geometric_medians(
    df: DataFrame, label_col: str, features: Sequence[str], tolerance: float
) -> list[GeometricMedian]:
    """Compute each label's geometric median, with a relative error in total distance of at most ``tolerance``.

    The label and feature columns must not contain missing values.
    """
    searches = {
        key: _MedianSearch(moments, tolerance)
        for key, moments in compute_group_moments(df, label_col, features).items()
    }
    with cached_points(df, [label_col, *features]) as points:
        for _ in range(MAX_PASSES):
            unconverged = {
                key: search for key, search in searches.items() if not search.done
            }
            if not unconverged:
                return [
                    GeometricMedian(key, s.moments.n_rows, float(s.total), s.point)
                    for key, s in searches.items()
                ]
            _evaluate_trials(points, unconverged)
    raise ArithmeticError(
        f"no median within {tolerance:.2%} after {MAX_PASSES} passes for labels {list(unconverged)}"
    )


register_pickle_by_value(__name__)
