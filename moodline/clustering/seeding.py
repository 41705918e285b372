"""NumPy helpers for a bounded number of points: a batch within a task, or an initialization sample."""

from __future__ import annotations

import numpy as np

_MAX_LLOYD_STEPS = 1_000
_LOW_DIMENSION_THRESHOLD = 8


def find_nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centre, breaking ties by lowest index."""
    if points.shape[1] <= _LOW_DIMENSION_THRESHOLD:
        distances = sum(
            (points[:, [axis]] - centres[:, axis]) ** 2
            for axis in range(points.shape[1])
        )
        return distances.argmin(axis=1)
    # A matrix product is much faster in high dimensions. Subtracting the mean centre preserves precision.
    mean_centre = centres.mean(axis=0)
    offsets = centres - mean_centre
    return (
        (offsets * (offsets / 2 + mean_centre)).sum(axis=1) - points @ offsets.T
    ).argmin(axis=1)


def squared_distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Return each point's squared distance from ``centre``."""
    offsets = points - centre
    return np.einsum("ij,ij->i", offsets, offsets)


def seed_centres(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Initialize ``k`` centres with k-means++ and Lloyd iterations, capped at the number of distinct points."""
    centres = _add_kmeans_pp_centres(
        points, points[[rng.integers(len(points))]], k, rng
    )
    for _ in range(_MAX_LLOYD_STEPS):
        one_hot = np.eye(len(centres))[find_nearest_centres(points, centres)]
        sizes = one_hot.sum(axis=0)
        means = (one_hot.T @ points)[sizes > 0] / sizes[sizes > 0, None]
        if np.array_equal(means, centres):
            break
        centres = (
            means
            if len(means) == len(centres)
            else _add_kmeans_pp_centres(points, means, len(centres), rng)
        )
    return centres


def _add_kmeans_pp_centres(
    points: np.ndarray, centres: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    min_sq_distances = np.min(
        [squared_distances(points, centre) for centre in centres], axis=0
    )
    while len(centres) < k and min_sq_distances.max() > 0:
        new_centre = points[
            rng.choice(len(points), p=min_sq_distances / min_sq_distances.sum())
        ]
        centres = np.vstack([centres, new_centre])
        min_sq_distances = np.minimum(
            min_sq_distances, squared_distances(points, new_centre)
        )
    return centres
