"""Vectorized k-means for a batch of small groups within a task, with no Python loop over the groups."""

from __future__ import annotations

import numpy as np

_MAX_LLOYD_STEPS = 1_000


def init_group_centres(
    points: np.ndarray, sizes: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Initialize ``k`` centres per group with k-means++ and Lloyd iterations. Infeasible centres are NaN.

    Points must be contiguous by group and sorted within each group. A group's result does not
    depend on the other groups in its batch.
    """
    starts = np.cumsum(sizes) - sizes
    feasible = _feasible_cluster_mask(points, sizes, k)
    noise = np.random.default_rng(seed).exponential(size=sizes.max())[
        np.arange(len(points)) - np.repeat(starts, sizes)
    ]

    centres = np.full((len(sizes), k, points.shape[1]), np.nan)
    active = np.arange(len(sizes))
    for _ in range(_MAX_LLOYD_STEPS):
        current = _fill_missing_centres(
            centres[active], feasible[active], points, sizes[active], noise
        )
        centres[active] = means = _cluster_means(current, points, sizes[active])
        changed = ((means != current).any(axis=2) & feasible[active]).any(axis=1)
        point_mask = np.repeat(changed, sizes[active])
        points = points[point_mask]
        noise = noise[point_mask]
        active = active[changed]
        if not len(active):
            break
    return centres


def fit_groups(
    points: np.ndarray, sizes: np.ndarray, means: np.ndarray, tolerance: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run Lloyd iterations from ``means`` until each group's fraction of reassigned points is within tolerance.

    Returns each group's assignment centres, the means of the resulting clusters, and whether it has
    converged. A group that ends up with an empty cluster keeps its current state and is left unconverged.
    """
    means, centres, converged = (
        means.copy(),
        np.full_like(means, np.nan),
        np.zeros(len(sizes), bool),
    )
    feasible = _feasible_cluster_mask(points, sizes, means.shape[1])
    active = np.arange(len(sizes))
    previous_labels = np.full(len(points), -1)
    for _ in range(_MAX_LLOYD_STEPS):
        active_sizes = sizes[active]
        labels = _squared_distances(means[active], points, active_sizes).argmin(axis=1)
        converged[active] = (
            np.add.reduceat(
                labels != previous_labels, np.cumsum(active_sizes) - active_sizes
            )
            <= active_sizes * tolerance
        )
        new_means = _cluster_means(means[active], points, active_sizes)
        still_active = ~converged[active] & (
            np.isnan(new_means[:, :, 0]) != feasible[active]
        ).all(axis=1)
        point_mask = np.repeat(still_active, active_sizes)
        points = points[point_mask]
        previous_labels = labels[point_mask]
        active = active[still_active]
        if not len(active):
            break
        centres[active], means[active] = means[active], new_means[still_active]
    return centres, means, converged


def _feasible_cluster_mask(points: np.ndarray, sizes: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the cluster indices for which each group has enough distinct points."""
    starts = np.cumsum(sizes) - sizes
    is_distinct = np.r_[True, (points[1:] != points[:-1]).any(axis=1)]
    is_distinct[starts] = True
    return np.arange(k) < np.add.reduceat(is_distinct, starts)[:, None]


def _squared_distances(
    centres: np.ndarray, points: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return the squared distance from each point to each centre of its group, or infinity for a missing centre."""
    offsets = np.repeat(centres, sizes, axis=0) - points[:, None]
    return np.nan_to_num(
        np.einsum("ijk,ijk->ij", offsets, offsets),
        nan=np.inf,
        posinf=np.finfo(float).max,
    )


def _fill_missing_centres(
    centres: np.ndarray,
    feasible: np.ndarray,
    points: np.ndarray,
    sizes: np.ndarray,
    noise: np.ndarray,
) -> np.ndarray:
    """Fill missing centres by k-means++ sampling, weighting each point by its squared distance.

    Dividing the weights by exponential ``noise`` and taking the maximum samples all groups at once.
    """
    starts = np.cumsum(sizes) - sizes
    for cluster_no in np.flatnonzero(
        (feasible & np.isnan(centres[:, :, 0])).any(axis=0)
    ):
        min_sq_distances = _squared_distances(centres, points, sizes).min(axis=1)
        scores = np.where(np.isinf(min_sq_distances), 1, min_sq_distances) / noise
        is_group_max = scores == np.repeat(np.maximum.reduceat(scores, starts), sizes)
        sampled_indices = np.maximum.reduceat(
            np.where(is_group_max, np.arange(len(points)), -1), starts
        )
        is_missing = feasible[:, cluster_no] & np.isnan(centres[:, cluster_no, 0])
        centres[is_missing, cluster_no] = points[sampled_indices[is_missing]]
    return centres


def _cluster_means(
    centres: np.ndarray, points: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return the mean of the points nearest to each centre, or NaN for an empty cluster."""
    num_groups, k, _ = centres.shape
    cluster_ids = np.repeat(np.arange(num_groups) * k, sizes) + _squared_distances(
        centres, points, sizes
    ).argmin(axis=1)
    counts = np.bincount(cluster_ids, minlength=num_groups * k)[:, None]
    sums = np.column_stack(
        [
            np.bincount(cluster_ids, coords, minlength=num_groups * k)
            for coords in points.T
        ]
    )
    return np.divide(
        sums, counts, out=np.full_like(sums, np.nan), where=counts > 0
    ).reshape(centres.shape)
