"""Flat and bisecting k-means with a convergence guarantee: few points are nearer to another centre.

Spark ML converges on centre movement, may return empty clusters and bisects by size. Here centres
are initialized from a bounded sample, then refined by Lloyd iterations over all points until the
fraction of misassigned points is within tolerance. Only centres and their sums ever leave the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodline.clustering.points import (
    SAMPLE_SIZE,
    ClusterStats,
    Path,
    PointSet,
    Tree,
    assign_to_clusters,
)
from moodline.clustering.seeding import (
    find_nearest_centres,
    seed_centres,
    squared_distances,
)
from moodline.operators.arrow import as_lists, as_matrix
from moodline.operators.layout import evaluate_once

MAX_PASSES = 1_000
_ROOT_PATH: Path = (0,)


@dataclass(frozen=True)
class Clustering:
    """A fitted clustering. Each entry in ``steps`` lists the cluster paths, ordered by cluster number."""

    points: PointSet
    tree: Tree = field(default_factory=dict)
    clusters: dict[Path, ClusterStats] = field(default_factory=dict)
    steps: list[list[Path]] = field(default_factory=lambda: [[]])

    def trace(self) -> DataFrame:
        """Return the points with ``cluster_path`` and ``errors``: their cluster and squared error at each step."""
        tree = self.tree
        steps = self.steps
        width = self.points.width
        means = {path: self.clusters[path].mean for step in steps for path in step}

        @F.arrow_udf("struct<cluster_path array<int>, errors array<double>>")
        def trace_batch(vectors: pa.Array) -> pa.Array:
            points = as_matrix(vectors, width).astype(np.float64, copy=False)
            labels = np.zeros((len(points), len(steps)), np.int32)
            errors = np.zeros((len(points), len(steps)))
            for path, indices in assign_to_clusters(points, tree):
                if path in means:
                    active_steps = [i for i, step in enumerate(steps) if path in step]
                    labels[np.ix_(indices, active_steps)] = steps[
                        active_steps[0]
                    ].index(path)
                    errors[np.ix_(indices, active_steps)] = squared_distances(
                        points[indices], means[path]
                    )[:, None]
            return pa.StructArray.from_arrays(
                [as_lists(labels), as_lists(errors)], ["cluster_path", "errors"]
            )

        df = self.points.rows
        return evaluate_once(df, "_trace", trace_batch("point")).select(
            *df.columns, "_trace.*"
        )

    def assign(self) -> DataFrame:
        """Return the traced points with their final ``cluster_no``, ``cluster_size`` and ``squared_error``."""
        final_cols = {
            "cluster_no": F.element_at("cluster_path", -1),
            "squared_error": F.element_at("errors", -1),
        }
        return (
            self.trace()
            .withColumns(final_cols)
            .withColumn("cluster_size", self._per_cluster(lambda c: c.size, "bigint"))
        )

    def centre(self, axis: int) -> Column:
        """Return the ``axis`` coordinate of each assigned row's cluster centre."""
        return self._per_cluster(lambda cluster: float(cluster.mean[axis]), "double")

    def centroids(self) -> DataFrame:
        """Return ``cluster_no``, ``cluster_size`` and ``centroid`` for each final cluster."""
        final_clusters = [self.clusters[path] for path in self.steps[-1]]
        rows = [
            {
                "cluster_no": cluster_no,
                "cluster_size": cluster.size,
                "centroid": cluster.mean,
            }
            for cluster_no, cluster in enumerate(final_clusters)
        ]
        return self._frame(
            rows,
            cluster_no=pa.int32(),
            cluster_size=pa.int64(),
            centroid=pa.list_(pa.float64()),
        )

    def history(self) -> DataFrame:
        """Return the step's ``total_error`` and the cluster's ``split_gain`` per ``step_no`` and ``cluster_no``."""
        rows = [
            {
                "step_no": step_no,
                "cluster_no": cluster_no,
                "total_error": sum(self.clusters[other].error for other in step),
                "split_gain": (
                    _split_gain(self.clusters, path)
                    if step_no < len(self.steps)
                    else None
                ),
            }
            for step_no, step in enumerate(self.steps, start=1)
            for cluster_no, path in enumerate(step)
        ]
        return self._frame(
            rows,
            step_no=pa.int32(),
            cluster_no=pa.int32(),
            total_error=pa.float64(),
            split_gain=pa.float64(),
        )

    def _per_cluster(
        self, get_value: Callable[[ClusterStats], float], data_type: str
    ) -> Column:
        values = F.lit([get_value(self.clusters[path]) for path in self.steps[-1]])
        return F.get(values.cast(f"array<{data_type}>"), "cluster_no")

    def _frame(self, rows: list[dict], **types: pa.DataType) -> DataFrame:
        return self.points.rows.sparkSession.createDataFrame(
            pa.Table.from_pylist(rows, pa.schema(types))
        )


def kmeans(
    points: PointSet,
    k: int,
    tolerance: float = 0.001,
    seed: int = 0,
    sample_size: int = SAMPLE_SIZE,
) -> Clustering:
    """Fit ``k`` non-empty clusters, or one per distinct point if there are fewer than ``k``."""
    if k < 1:
        raise ValueError("k must be at least 1")
    sample = points.sample(seed, sample_size)
    if not len(sample):
        return Clustering(points)
    centres = seed_centres(sample, k, np.random.default_rng(seed))
    tree, clusters = _run_until_converged(points, {(): centres}, {(): k}, tolerance)
    return Clustering(points, tree, clusters, [sorted(clusters)])


def bisecting_kmeans(
    points: PointSet,
    k: int,
    tolerance: float = 0.001,
    seed: int = 0,
    sample_size: int = SAMPLE_SIZE,
) -> Clustering:
    """Fit up to ``k`` clusters by repeatedly bisecting the one whose split reduces the total error most.

    The whole tree, including candidate splits, is initialized from the sample and then refined in
    shared passes over all points. Only a split missing from the initial tree needs extra passes.
    """
    if k < 2:
        raise ValueError("bisecting needs a k of at least 2")
    sample = points.sample(seed, sample_size)
    rng = np.random.default_rng(seed)
    if not len(sample):
        return Clustering(points)
    tree = {(): sample.mean(axis=0, keepdims=True)}

    def get_cluster_sample(path: Path) -> np.ndarray:
        members = sample
        for depth, label in enumerate(path):
            members = members[
                find_nearest_centres(members, tree[path[:depth]]) == label
            ]
        return members

    def estimate_gain(path: Path) -> float | None:
        members = get_cluster_sample(path)
        tree[path] = seed_centres(members, 2, rng)
        sizes = np.bincount(find_nearest_centres(members, tree[path]), minlength=2)
        return _squared_error_reduction(*sizes, *tree[path]) if sizes.all() else None

    def compute_gain(path: Path) -> float | None:
        if path not in tree and clusters[path].can_split:
            members = np.vstack([get_cluster_sample(path), clusters[path].mean])
            new_tree, children = _run_until_converged(
                points,
                tree | {path: seed_centres(members, 2, rng)},
                {path: 2},
                tolerance,
            )
            tree.update(new_tree)
            clusters.update(children)
        return _split_gain(clusters, path)

    _split_greedily(k, estimate_gain)
    tree, clusters = _run_until_converged(
        points, tree, {node: 2 if node else 1 for node in tree}, tolerance
    )
    return Clustering(points, tree, clusters, _split_greedily(k, compute_gain))


def _split_greedily(
    k: int, gain_fn: Callable[[Path], float | None]
) -> list[list[Path]]:
    """Return the cluster paths at each step. Gains are independent across clusters, so each is computed once."""
    steps, gains = [[_ROOT_PATH]], {}
    while len(current := steps[-1]) < k:
        gains |= {path: gain_fn(path) for path in current if path not in gains}
        splittable = [path for path in current if gains[path] is not None]
        if not splittable:
            break
        best = max(splittable, key=gains.get)
        steps.append(
            [(*path, 0) if path == best else path for path in current] + [(*best, 1)]
        )
    return steps


def _run_until_converged(
    points: PointSet, tree: Tree, k_by_node: dict[Path, int], tolerance: float
) -> tuple[Tree, dict[Path, ClusterStats]]:
    """Update the centres until each node in ``k_by_node`` has its target cluster count and has converged.

    The pass that assigns points to the means of the previous clusters also counts the reassigned
    points, which determines whether the previous clusters had converged.
    """
    previous_tree, previous_clusters = None, {}
    for _ in range(MAX_PASSES):
        clusters, reassigned = points.tally(tree, k_by_node, previous_tree)
        sizes = {
            node: sum(
                cluster.size for cluster in _get_children(previous_clusters, node)
            )
            for node in k_by_node
        }
        if previous_tree and all(
            reassigned[node] <= tolerance * sizes[node] for node in k_by_node
        ):
            return previous_tree, previous_clusters

        next_tree, comparable = dict(tree), True
        for node, k in k_by_node.items():
            if children := _get_children(clusters, node):
                extra_centres = [
                    child.outpost() for child in children if child.can_split
                ][: k - len(children)]
                next_tree[node] = np.array(
                    [child.mean for child in children] + extra_centres
                )
                comparable &= not extra_centres and len(children) == len(tree[node])
        previous_tree, previous_clusters, tree = (
            tree if comparable else None,
            clusters,
            next_tree,
        )
    raise RuntimeError(f"the clusters did not settle within {MAX_PASSES} passes")


def _get_children(
    clusters: dict[Path, ClusterStats], node: Path
) -> Collection[ClusterStats]:
    return [clusters[path] for path in sorted(clusters) if path[:-1] == node]


def _split_gain(clusters: dict[Path, ClusterStats], path: Path) -> float | None:
    children = _get_children(clusters, path)
    return (
        _squared_error_reduction(
            *(child.size for child in children), *(child.mean for child in children)
        )
        if len(children) == 2
        else None
    )


def _squared_error_reduction(
    left_size: int, right_size: int, left_mean: np.ndarray, right_mean: np.ndarray
) -> float:
    """Return the reduction in squared error from splitting a cluster into these two children."""
    return float(
        left_size
        * right_size
        / (left_size + right_size)
        * ((left_mean - right_mean) ** 2).sum()
    )
