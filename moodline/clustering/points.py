"""A distributed point set and the single-pass aggregation used by each k-means iteration.

Centres are arranged as a tree. A path such as ``(0, 1)`` identifies a cluster: the points that are
nearest to centre 0 of the root and then to centre 1 of the node ``(0,)``. Flat k-means is a tree
with only a root; bisecting k-means trains all its splits in the same passes.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.clustering.seeding import find_nearest_centres
from moodline.operators.arrow import as_matrix
from moodline.sources.scratch import materialize

Path = tuple[int, ...]
Tree = dict[Path, np.ndarray]

# Enough to initialize a few dozen centres, which are then refined by passes over all points.
SAMPLE_SIZE = 4_096

_CLUSTER_STATS_SCHEMA = "cluster int, dim int, size long, misplaced long, shift double, squares double, low double, high double"


@dataclass(frozen=True)
class ClusterStats:
    """Summary statistics for one cluster, computed in a single pass."""

    size: int
    mean: np.ndarray
    error: float
    low: np.ndarray
    high: np.ndarray

    @property
    def can_split(self) -> bool:
        """Whether the cluster contains at least two distinct points."""
        return bool((self.low < self.high).any())

    def outpost(self) -> np.ndarray:
        """Return a second centre that is guaranteed to be nearer than the mean to some of the points."""
        axis = np.argmax(self.high - self.low)
        centre = self.mean.copy()
        centre[axis] = max(
            self.low[axis],
            self.high[axis],
            key=lambda bound: abs(bound - self.mean[axis]),
        )
        return centre


def assign_to_clusters(
    points: np.ndarray, tree: Tree
) -> Iterator[tuple[Path, np.ndarray]]:
    """Yield the path and point indices of every non-empty cluster in the tree, parents first."""
    stack = [((), np.arange(len(points)))]
    while stack:
        node, indices = stack.pop()
        labels = find_nearest_centres(points[indices], tree[node])
        for label in np.unique(labels):
            cluster = ((*node, int(label)), indices[labels == label])
            yield cluster
            if cluster[0] in tree:
                stack.append(cluster)


class PointSet:
    """Rows with a unique ``key`` and an array column ``point``, checkpointed for repeated passes."""

    def __init__(self, rows: DataFrame, key: str, width: int):
        self.rows = materialize(rows)
        self.key = key
        self.width = width

    def sample(self, seed: int, size: int = SAMPLE_SIZE) -> np.ndarray:
        """Sample at most ``size`` points by key hash, so the result is independent of partitioning."""
        num_buckets = 1 << 40
        bucket = F.pmod(F.xxhash64(self.key, F.lit(seed)), F.lit(num_buckets))
        candidates = self.rows.filter(
            bucket < num_buckets * 2 * size // max(self.rows.count(), 1)
        )
        sampled = (
            candidates.orderBy(bucket, self.key).limit(size).select("point").toArrow()
        )
        return as_matrix(sampled["point"].combine_chunks(), self.width).astype(
            np.float64
        )

    def tally(
        self, tree: Tree, nodes: Collection[Path], previous_tree: Tree | None
    ) -> tuple[dict[Path, ClusterStats], dict[Path, int]]:
        """Compute statistics for the child clusters of ``nodes`` and reassignment counts per node in one pass.

        A point is reassigned if ``previous_tree`` routes it to a node where ``tree`` picks a different child.
        Each batch of points is pre-aggregated to one row per cluster and dimension before any shuffle.
        """
        width = self.width
        trees = [tree, previous_tree] if previous_tree else [tree]
        paths = sorted(
            {
                (*node, label)
                for node in nodes
                for t in trees
                for label in range(len(t[node]))
            }
        )
        index_by_path = {path: i for i, path in enumerate(paths)}

        def aggregate_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                points = as_matrix(batch["point"], width).astype(np.float64, copy=False)
                yield _compute_cluster_stats(points, tree, previous_tree, index_by_path)

        stats_table = (
            self.rows.select("point")
            .mapInArrow(aggregate_batches, _CLUSTER_STATS_SCHEMA)
            .groupBy("cluster", "dim")
            .agg(
                {
                    "size": "sum",
                    "misplaced": "sum",
                    "shift": "sum",
                    "squares": "sum",
                    "low": "min",
                    "high": "max",
                }
            )
            .toArrow()
            .sort_by([("cluster", "ascending"), ("dim", "ascending")])
        )
        stats = {
            name: stats_table[name].to_numpy().reshape(len(paths), width)
            for name in stats_table.column_names
        }

        clusters, reassigned = {}, dict.fromkeys(nodes, 0)
        for path, i in index_by_path.items():
            reassigned[path[:-1]] += int(stats["sum(misplaced)"][i, 0])
            if size := int(stats["sum(size)"][i, 0]):
                mean_offset = stats["sum(shift)"][i] / size
                low = stats["min(low)"][i]
                high = stats["max(high)"][i]
                error = max(
                    float(
                        stats["sum(squares)"][i].sum()
                        - size * mean_offset @ mean_offset
                    ),
                    0.0,
                )
                clusters[path] = ClusterStats(
                    size,
                    np.clip(tree[path[:-1]][path[-1]] + mean_offset, low, high),
                    error,
                    low,
                    high,
                )
        return clusters, reassigned


def _compute_cluster_stats(
    points: np.ndarray,
    tree: Tree,
    previous_tree: Tree | None,
    index_by_path: dict[Path, int],
) -> pa.RecordBatch:
    shape = (len(index_by_path), points.shape[1])
    cluster, dim = np.indices(shape, dtype=np.int32)
    size = np.zeros(shape, np.int64)
    reassigned = np.zeros(shape, np.int64)
    offset_sum = np.zeros(shape)
    sum_squares = np.zeros(shape)
    low = np.full(shape, np.inf)
    high = np.full(shape, -np.inf)
    for path, indices in assign_to_clusters(points, tree):
        if (i := index_by_path.get(path)) is not None:
            members = points[indices]
            size[i], low[i], high[i] = (
                len(members),
                members.min(axis=0),
                members.max(axis=0),
            )
            # Sum offsets from the current centre to preserve precision for points far from the origin.
            members -= tree[path[:-1]][path[-1]]
            offset_sum[i], sum_squares[i] = members.sum(axis=0), np.einsum(
                "ij,ij->j", members, members
            )
    for path, indices in (
        assign_to_clusters(points, previous_tree) if previous_tree else ()
    ):
        if (i := index_by_path.get(path)) is not None:
            reassigned[i] = np.count_nonzero(
                find_nearest_centres(points[indices], tree[path[:-1]]) != path[-1]
            )
    names = [field.split()[0] for field in _CLUSTER_STATS_SCHEMA.split(",")]
    return pa.record_batch(
        [
            column.ravel()
            for column in (
                cluster,
                dim,
                size,
                reassigned,
                offset_sum,
                sum_squares,
                low,
                high,
            )
        ],
        names,
    )
