"""Independent 2D k-means for each group, scaling from many tiny groups to a few very large ones.

Centres are stored in a DataFrame with one row per group, so their number is not limited. Each group is
initialized from a small sample, then runs Lloyd iterations over all its points until few would be reassigned.
Group size only determines where the iterations run: within a single task, or as distributed aggregations.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodline.clustering.kmeans import MAX_PASSES
from moodline.clustering.small_groups import fit_groups, init_group_centres
from moodline.operators.arrow import as_lists, as_ragged_lists
from moodline.operators.layout import evaluate_once
from moodline.operators.lookup import lookup_join
from moodline.sources.scratch import materialize

GROUP_SAMPLE_SIZE = 1_000
GROUP_TASK_SIZE = 50_000


def kmeans_per_group(
    points: DataFrame,
    group_col: str,
    key_col: str,
    k: int,
    tolerance: float = 0.001,
    seed: int = 0,
    sample_size: int = GROUP_SAMPLE_SIZE,
    task_size: int = GROUP_TASK_SIZE,
) -> DataFrame:
    """Add ``cluster_no``, ``centre_x``, ``centre_y`` and ``squared_error`` to rows with ``x`` and ``y``.

    Each group's state consists of ``cut``, the centres used to assign its points, and ``means``,
    the means of the resulting clusters.
    """
    group_samples = _collect_group_samples(
        points, group_col, F.xxhash64(key_col, F.lit(seed)), sample_size, task_size
    )
    state = materialize(_start(group_samples, k, seed, tolerance))
    if not state.filter("NOT settled").isEmpty():
        unconverged = state.filter("NOT settled")
        remaining = materialize(
            lookup_join(
                points.select(group_col, "x", "y"),
                unconverged.select(group_col),
                [group_col],
            )
        )
        state = state.filter("settled").unionByName(
            _run_until_converged(remaining, unconverged, group_col, k, tolerance)
        )

    joined = lookup_join(points, state, [group_col])
    assigned = evaluate_once(joined, "cluster_no", _nearest_centre_index("cut", k))
    centre = F.col("means")[F.col("cluster_no")]
    return assigned.select(
        *points.columns,
        "cluster_no",
        centre[0].alias("centre_x"),
        centre[1].alias("centre_y"),
        _squared_distance(centre).alias("squared_error"),
    )


def _squared_distance(centre: Column) -> Column:
    dx = F.col("x") - centre[0]
    dy = F.col("y") - centre[1]
    return dx * dx + dy * dy


def _nearest_centre_index(centres_col: str, k: int) -> Column:
    """Return the index of the nearest of up to ``k`` centres (lowest on ties), or null if there are none."""
    distances = [_squared_distance(F.get(centres_col, i)) for i in range(k)]
    return (
        F.array_position(F.array(*distances), F.array_min(F.array(*distances))) - 1
    ).cast("int")


def _collect_group_samples(
    points: DataFrame,
    group_col: str,
    row_hash: Column,
    sample_size: int,
    task_size: int,
) -> DataFrame:
    """Return one row per group with a hash-based ``sample`` and, if ``is_whole``, all points in ``its_points``."""

    def is_sampled(point_hash: Column, size: Column, min_hash: Column) -> Column:
        return (F.pmod(point_hash, size) < sample_size) | (point_hash == min_hash)

    sizes = points.groupBy(group_col).agg(
        F.count("*").alias("large_size"), F.min(row_hash).alias("lowest_lot")
    )
    with_sizes = lookup_join(
        points, sizes.filter(F.col("large_size") > task_size), [group_col], "left"
    )
    fits_in_task = F.col("large_size").isNull()
    selected = with_sizes.filter(
        fits_in_task | is_sampled(row_hash, F.col("large_size"), F.col("lowest_lot"))
    )
    groups = selected.groupBy(group_col, "large_size").agg(
        F.sort_array(F.collect_list(F.struct("x", "y", row_hash.alias("lot")))).alias(
            "its_points"
        ),
        F.coalesce("large_size", F.count("*")).alias("size"),
        F.min(row_hash).alias("lowest_lot"),
    )
    sample = F.filter(
        "its_points",
        lambda point: is_sampled(point["lot"], F.col("size"), F.col("lowest_lot")),
    )
    return groups.select(
        group_col, fits_in_task.alias("is_whole"), "its_points", sample.alias("sample")
    )


def _start(group_samples: DataFrame, k: int, seed: int, tolerance: float) -> DataFrame:
    """Initialize each group's state from its sample, and fit the groups that are small enough for one task."""

    def flatten_points(point_lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        x, y, _ = point_lists.flatten().flatten()
        return (
            np.column_stack([x.to_numpy(), y.to_numpy()]),
            point_lists.value_lengths().to_numpy(),
        )

    def centres_to_arrow(centres: np.ndarray) -> pa.Array:
        exists = ~np.isnan(centres[:, :, 0])
        return as_ragged_lists(exists.sum(axis=1), as_lists(centres[exists]))

    @F.arrow_udf(
        "struct<cut array<array<double>>, means array<array<double>>, settled boolean>"
    )
    def fit_batch(
        fits_in_task: pa.Array, group_points: pa.Array, sample: pa.Array
    ) -> pa.Array:
        means = init_group_centres(*flatten_points(sample), k, seed)
        centres = np.full_like(means, np.nan)
        converged = np.zeros(len(means), bool)
        if (is_small := fits_in_task.to_numpy(zero_copy_only=False)).any():
            state = fit_groups(
                *flatten_points(group_points.filter(is_small)),
                means[is_small],
                tolerance,
            )
            centres[is_small], means[is_small], converged[is_small] = state
        return pa.StructArray.from_arrays(
            [centres_to_arrow(centres), centres_to_arrow(means), converged],
            ["cut", "means", "settled"],
        )

    group_col, *input_cols = group_samples.columns
    initial_state = group_samples.select(
        group_col, fit_batch(*input_cols).alias("found")
    ).select(group_col, "found.*")
    return initial_state.withColumn("cut", F.when(F.size("cut") > 0, F.col("cut")))


def _run_until_converged(
    points: DataFrame, state: DataFrame, group_col: str, k: int, tolerance: float
) -> DataFrame:
    for _ in range(MAX_PASSES):
        unconverged = state.filter("NOT settled")
        state = materialize(
            state.filter("settled").unionByName(
                _lloyd_step(points, unconverged, group_col, k, tolerance)
            )
        )
        if state.filter("NOT settled").isEmpty():
            return state
    raise RuntimeError(f"the clusters did not settle within {MAX_PASSES} passes")


def _lloyd_step(
    points: DataFrame, state: DataFrame, group_col: str, k: int, tolerance: float
) -> DataFrame:
    """Assign points by ``means``. Mark groups with few reassignments as converged and update the rest."""
    assigned = evaluate_once(
        lookup_join(points, state, [group_col]),
        "side",
        _nearest_centre_index("means", k),
    )
    cluster_stats = assigned.groupBy(group_col, "side").agg(
        F.count("*").alias("size"),
        F.count_if(F.col("side") != _nearest_centre_index("cut", k)).alias("moved"),
        F.array(F.avg("x"), F.avg("y")).alias("mean"),
        F.expr(
            "CASE WHEN min(x) < max(x) THEN array(max(x), avg(y)) WHEN min(y) < max(y) THEN array(avg(x), max(y)) END"
        ).alias("outpost"),
    )
    group_stats = cluster_stats.groupBy(group_col).agg(
        (F.sum("moved") <= F.sum("size") * tolerance).alias("quiet"),
        F.sort_array(F.collect_list(F.struct("side", "mean", "outpost"))).alias(
            "clusters"
        ),
    )
    # Reseed each missing cluster with a centre on the bounding box of a splittable cluster.
    num_clusters = F.size("clusters")
    extra_centres = F.slice(F.array_compact("clusters.outpost"), 1, k - num_clusters)
    comparable = (num_clusters == F.size("means")) & (F.size(extra_centres) == 0)
    converged = F.col("cut").isNotNull() & F.col("quiet")
    return group_stats.join(state, group_col).select(
        group_col,
        F.when(converged, F.col("cut")).when(comparable, F.col("means")).alias("cut"),
        F.when(converged, F.col("means"))
        .otherwise(F.concat("clusters.mean", extra_centres))
        .alias("means"),
        converged.alias("settled"),
    )
