"""Tests for clustering invariants, verified by brute force on the returned points."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from moodline.clustering.by_label import compute_label_centroids, with_nearest_centroid
from moodline.clustering.kmeans import bisecting_kmeans, kmeans
from moodline.clustering.per_group import kmeans_per_group
from moodline.clustering.points import PointSet
from moodline.plans import clusters
from moodline.plans.audience_sql import POST_LOCATIONS
from moodline.plans.reviews_sql import REVIEW_MEAN_VECTORS
from moodline.plans.series import numeric_rows_clean
from moodline.plans.series_sql import NUMERIC_ROWS_CLEAN
from tests.support import (
    assert_same_rows,
    group_rows,
    select_columns,
    collect_rows,
    run_duckdb_query,
    read_table_rows,
)

QUERIES = (
    clusters.kmeans_locations,
    clusters.bisecting_kmeans_locations,
    clusters.kmeans_review_vectors,
    clusters.kmeans_per_series,
)


def columns(rows, *names):
    return np.array([[row[name] for name in names] for row in rows]).squeeze(
        axis=1 if len(names) == 1 else ()
    )


def assert_converged(points, labels, k, tolerance):
    """Assert that the clustering has converged and return its centroids.

    There must be min(k, distinct points) clusters, identical points must share a cluster, and at most a
    ``tolerance`` fraction of the points may be closer to another centroid.
    """
    num_distinct = len(np.unique(points + 0.0, axis=0))
    assert sorted(set(labels)) == list(range(min(k, num_distinct)))
    assert (
        len(np.unique(np.column_stack([points + 0.0, labels]), axis=0)) == num_distinct
    )
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(max(labels) + 1)]
    )
    distances = np.stack(
        [((points - centroid) ** 2).sum(axis=1) for centroid in centroids], axis=1
    )
    misassigned = distances.min(axis=1) < distances[np.arange(len(points)), labels] * (
        1 - 1e-9
    )
    assert misassigned.sum() <= tolerance * len(points)
    return centroids


def assert_squared_errors(rows, points, centroids):
    assert columns(rows, "squared_error") == pytest.approx(
        ((points - centroids) ** 2).sum(axis=1), rel=1e-6, abs=1e-9
    )


def total_error(points, labels):
    return sum(
        ((points[labels == label] - points[labels == label].mean(axis=0)) ** 2).sum()
        for label in set(labels)
    )


def assert_greedy_splits(points, paths, tolerance):
    """Assert that each step makes one converged split and skips no cluster whose later split has a higher gain."""
    assert not paths[:, 0].any()
    gains, unchanged_since = [], {0: 0}
    for step in range(1, paths.shape[1]):
        before, after = paths[:, step - 1], paths[:, step]
        (parent,) = set(before[before != after])
        assert set(after[before != after]) == {step}
        assert_converged(
            points[before == parent],
            (after[before == parent] == step).astype(int),
            2,
            tolerance,
        )
        gain = total_error(points, before) - total_error(points, after)
        assert all(
            gain <= earlier_gain * (1 + 1e-9)
            for earlier_gain in gains[unchanged_since[parent] :]
        )
        gains.append(gain)
        unchanged_since |= {parent: step, step: step}


def make_2d_point_set(spark, points):
    rows = [
        (key, [float(value) for value in point]) for key, point in enumerate(points)
    ]
    return PointSet(
        spark.createDataFrame(rows, "key int, point array<double>"), "key", width=2
    )


def test_kmeans_locations_converges(result, data_dir):
    rows = result(clusters.kmeans_locations, data_dir)
    location_cols = ("msg_offset", "longitude", "latitude")
    assert_same_rows(
        select_columns(rows, *location_cols),
        select_columns(run_duckdb_query(data_dir, POST_LOCATIONS), *location_cols),
    )
    points = columns(rows, "longitude", "latitude")
    labels = columns(rows, "cluster_no")
    centroids = assert_converged(points, labels, 8, 0.001)[labels]
    assert columns(rows, "centre_longitude", "centre_latitude") == pytest.approx(
        centroids
    )
    assert_squared_errors(rows, points, centroids)


def test_bisecting_kmeans_locations_splits_greedily(result, data_dir):
    rows = result(clusters.bisecting_kmeans_locations, data_dir)
    assert len(rows) == len(run_duckdb_query(data_dir, POST_LOCATIONS))
    points = columns(rows, "longitude", "latitude")
    paths = columns(rows, "cluster_path")
    assert paths.shape[1] == 8
    assert_greedy_splits(points, paths, 0.001)
    assert (columns(rows, "cluster_no") == paths[:, -1]).all()
    centroids = np.array(
        [points[paths[:, -1] == label].mean(axis=0) for label in range(8)]
    )[paths[:, -1]]
    assert columns(rows, "centre_longitude", "centre_latitude") == pytest.approx(
        centroids
    )
    assert_squared_errors(rows, points, centroids)


def test_kmeans_review_vectors_converges(result, data_dir):
    mean_vectors = {
        row["file_path"]: row["mean_vec"]
        for row in run_duckdb_query(data_dir, REVIEW_MEAN_VECTORS)
        if row["mean_vec"]
    }
    rows = result(clusters.kmeans_review_vectors, data_dir)
    assert sorted(row["file_path"] for row in rows) == sorted(mean_vectors)
    points = np.array([mean_vectors[row["file_path"]] for row in rows])
    labels = columns(rows, "cluster_no")
    assert_squared_errors(
        rows, points, assert_converged(points, labels, 12, 0.01)[labels]
    )
    assert (columns(rows, "cluster_size") == np.bincount(labels)[labels]).all()


def test_bisecting_kmeans_steps_reports_errors_and_split_gains(spark, awkward_dir):
    vectors = {
        row["word"]: np.array(row["vec"], float)
        for row in read_table_rows(awkward_dir, "word_vectors")
    }
    words = sorted(
        word
        for word, vector in vectors.items()
        if len(vector) == 300 and np.isfinite(vector).all()
    )
    points = np.array([vectors[word] for word in words])
    rows = sorted(
        collect_rows(clusters.bisecting_kmeans_steps(spark, awkward_dir)),
        key=lambda row: row["word"],
    )
    steps = [step_rows for _, step_rows in sorted(group_rows(rows, "step_no").items())]
    assert [[row["word"] for row in step] for step in steps] == [words] * 12

    paths = np.column_stack([columns(step, "cluster_no") for step in steps])
    assert_greedy_splits(points, paths, 0.01)
    errors = [total_error(points, labels) for labels in paths.T]
    assert [step[0]["total_error"] for step in steps] == pytest.approx(errors)
    assert [columns(step, "squared_error").sum() for step in steps] == pytest.approx(
        errors
    )
    assert [
        max(row["split_gain"] or 0 for row in step) for step in steps[:-1]
    ] == pytest.approx(-np.diff(errors))
    assert {row["split_gain"] for row in steps[-1]} == {None}


def assert_series_converged(rows, data_dir):
    points_by_id = {
        point["point_id"]: point
        for point in run_duckdb_query(data_dir, NUMERIC_ROWS_CLEAN)
    }
    assert_same_rows(
        select_columns(rows, "point_id", "series_id"),
        select_columns(points_by_id.values(), "point_id", "series_id"),
    )
    for series_rows in group_rows(rows, "series_id").values():
        points = columns(
            [points_by_id[row["point_id"]] for row in series_rows], "x", "y"
        )
        labels = columns(series_rows, "cluster_no")
        centroids = assert_converged(points, labels, 3, 0.001)[labels]
        assert columns(series_rows, "centre_x", "centre_y") == pytest.approx(centroids)
        assert_squared_errors(series_rows, points, centroids)


def test_kmeans_per_series_converges(result, data_dir):
    assert_series_converged(result(clusters.kmeans_per_series, data_dir), data_dir)


def test_kmeans_per_group_single_task_and_distributed_results_match(spark, data_dir):
    points_df = numeric_rows_clean(spark, data_dir)
    single_task_rows, distributed_rows = (
        collect_rows(
            kmeans_per_group(
                points_df, "series_id", "point_id", 3, sample_size=60, task_size=size
            )
        )
        for size in (50_000, 60)
    )
    assert_series_converged(distributed_rows, data_dir)
    assert_same_rows(distributed_rows, single_task_rows, tolerance=1e-6)


def test_kmeans_per_group_creates_clusters_for_unsampled_outliers(spark):
    rows = [(key, 1, 0.0, 0.0) for key in range(300)] + [
        (-1, 1, 5.0, 0.0),
        (-2, 1, 0.0, 9.0),
    ]
    points_df = spark.createDataFrame(rows, "key int, series int, x double, y double")
    clustered = collect_rows(
        kmeans_per_group(points_df, "series", "key", 3, sample_size=2)
    )
    assert_converged(
        columns(clustered, "x", "y"), columns(clustered, "cluster_no"), 3, 0
    )


@pytest.mark.parametrize("method", [kmeans, bisecting_kmeans])
@pytest.mark.parametrize(
    "points",
    [
        [(1, 1)] * 5,
        [(0.1, 0.7)] * 400 + [(5, 0), (0, 9)],
        [(1e9 + n % 7, n % 3) for n in range(60)],
    ],
    ids=["all equal", "rare points", "far from zero"],
)
def test_converges_from_unrepresentative_sample(spark, method, points):
    rows = collect_rows(
        method(make_2d_point_set(spark, points), 4, tolerance=0, sample_size=3).assign()
    )
    points = columns(rows, "point")
    labels = columns(rows, "cluster_no")
    assert len(set(labels)) == min(4, len(np.unique(points, axis=0)))
    if method is kmeans:
        assert_converged(points, labels, 4, 0)
    else:
        assert_greedy_splits(points, columns(rows, "cluster_path"), 0)


def test_clusters_are_independent_of_partitioning(spark):
    points = make_2d_point_set(spark, np.random.default_rng(1).normal(size=(500, 2)))
    repartitioned = PointSet(points.rows.repartition(3), "key", width=2)
    first, second = (
        collect_rows(kmeans(point_set, 5, sample_size=200).assign())
        for point_set in (points, repartitioned)
    )
    assert_same_rows(
        select_columns(first, "key", "cluster_no"),
        select_columns(second, "key", "cluster_no"),
    )


@pytest.mark.parametrize("session", ["spark", "cramped_spark"])
def test_nearest_centroid_breaks_ties_by_smallest_label(request, session):
    rows = [
        (9, [2.0, 0.0]),
        (4, [-2.0, 0.0]),
        (7, [0.0, 9.0]),
        (None, [0.0, 0.0]),
        (None, [1.0, 8.0]),
    ]
    vectors_df = request.getfixturevalue(session).createDataFrame(
        rows, "label int, vector array<double>"
    )
    assigned_df = with_nearest_centroid(
        vectors_df, "vector", 2, compute_label_centroids(vectors_df, "vector", 2)
    )
    unlabelled_df = assigned_df.filter(F.col("label").isNull()).select(
        "nearest_label", "distance"
    )
    assert sorted(map(tuple, unlabelled_df.collect())) == [(4, 2.0), (7, 2**0.5)]
