"""Queries that cluster locations, reviews, chart series and word vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.clustering.by_label import compute_label_centroids, with_nearest_centroid
from moodline.clustering.kmeans import Clustering, bisecting_kmeans, kmeans
from moodline.clustering.per_group import kmeans_per_group
from moodline.clustering.points import PointSet
from moodline.functions.arrays import is_finite_vector
from moodline.jobs.exports import build_location_points
from moodline.operators.word_table import VECTOR_WIDTH, WordTable
from moodline.plans.inputs import load_points, work_folder
from moodline.plans.reviews import review_mean_vectors
from moodline.sources.stored import VersionedOutput
from moodline.sources.tables import read_table

REGIONS = 8
THEMES = 12
CLUSTERS_PER_SERIES = 3
EMBEDDING_WIDTH = 64
# High-dimensional vectors are nearly equidistant from several centroids, so allow more misassignments.
WIDE_TOLERANCE = 0.01


def _places(spark: SparkSession, data_dir: str) -> PointSet:
    return build_location_points(read_table(spark, data_dir, "posts"))


def _assign_and_save(clustering: Clustering) -> DataFrame:
    centroids = clustering.centroids()
    VersionedOutput(work_folder(centroids.sparkSession, "centroids")).write(centroids)
    return clustering.assign()


def _assign_regions(clustering: Clustering, *extra_cols: str) -> DataFrame:
    return _assign_and_save(clustering).select(
        "msg_offset",
        F.col("point")[0].alias("longitude"),
        F.col("point")[1].alias("latitude"),
        *extra_cols,
        "cluster_no",
        clustering.centre(0).alias("centre_longitude"),
        clustering.centre(1).alias("centre_latitude"),
        "squared_error",
    )


def kmeans_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster geotagged posts into eight regions with k-means."""
    return _assign_regions(kmeans(_places(spark, data_dir), REGIONS))


def bisecting_kmeans_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster geotagged posts into eight regions with bisecting k-means, including each post's cluster path."""
    return _assign_regions(
        bisecting_kmeans(_places(spark, data_dir), REGIONS), "cluster_path"
    )


def kmeans_review_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group reviews into twelve clusters by running k-means on their mean word vectors."""
    reviews = (
        review_mean_vectors(spark, data_dir)
        .select("file_path", F.col("mean_vec").alias("point"))
        .dropna()
    )
    clustering = kmeans(
        PointSet(reviews, "file_path", VECTOR_WIDTH), THEMES, WIDE_TOLERANCE
    )
    return _assign_and_save(clustering).select(
        "file_path", "cluster_no", "cluster_size", "squared_error"
    )


def bisecting_kmeans_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word-vector cluster assignments and errors at each bisecting step (k = 1 to 12), to help choose k."""
    word_table = WordTable.of_vectors(
        read_table(spark, data_dir, "word_vectors", spread=True)
    )
    points = word_table.entries.withColumnRenamed("vec", "point")
    clustering = bisecting_kmeans(
        PointSet(points, "word", VECTOR_WIDTH), THEMES, WIDE_TOLERANCE
    )
    steps = clustering.trace().select(
        "word", "errors", F.posexplode("cluster_path").alias("place", "cluster_no")
    )
    errors = steps.selectExpr(
        "place + 1 AS step_no", "word", "cluster_no", "errors[place] AS squared_error"
    )
    # The history is safe to broadcast: one row per step and cluster, at most 78 rows.
    joined = errors.join(F.broadcast(clustering.history()), ["step_no", "cluster_no"])
    return joined.select(*errors.columns, "total_error", "split_gain")


def kmeans_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means with three clusters independently on each chart series."""
    points = load_points(spark, data_dir)
    return kmeans_per_group(points, "series_id", "point_id", CLUSTERS_PER_SERIES).drop(
        "x", "y"
    )


def nearest_centroid_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each valid embedding the label of its nearest centroid."""
    embeddings = read_table(spark, data_dir, "embeddings").filter(
        is_finite_vector(F.col("embedding"), EMBEDDING_WIDTH)
    )
    centroids = compute_label_centroids(embeddings, "embedding", EMBEDDING_WIDTH)
    assigned = with_nearest_centroid(
        embeddings, "embedding", EMBEDDING_WIDTH, centroids
    )
    return assigned.selectExpr(
        "vec_id",
        "label",
        "nearest_label",
        "distance",
        "distance * distance AS squared_error",
    )
