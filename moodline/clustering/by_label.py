"""Compute per-label centroids and assign each vector to the nearest one."""

from __future__ import annotations

from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.clustering.seeding import squared_distances
from moodline.operators.arrow import as_matrix
from moodline.session import broadcast_limit
from moodline.sources.scratch import materialize

# Distances within this tolerance of the minimum are treated as ties.
TIE = 1e-9

_BEST_MATCH_SCHEMA = "struct<label int, distance double, smallest double>"


def compute_label_centroids(df: DataFrame, vector_col: str, num_dims: int) -> DataFrame:
    """Compute the ``centroid`` of the vectors for each non-null ``label``."""
    means = ", ".join(f"avg(`{vector_col}`[{dim}])" for dim in range(num_dims))
    return (
        df.filter(F.col("label").isNotNull())
        .groupBy("label")
        .agg(F.expr(f"array({means})").alias("centroid"))
    )


def with_nearest_centroid(
    df: DataFrame, vector_col: str, num_dims: int, centroids: DataFrame
) -> DataFrame:
    """Add ``nearest_label`` (the smallest label on ties) and its ``distance``, both null if there are no centroids.

    Centroids are broadcast in size-limited chunks, usually just one. Each chunk updates the best
    match so far, so the result is exact for any number of labels.
    """
    spark = df.sparkSession
    chunk_size = max(broadcast_limit(spark) // (8 * num_dims), 1)
    centroids_desc = centroids.orderBy(F.desc("label")).toLocalIterator()
    df = df.withColumn("_best", F.lit(None).cast(_BEST_MATCH_SCHEMA))
    for index, chunk in enumerate(
        batched(
            ((row.label, np.array(row.centroid)) for row in centroids_desc), chunk_size
        )
    ):
        update_nearest = _make_nearest_updater(
            spark.sparkContext.broadcast(chunk), num_dims
        )
        df = (materialize(df) if index else df).withColumn(
            "_best", update_nearest(vector_col, "_best")
        )
    return df.withColumns(
        {"nearest_label": F.col("_best.label"), "distance": F.col("_best.distance")}
    ).drop("_best")


def _make_nearest_updater(broadcast_centroids, num_dims: int):
    @F.arrow_udf(_BEST_MATCH_SCHEMA)
    def update_nearest(vectors: pa.Array, best: pa.Array) -> pa.Array:
        points = as_matrix(vectors, num_dims).astype(np.float64)
        labels, best_distances, min_distances = (
            field.fill_null(default).to_numpy()
            for field, default in zip(best.flatten(), (0, np.inf, np.inf), strict=True)
        )
        # Labels are in descending order, so overwriting on a tie with the minimum distance selects the smallest label.
        for label, centroid in broadcast_centroids.value:
            distances = np.sqrt(squared_distances(points, centroid))
            min_distances = np.minimum(min_distances, distances)
            is_nearest = distances <= min_distances + TIE
            labels = np.where(is_nearest, label, labels)
            best_distances = np.where(is_nearest, distances, best_distances)
        return pa.StructArray.from_arrays(
            [labels, best_distances, min_distances], ["label", "distance", "smallest"]
        )

    return update_nearest
