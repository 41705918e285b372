"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations is logarithmic in component size, even for a path graph. No step builds
adjacency lists: each needs only a node's minimum neighbour, which Spark aggregates before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.operators.lookup import lookup_join
from moodline.sources.scratch import materialize


def connected_components(pairs: DataFrame, left: str, right: str) -> DataFrame:
    """Label each ``node`` with the smallest node in its ``component``. The smallest nodes themselves are omitted."""
    edges = _materialize_edges(
        pairs.select(
            F.greatest(left, right).alias("high"), F.least(left, right).alias("low")
        )
    )
    while not _is_star_forest(edges):
        edges = _large_star(_small_star(edges))
    return edges.toDF("node", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup_join(
        edges, _min_neighbours(edges).withColumnRenamed("high", "low"), ["low"], "left"
    )
    return _materialize_edges(
        joined.select("high", F.coalesce("least", "low").alias("low"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = lookup_join(edges, _min_neighbours(edges), ["high"])
    return _materialize_edges(
        joined.select(
            F.explode(F.array("high", "low")).alias("high"), F.col("least").alias("low")
        )
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _materialize_edges(edges: DataFrame) -> DataFrame:
    return materialize(edges.filter("high > low").distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return nodes.filter("is_high = 1 AND degree > 1").count() == 0
