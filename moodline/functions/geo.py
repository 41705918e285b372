"""Geolocation helpers for posts. Positions are arrays that start with longitude and latitude."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodline.functions.numbers import is_finite

# Sentinel value for a missing coordinate in scored records.
UNKNOWN_COORDINATE = -1.0

POINT_PATH = "coordinates.coordinates"
RINGS_PATH = "place.bounding_box.coordinates"


def is_position(position: Column) -> Column:
    """Return true if the first two values are finite numbers, otherwise false or null."""
    return is_finite(F.get(position, 0)) & is_finite(F.get(position, 1))


def _location(origin: str, latitude: Column, longitude: Column) -> Column:
    return F.struct(
        F.lit(origin).alias("origin"),
        latitude.alias("latitude"),
        longitude.alias("longitude"),
    )


def point_location(point_col: str = POINT_PATH) -> Column:
    """Return a post's point coordinates as ``struct<origin, latitude, longitude>``, or null if missing or invalid."""
    position = F.col(point_col)
    return F.when(
        is_position(position),
        _location("point", F.get(position, 1), F.get(position, 0)),
    )


def box_location(rings_col: str = RINGS_PATH) -> Column:
    """Return the mean of the first ring's vertices as a location struct, or null if any vertex is invalid."""
    ring = F.get(rings_col, 0)

    def mean(axis: int) -> Column:
        total = F.aggregate(
            ring, F.lit(0.0), lambda acc, vertex: acc + F.get(vertex, axis)
        )
        return F.try_divide(total, F.size(ring))

    return F.when(
        (F.size(ring) > 0) & F.forall(ring, is_position),
        _location("box", mean(1), mean(0)),
    )


def post_location() -> Column:
    """Return a post's point location, falling back to its bounding box centre, or null if it has neither."""
    return F.coalesce(point_location(), box_location())


def point_or_unknown() -> list[Column]:
    """Return a scored record's ``latitude`` and ``longitude`` columns, defaulting to ``UNKNOWN_COORDINATE``."""
    point = point_location()
    return [
        F.coalesce(point[axis], F.lit(UNKNOWN_COORDINATE)).alias(axis)
        for axis in ("latitude", "longitude")
    ]


def null_if_unknown(coordinate: Column | str) -> Column:
    """Replace the ``UNKNOWN_COORDINATE`` sentinel in a scored record's coordinate with null."""
    return F.nullif(coordinate, F.lit(UNKNOWN_COORDINATE))


def grid_cell(coordinate: Column | str) -> Column:
    """Return the lower bound of the one-degree grid cell that contains the coordinate."""
    return F.floor(coordinate).cast("int")
