"""Geometry on a spherical Earth. A point is any struct with ``latitude`` and ``longitude`` in degrees."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import asin, atan2, cos, radians, sin, sqrt, struct, when

EARTH_RADIUS_KM = 6371.0


@dataclass(frozen=True)
class BoundingBox:
    """A latitude/longitude bounding box with inclusive bounds."""

    south: float
    north: float
    west: float
    east: float

    def contains(self, point: Column) -> Column:
        """Return whether ``point`` is inside the box. A point with a null coordinate never matches."""
        return point["latitude"].between(self.south, self.north) & point[
            "longitude"
        ].between(self.west, self.east)


# Bounding box of the Paris-Geneva corridor.
CORRIDOR_BBOX = BoundingBox(south=45.0, north=50.0, west=1.5, east=7.0)
GLOBAL_BBOX = BoundingBox(south=-90.0, north=90.0, west=-180.0, east=180.0)


def row_point() -> Column:
    """Build a point struct from the row's ``latitude`` and ``longitude`` columns."""
    return struct("latitude", "longitude")


def great_circle_km(a: Column, b: Column) -> Column:
    """Return the haversine distance between two points, or null if any coordinate is null."""
    sin_half_dlat = sin(radians(b["latitude"] - a["latitude"]) / 2)
    sin_half_dlon = sin(radians(b["longitude"] - a["longitude"]) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + cos(radians(a["latitude"]))
        * cos(radians(b["latitude"]))
        * sin_half_dlon
        * sin_half_dlon
    )
    # Clamp to 1, since floating-point error can push the value slightly higher for antipodal points.
    return (
        2 * EARTH_RADIUS_KM * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )


def bearing(a: Column, b: Column) -> Column:
    """Return the initial bearing from ``a`` to ``b`` in radians, clockwise from north."""
    lat_a = radians(a["latitude"])
    lat_b = radians(b["latitude"])
    dlon = radians(b["longitude"] - a["longitude"])
    return atan2(
        sin(dlon) * cos(lat_b),
        cos(lat_a) * sin(lat_b) - sin(lat_a) * cos(lat_b) * cos(dlon),
    )


def cross_track_km(point: Column, start: Column, end: Column) -> Column:
    """Return the signed cross-track distance of ``point`` from the great circle from ``start`` to ``end``.

    The distance is positive to the right of the track and negative to the left.
    """
    angular_distance = great_circle_km(start, point) / EARTH_RADIUS_KM
    return EARTH_RADIUS_KM * asin(
        sin(angular_distance) * sin(bearing(start, point) - bearing(start, end))
    )


def to_cartesian_km(point: Column) -> list[Column]:
    """Convert a point to Earth-centred x, y and z, which have no discontinuity at the poles or the antimeridian."""
    latitude = radians(point["latitude"])
    longitude = radians(point["longitude"])
    distance_from_axis = EARTH_RADIUS_KM * cos(latitude)
    return [
        distance_from_axis * cos(longitude),
        distance_from_axis * sin(longitude),
        EARTH_RADIUS_KM * sin(latitude),
    ]
