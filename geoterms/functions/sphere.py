"""Geometry on a spherical earth. Angles are in degrees and lengths are in metres."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from geoterms.functions.logic import any_of

# The earth's equatorial radius, used to convert all search radii to angles.
EARTH_RADIUS_M = 6_378_100.0
METRES_PER_DEGREE = math.radians(EARTH_RADIUS_M)

# Pad bounding boxes by about 10 cm so that floating-point error never excludes part of a circle.
_BOX_MARGIN_DEGREES = 1e-6

Value = Column | str | float
Box = tuple[float, float, float, float]


def _column(value: Value) -> Column:
    return F.col(value) if isinstance(value, str) else F.lit(value)


def distance_m(lon1: Value, lat1: Value, lon2: Value, lat2: Value) -> Column:
    """Compute the great-circle distance with the haversine formula; null if any input is null.

    The distance is exactly 0 between equivalent coordinates: longitudes 180 and -180, or a pole at any longitude.
    """
    lon1, lat1, lon2, lat2 = map(_column, (lon1, lat1, lon2, lat2))

    def haversine(degrees: Column) -> Column:
        return F.pow(F.sin(degrees * (math.pi / 360)), 2)

    def cos_lat(lat: Column) -> Column:
        return F.sin(F.radians(90.0 - F.abs(lat)))

    delta_lon = F.abs(lon2 - lon1)
    wrapped_delta_lon = F.least(delta_lon, 360.0 - delta_lon)
    h = haversine(lat2 - lat1) + cos_lat(lat1) * cos_lat(lat2) * haversine(
        wrapped_delta_lon
    )
    # ``least`` skips nulls, so check for them separately.
    inputs_not_null = F.isnotnull(lon1 + lat1 + lon2 + lat2)
    return F.when(
        inputs_not_null, F.asin(F.sqrt(F.least(h, F.lit(1.0)))) * (2 * EARTH_RADIUS_M)
    )


def chord_length_m(arc_m: float) -> float:
    """Convert the great-circle distance ``arc_m`` to the length of the chord through the earth."""
    return 2 * EARTH_RADIUS_M * math.sin(min(arc_m / EARTH_RADIUS_M, math.pi) / 2)


def unit_chord_length(arc_m: Column) -> Column:
    """Return the Euclidean distance between the :func:`unit_vector` values of two points that are ``arc_m`` apart."""
    return F.sin(F.least(arc_m / EARTH_RADIUS_M, F.lit(math.pi)) / 2) * 2


def bounding_box(
    lon: Value, lat: Value, radius_m: Value
) -> tuple[Column, Column, Column, Column]:
    """Return the west, east, south and north bounds of a circle.

    West and east extend outside [-180, 180] when the circle crosses the antimeridian, and are 360 degrees apart when
    it contains a pole.
    """
    lon, lat, radius_m = map(_column, (lon, lat, radius_m))
    delta_lat = radius_m / METRES_PER_DEGREE + _BOX_MARGIN_DEGREES
    half_width = F.degrees(
        F.asin(F.least(F.sin(F.radians(delta_lat)) / F.cos(F.radians(lat)), F.lit(1.0)))
    )
    delta_lon = F.when(
        F.abs(lat) + delta_lat < 90.0, half_width + _BOX_MARGIN_DEGREES
    ).otherwise(180.0)
    return (
        lon - delta_lon,
        lon + delta_lon,
        F.greatest(lat - delta_lat, F.lit(-90.0)),
        F.least(lat + delta_lat, F.lit(90.0)),
    )


def in_box(west: Column, east: Column, south: Column, north: Column) -> Column:
    """Check that the ``lon`` and ``lat`` columns lie in a :func:`bounding_box`, in a form that allows data skipping."""
    lon = F.col("lon")
    return F.col("lat").between(south, north) & (
        lon.between(west, east) | (lon >= west + 360) | (lon <= east - 360)
    )


def in_any_box(boxes: Iterable[Box]) -> Column:
    """Build an :func:`in_box` predicate for any of a few boxes with literal bounds, omitting redundant comparisons."""
    split_boxes = {
        (*span, south, north)
        for west, east, south, north in boxes
        for span in _split_at_antimeridian(west, east)
    }
    outer_boxes = sorted(
        box
        for box in split_boxes
        if not any(_box_contains(other, box) for other in split_boxes - {box})
    )
    return any_of(
        F.col("lat").between(*box[2:]) & F.col("lon").between(*box[:2])
        for box in outer_boxes
    )


def _split_at_antimeridian(west: float, east: float) -> list[tuple[float, float]]:
    """Split a longitude range that may cross the antimeridian into one or two ranges within [-180, 180]."""
    if east - west >= 360:
        return [(-180.0, 180.0)]
    spans = (
        (max(west + offset, -180.0), min(east + offset, 180.0))
        for offset in (-360, 0, 360)
    )
    return [(min_lon, max_lon) for min_lon, max_lon in spans if min_lon <= max_lon]


def _box_contains(outer: Box, inner: Box) -> bool:
    return (
        outer[0] <= inner[0]
        and inner[1] <= outer[1]
        and outer[2] <= inner[2]
        and inner[3] <= outer[3]
    )


def unit_vector(lon: Value, lat: Value) -> tuple[Column, Column, Column]:
    """Return the x, y and z components of the unit vector from the earth's centre to a point."""
    lon_rad = F.radians(_column(lon))
    lat_rad = F.radians(_column(lat))
    return (
        F.cos(lat_rad) * F.cos(lon_rad),
        F.cos(lat_rad) * F.sin(lon_rad),
        F.sin(lat_rad),
    )


def vector_to_lon_lat(x: Column, y: Column, z: Column) -> tuple[Column, Column]:
    """Convert a Cartesian vector of any length to longitude and latitude."""
    return F.degrees(F.atan2(y, x)), F.degrees(F.atan2(z, F.hypot(x, y)))


def spherical_centroid(lon: Value, lat: Value, weight: Value) -> tuple[Column, Column]:
    """Return aggregate expressions for the longitude and latitude of the weighted sum of a group's unit vectors."""
    return vector_to_lon_lat(
        *(F.sum(component * _column(weight)) for component in unit_vector(lon, lat))
    )


def bearing(lon1: Value, lat1: Value, lon2: Value, lat2: Value) -> Column:
    """Return the initial great-circle bearing from the first point to the second, in radians."""
    x, east, z = unit_vector(_column(lon2) - _column(lon1), lat2)
    lat1_rad = F.radians(_column(lat1))
    return F.atan2(east, z * F.cos(lat1_rad) - x * F.sin(lat1_rad))


def destination_point(
    lon: Value, lat: Value, east_m: Value, north_m: Value
) -> tuple[Column, Column]:
    """Return the end point of a great-circle path whose bearing and length are given as east and north components."""
    bearing_rad = F.atan2(_column(east_m), _column(north_m))
    arc_rad = F.hypot(_column(east_m), _column(north_m)) / EARTH_RADIUS_M
    up = F.cos(arc_rad)
    east = F.sin(arc_rad) * F.sin(bearing_rad)
    north = F.sin(arc_rad) * F.cos(bearing_rad)
    lat_rad = F.radians(_column(lat))
    delta_lon, new_lat = vector_to_lon_lat(
        up * F.cos(lat_rad) - north * F.sin(lat_rad),
        east,
        up * F.sin(lat_rad) + north * F.cos(lat_rad),
    )
    return F.pmod(_column(lon) + delta_lon + 180.0, F.lit(360.0)) - 180.0, new_lat
