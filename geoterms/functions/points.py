"""GeoJSON points: ``STRUCT<type, coordinates ARRAY<DOUBLE>>`` in degrees."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F


def lon_lat(column: str, *, latitude_first: bool = False) -> tuple[Column, Column]:
    """Extract a point column's longitude and latitude without validation; each is null if the array is too short."""
    coordinates = F.col(f"{column}.coordinates")
    first = F.get(coordinates, 0)
    second = F.get(coordinates, 1)
    return (second, first) if latitude_first else (first, second)


def lon_lat_columns(column: str = "location") -> tuple[Column, Column]:
    """Return :func:`lon_lat` aliased as ``lon`` and ``lat``, for use in a ``select``."""
    lon, lat = lon_lat(column)
    return lon.alias("lon"), lat.alias("lat")


def in_range(lon: Column, lat: Column) -> Column:
    """Check that longitude and latitude are within their valid ranges. Never true if either is null or NaN."""
    return lon.between(-180.0, 180.0) & lat.between(-90.0, 90.0)


@cache
def is_valid(column: str) -> Column:
    """Check that the first two coordinates of a point column are present and :func:`in_range`."""
    return in_range(*lon_lat(column))


def as_point(coordinates: Column) -> Column:
    """Wrap a coordinate array in a point struct."""
    return F.struct(F.lit("Point").alias("type"), coordinates.alias("coordinates"))


@cache
def valid_point(column: str, *, latitude_first: bool = False) -> Column:
    """Normalise a point column to a ``[lon, lat]`` point; null if either coordinate is missing or out of range."""
    lon, lat = lon_lat(column, latitude_first=latitude_first)
    return F.when(in_range(lon, lat), as_point(F.array(lon, lat)))
