"""Spatial and temporal post filters. Only the stored ``location`` and ``timestamp`` are used; nulls never match."""

from __future__ import annotations

import math
from functools import lru_cache
from numbers import Real

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoterms.functions import points, sphere, text, times
from geoterms.sources.post_table import is_clustered


def _number(name: str, value: object) -> float:
    if isinstance(value, bool) or not isinstance(value, Real):
        raise TypeError(f"{name} must be a number, not {value!r}")
    if not math.isfinite(value):
        raise ValueError(f"{name} must be finite, not {value}")
    return float(value)


def _clamp_epoch_second(name: str, value: object) -> int:
    if not _number(name, value).is_integer():
        raise ValueError(f"{name} must be a whole number of epoch seconds, not {value}")
    return max(
        times.MIN_EPOCH_SECONDS - 1, min(int(value), times.MAX_EPOCH_SECONDS + 1)
    )


def validate_circle(
    lon: float, lat: float, radius_m: float
) -> tuple[float, float, float]:
    """Return a circle's centre and radius as floats, raising ``TypeError`` or ``ValueError`` if they are invalid."""
    lon = _number("lon", lon)
    lat = _number("lat", lat)
    radius_m = _number("radius_m", radius_m)
    if abs(lon) > 180 or abs(lat) > 90:
        raise ValueError(
            f"the centre needs a longitude within ±180 and a latitude within ±90, not ({lon}, {lat})"
        )
    if radius_m < 0:
        raise ValueError(f"radius_m must not be negative, not {radius_m}")
    return lon, lat, radius_m


def located(posts: DataFrame) -> DataFrame:
    """Return the posts with a valid location, adding ``lon`` and ``lat`` columns."""
    if is_clustered(posts):
        return posts.filter(F.isnotnull("lon"))
    lon, lat = points.lon_lat("location")
    return posts.filter(points.is_valid("location")).withColumns(
        {"lon": lon, "lat": lat}
    )


def filter_dated_posts(posts: DataFrame) -> DataFrame:
    """Return the posts with a non-null timestamp, adding its UTC date as ``day``."""
    if is_clustered(posts):
        return posts.filter(F.isnotnull("day"))
    return posts.filter(F.isnotnull("timestamp")).withColumn(
        "day", times.utc_day(F.col("timestamp"))
    )


def within_radius(
    posts: DataFrame, *, lon: float, lat: float, radius_m: float
) -> DataFrame:
    """Return the :func:`located` posts in a circle, boundary included, with their ``distance_m`` from its centre.

    A bounding-box prefilter avoids the trigonometry for most rows and enables data skipping on clustered tables.
    """
    distance, is_inside = _circle_distance_and_predicate(
        *validate_circle(lon, lat, radius_m)
    )
    return located(posts).filter(is_inside).withColumn("distance_m", distance)


@lru_cache
def _circle_distance_and_predicate(
    lon: float, lat: float, radius_m: float
) -> tuple[Column, Column]:
    distance = sphere.distance_m(lon, lat, "lon", "lat")
    return distance, sphere.in_box(*sphere.bounding_box(lon, lat, radius_m)) & (
        distance <= radius_m
    )


def within_interval(posts: DataFrame, *, start: int, end: int) -> DataFrame:
    """Return the posts between ``start`` and ``end`` (epoch seconds, both inclusive).

    Adds ``day`` via :func:`filter_dated_posts`. On clustered tables, days outside the interval are pruned.
    """
    start, end = _clamp_epoch_second("start", start), _clamp_epoch_second("end", end)
    filtered_posts = filter_dated_posts(posts).filter(
        times.within_interval(F.col("timestamp"), F.lit(start), F.lit(end))
    )
    if is_clustered(posts):
        first_day, last_day = (
            F.date_from_unix_date(F.lit(epoch_s // times.DAY_S))
            for epoch_s in (start, end)
        )
        return filtered_posts.filter(F.col("day").between(first_day, last_day))
    return filtered_posts


def in_region(
    posts: DataFrame, *, lon: float, lat: float, radius_m: float, start: int, end: int
) -> DataFrame:
    """Return the posts that pass both :func:`within_radius` and :func:`within_interval`."""
    return within_radius(
        within_interval(posts, start=start, end=end),
        lon=lon,
        lat=lat,
        radius_m=radius_m,
    )


def select_text_and_hashtags(posts: DataFrame, *keep_cols: str) -> DataFrame:
    """Select ``keep_cols``, ``text`` and a flat array of unnormalised ``hashtags``."""
    return posts.select(
        *keep_cols,
        "text",
        text.nulls_as_empty(text.stored_hashtags()).alias("hashtags"),
    )
