"""Derive a raw post's ``timestamp`` and ``location`` from the available source fields."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoterms.functions import points, times
from geoterms.sources.schemas import RAW_POST, conform

GEO_ORDERS = ("latlon", "lonlat")
PREFERRED_POINTS = ("coordinates", "geo")


@cache
def delivered_time() -> Column:
    """Return the first valid time from ``timestamp_ms`` (truncated to seconds), ``timestamp`` and ``created_at``."""
    return F.coalesce(
        times.from_epoch_millis(F.col("timestamp_ms"), whole_seconds=True),
        times.from_seconds_or_iso(F.col("timestamp")),
        times.from_english_date(F.col("created_at")),
    )


def coalesce_raw_location(
    *, geo_order: str = "latlon", prefer: str = "coordinates"
) -> Column:
    """Return the first valid point from ``coordinates``, ``geo`` and ``location``.

    With ``prefer="geo"``, ``geo`` takes precedence over ``coordinates``.
    """
    if geo_order not in GEO_ORDERS or prefer not in PREFERRED_POINTS:
        raise ValueError(
            f"geo_order must be one of {GEO_ORDERS} and prefer one of {PREFERRED_POINTS}"
        )
    exact_points = [
        points.valid_point("coordinates"),
        points.valid_point("geo", latitude_first=geo_order == "latlon"),
    ]
    return F.coalesce(
        *(reversed(exact_points) if prefer == "geo" else exact_points),
        points.valid_point("location"),
    )


def normalize_posts(
    raw_posts: DataFrame, *, geo_order: str = "latlon", prefer: str = "coordinates"
) -> DataFrame:
    """Replace the raw ``timestamp`` and ``location`` with a parsed timestamp and a ``[lon, lat]`` point, or null.

    The source field is chosen per row, any raw field may be missing, and all other fields pass through.
    """
    derived_columns = {
        "timestamp": delivered_time(),
        "location": coalesce_raw_location(geo_order=geo_order, prefer=prefer),
    }
    return conform(raw_posts, RAW_POST).withColumns(derived_columns)


def normalize_by_legacy_rules(raw_posts: DataFrame) -> DataFrame:
    """Normalise posts using the legacy loaders' rules, to append to or audit a table they wrote.

    The timestamp comes from ``timestamp_ms`` only. The location is the first non-null coordinate array in ``geo``,
    ``coordinates`` and ``location``, in that order, with no validation or axis swapping.
    """
    geo_coordinates = F.when(
        F.isnotnull("geo.coordinates"), F.array(*points.lon_lat("geo"))
    )
    coordinates = F.coalesce(
        geo_coordinates, "coordinates.coordinates", "location.coordinates"
    )
    derived_columns = {
        "timestamp": times.from_epoch_millis(F.col("timestamp_ms"), whole_seconds=True),
        "location": F.when(coordinates.isNotNull(), points.as_point(coordinates)),
    }
    return conform(raw_posts, RAW_POST).withColumns(derived_columns)
