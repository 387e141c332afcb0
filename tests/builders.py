"""Builders for small synthetic test datasets. Timestamps are given in epoch seconds and coordinates as (lon, lat)."""

from __future__ import annotations

import math
from datetime import datetime, timedelta, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

HOME = (-105.27, 40.01)
GLOBAL_REGION = {
    "lon": 0,
    "lat": 0,
    "radius_m": 20_040_000,
    "start": -(10**10),
    "end": 10**10,
}
TOWN_REGION = {
    "lon": HOME[0],
    "lat": HOME[1],
    "radius_m": 5_000,
    "start": 0,
    "end": 9_999_999_999,
}
DAY = 86_400

_TIMESTAMP_TYPE = pa.timestamp("us", tz="UTC")
_POINT_TYPE = pa.struct({"type": pa.string(), "coordinates": pa.list_(pa.float64())})
_CONTENT_FIELDS = {
    "id": pa.int64(),
    "user_id": pa.int64(),
    "lang": pa.string(),
    "text": pa.string(),
    "entities": pa.struct({"hashtags": pa.list_(pa.struct({"text": pa.string()}))}),
}
_RAW_FIELDS = {
    "location": _POINT_TYPE,
    "timestamp_ms": pa.string(),
    "created_at": pa.string(),
    "coordinates": _POINT_TYPE,
    "geo": _POINT_TYPE,
}
_CIRCLE_FIELDS = {"lon": pa.float64(), "lat": pa.float64(), "radius_m": pa.float64()}

SCHEMAS = {
    "posts": {
        "record_id": pa.int64(),
        "loaded_at": _TIMESTAMP_TYPE,
        **_CONTENT_FIELDS,
        "timestamp": _TIMESTAMP_TYPE,
        **_RAW_FIELDS,
    },
    "raw_posts": {
        "message_id": pa.int64(),
        "received_at": _TIMESTAMP_TYPE,
        **_CONTENT_FIELDS,
        "timestamp": pa.string(),
        **_RAW_FIELDS,
    },
    "feed_lines": {
        "line_id": pa.int64(),
        "file_name": pa.string(),
        "line": pa.string(),
    },
    "post_updates": {
        "update_id": pa.int64(),
        "record_id": pa.int64(),
        "issued_at": _TIMESTAMP_TYPE,
        "timestamp": _TIMESTAMP_TYPE,
        "location": _POINT_TYPE,
    },
    "post_deletes": {
        "notice_id": pa.int64(),
        "id": pa.int64(),
        "issued_at": _TIMESTAMP_TYPE,
    },
    "mention_labels": {"record_id": pa.int64(), "relevant": pa.int32()},
    "searches": {
        "search_id": pa.int64(),
        "word": pa.string(),
        **_CIRCLE_FIELDS,
        "start_s": pa.int64(),
        "end_s": pa.int64(),
        "include_hashtags": pa.bool_(),
        "regex": pa.bool_(),
        "match_type": pa.string(),
    },
    "watch_areas": {
        "area_id": pa.int64(),
        "name": pa.string(),
        "kind": pa.string(),
        **_CIRCLE_FIELDS,
        "time_zone": pa.string(),
    },
    "watch_terms": {"term_id": pa.int64(), "term": pa.string()},
}


def to_naive_utc(seconds: float | None) -> datetime | None:
    """Convert epoch seconds to a naive UTC datetime, the form used in collected results."""
    return (
        None if seconds is None else datetime(1970, 1, 1) + timedelta(seconds=seconds)
    )


def _to_aware_utc(seconds: float | None) -> datetime | None:
    return (
        None if seconds is None else to_naive_utc(seconds).replace(tzinfo=timezone.utc)
    )


def point(coordinates) -> dict | None:
    return (
        None
        if coordinates is None
        else {"type": "Point", "coordinates": list(coordinates)}
    )


def entities(tags) -> dict | None:
    return None if tags is None else {"hashtags": [{"text": tag} for tag in tags]}


def post(text="", *, at=0, place=HOME, tags=None, loaded=0, **fields) -> dict:
    metadata = {
        "loaded_at": _to_aware_utc(loaded),
        "timestamp": _to_aware_utc(at),
        "location": point(place),
    }
    return {"text": text, "entities": entities(tags), **metadata, **fields}


def make_message(message_id, *, received=0, **fields) -> dict:
    return {"message_id": message_id, "received_at": _to_aware_utc(received), **fields}


def update(update_id, record_id, *, issued=0, at=None, place=None) -> dict:
    changes = {"timestamp": _to_aware_utc(at), "location": point(place)}
    return {
        "update_id": update_id,
        "record_id": record_id,
        "issued_at": _to_aware_utc(issued),
        **changes,
    }


def notice(post_id, *, issued=0) -> dict:
    return {"id": post_id, "issued_at": _to_aware_utc(issued)}


def area(centre=HOME, radius_m=5_000, *, kind="town", time_zone="UTC") -> dict:
    return {
        "name": "area",
        "kind": kind,
        "lon": centre[0],
        "lat": centre[1],
        "radius_m": radius_m,
        "time_zone": time_zone,
    }


def search(
    word, centre=HOME, radius_m=5_000, start_s=0, end_s=9_999_999_999, **options
) -> dict:
    circle = {"lon": centre[0], "lat": centre[1], "radius_m": radius_m}
    return {"word": word, **circle, "start_s": start_s, "end_s": end_s, **options}


def make_arrow_table(kind: str, rows, first_key: int = 1) -> pa.Table:
    """Build an Arrow table with the schema for ``kind``, assigning sequential keys to rows that have none."""
    schema = pa.schema(SCHEMAS[kind])
    return pa.Table.from_pylist(
        [{schema.names[0]: key, **row} for key, row in enumerate(rows, first_key)],
        schema,
    )


def make_df(spark: SparkSession, kind: str, rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(kind, rows))


def make_posts_df(spark: SparkSession, rows) -> DataFrame:
    return make_df(spark, "posts", rows)


def make_terms_df(spark: SparkSession, *terms: str) -> DataFrame:
    return make_df(spark, "watch_terms", [{"term": term} for term in terms])


def haversine_distance_m(origin, destination) -> float:
    (lon1, lat1), (lon2, lat2) = (
        map(math.radians, place) for place in (origin, destination)
    )
    h = (
        math.sin((lat2 - lat1) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * 6_378_100 * math.asin(math.sqrt(min(h, 1)))


def moved(place, distance_m: float, bearing: float) -> tuple[float, float]:
    """Return the destination point ``distance_m`` metres from ``place`` along an initial bearing given in radians."""
    lon, lat = map(math.radians, place)
    arc = distance_m / 6_378_100
    new_lat = math.asin(
        math.sin(lat) * math.cos(arc)
        + math.cos(lat) * math.sin(arc) * math.cos(bearing)
    )
    delta_lon = math.atan2(
        math.sin(bearing) * math.sin(arc) * math.cos(lat),
        math.cos(arc) - math.sin(lat) * math.sin(new_lat),
    )
    return (math.degrees(lon + delta_lon) + 180) % 360 - 180, math.degrees(new_lat)


def random_point_in_circle(random, centre, radius_m: float) -> tuple[float, float]:
    return moved(
        centre, radius_m * math.sqrt(random.random()), random.uniform(0, math.tau)
    )
