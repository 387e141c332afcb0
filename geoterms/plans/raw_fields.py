"""Reports that parse each raw timestamp and location field separately, for tracing a bad value to its source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoterms.functions import points, times
from geoterms.operators.backfill import place_sources, time_sources
from geoterms.plans import sql
from geoterms.sources.dataset import load


def ts_from_millis_truncated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw post's ``timestamp_ms``, truncating to whole seconds as ingestion does."""
    parsed_ts = times.from_epoch_millis(F.col("timestamp_ms"), whole_seconds=True)
    return load(spark, data_dir, "raw_posts").select(
        "message_id", "timestamp_ms", parsed_ts.alias("parsed")
    )


TS_FROM_MILLIS_TRUNCATED_SQL = (
    f"SELECT message_id, timestamp_ms, {sql.MILLIS_TRUNCATED} AS parsed FROM raw_posts"
)


def ts_from_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw post's ``timestamp`` as epoch seconds or ISO 8601."""
    parsed_ts = times.from_seconds_or_iso(F.col("timestamp"))
    return load(spark, data_dir, "raw_posts").select(
        "message_id", "timestamp", parsed_ts.alias("parsed")
    )


TS_FROM_SECONDS_SQL = (
    f"""SELECT message_id, "timestamp", {sql.SECONDS_OR_ISO} AS parsed FROM raw_posts"""
)


def _places(df: DataFrame, key_column: str, *candidates: Column) -> DataFrame:
    return df.withColumn("location", F.coalesce(*candidates)).select(
        key_column, *points.lon_lat_columns()
    )


def _locations_sql(table: str, key_column: str, *candidates: str) -> str:
    return f"SELECT {key_column}, p[1] AS lon, p[2] AS lat FROM (SELECT *, coalesce({', '.join(candidates)}) AS p FROM {table})"


def location_from_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw post's location from ``coordinates``, falling back to the coarse ``location`` field."""
    candidates = points.valid_point("coordinates"), points.valid_point("location")
    return _places(load(spark, data_dir, "raw_posts"), "message_id", *candidates)


LOCATION_FROM_COORDINATES_SQL = _locations_sql(
    "raw_posts", "message_id", sql.COORDINATES, sql.LOCATION
)


def location_from_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw post's ``geo`` point reordered to (lon, lat), falling back to the coarse ``location`` field."""
    candidates = points.valid_point("geo", latitude_first=True), points.valid_point(
        "location"
    )
    return _places(load(spark, data_dir, "raw_posts"), "message_id", *candidates)


LOCATION_FROM_GEO_SQL = _locations_sql("raw_posts", "message_id", sql.GEO, sql.LOCATION)


def _backfill_timestamp_from(
    spark: SparkSession, data_dir: str, source_column: str
) -> DataFrame:
    backfilled_ts = F.coalesce("timestamp", time_sources()[source_column])
    return load(spark, data_dir, "posts").select(
        "record_id", backfilled_ts.alias("timestamp")
    )


def backfill_ts_from_millis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored post's timestamp, backfilling nulls from ``timestamp_ms`` only."""
    return _backfill_timestamp_from(spark, data_dir, "timestamp_ms")


BACKFILL_TS_FROM_MILLIS_SQL = (
    f"""SELECT record_id, coalesce(ts, {sql.MILLIS}) AS "timestamp" FROM {sql.POSTS}"""
)


def backfill_ts_from_created_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored post's timestamp, backfilling nulls from ``created_at`` only."""
    return _backfill_timestamp_from(spark, data_dir, "created_at")


BACKFILL_TS_FROM_CREATED_AT_SQL = f"""
SELECT record_id, coalesce(ts, {sql.CREATED_AT}) AS "timestamp" FROM {sql.POSTS}"""


def backfill_location_from_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored post's location, backfilling nulls from ``coordinates`` only."""
    return _places(
        load(spark, data_dir, "posts"),
        "record_id",
        F.col("location"),
        place_sources()["coordinates"],
    )


BACKFILL_LOCATION_FROM_COORDINATES_SQL = _locations_sql(
    "posts", "record_id", sql.stored_location_or(sql.COORDINATES)
)


def backfill_location_from_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored post's location, backfilling nulls from ``geo`` only."""
    return _places(
        load(spark, data_dir, "posts"),
        "record_id",
        F.col("location"),
        place_sources()["geo"],
    )


BACKFILL_LOCATION_FROM_GEO_SQL = _locations_sql(
    "posts", "record_id", sql.stored_location_or(sql.GEO)
)
