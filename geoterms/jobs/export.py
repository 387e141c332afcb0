"""Export the posts within a radius and time range as JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geoterms.functions import times
from geoterms.operators.selection import in_region, select_text_and_hashtags
from geoterms.sources.files import escape_glob
from geoterms.sources.schemas import TIMESTAMP_FORMAT_OPTIONS

EXPORT_SCHEMA = "record_id BIGINT, timestamp TIMESTAMP, day STRING, distance_m DOUBLE, text STRING, hashtags ARRAY<STRING>"


def export_region(
    posts: DataFrame,
    export_dir: str,
    *,
    lon: float,
    lat: float,
    radius_m: float,
    start: int,
    end: int,
) -> None:
    """Write one JSON object per matching post to a new directory, directly from the scan and without a shuffle."""
    region_posts = in_region(
        posts, lon=lon, lat=lat, radius_m=radius_m, start=start, end=end
    )
    export_df = select_text_and_hashtags(
        region_posts, "record_id", "timestamp", "day", "distance_m"
    )
    export_df.withColumn("day", times.day_label()).write.options(
        **TIMESTAMP_FORMAT_OPTIONS
    ).json(str(export_dir))


def read_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read an export. A malformed line fails the read instead of producing nulls."""
    return (
        spark.read.schema(EXPORT_SCHEMA)
        .options(mode="FAILFAST", **TIMESTAMP_FORMAT_OPTIONS)
        .json(escape_glob(str(export_dir)))
    )
