"""Input tables for the standard reports, each stored as ``<name>.parquet`` in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geoterms.sources.post_table import scan_posts

# Explicit schemas avoid an inference job per read. Post tables are omitted because they may have arbitrary extra fields.
SCHEMAS = {
    "feed_lines": "line_id BIGINT, file_name STRING, line STRING",
    "mention_labels": "record_id BIGINT, relevant INT",
    "post_deletes": "notice_id BIGINT, id BIGINT, issued_at TIMESTAMP",
    "post_updates": (
        "update_id BIGINT, record_id BIGINT, issued_at TIMESTAMP, timestamp TIMESTAMP,"
        " location STRUCT<type: STRING, coordinates: ARRAY<DOUBLE>>"
    ),
    "searches": (
        "search_id BIGINT, word STRING, radius_m DOUBLE, lon DOUBLE, lat DOUBLE, start_s BIGINT, end_s BIGINT,"
        " include_hashtags BOOLEAN, regex BOOLEAN, match_type STRING"
    ),
    "watch_areas": (
        "area_id BIGINT, name STRING, kind STRING, lon DOUBLE, lat DOUBLE, radius_m DOUBLE, time_zone STRING"
    ),
    "watch_terms": "term_id BIGINT, term STRING",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from a data directory."""
    path = table_path(data_dir, name)
    if name == "posts":
        return scan_posts(spark, path)
    return (
        spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    ).parquet(path)
