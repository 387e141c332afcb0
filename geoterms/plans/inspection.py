"""Read-only inspection and data quality reports on the stored posts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from geoterms.functions import points
from geoterms.jobs.maintenance import describe_layout
from geoterms.operators import backfill, inspection
from geoterms.plans import sql
from geoterms.plans.maintenance import BACKFILLED
from geoterms.sources.dataset import load, table_path

_log = logging.getLogger(__name__)


def scan_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored post as a flattened row."""
    posts = load(spark, data_dir, "posts")
    return posts.select(
        "record_id",
        "id",
        "user_id",
        "lang",
        "text",
        "timestamp",
        *points.lon_lat_columns(),
    )


SCAN_POSTS_SQL = f"""
SELECT record_id, id, user_id, lang, text, ts AS "timestamp",
    location.coordinates[1] AS lon, location.coordinates[2] AS lat
FROM {sql.POSTS}"""


def post_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored posts."""
    return inspection.post_count(load(spark, data_dir, "posts"))


POST_COUNT_SQL = "SELECT count(*) AS post_count FROM posts"


def sample_post_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored post with the lowest record ID as JSON."""
    return inspection.sample_post(load(spark, data_dir, "posts").orderBy("record_id"))


def inspect_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and one sample post, and log the table layout."""
    _log.info("%s", describe_layout(spark, table_path(data_dir, "posts")))
    return inspection.inspect_posts(load(spark, data_dir, "posts"))


def layout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-day statistics and file counts for the table's current layout."""
    return inspection.build_day_report(load(spark, data_dir, "posts"))


def field_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the non-null rate of each required field per load date."""
    return inspection.count_field_presence(load(spark, data_dir, "posts"))


FIELD_PRESENCE_SQL = " UNION ALL ".join(
    f"""
SELECT {sql.day(sql.utc("loaded_at"))} AS load_day, '{field}' AS field, count(*) AS post_count,
    count(posts.{field}) AS present, present / post_count AS share
FROM posts GROUP BY 1"""
    for field in "text entities.hashtags timestamp location timestamp_ms created_at coordinates geo".split()
)


def missing_time_or_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posts missing a timestamp or location, with the raw field a backfill would use."""
    return backfill.find_missing_time_or_place(load(spark, data_dir, "posts"))


MISSING_TIME_OR_PLACE_SQL = f"""
SELECT record_id,
    CASE WHEN "timestamp" IS NOT NULL THEN 'stored' WHEN {sql.MILLIS} IS NOT NULL THEN 'timestamp_ms'
         WHEN {sql.CREATED_AT} IS NOT NULL THEN 'created_at' ELSE 'none' END AS time_source,
    CASE WHEN location IS NOT NULL THEN 'stored' WHEN {sql.COORDINATES} IS NOT NULL THEN 'coordinates'
         WHEN {sql.GEO} IS NOT NULL THEN 'geo' ELSE 'none' END AS place_source
FROM posts WHERE "timestamp" IS NULL OR location IS NULL"""


def backfill_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts repaired by two consecutive backfill runs, showing that the backfill is idempotent."""
    return backfill.backfill_report(load(spark, data_dir, "posts"), runs=2)


BACKFILL_REPORT_SQL = f"""
SELECT 1 AS run, count(*) FILTER (ts IS NULL OR location IS NULL) AS found,
    count(*) FILTER (gains_time OR gains_place) AS updated, count(*) FILTER (gains_time) AS gained_time,
    count(*) FILTER (gains_place) AS gained_place
FROM {BACKFILLED}
UNION ALL
SELECT 2, count(*) FILTER (new_ts IS NULL OR location IS NULL AND NOT gains_place), 0, 0, 0 FROM {BACKFILLED}"""


def source_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find posts whose timestamp fields differ by at least 1 second or whose location fields differ by over 10 m."""
    return backfill.find_source_conflicts(load(spark, data_dir, "posts"))


SOURCE_CONFLICTS_SQL = f"""
SELECT record_id,
    CASE WHEN len(times) > 1 THEN (epoch_us(list_max(times)) - epoch_us(list_min(times))) // 1000 END AS time_gap_ms,
    CASE WHEN len(places) > 1 THEN list_max(flatten(list_transform(places,
        lambda a: list_transform(places, lambda b: {sql.distance("a[1]", "a[2]", "b[1]", "b[2]")})))) END AS place_gap_m
FROM (
    SELECT record_id, list_filter([ts, {sql.MILLIS}, {sql.CREATED_AT}], lambda x: x IS NOT NULL) AS times,
        list_filter([point, {sql.COORDINATES}, {sql.GEO}], lambda x: x IS NOT NULL) AS places
    FROM {sql.POSTS})
WHERE time_gap_ms >= 1000 OR place_gap_m > 10"""
