"""Validation and ingestion of feed files and deliveries. Feed loads first restore archived ``feed_lines`` to files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoterms.functions import points
from geoterms.jobs import ingest, maintenance, withdrawals
from geoterms.operators import feed_checks
from geoterms.operators.counting import compute_daily_totals
from geoterms.operators.selection import in_region
from geoterms.plans import sql
from geoterms.plans.settings import ALL_TIME, LOCAL_WORD, TOWN
from geoterms.session import scratch_path
from geoterms.sources import feed
from geoterms.sources.dataset import load, table_path
from geoterms.sources.post_table import scan_posts
from geoterms.sources.schemas import FEED


def restore_feed_to_scratch(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived feed files to a new scratch directory and return its path."""
    feed_dir = scratch_path(spark, "feed")
    feed.restore_feed_files(load(spark, data_dir, "feed_lines"), feed_dir)
    return feed_dir


def feed_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed lines, notices and posts without a valid timestamp or location per feed file."""
    return feed_checks.build_validation_report(load(spark, data_dir, "feed_lines"))


FEED_VALIDATION_REPORT_SQL = f"""
SELECT file_name, count(*) AS line_count, count(*) FILTER (kind = 'blank') AS blank,
    count(*) FILTER (kind = 'malformed') AS malformed, count(*) FILTER (kind = 'notice') AS notices,
    count(*) FILTER (kind = 'post') AS post_count, count(*) FILTER (kind = 'post' AND ts IS NULL) AS without_time,
    count(*) FILTER (kind = 'post' AND lon IS NULL) AS without_place
FROM (
    SELECT l.file_name, ts, lon,
        CASE WHEN {sql.IS_BLANK} THEN 'blank' WHEN p.line_id IS NULL THEN 'malformed'
             WHEN coalesce("delete", "limit") IS NOT NULL THEN 'notice' ELSE 'post' END AS kind
    FROM feed_lines l LEFT JOIN {sql.FEED} p ON l.line_id = p.line_id)
GROUP BY file_name"""


def feed_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feed's nested fields and their JSON types."""
    return feed_checks.profile_schema(load(spark, data_dir, "feed_lines"))


FEED_SCHEMA_PROFILE_SQL = rf"""
SELECT regexp_replace(replace(substr(node.fullkey, 3), '"', ''), '\[[0-9]+\]', '[]', 'g') AS path,
    CASE WHEN node.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' WHEN node.type = 'VARCHAR' THEN 'string'
         ELSE lower(node.type) END AS json_type,
    count(DISTINCT line_id) AS line_count, count(DISTINCT file_name) AS file_count
FROM (SELECT * FROM feed_lines WHERE {sql.IS_OBJECT}) objects, json_tree(objects.line) node
WHERE node.fullkey <> '$' GROUP BY 1, 2"""


def read_json_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed's JSON records from files with their raw timestamp fields, before normalisation."""
    posts = feed.read_json_posts(spark, restore_feed_to_scratch(spark, data_dir))
    return posts.select(
        feed.FILE_COLUMN,
        "id",
        "user_id",
        "lang",
        "text",
        "timestamp_ms",
        "timestamp",
        "created_at",
    )


READ_JSON_POSTS_SQL = f"""
SELECT file_name AS source_file, id, "user".id AS user_id, lang, text, timestamp_ms, "timestamp", created_at
FROM {sql.FEED}"""


def ingest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed files into a new post table using schema inference, and return its rows."""
    target_path = scratch_path(spark, "posts")
    ingest.ingest_posts(spark, restore_feed_to_scratch(spark, data_dir), target_path)
    hashtags = F.col("entities.hashtags.text").alias("hashtags")
    stored_posts = scan_posts(spark, target_path)
    return stored_posts.select(
        "id",
        "user_id",
        "lang",
        "text",
        hashtags,
        "timestamp",
        *points.lon_lat_columns(),
    )


INGEST_POSTS_SQL = f"""
SELECT id, "user".id AS user_id, lang, text, list_transform(entities.hashtags, lambda h: h.text) AS hashtags,
    ts AS "timestamp", lon, lat
FROM {sql.FEED}"""


def ingest_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed in a partial run, a resumed run and a no-op run, then report counts per file."""
    feed_dir = restore_feed_to_scratch(spark, data_dir)
    target_path = scratch_path(spark, "posts")
    ingest.ingest_new_files(
        spark, feed_dir, target_path, schema=FEED, files_per_load=2, max_loads=1
    )
    ingest.ingest_new_files(spark, feed_dir, target_path, schema=FEED)
    ingest.ingest_new_files(spark, feed_dir, target_path, schema=FEED)
    return ingest.build_file_report(spark, target_path)


INGEST_RESUME_SQL = f"""
SELECT l.file_name, count(p.line_id) AS stored_rows, count(DISTINCT p.id) AS distinct_ids,
    count(*) FILTER (p.line_id IS NULL AND NOT {sql.IS_BLANK}) AS malformed_lines
FROM feed_lines l LEFT JOIN {sql.FEED} p ON l.line_id = p.line_id GROUP BY l.file_name"""


def apply_delete_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest half of the feed files and then the rest, applying delete notices, and return the remaining posts."""
    feed_dir = restore_feed_to_scratch(spark, data_dir)
    target_path = scratch_path(spark, "posts")
    batch_size = feed.list_feed_files(spark, feed_dir).count() // 2 or 1
    ingest.ingest_new_files(
        spark,
        feed_dir,
        target_path,
        schema=FEED,
        honour_deletes=True,
        files_per_load=batch_size,
        max_loads=1,
    )
    ingest.ingest_new_files(
        spark, feed_dir, target_path, schema=FEED, honour_deletes=True
    )
    withdrawals.log_outcome(spark, target_path)
    return scan_posts(spark, target_path).select(
        F.col(feed.FILE_COLUMN).alias("file_name"), "id", "user_id", "text"
    )


APPLY_DELETE_NOTICES_SQL = f"""
WITH objects AS {sql.FEED}
SELECT file_name, id, "user".id AS user_id, text FROM objects post
WHERE coalesce("delete", "limit") IS NULL
    AND NOT EXISTS (FROM objects notice WHERE TRY_CAST(notice."delete" ->> '$.status.id' AS BIGINT) = post.id)"""


def feed_to_word_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run end to end: ingest the feed files, then count daily occurrences of "boulder" in town from the stored table."""
    target_path = scratch_path(spark, "posts")
    ingest.ingest_posts(
        spark, restore_feed_to_scratch(spark, data_dir), target_path, schema=FEED
    )
    return compute_daily_totals(
        in_region(scan_posts(spark, target_path), **TOWN, **ALL_TIME), LOCAL_WORD
    ).orderBy("day")


FEED_TO_WORD_SERIES_SQL = f"""
SELECT day, count(*) AS post_count, {sql.total(sql.hits(LOCAL_WORD))} AS occurrences
FROM {sql.filter_posts(TOWN, ALL_TIME, sql.FEED)} GROUP BY day"""


def append_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the delivery, append it to a new post table without deduplicating, and return the table's rows."""
    target_path = scratch_path(spark, "posts")
    ingest.append_delivery(load(spark, data_dir, "raw_posts"), target_path)
    return scan_posts(spark, target_path).select(
        "message_id", "id", "text", "timestamp", *points.lon_lat_columns()
    )


APPEND_POSTS_SQL = (
    f"""SELECT message_id, id, text, ts AS "timestamp", lon, lat FROM {sql.DELIVERY}"""
)


def append_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the delivery to a copy of the post table and reconcile the row counts per day."""
    target_path = scratch_path(spark, "posts")
    maintenance.organise_table(spark, table_path(data_dir, "posts"), target_path)
    ingest.append_delivery(
        load(spark, data_dir, "raw_posts"), target_path, name="delivery"
    )
    return ingest.reconcile_last_load(spark, target_path)


APPEND_DELIVERY_SQL = f"""
SELECT coalesce(day, 'unknown') AS day, count(*) FILTER (NOT added) AS rows_before,
    count(*) FILTER (added) AS rows_added, count(*) FILTER (added AND lon IS NOT NULL) AS added_with_place,
    count(*) AS rows_after
FROM (SELECT day, lon, false AS added FROM {sql.POSTS} UNION ALL SELECT day, lon, true FROM {sql.DELIVERY})
GROUP BY 1"""


def ingest_legacy_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivery using the legacy rules and flag whether each post's coordinates are in the valid range."""
    target_path = scratch_path(spark, "posts")
    ingest.append_delivery(
        load(spark, data_dir, "raw_posts"), target_path, legacy_rules=True
    )
    in_range = points.is_valid("location").eqNullSafe(True).alias("in_range")
    return scan_posts(spark, target_path).select(
        "message_id", "id", "timestamp", *points.lon_lat_columns(), in_range
    )


INGEST_LEGACY_RULES_SQL = f"""
SELECT message_id, id, {sql.MILLIS_TRUNCATED} AS "timestamp", p[1] AS lon, p[2] AS lat,
    {sql.place("p")} IS NOT NULL AS in_range
FROM (SELECT *, coalesce(geo.coordinates, coordinates.coordinates, location.coordinates) AS p FROM raw_posts)"""
