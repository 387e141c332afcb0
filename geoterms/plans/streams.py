"""Streaming reports. Each runs a job over all available input in a data directory and returns its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoterms.functions import points
from geoterms.jobs.ingest import create_table_if_missing
from geoterms.jobs.maintenance import backfill_table
from geoterms.operators.selection import in_region
from geoterms.plans import sql
from geoterms.plans.loading import restore_feed_to_scratch
from geoterms.plans.maintenance import APPLY_POST_UPDATES_SQL, BACKFILLED
from geoterms.plans.searches import SEARCH_POST_HITS
from geoterms.plans.settings import (
    ALL_TIME,
    EVENT_WORD,
    LOCAL_WORD,
    NEW_YEARS_EVE,
    TOWN,
)
from geoterms.session import scratch_path
from geoterms.sources.dataset import SCHEMAS, load, table_path
from geoterms.sources.post_table import scan_posts
from geoterms.streaming import (
    alerts,
    corrected_counts,
    counts,
    episodes,
    loading,
    standing_searches,
    stored_counts,
)
from geoterms.streaming.runner import line_stream, parquet_stream


def _stream(spark: SparkSession, data_dir: str, table_name: str = "posts") -> DataFrame:
    return parquet_stream(
        spark, table_path(data_dir, table_name), SCHEMAS.get(table_name)
    )


def stream_ingest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed files as a stream, and return the resulting posts table."""
    output_path = scratch_path(spark, "posts")
    loading.load_feed(
        line_stream(spark, restore_feed_to_scratch(spark, data_dir)), output_path
    ).awaitTermination()
    create_table_if_missing(spark, output_path)
    return scan_posts(spark, output_path).select(
        "id", "text", "timestamp", *points.lon_lat_columns()
    )


STREAM_INGEST_POSTS_SQL = (
    f"""SELECT id, text, ts AS "timestamp", lon, lat FROM {sql.FEED}"""
)


def stream_unique_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate messages from an at-least-once stream of raw posts, and return the resulting posts table."""
    output_path = scratch_path(spark, "posts")
    loading.load_unique_messages(
        _stream(spark, data_dir, "raw_posts"), output_path
    ).awaitTermination()
    stored_posts = scan_posts(spark, output_path)
    return stored_posts.select(
        "message_id",
        "received_at",
        "id",
        "text",
        "timestamp",
        *points.lon_lat_columns(),
    )


STREAM_UNIQUE_MESSAGES_SQL = f"""
SELECT DISTINCT message_id, {sql.utc("received_at")} AS received_at, id, text, ts AS "timestamp", lon, lat
FROM {sql.DELIVERY}"""


def stream_word_frequency_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the town's daily counts of "boulder", updated incrementally as posts arrive."""
    output_path = scratch_path(spark, "word-series")
    posts = in_region(_stream(spark, data_dir), **TOWN, **ALL_TIME)
    counts.track_word_series(posts, LOCAL_WORD, output_path).awaitTermination()
    return counts.word_series_table(spark, output_path).read()


STREAM_WORD_FREQUENCY_BY_DAY_SQL = f"""
SELECT day, count(*) AS post_count, {sql.total(sql.hits(LOCAL_WORD))} AS occurrences
FROM {sql.filter_posts(TOWN, ALL_TIME)} GROUP BY day"""


def stream_area_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly post counts per watched area, with the number of posts that arrived over 24 hours late."""
    output_path = scratch_path(spark, "area-counts")
    counts.track_area_counts(
        _stream(spark, data_dir), load(spark, data_dir, "watch_areas"), output_path
    ).awaitTermination()
    return counts.area_counts_table(spark, output_path).read()


STREAM_AREA_COUNTS_SQL = f"""
SELECT area_id, date_trunc('hour', ts) AS hour_start, count(*) AS post_count,
    count(*) FILTER ({sql.utc("loaded_at")} > ts + INTERVAL 24 HOUR) AS late_posts
FROM {sql.AREA_POSTS} WHERE ts IS NOT NULL GROUP BY 1, 2"""


def stream_standing_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all matches between incoming posts and saved searches."""
    output_path = scratch_path(spark, "matches")
    saved_searches = load(spark, data_dir, "searches")
    standing_searches.match_searches(
        _stream(spark, data_dir), saved_searches, output_path
    ).awaitTermination()
    return standing_searches.match_table(spark, output_path).read()


STREAM_STANDING_SEARCHES_SQL = (
    f"SELECT search_id, record_id, hits FROM {SEARCH_POST_HITS} WHERE hits > 0"
)


def stream_word_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return six-hour sliding windows where at least 25% of an area's posts mention "flood", from 3 or more authors."""
    output_dir = scratch_path(spark, "alerts")
    areas = load(spark, data_dir, "watch_areas")
    alerts.raise_word_alerts(
        _stream(spark, data_dir), areas, EVENT_WORD, output_dir
    ).awaitTermination()
    return alerts.alert_table(spark, output_dir).read()


STREAM_WORD_ALERTS_SQL = f"""
SELECT area_id, date_trunc('hour', ts) - to_hours(back) AS window_start, count(*) AS post_count,
    count(*) FILTER (hit) AS mentions, count(DISTINCT user_id) FILTER (hit) AS authors
FROM (SELECT *, {sql.hits(EVENT_WORD)} > 0 AS hit, unnest(range(6)) AS back FROM {sql.AREA_POSTS} WHERE ts IS NOT NULL)
GROUP BY 1, 2 HAVING authors >= 3 AND 4 * mentions >= post_count"""


def stream_word_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each area's "flood" mentions, starting a new episode after a gap of more than one hour."""
    output_dir = scratch_path(spark, "episodes")
    areas = load(spark, data_dir, "watch_areas")
    episodes.track_word_episodes(
        _stream(spark, data_dir), areas, EVENT_WORD, output_dir
    ).awaitTermination()
    return episodes.episode_table(spark, output_dir).read()


STREAM_WORD_EPISODES_SQL = f"""
SELECT area_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS mentions, {sql.total("hits")} AS occurrences
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY area_id ORDER BY ts) AS episode
    FROM (
        SELECT area_id, ts, {sql.hits(EVENT_WORD)} AS hits,
            ts > lag(ts) OVER (PARTITION BY area_id ORDER BY ts) + INTERVAL 3600 SECOND AS opens
        FROM {sql.AREA_POSTS} WHERE ts IS NOT NULL AND hits > 0))
GROUP BY area_id, episode"""


def stream_corrected_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the town's daily post counts after applying a stream of post updates."""
    output_dir = scratch_path(spark, "corrected-counts")
    posts = load(spark, data_dir, "posts")
    updates = _stream(spark, data_dir, "post_updates")
    corrected_counts.track_corrected_counts(
        posts, updates, output_dir, **TOWN
    ).awaitTermination()
    return corrected_counts.corrected_count_table(spark, output_dir).read()


STREAM_CORRECTED_COUNTS_SQL = f"""
SELECT {sql.day('"timestamp"')} AS day, count(*) AS post_count FROM ({APPLY_POST_UPDATES_SQL})
WHERE "timestamp" IS NOT NULL AND abs(lon) <= 180 AND abs(lat) <= 90 AND {sql.in_circle(TOWN)} GROUP BY 1"""


def stream_repaired_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the town's daily counts of "flood" with one streaming query across appends, backfills and deletes.

    Posts loaded before New Year's Eve are counted first. The source table is then backfilled and the delete notices are
    applied, after which the remaining posts are appended and backfilled too.
    """
    posts_path = scratch_path(spark, "posts")
    series_path = scratch_path(spark, "word-series")
    is_initial_load = F.col("loaded_at") < F.timestamp_seconds(
        F.lit(NEW_YEARS_EVE["start"])
    )
    query = stored_counts.track_stored_word_series(
        spark, posts_path, EVENT_WORD, series_path, **TOWN, every="1 second"
    )
    try:
        loading.load_stored_posts(
            _stream(spark, data_dir).filter(is_initial_load), posts_path, name="early"
        ).awaitTermination()
        query.processAllAvailable()
        backfill_table(spark, posts_path, posts_path)
        loading.apply_delete_notices(
            _stream(spark, data_dir, "post_deletes"), posts_path
        ).awaitTermination()
        loading.load_stored_posts(
            _stream(spark, data_dir).filter(~is_initial_load), posts_path, name="late"
        ).awaitTermination()
        backfill_table(spark, posts_path, posts_path)
        query.processAllAvailable()
    finally:
        query.stop()
    # processAllAvailable() may return based on a file listing that started before the last write, so run once more.
    stored_counts.track_stored_word_series(
        spark, posts_path, EVENT_WORD, series_path, **TOWN
    ).awaitTermination()
    return counts.word_series_table(spark, series_path).read()


STREAM_REPAIRED_TABLE_SQL = f"""
SELECT {sql.day("new_ts")} AS day, count(*) AS post_count, {sql.total(sql.hits(EVENT_WORD))} AS occurrences
FROM (SELECT * REPLACE (new_point[1] AS lon, new_point[2] AS lat) FROM {BACKFILLED} ANTI JOIN post_deletes USING (id))
WHERE new_ts IS NOT NULL AND abs(lon) <= 180 AND abs(lat) <= 90 AND {sql.in_circle(TOWN)} GROUP BY 1"""
