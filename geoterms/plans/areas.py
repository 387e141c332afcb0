"""Reports on the watched areas."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoterms.operators import areas, nearest, vocabulary
from geoterms.operators.matching import filter_mentions
from geoterms.operators.selection import located, within_interval
from geoterms.plans import sql
from geoterms.plans.settings import (
    EVENT_WORD,
    FIRST_DAY,
    FLOOD_WEEK,
    LAST_DAY,
    NIGHTLIFE_WORD,
)
from geoterms.sources.dataset import load

SWEEP_RADII_M = [100, 1_000, 5_000, 25_000, 100_000]

_DISTANCE_TO_CENTRE = sql.distance("a.lon", "a.lat", "p.lon", "p.lat")


def _load_posts_and_areas(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "posts"), load(spark, data_dir, "watch_areas")


def area_posts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts, distinct authors and first-time authors per area and day."""
    return areas.count_posts_and_authors_by_day(*_load_posts_and_areas(spark, data_dir))


AREA_POSTS_BY_DAY_SQL = f"""
SELECT area_id, day, count(*) AS post_count, count(DISTINCT user_id) AS authors,
    count(DISTINCT user_id) FILTER (day = first_day) AS new_authors
FROM (SELECT *, min(day) OVER (PARTITION BY area_id, user_id) AS first_day FROM {sql.AREA_POSTS} WHERE ts IS NOT NULL)
GROUP BY area_id, day"""


def area_term_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each watched term in each area, in total and per 1,000 posts."""
    return areas.build_term_matrix(
        *_load_posts_and_areas(spark, data_dir), load(spark, data_dir, "watch_terms")
    )


AREA_TERM_MATRIX_SQL = f"""
WITH inside AS {sql.AREA_POSTS},
sizes AS (SELECT area_id, count(*) AS size FROM inside GROUP BY area_id),
uses AS (SELECT area_id, term_id, {sql.total("hits")} AS used FROM {sql.term_hits("inside")} GROUP BY ALL)
SELECT area_id, term_id, coalesce(size, 0) AS post_count, coalesce(used, 0) AS occurrences,
    1000 * occurrences / size AS per_1000_posts
FROM (SELECT area_id, term_id FROM watch_areas, watch_terms)
LEFT JOIN sizes USING (area_id) LEFT JOIN uses USING (area_id, term_id)"""


def area_local_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts and occurrences of "drunk" per area, local weekday and local hour."""
    return areas.count_by_local_hour(
        *_load_posts_and_areas(spark, data_dir), NIGHTLIFE_WORD
    )


AREA_LOCAL_HOURS_SQL = f"""
SELECT area_id, CAST(isodow(clock) AS INTEGER) AS weekday, CAST(hour(clock) AS INTEGER) AS local_hour,
    count(*) AS post_count, {sql.total(sql.hits(NIGHTLIFE_WORD))} AS occurrences
FROM (SELECT *, timezone(time_zone, timezone('UTC', ts)) AS clock FROM {sql.AREA_POSTS} WHERE ts IS NOT NULL)
GROUP BY ALL"""


def radius_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts and occurrences of "flood" within increasing radii of each town."""
    posts, watch_areas = _load_posts_and_areas(spark, data_dir)
    return areas.count_by_radius(
        posts, watch_areas.filter(F.col("kind") == "town"), EVENT_WORD, SWEEP_RADII_M
    )


RADIUS_SWEEP_SQL = f"""
SELECT *, occurrences - lag(occurrences, 1, 0) OVER (PARTITION BY area_id ORDER BY radius_m) AS ring_occurrences
FROM (
    SELECT area_id, radius_m, count(record_id) AS post_count, {sql.total(sql.hits(EVENT_WORD))} AS occurrences
    FROM (SELECT area_id, lon, lat, unnest({SWEEP_RADII_M}) AS radius_m FROM watch_areas WHERE kind = 'town') a
    LEFT JOIN {sql.POSTS} p ON p.lon IS NOT NULL AND {_DISTANCE_TO_CENTRE} <= radius_m
    GROUP BY ALL)"""


def word_spread_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when mentions of "flood" started and peaked in each area during the flood week."""
    posts, watch_areas = _load_posts_and_areas(spark, data_dir)
    return areas.measure_word_spread(
        within_interval(posts, **FLOOD_WEEK), watch_areas, EVENT_WORD
    )


WORD_SPREAD_BY_AREA_SQL = f"""
SELECT area_id, count(*) AS mentions, min(ts) AS first_at, list(ts ORDER BY ts)[(count(*) + 1) // 2] AS half_at,
    first(date_trunc('hour', ts) ORDER BY in_hour DESC, ts) AS peak_hour, max(in_hour) AS peak_mentions
FROM (
    SELECT *, count(*) OVER (PARTITION BY area_id, date_trunc('hour', ts)) AS in_hour
    FROM {sql.AREA_POSTS} WHERE {sql.in_interval(FLOOD_WEEK)} AND {sql.hits(EVENT_WORD)} > 0)
GROUP BY area_id"""


def term_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily bursts of watched terms per area, starting once a full week of history is available."""
    date_range = {"first_day": FIRST_DAY + timedelta(days=7), "last_day": LAST_DAY}
    return areas.detect_term_bursts(
        *_load_posts_and_areas(spark, data_dir),
        load(spark, data_dir, "watch_terms"),
        **date_range,
    )


TERM_BURSTS_SQL = f"""
WITH daily AS (SELECT area_id, term_id, day, count(*) AS mentions FROM {sql.term_hits(sql.AREA_POSTS)} GROUP BY ALL)
SELECT d.area_id, d.term_id, d.day, d.mentions, {sql.total("e.mentions")} AS previous_week
FROM daily d LEFT JOIN daily e
    ON (e.area_id, e.term_id) = (d.area_id, d.term_id) AND CAST(d.day AS DATE) - CAST(e.day AS DATE) BETWEEN 1 AND 7
WHERE d.day BETWEEN '2013-11-08' AND '2014-01-09' AND d.mentions >= 5
GROUP BY ALL HAVING 7 * d.mentions > 3 * previous_week"""


def top_words_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most frequent words in each area."""
    return vocabulary.top_words_by_area(*_load_posts_and_areas(spark, data_dir))


_AREA_WORD_COUNTS = f"""(
    SELECT area_id, word, count(*) AS occurrences, count(DISTINCT record_id) AS mentions
    FROM (SELECT area_id, record_id, unnest(words) AS word FROM {sql.AREA_POSTS}) GROUP BY ALL)"""

TOP_WORDS_BY_AREA_SQL = f"""
SELECT area_id, {sql.rank("area_id", "occurrences DESC, word")}, word, occurrences, mentions
FROM {_AREA_WORD_COUNTS} QUALIFY rank <= 50"""


def distinctive_words_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most overrepresented words in each area relative to all posts."""
    return vocabulary.distinctive_words_by_area(*_load_posts_and_areas(spark, data_dir))


DISTINCTIVE_WORDS_BY_AREA_SQL = f"""
WITH here AS (SELECT *, occurrences / sum(occurrences) OVER (PARTITION BY area_id) AS p FROM {_AREA_WORD_COUNTS}),
overall AS (
    SELECT word, count(*) / sum(count(*)) OVER () AS q
    FROM (SELECT unnest(words) AS word FROM {sql.POSTS}) GROUP BY word)
SELECT area_id, {sql.rank("area_id", "p * ln(p / q) DESC, word")}, word, occurrences, p * ln(p / q) AS score
FROM here JOIN overall USING (word) WHERE p > q QUALIFY rank <= 10"""


def nearest_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each geotagged post to its single nearest watched area."""
    return nearest.nearest_area(*_load_posts_and_areas(spark, data_dir))


NEAREST_AREA_SQL = f"""
SELECT record_id, area_id, {_DISTANCE_TO_CENTRE} AS distance_m, distance_m <= radius_m AS inside
FROM {sql.POSTS} p, watch_areas a WHERE p.lon IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY distance_m, area_id) = 1"""


def nearest_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 mentions of "flood" nearest to each area's centre, with no distance limit."""
    posts, watch_areas = _load_posts_and_areas(spark, data_dir)
    return nearest.find_nearest_posts(
        filter_mentions(located(posts), EVENT_WORD), watch_areas
    )


NEAREST_MENTIONS_SQL = f"""
SELECT area_id, {sql.rank("area_id", f"{_DISTANCE_TO_CENTRE}, record_id")}, record_id, {_DISTANCE_TO_CENTRE} AS distance_m
FROM {sql.POSTS} p, watch_areas a WHERE p.lon IS NOT NULL AND {sql.hits(EVENT_WORD)} > 0 QUALIFY rank <= 10"""
