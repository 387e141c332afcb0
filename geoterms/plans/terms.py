"""Reports on the watched terms."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from geoterms.operators import epicentres, terms
from geoterms.operators.selection import in_region
from geoterms.plans import sql
from geoterms.plans.settings import ALL_TIME, FIRST_DAY, LAST_DAY, REGION, TOWN
from geoterms.sources.dataset import load

_TOWN_HITS = sql.term_hits(sql.filter_posts(TOWN, ALL_TIME))


def _load_posts_and_terms(
    spark: SparkSession, data_dir: str, circle: Mapping[str, float]
) -> tuple[DataFrame, DataFrame]:
    return in_region(load(spark, data_dir, "posts"), **circle, **ALL_TIME), load(
        spark, data_dir, "watch_terms"
    )


def match_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five posts by hit count for each term in the town."""
    return terms.match_preview(*_load_posts_and_terms(spark, data_dir, TOWN))


MATCH_PREVIEW_SQL = f"""
SELECT term_id, {sql.rank("term_id", "hits DESC, ts DESC, record_id")}, record_id, hits, ts AS "timestamp", text
FROM {_TOWN_HITS} QUALIFY rank <= 5"""


def term_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much reloaded posts, double counting and the top author add to each term's count in the town."""
    return terms.compute_term_reach(*_load_posts_and_terms(spark, data_dir, TOWN))


TERM_REACH_SQL = f"""
SELECT term_id, {sql.total("hits")} AS occurrences, count(record_id) AS mentions, count(DISTINCT id) AS distinct_posts,
    count(DISTINCT user_id) AS authors, count(*) FILTER (text_hits > 0 AND tag_hits > 0) AS in_both,
    CAST(coalesce(max(by_author) FILTER (user_id IS NOT NULL), 0) AS BIGINT) AS top_author_hits
FROM watch_terms
LEFT JOIN (SELECT *, sum(hits) OVER (PARTITION BY term_id, user_id) AS by_author FROM {_TOWN_HITS}) USING (term_id)
GROUP BY term_id"""


def term_rate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each term's gap-filled daily series in the town, with a rolling seven-day rate per thousand posts."""
    return terms.compute_rate_series(
        *_load_posts_and_terms(spark, data_dir, TOWN),
        first_day=FIRST_DAY,
        last_day=LAST_DAY,
    )


TERM_RATE_SERIES_SQL = f"""
WITH days AS (
    SELECT {sql.day("d")} AS day FROM generate_series(DATE '{FIRST_DAY}', DATE '{LAST_DAY}', INTERVAL 1 DAY) span(d)),
volume AS (SELECT day, count(*) AS size FROM {sql.filter_posts(TOWN, ALL_TIME)} GROUP BY day),
uses AS (SELECT term_id, day, {sql.total("hits")} AS used FROM {_TOWN_HITS} GROUP BY ALL)
SELECT term_id, day, coalesce(size, 0) AS post_count, coalesce(used, 0) AS occurrences,
    1000 * sum(coalesce(used, 0)) OVER week / sum(size) OVER week AS week_rate
FROM (SELECT term_id, day FROM watch_terms, days) LEFT JOIN volume USING (day) LEFT JOIN uses USING (term_id, day)
WINDOW week AS (PARTITION BY term_id ORDER BY day ROWS 6 PRECEDING)"""


def term_centre_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily centroid and spatial spread of each term's mentions in the region."""
    return terms.compute_daily_centroids(
        *_load_posts_and_terms(spark, data_dir, REGION)
    )


TERM_CENTRE_BY_DAY_SQL = f"""
SELECT term_id, day, count(*) AS mentions, min(centre_lon) AS lon, min(centre_lat) AS lat,
    CAST(round(avg({sql.distance("centre_lon", "centre_lat", "m.lon", "m.lat")})) AS BIGINT) AS spread_m
FROM (
    SELECT *, degrees(atan2(y, x)) AS centre_lon, degrees(atan2(z, sqrt(x * x + y * y))) AS centre_lat
    FROM (
        SELECT term_id, day, lon, lat, sum(cos(radians(lat)) * cos(radians(lon))) OVER same AS x,
            sum(cos(radians(lat)) * sin(radians(lon))) OVER same AS y, sum(sin(radians(lat))) OVER same AS z
        FROM {sql.term_hits(sql.filter_posts(REGION, ALL_TIME))} WINDOW same AS (PARTITION BY term_id, day))) m
GROUP BY term_id, day"""


def term_epicentres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the point in the region that is closest to all mentions of each term."""
    return epicentres.find_term_epicentres(
        *_load_posts_and_terms(spark, data_dir, REGION)
    )


def term_companions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten words that co-occur in posts with each term, for query expansion."""
    return terms.top_cooccurring_words(
        load(spark, data_dir, "posts"), load(spark, data_dir, "watch_terms")
    )


TERM_COMPANIONS_SQL = f"""
WITH uses AS (
    SELECT *, count(*) OVER (PARTITION BY word) AS size
    FROM (SELECT DISTINCT record_id, unnest(words) AS word FROM {sql.POSTS})),
pairs AS (
    SELECT term_id, b.word, count(*) AS together, together / (min(a.size + b.size) - together) AS overlap
    FROM {sql.TERMS} t JOIN uses a ON a.word = t.word JOIN uses b ON b.record_id = a.record_id AND b.word <> a.word
    GROUP BY term_id, b.word HAVING together >= 3)
SELECT term_id, {sql.rank("term_id", "overlap DESC, word")}, word, together, overlap FROM pairs QUALIFY rank <= 10"""
