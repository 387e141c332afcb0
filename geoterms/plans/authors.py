"""Reports on authors: automated account detection and movement between towns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoterms.operators import authors
from geoterms.plans import sql
from geoterms.sources.dataset import load


def automated_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each author's activity, flagging those who post at nearly all hours, mostly from one location."""
    return authors.build_author_profiles(load(spark, data_dir, "posts"))


AUTOMATED_AUTHORS_SQL = f"""
SELECT user_id, count(*) AS post_count, CAST(count(DISTINCT hour(ts)) AS INTEGER) AS active_hours,
    max(at_spot) / count(*) AS spot_share, median(gap) / 1e6 AS median_gap_s,
    active_hours >= 20 AND spot_share >= 0.9 AS automated
FROM (
    SELECT user_id, ts, count(*) OVER (PARTITION BY user_id, lon, lat) AS at_spot,
        CAST(epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY user_id ORDER BY ts) AS DOUBLE) AS gap
    FROM (
        SELECT * FROM {sql.POSTS} WHERE user_id IS NOT NULL AND ts IS NOT NULL AND lon IS NOT NULL
        QUALIFY id IS NULL OR row_number() OVER (PARTITION BY id ORDER BY loaded_at, record_id) = 1))
GROUP BY user_id"""


def moves_between_towns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count author moves between watched towns by day, origin and destination."""
    towns = load(spark, data_dir, "watch_areas").filter(F.col("kind") == "town")
    return authors.count_moves_between_towns(load(spark, data_dir, "posts"), towns)


MOVES_BETWEEN_TOWNS_SQL = f"""
SELECT day, from_area_id, to_area_id, count(*) AS moves, count(DISTINCT user_id) AS authors
FROM (
    SELECT *, lag(to_area_id) OVER (PARTITION BY user_id ORDER BY ts, record_id) AS from_area_id
    FROM (
        SELECT record_id, user_id, ts, day, min(area_id) AS to_area_id
        FROM {sql.AREA_POSTS} JOIN watch_areas USING (area_id)
        WHERE kind = 'town' AND user_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL))
WHERE from_area_id <> to_area_id GROUP BY ALL"""
