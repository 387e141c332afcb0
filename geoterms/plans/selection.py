"""Drill-down reports for counts: the posts that pass the radius and time filters, and each post's day bucket."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoterms.functions import times
from geoterms.operators import selection
from geoterms.operators.counting import compute_daily_totals
from geoterms.plans import sql
from geoterms.plans.settings import EVENT_WORD, FLOOD_WEEK, HOME, TOWN
from geoterms.sources.dataset import load


def within_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posts within the town radius, with their distance from the centre."""
    posts = selection.within_radius(load(spark, data_dir, "posts"), **TOWN)
    return posts.select("record_id", "lon", "lat", "distance_m")


WITHIN_RADIUS_SQL = f"""
SELECT record_id, lon, lat, {sql.distance(*HOME.values(), "lon", "lat")} AS distance_m
FROM {sql.POSTS} WHERE {sql.in_circle(TOWN)}"""


def within_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posts with a timestamp in the flood week."""
    return selection.within_interval(
        load(spark, data_dir, "posts"), **FLOOD_WEEK
    ).select("record_id", "timestamp")


WITHIN_INTERVAL_SQL = f"""SELECT record_id, ts AS "timestamp" FROM {sql.POSTS} WHERE {sql.in_interval(FLOOD_WEEK)}"""


def region_time_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posts within the town radius during the flood week."""
    posts = selection.in_region(load(spark, data_dir, "posts"), **TOWN, **FLOOD_WEEK)
    return posts.select("record_id", "timestamp", "lon", "lat", "text")


REGION_TIME_FILTER_SQL = f"""
SELECT record_id, ts AS "timestamp", lon, lat, text FROM {sql.filter_posts(TOWN, FLOOD_WEEK)}"""


def day_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's UTC date, or null if it has no timestamp."""
    day = times.utc_day(F.col("timestamp")).cast("string")
    return load(spark, data_dir, "posts").select("record_id", day.alias("day"))


DAY_BUCKET_SQL = f"SELECT record_id, day FROM {sql.POSTS}"


def sort_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return worldwide daily counts of "flood" in ascending date order, as a baseline for local counts."""
    return compute_daily_totals(load(spark, data_dir, "posts"), EVENT_WORD).orderBy(
        "day"
    )


SORT_BY_DAY_SQL = f"""
SELECT day, count(*) AS post_count, {sql.total(sql.hits(EVENT_WORD))} AS occurrences
FROM {sql.POSTS} WHERE ts IS NOT NULL GROUP BY day ORDER BY day"""
