"""Reports per monitored area (``area_id``, ``lon``, ``lat``, ``radius_m``). A post counts in every area containing it.

Posts are always pre-aggregated, so window functions run over days, hours or radii, never over individual posts.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoterms.functions import sphere, times
from geoterms.operators.circles import join_areas
from geoterms.operators.counting import post_and_hit_aggregates, fill_null_counts
from geoterms.operators.joins import build_report_grid
from geoterms.operators.matching import filter_mentions, count_term_hits, with_hits
from geoterms.operators.ranking import exact_quantile
from geoterms.operators.selection import filter_dated_posts, located
from geoterms.session import materialize


def count_posts_and_authors_by_day(posts: DataFrame, areas: DataFrame) -> DataFrame:
    """Return ``post_count``, distinct ``authors`` and ``new_authors`` (new to the area) per area and UTC day."""
    has_author = F.isnotnull("user_id")
    return (
        join_areas(
            filter_dated_posts(located(posts)).select("lon", "lat", "day", "user_id"),
            areas,
        )
        .groupBy("area_id", "user_id", "day")
        .agg(F.count("*").alias("post_count"))
        .withColumn(
            "first_day", F.min("day").over(Window.partitionBy("area_id", "user_id"))
        )
        .groupBy("area_id", "day")
        .agg(
            F.sum("post_count").alias("post_count"),
            F.count_if(has_author).alias("authors"),
            F.count_if(has_author & (F.col("day") == F.col("first_day"))).alias(
                "new_authors"
            ),
        )
        .withColumn("day", times.day_label())
    )


def build_term_matrix(
    posts: DataFrame, areas: DataFrame, terms: DataFrame
) -> DataFrame:
    """Return the area's post count, the term's occurrences and their rate ``per_1000_posts`` for each area and term."""
    located_posts = located(posts)
    post_counts = (
        join_areas(located_posts.select("lon", "lat"), areas)
        .groupBy("area_id")
        .agg(F.count("*").alias("post_count"))
    )
    term_counts = (
        join_areas(count_term_hits(located_posts, terms, "lon", "lat"), areas)
        .groupBy("area_id", "term_id")
        .agg(F.sum("hits").alias("occurrences"))
    )
    return (
        build_report_grid(
            areas.select("area_id").join(post_counts, "area_id", "left"),
            terms.select("term_id"),
        )
        .join(term_counts, ["area_id", "term_id"], "left")
        .select("area_id", "term_id", *fill_null_counts("post_count", "occurrences"))
        .withColumn(
            "per_1000_posts", F.try_divide(F.col("occurrences") * 1000, "post_count")
        )
    )


def count_by_local_hour(
    posts: DataFrame, areas: DataFrame, word: str, **options
) -> DataFrame:
    """Count posts and word occurrences per ``weekday`` (Monday is 1) and ``local_hour`` in each area's ``time_zone``."""
    post_hits = with_hits(filter_dated_posts(located(posts)), word, **options).select(
        "lon", "lat", "timestamp", "hits"
    )
    weekday, hour = times.local_weekday_and_hour(F.col("timestamp"), F.col("time_zone"))
    return (
        join_areas(post_hits, areas, "time_zone")
        .groupBy("area_id", weekday.alias("weekday"), hour.alias("local_hour"))
        .agg(*post_and_hit_aggregates())
    )


def count_by_radius(
    posts: DataFrame, areas: DataFrame, word: str, radii_m: Sequence[int], **options
) -> DataFrame:
    """Count posts and occurrences within each given radius of every area's centre, to help choose a search radius.

    Each post is counted once, in its distance ring (``ring_occurrences``). Totals are cumulative sums over the rings.
    """
    radii = sorted(set(radii_m))
    post_hits = with_hits(located(posts), word, **options).select("lon", "lat", "hits")
    ring_radius = F.coalesce(
        *(F.when(F.col("distance_m") <= radius, radius) for radius in radii[:-1]),
        F.lit(radii[-1]),
    )
    ring_counts = (
        join_areas(post_hits, areas.withColumn("radius_m", F.lit(float(radii[-1]))))
        .withColumn(
            "distance_m", sphere.distance_m("centre_lon", "centre_lat", "lon", "lat")
        )
        .groupBy("area_id", ring_radius.alias("radius_m"))
        .agg(*post_and_hit_aggregates())
    )
    cumulative_window = Window.partitionBy("area_id").orderBy("radius_m")
    return (
        areas.select("area_id", F.explode(F.lit(radii)).alias("radius_m"))
        .join(ring_counts, ["area_id", "radius_m"], "left")
        .select("area_id", "radius_m", *fill_null_counts("post_count", "occurrences"))
        .select(
            "area_id",
            "radius_m",
            F.sum("post_count").over(cumulative_window).alias("post_count"),
            F.sum("occurrences").over(cumulative_window).alias("occurrences"),
            F.col("occurrences").alias("ring_occurrences"),
        )
    )


def measure_word_spread(
    posts: DataFrame, areas: DataFrame, word: str, **options
) -> DataFrame:
    """Return a word's first mention time (``first_at``), median mention time (``half_at``) and ``peak_hour`` per area."""
    mentions = filter_mentions(
        filter_dated_posts(located(posts)), word, **options
    ).select("lon", "lat", "timestamp")
    timestamp_counts = materialize(
        join_areas(mentions, areas)
        .groupBy("area_id", "timestamp")
        .agg(F.count("*").alias("mentions"))
    )
    hour = times.epoch_hour(F.col("timestamp"))
    area_stats = (
        timestamp_counts.groupBy("area_id", hour.alias("hour"))
        .agg(F.sum("mentions").alias("in_hour"), F.min("timestamp").alias("first_at"))
        .groupBy("area_id")
        .agg(
            F.sum("in_hour").alias("mentions"),
            F.min("first_at").alias("first_at"),
            times.hour_start(
                F.min_by("hour", F.struct(-F.col("in_hour"), "hour"))
            ).alias("peak_hour"),
            F.max("in_hour").alias("peak_mentions"),
        )
    )
    median_times = exact_quantile(
        timestamp_counts,
        "area_id",
        "timestamp",
        "mentions",
        Fraction(1, 2),
        bucket=hour,
    )
    return area_stats.join(median_times, "area_id").select(
        "area_id",
        "mentions",
        "first_at",
        F.col("timestamp").alias("half_at"),
        "peak_hour",
        "peak_mentions",
    )


def detect_term_bursts(
    posts: DataFrame,
    areas: DataFrame,
    terms: DataFrame,
    *,
    first_day: date,
    last_day: date,
    min_mentions: int = 5,
    factor: float = 3,
) -> DataFrame:
    """Find days when a term's mentions in an area exceed ``factor`` times its daily mean over the previous week."""
    posts_in_range = filter_dated_posts(located(posts)).filter(
        F.col("day").between(first_day - timedelta(days=7), last_day)
    )
    previous_week_window = (
        Window.partitionBy("area_id", "term_id")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-7, -1)
    )
    mentions = F.col("mentions")
    is_burst = (mentions >= min_mentions) & (
        mentions * 7 > F.col("previous_week") * factor
    )
    return (
        join_areas(count_term_hits(posts_in_range, terms, "lon", "lat", "day"), areas)
        .groupBy("area_id", "term_id", "day")
        .agg(F.count("*").alias("mentions"))
        .withColumn(
            "previous_week",
            F.coalesce(F.sum("mentions").over(previous_week_window), F.lit(0)),
        )
        .filter((F.col("day") >= first_day) & is_burst)
        .withColumn("day", times.day_label())
    )
