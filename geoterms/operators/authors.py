"""Author activity over time. Posts are sorted within hourly partitions to avoid skew from high-volume accounts."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoterms.functions import times
from geoterms.operators.circles import CircleIndex
from geoterms.operators.corrections import deduplicate_posts
from geoterms.operators.ranking import exact_quantile
from geoterms.operators.selection import filter_dated_posts, located
from geoterms.session import materialize


def _filter_authored_posts(posts: DataFrame) -> DataFrame:
    return filter_dated_posts(located(posts)).filter(F.isnotnull("user_id"))


def _with_previous_value(
    df: DataFrame, value_col: str, *tie_breakers: str
) -> DataFrame:
    """Add ``previous``: the non-null column ``value_col``, lagged per author in time order. Reads ``df`` twice."""
    order_cols = ["timestamp", *tie_breakers]
    hourly = df.withColumn("hour", times.epoch_hour(F.col("timestamp")))
    last_per_hour = hourly.groupBy("user_id", "hour").agg(
        F.max_by(value_col, F.struct(*order_cols)).alias("carried")
    )
    carried_forward = last_per_hour.withColumn(
        "carried", F.lag("carried").over(Window.partitionBy("user_id").orderBy("hour"))
    )
    previous_in_hour = F.lag(value_col).over(
        Window.partitionBy("user_id", "hour").orderBy(*order_cols)
    )
    joined = hourly.join(carried_forward, ["user_id", "hour"])
    return joined.withColumn("previous", F.coalesce(previous_in_hour, "carried")).drop(
        "hour", "carried"
    )


def build_author_profiles(
    posts: DataFrame, *, min_hours: int = 20, min_spot_share: float = 0.9
) -> DataFrame:
    """Compute per-author statistics from the first-loaded copy of each post with a timestamp and a valid location.

    ``active_hours`` counts the UTC hours of the day in which they post, ``spot_share`` is the share of posts from their
    most frequent point, and ``median_gap_s`` is the exact median time between consecutive posts. ``automated`` flags
    accounts that post around the clock from one point, since they can dominate that location's word counts.
    """
    authored_posts = _filter_authored_posts(posts).select(
        "id", "record_id", "loaded_at", "user_id", "timestamp", "lon", "lat"
    )
    unique_posts = materialize(
        deduplicate_posts(authored_posts).select("user_id", "timestamp", "lon", "lat")
    )
    hour_bit = F.call_function(
        "shiftleft",
        F.lit(1),
        F.pmod(times.epoch_hour(F.col("timestamp")), 24).cast("int"),
    )
    location_stats = unique_posts.groupBy("user_id", "lon", "lat").agg(
        F.count("*").alias("posts"), F.bit_or(hour_bit).alias("hours")
    )
    author_stats = location_stats.groupBy("user_id").agg(
        F.sum("posts").alias("post_count"),
        F.bit_count(F.bit_or("hours")).alias("active_hours"),
        (F.max("posts") / F.sum("posts")).alias("spot_share"),
    )
    is_automated = (F.col("active_hours") >= min_hours) & (
        F.col("spot_share") >= min_spot_share
    )
    return author_stats.join(
        _compute_median_gaps(unique_posts), "user_id", "left"
    ).withColumn("automated", is_automated)


def _compute_median_gaps(posts: DataFrame) -> DataFrame:
    timestamp_counts = _with_previous_value(
        posts.groupBy("user_id", "timestamp").count(), "timestamp"
    )
    gap_since_previous = F.struct(
        (F.unix_micros("timestamp") - F.unix_micros("previous")).alias("gap"),
        F.lit(1).alias("n"),
    )
    zero_gaps = F.struct(F.lit(0).alias("gap"), (F.col("count") - 1).alias("n"))
    gaps = timestamp_counts.select(
        "user_id", F.inline(F.array(gap_since_previous, zero_gaps))
    )
    gaps = materialize(gaps.filter(F.isnotnull("gap") & (F.col("n") > 0)))
    # Derive the upper median from the lower median of the negated gaps.
    signed_gaps = gaps.withColumn("sign", F.explode(F.lit([1, -1])))
    signed_gaps = signed_gaps.select(
        F.struct("user_id", "sign").alias("side"),
        (F.col("gap") * F.col("sign")).alias("gap"),
        "n",
    )
    bucket = F.floor(F.signum("gap") * F.log1p(F.abs("gap")) * 1_000)
    medians = exact_quantile(signed_gaps, "side", "gap", "n", Fraction(1, 2), bucket)
    return medians.groupBy("side.user_id").agg(
        (F.avg(F.abs("gap")) / times.MICROS_PER_SECOND).alias("median_gap_s")
    )


def count_moves_between_towns(posts: DataFrame, towns: DataFrame) -> DataFrame:
    """Count ``moves`` and distinct ``authors`` per UTC ``day`` of arrival, origin town and destination town.

    A post is assigned to the containing town with the lowest ``area_id``. A move is two consecutive posts by an author
    in different towns, regardless of the time between them. Posts outside every town are ignored.
    """
    index = CircleIndex(towns.select("area_id", "lon", "lat", "radius_m"))
    nearby_posts = index.nearby(_filter_authored_posts(posts)).select(
        "user_id", "timestamp", "record_id", "day", "lon", "lat"
    )
    visits = materialize(
        index.with_least(nearby_posts, "area_id")
        .filter(F.isnotnull("area_id"))
        .drop("lon", "lat")
    )
    return (
        _with_previous_value(visits, "area_id", "record_id")
        .filter(F.col("previous") != F.col("area_id"))
        .groupBy(
            times.day_label(),
            F.col("previous").alias("from_area_id"),
            F.col("area_id").alias("to_area_id"),
        )
        .agg(F.count("*").alias("moves"), F.count_distinct("user_id").alias("authors"))
    )
