"""Post counts and word frequencies within a radius and time range.

``lon`` and ``lat`` are in degrees, ``radius_m`` is in metres, and ``start`` and ``end`` are inclusive epoch seconds.
See :func:`geoterms.operators.matching.with_hits` for the match options. Only partial aggregates are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoterms.functions import times
from geoterms.operators.matching import EXACT, with_hits
from geoterms.operators.selection import filter_dated_posts, in_region, located


def post_and_hit_aggregates() -> tuple[Column, Column]:
    """Return the ``post_count`` and ``occurrences`` aggregates. The input must have a ``hits`` column."""
    return F.count("*").alias("post_count"), F.sum("hits").alias("occurrences")


def sums(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in names]


def fill_null_counts(*names: str) -> list[Column]:
    """Replace nulls with 0 in count columns after an outer join."""
    return [F.coalesce(name, F.lit(0)).alias(name) for name in names]


def degree_cell(cells_per_degree: int) -> tuple[Column, Column]:
    """Map ``lon`` and ``lat`` to ``cell_x`` and ``cell_y`` on the decimal-degree grid used by reports."""
    return (
        F.floor(F.col("lon") * cells_per_degree).cast("int").alias("cell_x"),
        F.floor(F.col("lat") * cells_per_degree).cast("int").alias("cell_y"),
    )


def region_count(
    posts: DataFrame, *, lon: float, lat: float, radius_m: float, start: int, end: int
) -> DataFrame:
    """Return a single row with the ``post_count`` within a radius and time range."""
    region_posts = in_region(
        posts, lon=lon, lat=lat, radius_m=radius_m, start=start, end=end
    )
    return region_posts.agg(F.count("*").alias("post_count"))


def word_frequency(
    posts: DataFrame,
    word: str,
    *,
    lon: float,
    lat: float,
    radius_m: float,
    start: int,
    end: int,
    match_type: str = EXACT,
    regex: bool = False,
    include_hashtags: bool = True,
) -> DataFrame:
    """Count a word's occurrences within a radius and time range.

    Returns a single row with the total, ``occurrences``, and the text-only count, ``without_hashtags``. A word that
    appears in both a post's text and its hashtag list is counted twice.
    """
    region_posts = in_region(
        posts, lon=lon, lat=lat, radius_m=radius_m, start=start, end=end
    )
    return with_hits(
        region_posts,
        word,
        match_type=match_type,
        regex=regex,
        include_hashtags=include_hashtags,
    ).agg(
        F.coalesce(F.sum("hits"), F.lit(0)).alias("occurrences"),
        F.coalesce(F.sum("text_hits"), F.lit(0)).alias("without_hashtags"),
    )


def word_frequency_by_day(
    posts: DataFrame,
    word: str,
    *,
    lon: float,
    lat: float,
    radius_m: float,
    start: int,
    end: int,
    match_type: str = EXACT,
    regex: bool = False,
    include_hashtags: bool = True,
) -> DataFrame:
    """Compute :func:`word_frequency` per UTC ``day``, in ascending date order.

    Days with posts but no hits have a count of 0. Days without posts are omitted.
    """
    region_posts = in_region(
        posts, lon=lon, lat=lat, radius_m=radius_m, start=start, end=end
    )
    totals = compute_daily_totals(
        region_posts,
        word,
        match_type=match_type,
        regex=regex,
        include_hashtags=include_hashtags,
    )
    return totals.select("day", "occurrences").orderBy("day")


def compute_daily_totals(posts: DataFrame, word: str, **options) -> DataFrame:
    """Compute ``post_count`` and word ``occurrences`` per UTC ``day`` for pre-filtered batch or streaming posts."""
    totals = (
        with_hits(filter_dated_posts(posts), word, **options)
        .groupBy("day")
        .agg(*post_and_hit_aggregates())
    )
    return totals.withColumn("day", times.day_label())


def compute_totals_by_period(posts: DataFrame, word: str, **options) -> DataFrame:
    """Count posts and occurrences per UTC hour, with rollups by week (starting Monday) and month."""
    hourly = (
        with_hits(filter_dated_posts(posts), word, **options)
        .groupBy("day", times.epoch_hour(F.col("timestamp")).alias("hour"))
        .agg(*post_and_hit_aggregates())
    )
    period_starts = {
        "hour": times.hour_start(F.col("hour")),
        "week": times.day_start(F.trunc("day", "week")),
        "month": times.day_start(F.trunc("day", "month")),
    }
    periods = (
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    )
    return (
        hourly.select("*", F.inline(F.array(*periods)))
        .groupBy("grain", "period_start")
        .agg(*sums("post_count", "occurrences"))
    )


def build_heatmap(
    posts: DataFrame, word: str, *, levels: Sequence[int] = (1, 10, 100), **options
) -> DataFrame:
    """Count posts and occurrences per non-empty grid cell at each resolution in ``levels`` (cells per degree)."""
    cells = (
        F.struct(F.lit(level).alias("cells_per_degree"), *degree_cell(level))
        for level in levels
    )
    return (
        with_hits(located(posts), word, **options)
        .select("hits", F.inline(F.array(*cells)))
        .groupBy("cells_per_degree", "cell_x", "cell_y")
        .agg(*post_and_hit_aggregates())
    )
