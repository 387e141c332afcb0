"""Approximate queries with documented error bounds, using summaries whose size does not grow with the post count.

Summaries worth persisting have one function to build them and another to query them without rereading the posts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoterms.functions import grid, sphere, times
from geoterms.operators.circles import join_areas, join_circles
from geoterms.operators.counting import sums, fill_null_counts
from geoterms.operators.joins import lookup_join, build_report_grid
from geoterms.operators.matching import (
    explode_words,
    normalize_terms,
    count_term_hits,
    with_words,
)
from geoterms.operators.searches import REGION_COLUMNS, filter_valid_searches
from geoterms.operators.selection import validate_circle, filter_dated_posts, located

# 2**14 HyperLogLog registers: at most 16 KB per sketch, and a standard error of 0.8%.
AUTHOR_SKETCH_BITS = 14

# Count-min overestimates by more than 0.1% of a day's words with probability below (1000 / width) ** depth: 0.02%.
COUNT_MIN_DEPTH = 3
COUNT_MIN_WIDTH = 16_384

# Summary cell sizes of about 150 m, 1.2 km, 10 km and 80 km, and the error they may introduce at a circle's boundary.
SUMMARY_ZOOMS = (18, 15, 12, 9)
BOUNDARY_TOLERANCE_M = 200.0
BOUNDARY_TOLERANCE_RATIO = 0.02


def author_sketches(posts: DataFrame, areas: DataFrame) -> DataFrame:
    """Build a mergeable HLL ``sketch`` of authors per area and day, with the ``post_count`` of posts with an author."""
    authored_posts = (
        filter_dated_posts(located(posts))
        .filter(F.isnotnull("user_id"))
        .select("lon", "lat", "day", "user_id")
    )
    return (
        join_areas(authored_posts, areas)
        .groupBy("area_id", "day")
        .agg(
            F.count("*").alias("post_count"),
            F.hll_sketch_agg("user_id", AUTHOR_SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_authors(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ``authors`` from :func:`author_sketches` per area and ``period`` (each day, plus ``all``)."""
    return (
        sketches.withColumn(
            "period", F.explode(F.array(F.col("day").cast("string"), F.lit("all")))
        )
        .groupBy("area_id", "period")
        .agg(
            *sums("post_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("authors"),
        )
    )


def _explode_daily_words(posts: DataFrame) -> DataFrame:
    return explode_words(with_words(filter_dated_posts(posts)), "day")


def _explode_count_min_counters() -> Column:
    """Return a generator expression for the word's ``counter`` index in each row of a count-min sketch."""
    sketch_rows = range(COUNT_MIN_DEPTH)
    indices = (
        F.pmod(F.xxhash64(F.lit(row), "word"), F.lit(COUNT_MIN_WIDTH))
        + row * COUNT_MIN_WIDTH
        for row in sketch_rows
    )
    return F.explode(F.array(*indices)).alias("counter")


def word_sketches(posts: DataFrame) -> DataFrame:
    """Build a count-min sketch of each UTC day's words, stored as non-zero counters: ``day``, ``counter``, ``total``."""
    counter_increments = _explode_daily_words(posts).select(
        "day", _explode_count_min_counters()
    )
    return counter_increments.groupBy("day", "counter").agg(F.count("*").alias("total"))


def estimate_term_counts(sketches: DataFrame, terms: DataFrame) -> DataFrame:
    """Estimate ``occurrences`` per term and day from :func:`word_sketches`, with ``day_total``. Never underestimates."""
    day_totals = (
        sketches.filter(F.col("counter") < COUNT_MIN_WIDTH)
        .groupBy("day")
        .agg(F.sum("total").alias("day_total"))
    )
    # Zero counters are not stored, so the minimum is zero if any of the word's counters is missing.
    min_count = F.when(F.count("*") == COUNT_MIN_DEPTH, F.min("total"))
    estimates = (
        lookup_join(
            sketches,
            normalize_terms(terms).select("term_id", _explode_count_min_counters()),
            "counter",
        )
        .groupBy("term_id", "day")
        .agg(min_count.alias("occurrences"))
    )
    return (
        build_report_grid(day_totals, terms.select("term_id"))
        .join(estimates, ["term_id", "day"], "left")
        .select(
            "term_id", times.day_label(), *fill_null_counts("occurrences"), "day_total"
        )
    )


def estimate_frequent_words(
    posts: DataFrame, *, min_share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find each UTC day's frequent words in bounded memory using Spark's frequent-items sketch.

    All words with at least ``min_share`` of the exact ``day_total`` are returned, and none below ``min_share - error``.
    The error in ``occurrences`` is at most ``error * day_total``.
    """
    if not 0 < error < min_share:
        raise ValueError("error must lie between 0 and min_share")
    # A sketch with m slots has an error of at most 3.5 / m of the total; Spark allocates a third more slots than items.
    max_items_tracked = math.ceil(0.75 * 3.5 / (error / 2))
    k = min(max_items_tracked, math.ceil(1 / (min_share - error)))
    top_k = F.call_function(
        "approx_top_k", F.col("word"), F.lit(k), F.lit(max_items_tracked)
    )
    return (
        _explode_daily_words(posts)
        .groupBy("day")
        .agg(F.count("*").alias("day_total"), top_k.alias("top"))
        .select("day", "day_total", F.inline("top").alias("word", "occurrences"))
        .filter(F.col("occurrences") >= F.col("day_total") * (min_share - error / 2))
        .select(times.day_label(), "word", "occurrences", "day_total")
    )


def estimate_distance_quantiles(
    posts: DataFrame,
    terms: DataFrame,
    *,
    lon: float,
    lat: float,
    percents: Sequence[int] = (25, 50, 90),
) -> DataFrame:
    """Estimate percentiles of the distance from a point to each term's mentions, with a rank error of at most 0.1%."""
    lon, lat, _ = validate_circle(lon, lat, 0)
    posts_with_distance = located(posts).withColumn(
        "distance_m", sphere.distance_m(lon, lat, "lon", "lat")
    )
    quantiles = F.percentile_approx(
        "distance_m", [percent / 100 for percent in percents], accuracy=1_000
    )
    radii = (quantiles[i].alias(f"p{percent}_m") for i, percent in enumerate(percents))
    return (
        count_term_hits(posts_with_distance, terms, "distance_m")
        .groupBy("term_id")
        .agg(F.count("*").alias("mentions"), *radii)
    )


def estimate_term_frequency_from_sample(
    posts: DataFrame, terms: DataFrame, *, downsample_factor: int = 10, seed: int = 0
) -> DataFrame:
    """Estimate each term's ``occurrences`` from a single random sample of ``1 / downsample_factor`` of the posts.

    Sampling uses a hash of ``record_id``, so reruns and retried tasks select the same rows regardless of partitioning.
    """
    sampled_posts = posts.filter(
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "record_id"), 2)
        < (1 << 62) // downsample_factor
    )
    totals = (
        count_term_hits(sampled_posts, terms)
        .groupBy("term_id")
        .agg((F.sum("hits") * downsample_factor).alias("occurrences"))
    )
    return terms.join(totals, "term_id", "left").select(
        "term_id", *fill_null_counts("occurrences")
    )


def place_time_summary(posts: DataFrame) -> DataFrame:
    """Return the ``post_count`` per UTC ``hour`` and grid cell (``zoom``, ``x``, ``y``) at each summary zoom level."""
    max_zoom, zoom = SUMMARY_ZOOMS[0], F.col("zoom")
    cell_columns = (
        F.call_function("shiftright", F.col(axis), max_zoom - zoom).alias(axis)
        for axis in ("x", "y")
    )
    return (
        filter_dated_posts(located(posts))
        .groupBy(
            times.epoch_hour(F.col("timestamp")).alias("hour"),
            grid.cell_x(F.col("lon"), max_zoom).alias("x"),
            grid.cell_y(F.col("lat"), max_zoom).alias("y"),
        )
        .agg(F.count("*").alias("post_count"))
        .withColumn("zoom", F.explode(F.lit(list(SUMMARY_ZOOMS))))
        .groupBy("zoom", "hour", *cell_columns)
        .agg(*sums("post_count"))
    )


def estimate_region_counts(summary: DataFrame, searches: DataFrame) -> DataFrame:
    """Estimate the ``post_count`` of each search with a valid region, using only a :func:`place_time_summary`.

    A cell is counted if its centre is in the circle and the midpoint of its hour is in the interval. Each search uses
    the coarsest zoom whose boundary error is at most 200 m plus 2% of the radius. Interval bounds are accurate to half
    an hour.
    """
    tolerance_m = F.col("radius_m") * BOUNDARY_TOLERANCE_RATIO + BOUNDARY_TOLERANCE_M
    coarsest_zoom = F.coalesce(
        *(
            F.when(tolerance_m >= grid.max_cell_radius_m(zoom), zoom)
            for zoom in sorted(SUMMARY_ZOOMS)
        )
    )
    valid_searches = filter_valid_searches(searches).select(
        *REGION_COLUMNS, coarsest_zoom.alias("wanted_zoom")
    )
    lon, lat = grid.cell_centre(F.col("zoom"), F.col("x"), F.col("y"))
    midpoint_s = F.col("hour") * times.HOUR_S + times.HOUR_S // 2
    join_condition = (F.col("zoom") == F.col("wanted_zoom")) & midpoint_s.between(
        F.col("start_s"), F.col("end_s")
    )
    cells = summary.withColumns({"lon": lon, "lat": lat})
    counts = (
        join_circles(cells, valid_searches, also=join_condition)
        .groupBy("search_id")
        .agg(*sums("post_count"))
    )
    return valid_searches.join(counts, "search_id", "left").select(
        "search_id", *fill_null_counts("post_count")
    )
