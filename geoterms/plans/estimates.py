"""Estimates from sketches, samples and stored summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geoterms.jobs.summaries import write_summary
from geoterms.operators import sketches
from geoterms.operators.selection import in_region
from geoterms.plans.settings import ALL_TIME, HOME, TOWN
from geoterms.session import scratch_path
from geoterms.sources.dataset import load


def approx_area_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct authors per area, by day and overall, from stored daily sketches."""
    daily_sketches = sketches.author_sketches(
        load(spark, data_dir, "posts"), load(spark, data_dir, "watch_areas")
    )
    return sketches.estimate_authors(
        write_summary(
            daily_sketches, scratch_path(spark, "author-sketches"), ["area_id", "day"]
        )
    )


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which words account for at least 0.5% of each day's word occurrences."""
    return sketches.estimate_frequent_words(load(spark, data_dir, "posts"))


def approx_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each watched term's daily count from stored sketches built independently of the term list."""
    daily_sketches = sketches.word_sketches(load(spark, data_dir, "posts"))
    stored_sketches = write_summary(
        daily_sketches, scratch_path(spark, "word-sketches"), ["day", "counter"]
    )
    return sketches.estimate_term_counts(
        stored_sketches, load(spark, data_dir, "watch_terms")
    )


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 25th, 50th and 90th percentile distances of each term's mentions from the town centre."""
    posts = load(spark, data_dir, "posts")
    return sketches.estimate_distance_quantiles(
        posts, load(spark, data_dir, "watch_terms"), **HOME
    )


def approx_region_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate post counts for each saved search's region and interval from a stored summary by location and hour."""
    summary = sketches.place_time_summary(load(spark, data_dir, "posts"))
    stored_summary = write_summary(
        summary, scratch_path(spark, "place-time-summary"), ["zoom", "hour", "x", "y"]
    )
    return sketches.estimate_region_counts(
        stored_summary, load(spark, data_dir, "searches")
    )


def sampled_term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each watched term's total count in town from a 10% random sample of posts."""
    posts = in_region(load(spark, data_dir, "posts"), **TOWN, **ALL_TIME)
    return sketches.estimate_term_frequency_from_sample(
        posts, load(spark, data_dir, "watch_terms")
    )
