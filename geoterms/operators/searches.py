"""Evaluate a table of saved searches in a single pass over the posts.

A search has a ``search_id``, a ``word``, a circle (``lon``, ``lat``, ``radius_m``), an interval (``start_s``,
``end_s``) and the options ``match_type``, ``regex`` and ``include_hashtags``, where null means the default. An invalid
search returns no hits and does not affect the others.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoterms.functions import patterns, points, text, times
from geoterms.operators.circles import CircleIndex, ColumnResolver
from geoterms.operators.counting import post_and_hit_aggregates, sums, fill_null_counts
from geoterms.operators.matching import (
    EXACT,
    REGEX,
    SUBSTRING,
    pattern_hit_counts,
    final_hit_columns,
    with_tokens,
    word_hit_counts,
)
from geoterms.operators.selection import located, within_interval

REGION_COLUMNS = ("search_id", "lon", "lat", "radius_m", "start_s", "end_s")


@cache
def region_status() -> Column:
    """Return the first validation error for a search's circle or interval, or ``ok`` if there is none."""
    return (
        F.when(~points.in_range(F.col("lon"), F.col("lat")), "bad_centre")
        .when((F.col("radius_m") < 0) | F.isnan("radius_m"), "bad_radius")
        .when(F.col("start_s") > F.col("end_s"), "empty_interval")
        .otherwise("ok")
    )


def filter_valid_searches(searches: DataFrame) -> DataFrame:
    """Return the searches with a valid circle and a non-empty interval."""
    return searches.filter(region_status() == "ok")


def _validation_problems() -> Column:
    has_invalid_pattern = F.col("regex") & ~text.is_valid_pattern(
        text.normalize_search_pattern(F.col("word"))
    )
    return F.array_compact(
        F.array(
            F.nullif(region_status(), F.lit("ok")),
            F.when(has_invalid_pattern, "bad_pattern"),
        )
    )


def search_problems(searches: DataFrame) -> DataFrame:
    """Return ``search_id`` and ``problem`` per validation error: a non-ok :func:`region_status` or ``bad_pattern``."""
    problems = searches.select("search_id", _validation_problems().alias("problems"))
    return problems.select("search_id", F.explode("problems").alias("problem"))


def find_matching_problems(hits: DataFrame) -> DataFrame:
    """Return ``search_id`` and ``problem`` for searches whose pattern failed on at least one post.

    ``hits`` is the output of :func:`find_search_hits` or :func:`aggregate_search_hits`.
    """
    failures = hits.filter(F.col("least_count") < 0)
    return failures.select(
        "search_id", patterns.failure_reason(F.col("least_count")).alias("problem")
    ).distinct()


@cache
def _in_search_interval(of_post: ColumnResolver) -> Column:
    return times.within_interval(of_post("timestamp"), F.col("start_s"), F.col("end_s"))


def _filter_to_search_period(posts: DataFrame, searches: DataFrame) -> DataFrame:
    """Return the posts with a valid location between the earliest search start and the latest search end."""
    start, end = searches.agg(
        F.zeroifnull(F.min("start_s")), F.zeroifnull(F.max("end_s"))
    ).first()
    return within_interval(located(posts), start=start, end=end)


def _prepare_searches(searches: DataFrame) -> DataFrame:
    """Return the searches with a valid region, adding match ``mode`` and ``needle`` (null for an invalid pattern)."""
    word = F.col("word")
    is_regex = F.col("regex")
    needle = F.col("needle")
    options = {
        "mode": F.when(is_regex, REGEX)
        .when(F.col("match_type") == SUBSTRING, SUBSTRING)
        .otherwise(EXACT),
        "needle": F.when(is_regex, text.normalize_search_pattern(word)).otherwise(
            text.normalize_text(word)
        ),
        "include_hashtags": F.coalesce("include_hashtags", F.lit(True)),
    }
    valid_searches = (
        filter_valid_searches(searches)
        .withColumns(options)
        .select(*REGION_COLUMNS, *options)
    )
    return valid_searches.withColumn(
        "needle",
        F.when((F.col("mode") != REGEX) | text.is_valid_pattern(needle), needle),
    )


def find_search_hits(
    posts: DataFrame, searches: DataFrame, *keep_cols: str
) -> DataFrame:
    """Return ``search_id``, ``keep_cols``, ``hits`` and ``least_count`` for each search and each post in its region.

    The scan skips days and locations that no search covers. Only selected posts are normalised and tokenised, once
    each, regardless of how many searches select them. ``posts`` may be a streaming DataFrame. ``least_count`` is the
    minimum of the text and hashtag counts and is negative if a pattern failed. Encoding failures as numbers allows
    them to be aggregated without a sort.
    """
    index = CircleIndex(_prepare_searches(searches))
    tokenized_posts = with_tokens(
        index.narrow(_filter_to_search_period(posts, index.cover), _in_search_interval)
    )
    words = F.struct("normalized_text", "tokens", "tags").alias("words")
    searchable_text = F.concat_ws(" ", "normalized_text", "tags").alias("everything")
    pairs = index.pair(
        tokenized_posts.select(
            *dict.fromkeys((*keep_cols, "lon", "lat", "timestamp")),
            words,
            searchable_text,
        ),
        _in_search_interval,
    )
    # Most posts do not contain the search word, so null out their words struct to keep the join output small.
    may_match = (F.col("mode") == REGEX) | F.col("everything").contains(F.col("needle"))
    passthrough_cols = "search_id", *keep_cols, "mode", "needle", "include_hashtags"
    pairs = pairs.select(
        *passthrough_cols, F.when(may_match, F.col("words")).alias("words")
    ).select("*", "words.*")

    mode, needle = F.col("mode"), F.col("needle")
    regex_counts = pattern_hit_counts(
        needle, patterns.make_bounded_match_counter(posts.sparkSession)
    )
    text_hits, tag_hits = (
        F.when(F.isnull("words"), 0)
        .when(mode == EXACT, exact)
        .when(mode == SUBSTRING, substring)
        .otherwise(regex)
        for exact, substring, regex in zip(
            *(word_hit_counts(match_type, needle) for match_type in (EXACT, SUBSTRING)),
            regex_counts,
        )
    )
    tag_hits = F.when(F.col("include_hashtags"), tag_hits).otherwise(0)
    hit_counts = pairs.withColumns({"text_hits": text_hits, "tag_hits": tag_hits})
    least_count = F.least("text_hits", "tag_hits").alias("least_count")
    return hit_counts.select(
        "search_id", *keep_cols, final_hit_columns()["hits"].alias("hits"), least_count
    )


def aggregate_search_hits(posts: DataFrame, searches: DataFrame) -> DataFrame:
    """Return ``post_count``, ``occurrences``, ``matching_posts`` and ``least_count`` per search and ``day``.

    Days on which a search selects no posts are omitted.
    """
    matching_posts = F.count_if(F.col("hits") > 0)
    hits_by_day = find_search_hits(posts, searches, "day").groupBy("search_id", "day")
    return hits_by_day.agg(
        *post_and_hit_aggregates(),
        matching_posts.alias("matching_posts"),
        F.min("least_count").alias("least_count"),
    )


def totals_from_daily_counts(daily_counts: DataFrame, searches: DataFrame) -> DataFrame:
    """Return total ``occurrences`` and ``matching_posts`` per search. Both are 0 for a search with no hits."""
    totals = daily_counts.groupBy("search_id").agg(
        *sums("occurrences", "matching_posts")
    )
    return searches.join(totals, "search_id", "left").select(
        "search_id", *fill_null_counts("occurrences", "matching_posts")
    )


def series_from_daily_counts(daily_counts: DataFrame) -> DataFrame:
    """Return ``occurrences`` (possibly 0) for each search and UTC day on which it selects at least one post."""
    return daily_counts.select("search_id", times.day_label(), "occurrences")


def compute_search_totals(posts: DataFrame, searches: DataFrame) -> DataFrame:
    return totals_from_daily_counts(aggregate_search_hits(posts, searches), searches)


def compute_search_series(posts: DataFrame, searches: DataFrame) -> DataFrame:
    return series_from_daily_counts(aggregate_search_hits(posts, searches))


def count_search_region_posts(posts: DataFrame, searches: DataFrame) -> DataFrame:
    """Return each search's :func:`region_status` and the ``post_count`` in its circle and interval, ignoring text."""
    valid_searches = filter_valid_searches(searches).select(*REGION_COLUMNS)
    index = CircleIndex(valid_searches)
    nearby_posts = index.nearby(_filter_to_search_period(posts, valid_searches)).select(
        "lon", "lat", "timestamp"
    )
    counts = (
        index.pair(nearby_posts, _in_search_interval)
        .groupBy("search_id")
        .agg(F.count("*").alias("post_count"))
    )
    searches_with_counts = searches.join(counts, "search_id", "left")
    return searches_with_counts.select(
        "search_id", region_status().alias("status"), *fill_null_counts("post_count")
    )


def explain_empty_searches(posts: DataFrame, searches: DataFrame) -> DataFrame:
    """Return the ``reason`` and the region's ``post_count`` for each search with no hits.

    In order of precedence, the reason is the first validation error from :func:`search_problems`, a pattern matching
    failure, ``no_posts`` or ``no_hits``.
    """
    failure = patterns.failure_reason(F.min("least_count")).alias("failure")
    hit_totals = (
        find_search_hits(posts, searches)
        .groupBy("search_id")
        .agg(*post_and_hit_aggregates(), failure)
    )
    validation_results = searches.select(
        "search_id", F.get(_validation_problems(), 0).alias("fault")
    )
    reason = F.coalesce(
        "fault",
        "failure",
        F.when(F.isnull("post_count"), "no_posts").otherwise("no_hits"),
    )
    empty_searches = validation_results.join(hit_totals, "search_id", "left").filter(
        F.zeroifnull("occurrences") == 0
    )
    return empty_searches.select(
        "search_id", reason.alias("reason"), *fill_null_counts("post_count")
    )
