"""Reports per tracked term (``term_id``, ``term``) over posts that the caller has already filtered."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoterms.functions import sphere, times
from geoterms.operators.counting import fill_null_counts
from geoterms.operators.joins import fits_broadcast, lookup_join
from geoterms.operators.matching import (
    explode_words,
    normalize_terms,
    count_term_hits,
    with_words,
)
from geoterms.operators.ranking import top_n_per_group
from geoterms.operators.selection import filter_dated_posts, located
from geoterms.session import materialize

# Sentinel added to every post to count posts per word in the same pass as co-occurrences. Real words are never empty.
_ALL_POSTS_KEY = ""


def match_preview(posts: DataFrame, terms: DataFrame, *, limit: int = 5) -> DataFrame:
    """Return the posts with the most hits for each term, newest first on ties, for spot-checking totals."""
    hits = count_term_hits(posts, terms, "record_id", "timestamp", "text")
    top_posts = top_n_per_group(
        hits, "term_id", [F.desc("hits"), F.desc("timestamp"), "record_id"], limit
    )
    return top_posts.select("term_id", "rank", "record_id", "hits", "timestamp", "text")


def compute_term_reach(posts: DataFrame, terms: DataFrame) -> DataFrame:
    """Return each term's occurrences, matching rows, distinct posts and authors, double counts and top author's hits.

    ``in_both`` counts rows that contain the term both in their text and as a hashtag. Hits are grouped by author and by
    post id in one partial aggregate to avoid skew from high-volume terms or authors.
    """
    in_text_and_tags = (F.col("text_hits") > 0) & (F.col("tag_hits") > 0)
    grouped_hits = (
        count_term_hits(posts, terms, "user_id", "id")
        .groupingSets(
            [["term_id", "user_id"], ["term_id", "id"]], "term_id", "user_id", "id"
        )
        .agg(
            (F.grouping("id") == 1).alias("by_author"),
            F.sum("hits").alias("occurrences"),
            F.count("*").alias("mentions"),
            F.count_if(in_text_and_tags).alias("in_both"),
        )
    )
    additive_metrics = ("occurrences", "mentions", "in_both")
    totals = grouped_hits.groupBy("term_id").agg(
        *(
            F.sum(F.when(F.col("by_author"), F.col(name))).alias(name)
            for name in additive_metrics
        ),
        F.count("id").alias("distinct_posts"),
        F.count("user_id").alias("authors"),
        F.max(F.when(F.isnotnull("user_id"), F.col("occurrences"))).alias(
            "top_author_hits"
        ),
    )
    count_columns = fill_null_counts(
        "occurrences",
        "mentions",
        "distinct_posts",
        "authors",
        "in_both",
        "top_author_hits",
    )
    return terms.join(totals, "term_id", "left").select("term_id", *count_columns)


def compute_rate_series(
    posts: DataFrame, terms: DataFrame, *, first_day: date, last_day: date
) -> DataFrame:
    """Return a gap-filled daily series per term, with ``week_rate``: hits per 1,000 posts over the trailing 7 days."""
    filtered_posts = filter_dated_posts(posts).filter(
        F.col("day").between(first_day, last_day)
    )
    daily_volume = filtered_posts.groupBy("day").agg(F.count("*").alias("post_count"))
    daily_hits = (
        count_term_hits(filtered_posts, terms, "day")
        .groupBy("term_id", "day")
        .agg(F.sum("hits").alias("occurrences"))
    )
    week_window = Window.partitionBy("term_id").orderBy("day").rowsBetween(-6, 0)
    return (
        terms.select("term_id", times.explode_date_range(first_day, last_day))
        .join(daily_volume, "day", "left")
        .join(daily_hits, ["term_id", "day"], "left")
        .select("term_id", "day", *fill_null_counts("post_count", "occurrences"))
        .withColumn(
            "week_rate",
            F.try_divide(
                F.sum("occurrences").over(week_window) * 1000,
                F.sum("post_count").over(week_window),
            ),
        )
        .withColumn("day", times.day_label())
    )


def compute_daily_centroids(posts: DataFrame, terms: DataFrame) -> DataFrame:
    """Return the spherical centroid of mentions per term and UTC day, and their mean distance from it (``spread_m``)."""
    group_cols = ["term_id", "day"]
    mentions = count_term_hits(
        filter_dated_posts(located(posts)), terms, "day", "lon", "lat"
    )
    weighted_points = materialize(
        mentions.groupBy(*group_cols, "lon", "lat").agg(F.count("*").alias("weight"))
    )
    lon, lat = sphere.spherical_centroid("lon", "lat", "weight")
    centroids = weighted_points.groupBy(*group_cols).agg(
        lon.alias("centre_lon"), lat.alias("centre_lat")
    )
    total_distance = F.sum(
        sphere.distance_m("centre_lon", "centre_lat", "lon", "lat") * F.col("weight")
    )
    return (
        lookup_join(weighted_points, centroids, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum("weight").alias("mentions"),
            F.min("centre_lon").alias("lon"),
            F.min("centre_lat").alias("lat"),
            F.round(total_distance / F.sum("weight")).cast("long").alias("spread_m"),
        )
        .withColumn("day", times.day_label())
    )


def top_cooccurring_words(
    posts: DataFrame, terms: DataFrame, *, min_cooccurrences: int = 3, limit: int = 10
) -> DataFrame:
    """Return each term's top co-occurring words, ranked by Jaccard similarity.

    ``overlap`` is the number of posts containing both words divided by the number containing either. Only tracked
    terms are paired with a post's other words, and only their counts are shuffled.
    """
    tracked_terms = (
        normalize_terms(terms)
        .withColumnRenamed("word", "anchor")
        .filter(F.col("anchor") != _ALL_POSTS_KEY)
    )
    anchors = tracked_terms.select("anchor").union(
        terms.sparkSession.range(1, numPartitions=1).select(F.lit(_ALL_POSTS_KEY))
    )
    post_anchors = (
        with_words(posts)
        .select(F.array_distinct("words").alias("words"))
        .withColumn("anchor", F.explode(F.array_append("words", _ALL_POSTS_KEY)))
    )
    pair_count = F.col("together")
    cooccurrences = materialize(
        explode_words(
            lookup_join(post_anchors, anchors, "anchor", "left_semi"), "anchor"
        )
        .groupBy("anchor", "word")
        .agg(F.count("*").alias("together"))
        .filter(pair_count >= min_cooccurrences)
    )
    word_post_counts = cooccurrences.filter(F.col("anchor") == _ALL_POSTS_KEY).select(
        "word", pair_count.alias("word_posts")
    )
    term_post_counts = tracked_terms.join(
        word_post_counts.toDF("anchor", "term_posts"), "anchor"
    )
    pairs = cooccurrences.filter(F.col("anchor") != F.col("word"))
    scored_pairs = (
        lookup_join(
            pairs, term_post_counts, "anchor", small=fits_broadcast(terms, copies=2)
        )
        .join(word_post_counts, "word")
        .withColumn(
            "overlap",
            pair_count / (F.col("term_posts") + F.col("word_posts") - pair_count),
        )
    )
    top_words = top_n_per_group(
        scored_pairs, "term_id", [F.desc("overlap"), "word"], limit
    )
    return top_words.select("term_id", "rank", "word", "together", "overlap")
