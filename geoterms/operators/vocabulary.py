"""Reports over the full vocabulary, with no term list required. Ties are broken by word, in code point order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoterms.functions import points, times
from geoterms.operators.circles import CircleIndex, join_circles
from geoterms.operators.counting import degree_cell
from geoterms.operators.joins import lookup_join
from geoterms.operators.matching import count_words, explode_words, with_words
from geoterms.operators.ranking import top_n_per_group
from geoterms.operators.selection import filter_dated_posts, located
from geoterms.session import materialize


def _count_word_occurrences(tokenized_posts: DataFrame, *group_cols: str) -> DataFrame:
    return (
        explode_words(tokenized_posts, *group_cols)
        .groupBy(*group_cols, "word")
        .agg(F.count("*").alias("occurrences"))
    )


def daily_word_counts(posts: DataFrame) -> DataFrame:
    """Count ``occurrences`` per ``word`` and UTC ``day`` (a date)."""
    return _count_word_occurrences(with_words(filter_dated_posts(posts)), "day")


def word_index(posts: DataFrame, *, cells_per_degree: int = 10) -> DataFrame:
    """Return ``text_hits``, ``tag_hits`` and ``post_count`` per word, ``day`` (a date) and grid cell."""
    tokenized_posts = with_words(filter_dated_posts(located(posts))).select(
        "day", *degree_cell(cells_per_degree), "tokens", "words"
    )
    return count_words(tokenized_posts, "day", "cell_x", "cell_y").select(
        "word",
        "day",
        "cell_x",
        "cell_y",
        "text_hits",
        "tag_hits",
        F.col("mentions").alias("post_count"),
    )


def top_words_by_area(
    posts: DataFrame, areas: DataFrame, *, limit: int = 50
) -> DataFrame:
    """Return each area's most frequent words, with their ``occurrences`` and post counts (``mentions``)."""
    index = CircleIndex(areas.select("area_id", "lon", "lat", "radius_m"))
    tokenized_posts = with_words(index.narrow(located(posts))).select(
        "lon", "lat", "tokens", "words"
    )
    counts = count_words(index.pair(tokenized_posts), "area_id")
    top_words = top_n_per_group(
        counts, "area_id", [F.desc("occurrences"), "word"], limit
    )
    return top_words.select("area_id", "rank", "word", "occurrences", "mentions")


def distinctive_words_by_area(
    posts: DataFrame, areas: DataFrame, *, limit: int = 10
) -> DataFrame:
    """Return each area's most distinctive words, ranked by pointwise KL divergence.

    The score is ``p * ln(p / q)``, where p is the word's relative frequency in the area and q is its relative frequency
    across all posts.
    """
    # An infinite-radius circle gives the global counts in the same pass. Only it matches posts with no valid location.
    global_circle = posts.sparkSession.sql(
        "SELECT 0D AS lon, 0D AS lat, double('inf') AS radius_m"
    )
    circles = areas.select("area_id", "lon", "lat", "radius_m").unionByName(
        global_circle, allowMissingColumns=True
    )
    lon, lat = points.lon_lat("location")
    is_valid = points.is_valid("location")
    location_columns = {
        "valid": is_valid,
        "lon": F.when(is_valid, lon).otherwise(0.0),
        "lat": F.when(is_valid, lat).otherwise(0.0),
    }
    tokenized_posts = with_words(posts.withColumns(location_columns)).select(
        *location_columns, "words"
    )
    area_posts = join_circles(
        tokenized_posts, circles, also=F.col("valid") | F.isnull("area_id")
    )
    counts = materialize(_count_word_occurrences(area_posts, "area_id"))
    area_counts = counts.filter(F.isnotnull("area_id"))
    global_counts = counts.filter(F.isnull("area_id")).select(
        "word", F.col("occurrences").alias("everywhere")
    )
    area_totals = area_counts.groupBy("area_id").agg(
        F.sum("occurrences").alias("area_total")
    )
    p = F.col("occurrences") / F.col("area_total")
    q = F.col("everywhere") / F.lit(global_counts.agg(F.sum("everywhere")).first()[0])
    scored_words = (
        lookup_join(area_counts.join(global_counts, "word"), area_totals, "area_id")
        .filter(p > q)
        .withColumn("score", p * F.log(p / q))
    )
    top_words = top_n_per_group(
        scored_words, "area_id", [F.desc("score"), "word"], limit
    )
    return top_words.select("area_id", "rank", "word", "occurrences", "score")


def rising_words(posts: DataFrame, *, smoothing: int = 5, limit: int = 10) -> DataFrame:
    """Return each UTC day's top words by day-over-day growth in post count. ``smoothing`` down-weights rare words."""
    previous_day_window = (
        Window.partitionBy("word").orderBy(F.unix_date("day")).rangeBetween(-1, -1)
    )
    word_growth = (
        explode_words(with_words(filter_dated_posts(posts)), "day", once_per_post=True)
        .groupBy("word", "day")
        .agg(F.count("*").alias("mentions"))
        .withColumn(
            "previous",
            F.coalesce(F.sum("mentions").over(previous_day_window), F.lit(0)),
        )
        .filter(F.col("mentions") > F.col("previous"))
        .withColumn(
            "growth", (F.col("mentions") + smoothing) / (F.col("previous") + smoothing)
        )
    )
    top_words = top_n_per_group(word_growth, "day", [F.desc("growth"), "word"], limit)
    return top_words.select(
        times.day_label(), "rank", "word", "mentions", "previous", "growth"
    )


def top_hashtags_by_day(posts: DataFrame, *, limit: int = 10) -> DataFrame:
    """Return each UTC day's top hashtags by distinct ``authors``, a count one high-volume account cannot inflate."""
    counts = (
        with_words(filter_dated_posts(posts))
        .select("day", "user_id", F.explode("tags").alias("hashtag"))
        .groupBy("day", "hashtag")
        .agg(
            F.count_distinct("user_id").alias("authors"),
            F.count("*").alias("occurrences"),
        )
    )
    top_hashtags = top_n_per_group(
        counts, "day", [F.desc("authors"), F.desc("occurrences"), "hashtag"], limit
    )
    return top_hashtags.select(
        times.day_label(), "rank", "hashtag", "authors", "occurrences"
    )
