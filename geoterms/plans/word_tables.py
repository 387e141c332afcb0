"""Materialized tables of exact word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoterms.functions import times
from geoterms.jobs import release, summaries
from geoterms.plans import sql
from geoterms.plans.settings import EVENT_WORD, NEW_YEARS_EVE
from geoterms.session import scratch_path
from geoterms.sources.dataset import load
from geoterms.sources.table import Table


def word_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the index of word counts by day and 0.1-degree grid cell."""
    index = summaries.build_word_index(
        load(spark, data_dir, "posts"), scratch_path(spark, "word-index")
    )
    return index.withColumn("day", times.day_label())


WORD_INDEX_BUILD_SQL = f"""
SELECT word, day, CAST(floor(lon * 10) AS INTEGER) AS cell_x, CAST(floor(lat * 10) AS INTEGER) AS cell_y,
    count(*) FILTER (n <= len(tokens)) AS text_hits, count(*) FILTER (n > len(tokens)) AS tag_hits,
    count(DISTINCT record_id) AS post_count
FROM (SELECT *, unnest(words) AS word, generate_subscripts(words, 1) AS n FROM {sql.POSTS})
WHERE ts IS NOT NULL AND lon IS NOT NULL GROUP BY 1, 2, 3, 4"""


def word_series_from_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the word index, then query only the index for daily counts of "flood" across all geotagged posts."""
    index = summaries.build_word_index(
        load(spark, data_dir, "posts"), scratch_path(spark, "word-index")
    )
    return summaries.get_daily_counts_from_index(index, EVENT_WORD)


WORD_SERIES_FROM_INDEX_SQL = f"""
SELECT day, {sql.total(sql.hits(EVENT_WORD))} AS occurrences, count(*) AS mentions
FROM {sql.POSTS} WHERE ts IS NOT NULL AND lon IS NOT NULL AND {sql.hits(EVENT_WORD)} > 0 GROUP BY day"""


def word_counts_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words loaded before New Year's Eve, then merge the rest twice to show that the merge is idempotent."""
    posts = load(spark, data_dir, "posts")
    table_path = scratch_path(spark, "word-counts")
    is_new = F.col("loaded_at") >= F.timestamp_seconds(F.lit(NEW_YEARS_EVE["start"]))
    summaries.merge_word_counts(posts.filter(~is_new), table_path, name="history")
    summaries.merge_word_counts(posts.filter(is_new), table_path, name="new")
    summaries.merge_word_counts(posts.filter(is_new), table_path, name="new")
    added = (
        F.when(F.col("last_load") == "new", F.col("added")).otherwise(0).alias("added")
    )
    return (
        summaries.word_count_table(spark, table_path)
        .read()
        .select("word", times.day_label(), "occurrences", added)
    )


WORD_COUNTS_REFRESH_SQL = f"""
SELECT word, day, count(*) AS occurrences, count(*) FILTER (epoch(loaded_at) >= {NEW_YEARS_EVE["start"]}) AS added
FROM (SELECT *, unnest(words) AS word FROM {sql.POSTS} WHERE ts IS NOT NULL) GROUP BY word, day"""


def publish_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return daily counts of "flood" in the finest grid cells that have at least five distinct authors."""
    table_path = scratch_path(spark, "release")
    release.publish_word_counts(
        load(spark, data_dir, "posts"),
        EVENT_WORD,
        table_path,
        min_authors=5,
        levels=(100, 10, 1),
    )
    return Table(spark, table_path).read()


def _release_level(posts: str, level: int) -> str:
    return f"""(
    SELECT day, user_id, lon, lat, hits, {level} AS cells_per_degree,
        CAST(floor(lon * {level}) AS INTEGER) AS x{level}, CAST(floor(lat * {level}) AS INTEGER) AS y{level},
        count(DISTINCT user_id) OVER (PARTITION BY day, x{level}, y{level}) AS authors
    FROM {posts})"""


PUBLISH_WORD_COUNTS_SQL = f"""
WITH usable AS (
    SELECT *, {sql.hits(EVENT_WORD)} AS hits FROM {sql.POSTS}
    WHERE user_id IS NOT NULL AND ts IS NOT NULL AND lon IS NOT NULL
), fine AS {_release_level("usable", 100)}, medium AS {_release_level("fine WHERE fine.authors < 5", 10)},
coarse AS {_release_level("medium WHERE medium.authors < 5", 1)}
SELECT day, cells_per_degree, x100 AS cell_x, y100 AS cell_y, count(*) AS post_count, authors,
    {sql.total("hits")} AS occurrences
FROM (FROM fine UNION ALL FROM medium UNION ALL FROM coarse) WHERE authors >= 5 GROUP BY ALL"""
