"""Gap-based sessionization of a word's mentions into episodes per area.

Time is bucketed into slices as long as the maximum gap, so mentions in the same slice always belong to one episode.
Each batch aggregates its mentions per area and slice, then merges them with adjacent stored episodes. Only the weekly
partitions in which the changed episodes start are rewritten, and the stream itself is stateless.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geoterms.functions import times
from geoterms.functions.logic import any_of
from geoterms.operators.circles import join_areas
from geoterms.operators.counting import sums
from geoterms.operators.joins import compute_key_ranges
from geoterms.operators.matching import filter_mentions
from geoterms.operators.selection import filter_dated_posts, located
from geoterms.session import materialize
from geoterms.sources.result_table import ResultTable
from geoterms.streaming.runner import start_stream


def episode_table(spark: SparkSession, path: str) -> ResultTable:
    """Return the episode table: ``area_id``, ``started_at``, ``ended_at``, ``mentions`` and ``occurrences``."""
    return ResultTable(
        spark, f"{path}/episodes", "week", times.utc_week(F.col("started_at"))
    )


def _time_bounds(start_col: str, end_col: str) -> tuple[Column, Column]:
    return F.min(start_col).alias("started_at"), F.max(end_col).alias("ended_at")


def aggregate_mention_slices(mentions: DataFrame, *, max_gap_s: int) -> DataFrame:
    """Aggregate mentions (``area_id``, ``timestamp``, ``hits``) into time bounds and counts per area and ``slice``."""
    slices = mentions.groupBy(
        "area_id", F.floor(F.unix_seconds("timestamp") / max_gap_s).alias("slice")
    )
    counts = F.count("*").alias("mentions"), F.sum("hits").alias("occurrences")
    return slices.agg(*_time_bounds("timestamp", "timestamp"), *counts)


def sessionize_slices(slices: DataFrame, *, max_gap_s: int) -> DataFrame:
    """Merge each area's slices (see :func:`aggregate_mention_slices`) or existing episodes into episodes.

    A gap longer than ``max_gap_s`` starts a new episode.
    """
    area_window = Window.partitionBy("area_id").orderBy("started_at")
    previous_end = F.max("ended_at").over(
        area_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = F.unix_micros("started_at") - F.unix_micros(previous_end)
    return (
        slices.withColumn("opens", gap_micros > max_gap_s * times.MICROS_PER_SECOND)
        .withColumn("episode", F.count_if("opens").over(area_window))
        .groupBy("area_id", "episode")
        .agg(*_time_bounds("started_at", "ended_at"), *sums("mentions", "occurrences"))
        .drop("episode")
    )


def track_word_episodes(
    posts: DataFrame,
    areas: DataFrame,
    word: str,
    destination: str,
    *,
    max_gap_s: int = times.HOUR_S,
    every: str | None = None,
    **options,
) -> StreamingQuery:
    """Maintain an :func:`episode_table`. A late mention may extend an episode or merge two."""

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        episodes, intervals = episode_table(
            batch_df.sparkSession, destination
        ), aggregate_mention_slices(batch_df, max_gap_s=max_gap_s)
        weeks = []
        if episodes.exists() and not episodes.has_load(batch_name):
            intervals = materialize(intervals)
            is_merge_candidate = any_of(
                (
                    F.col("ended_at")
                    >= F.timestamp_seconds(F.lit((first_slice - 1) * max_gap_s))
                )
                & (
                    F.col("started_at")
                    < F.timestamp_seconds(F.lit((last_slice + 2) * max_gap_s))
                )
                for first_slice, last_slice in compute_key_ranges(intervals, "slice")
            )
            weeks = episodes.partitions_of(
                intervals.drop("slice").unionByName(
                    episodes.read().filter(is_merge_candidate)
                )
            )
            intervals = intervals.drop("slice").unionByName(episodes.read(weeks))
        episodes.overwrite(
            sessionize_slices(intervals, max_gap_s=max_gap_s), weeks, name=batch_name
        )

    mentions = filter_mentions(
        filter_dated_posts(located(posts)), word, **options
    ).select("lon", "lat", "timestamp", "hits")
    area_mentions = join_areas(mentions, areas).select("area_id", "timestamp", "hits")
    return start_stream(
        area_mentions, write_batch, destination, name="episodes", every=every
    )
