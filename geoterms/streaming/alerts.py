"""Sliding-window alerts for a word mentioned by several authors in a large share of an area's posts.

Distinct author counts are not additive, and storing a busy window's authors in one state row would not scale. Each
batch therefore appends narrow partial aggregates per area, hour and author, and the affected windows are recomputed
from those hourly aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geoterms.functions import times
from geoterms.jobs.merging import replace_rows
from geoterms.operators.circles import join_areas
from geoterms.operators.counting import sums
from geoterms.operators.joins import lookup_join
from geoterms.operators.matching import with_hits
from geoterms.operators.selection import filter_dated_posts, located
from geoterms.session import cached
from geoterms.sources.result_table import ResultTable
from geoterms.sources.table import Table
from geoterms.streaming.runner import start_stream

_WINDOW_KEYS = ["area_id", "window_start"]


def alert_table(spark: SparkSession, path: str) -> ResultTable:
    """Return the active alerts: ``post_count``, ``mentions`` and ``authors`` per ``area_id`` and ``window_start``."""
    return ResultTable(
        spark, f"{path}/alerts", "week", times.utc_week(F.col("window_start"))
    )


def _week(hour: Column) -> Column:
    return F.floor(hour / (7 * 24))


def raise_word_alerts(
    posts: DataFrame,
    areas: DataFrame,
    word: str,
    destination: str,
    *,
    window_hours: int = 6,
    min_authors: int = 3,
    min_share: float = 0.25,
    every: str | None = None,
    **options,
) -> StreamingQuery:
    """Maintain an :func:`alert_table`. Later posts may raise, update or retract an alert.

    A window starts at every full UTC hour. It triggers an alert if at least ``min_authors`` distinct authors mention
    the word and at least ``min_share`` of its posts contain it.
    """
    hour = F.col("hour")
    is_mention = F.col("hits") > 0
    window_start_hours = F.explode(F.sequence(hour - (window_hours - 1), hour))

    def explode_windows(df: DataFrame) -> DataFrame:
        windows = df.withColumn("first_hour", window_start_hours)
        return windows.withColumn("window_start", times.hour_start(F.col("first_hour")))

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        hourly_table = Table(
            batch_df.sparkSession, f"{destination}/tallies", partition_by=["week"]
        )
        hourly_counts = batch_df.groupBy("area_id", "hour", "author").agg(
            F.count("*").alias("post_count"), F.count_if(is_mention).alias("mentions")
        )
        with cached(hourly_counts) as batch_counts:
            hourly_table.append(
                batch_counts.withColumn("week", _week(hour)).hint("rebalance", "week"),
                name=batch_name,
            )
            week_range = F.sequence(
                _week(hour - (window_hours - 1)), _week(hour + (window_hours - 1))
            )
            weeks = [
                row.week
                for row in batch_counts.select(F.explode(week_range).alias("week"))
                .distinct()
                .collect()
            ]
            affected_windows = (
                explode_windows(batch_counts).select(*_WINDOW_KEYS).distinct()
            )
            alerts = (
                lookup_join(
                    explode_windows(
                        hourly_table.read().filter(F.col("week").isin(weeks))
                    ),
                    affected_windows,
                    _WINDOW_KEYS,
                    "left_semi",
                )
                .groupBy(*_WINDOW_KEYS)
                .agg(
                    *sums("post_count", "mentions"),
                    F.count_distinct("author").alias("authors"),
                )
                .filter(
                    (F.col("authors") >= min_authors)
                    & (F.col("mentions") >= F.col("post_count") * min_share)
                )
            )
            replace_rows(
                alert_table(batch_df.sparkSession, destination),
                alerts,
                affected_windows,
                name=batch_name,
            )

    derived_columns = {
        "hour": times.epoch_hour(F.col("timestamp")),
        "author": F.when(is_mention, F.col("user_id")),
    }
    posts_with_hits = (
        with_hits(filter_dated_posts(located(posts)), word, **options)
        .withColumns(derived_columns)
        .select("lon", "lat", "hits", *derived_columns)
    )
    area_posts = join_areas(posts_with_hits, areas).select(
        "area_id", "hour", "author", "hits"
    )
    return start_stream(
        area_posts, write_batch, destination, name="alerts", every=every
    )
