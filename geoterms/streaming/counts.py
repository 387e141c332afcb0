"""Streams that maintain count tables. See :func:`geoterms.streaming.runner.start_stream` for ``every``.

Running totals are kept in Spark's state store, and each batch rewrites only the partitions whose totals changed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geoterms.functions import times
from geoterms.jobs.merging import replace_rows
from geoterms.operators.circles import join_areas
from geoterms.operators.counting import compute_daily_totals
from geoterms.operators.selection import filter_dated_posts, located
from geoterms.sources.result_table import ResultTable
from geoterms.streaming.runner import start_stream


def _start_upsert_stream(
    totals: DataFrame,
    keys: list[str],
    table_factory: Callable[..., ResultTable],
    destination: str,
    every: str | None,
) -> StreamingQuery:
    def upsert_batch(batch_df: DataFrame, batch_name: str) -> None:
        replace_rows(
            table_factory(batch_df.sparkSession, destination),
            batch_df,
            batch_df.select(*keys),
            name=batch_name,
        )

    return start_stream(
        totals, upsert_batch, destination, name="counts", stateful=True, every=every
    )


def word_series_table(spark: SparkSession, path: str) -> ResultTable:
    """Return the table of ``post_count`` and ``occurrences`` per UTC ``day``."""
    return ResultTable(spark, path, "year", F.trunc(F.col("day").cast("date"), "year"))


def track_word_series(
    posts: DataFrame,
    word: str,
    destination: str,
    *,
    every: str | None = None,
    **options,
) -> StreamingQuery:
    """Maintain a :func:`word_series_table` from a stream of selected posts. A late post updates its day's totals."""
    return _start_upsert_stream(
        compute_daily_totals(posts, word, **options),
        ["day"],
        word_series_table,
        destination,
        every,
    )


def area_counts_table(spark: SparkSession, path: str) -> ResultTable:
    """Return the table of ``post_count`` and ``late_posts`` per ``area_id`` and UTC ``hour_start``."""
    return ResultTable(spark, path, "week", times.utc_week(F.col("hour_start")))


def track_area_counts(
    posts: DataFrame,
    areas: DataFrame,
    destination: str,
    *,
    late_after_s: int = times.DAY_S,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain an :func:`area_counts_table`. A post is late if loaded over ``late_after_s`` after its event time."""
    is_late = (
        F.unix_micros("loaded_at") - F.unix_micros("timestamp")
        > late_after_s * times.MICROS_PER_SECOND
    )
    totals = (
        join_areas(
            filter_dated_posts(located(posts)).select(
                "lon", "lat", "timestamp", "loaded_at"
            ),
            areas,
        )
        .groupBy(
            "area_id",
            times.hour_start(times.epoch_hour(F.col("timestamp"))).alias("hour_start"),
        )
        .agg(F.count("*").alias("post_count"), F.count_if(is_late).alias("late_posts"))
    )
    return _start_upsert_stream(
        totals, ["area_id", "hour_start"], area_counts_table, destination, every
    )
