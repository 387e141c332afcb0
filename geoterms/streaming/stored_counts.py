"""Incrementally maintain a word's daily counts while the post table is concurrently loaded, repaired and purged.

The first run counts a snapshot of the table and enables its change log. After that, the stream reads only the log, in
which every job records the posts it inserted and deleted, and applies signed deltas to the series. A repaired post is
logged as a delete of its old values and an insert of its new ones, so nothing is recomputed and the stream is stateless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geoterms.functions import times
from geoterms.jobs.merging import increment_counts
from geoterms.operators.matching import with_hits
from geoterms.operators.selection import filter_dated_posts, within_radius
from geoterms.sources.post_table import enable_change_log, post_table
from geoterms.sources.records import CHANGE_LOG_SCHEMA, CHANGE_LOG
from geoterms.streaming.counts import word_series_table
from geoterms.streaming.runner import parquet_stream, start_stream

# Prefix of the name of the series' initial load. The suffix is the post table's position at the time of the snapshot.
_COUNTED_AT_PREFIX = "counted-at."


def track_stored_word_series(
    spark: SparkSession,
    table_path: str,
    word: str,
    destination: str,
    *,
    lon: float,
    lat: float,
    radius_m: float,
    every: str | None = None,
    **options,
) -> StreamingQuery:
    """Keep a :func:`~geoterms.streaming.counts.word_series_table` in sync with a table's posts within a radius.

    The post table need not exist yet. A day is removed from the series when its last post is removed.
    """

    def compute_deltas(changes: DataFrame) -> DataFrame:
        scored = with_hits(
            filter_dated_posts(
                within_radius(changes, lon=lon, lat=lat, radius_m=radius_m)
            ),
            word,
            **options,
        )
        occurrences = (F.col("copies") * F.col("hits")).alias("occurrences")
        return scored.select(
            times.day_label(), F.col("copies").alias("post_count"), occurrences
        )

    def merge_batch(batch: DataFrame, name: str) -> None:
        increment_counts(
            word_series_table(batch.sparkSession, destination),
            batch,
            ["day"],
            name=name,
        )

    table = post_table(spark, table_path)
    series = word_series_table(spark, destination)
    if not series.exists():
        with table.turn:
            enable_change_log(table)
            merge_batch(
                compute_deltas(table.read().withColumn("copies", F.lit(1))),
                f"{_COUNTED_AT_PREFIX}{table.current().position}",
            )
    [start_position] = (
        int(name.removeprefix(_COUNTED_AT_PREFIX))
        for name in series.load_names()
        if name.startswith(_COUNTED_AT_PREFIX)
    )
    change_log = parquet_stream(
        spark, table.attachment_folder(CHANGE_LOG), CHANGE_LOG_SCHEMA
    ).filter(F.col("position") >= start_position)
    return start_stream(
        compute_deltas(change_log),
        merge_batch,
        destination,
        name="changes",
        every=every,
    )
