"""Daily post counts within a circle, updated incrementally as corrections change post timestamps and locations.

Spark's state store tracks the latest corrections per record, so a stale one that arrives late has no effect. Each batch
looks up its records' previous positions, decrements their old days and increments their new ones, without a recount.
Initial and corrected positions are appended sorted by record id, so a batch reads only the pages with its own records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geoterms.functions import points, sphere, times
from geoterms.functions.logic import any_of
from geoterms.jobs.merging import increment_counts
from geoterms.operators.corrections import resolve_latest_updates
from geoterms.operators.joins import broadcast_if_small, compute_key_ranges
from geoterms.operators.selection import validate_circle
from geoterms.session import cached
from geoterms.sources.result_table import ResultTable
from geoterms.sources.table import LOAD_COLUMN, Table
from geoterms.streaming.runner import start_stream

_START = "start"


def corrected_count_table(spark: SparkSession, path: str) -> ResultTable:
    """Return the table of ``post_count`` per UTC ``day`` with posts in the circle."""
    return ResultTable(
        spark, f"{path}/counts", "year", F.trunc(F.col("day").cast("date"), "year")
    )


def _initial_positions_table(spark: SparkSession, path: str) -> Table:
    """Return the table of each post's uncorrected ``day`` and ``inside`` flag, a few bytes per ``record_id``."""
    return Table(spark, f"{path}/origins")


def _corrected_positions_table(spark: SparkSession, path: str) -> Table:
    """Return the change log of new ``day`` and ``inside`` values for the posts corrected by each batch."""
    return Table(spark, f"{path}/moved")


def _daily_count_deltas(positions: DataFrame, sign: int = 1) -> DataFrame:
    in_circle = positions.filter(F.col("inside") & F.isnotnull("day"))
    return (
        in_circle.groupBy("day")
        .agg((F.count("*") * sign).alias("post_count"))
        .withColumn("day", times.day_label())
    )


def track_corrected_counts(
    posts: DataFrame,
    updates: DataFrame,
    destination: str,
    *,
    lon: float,
    lat: float,
    radius_m: float,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a :func:`corrected_count_table` from a stream of ``updates``. Only the first run reads ``posts``."""
    lon, lat, radius_m = validate_circle(lon, lat, radius_m)

    def is_inside(location_col: str) -> Column:
        coords = points.lon_lat(location_col)
        return F.coalesce(
            points.in_range(*coords)
            & (sphere.distance_m(lon, lat, *coords) <= radius_m),
            F.lit(False),
        )

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        spark = batch_df.sparkSession
        counts_table = corrected_count_table(spark, destination)
        change_log = _corrected_positions_table(spark, destination)
        position = F.struct("day", "inside")
        corrections = broadcast_if_small(batch_df)
        in_key_range = any_of(
            F.col("record_id").between(*bounds)
            for bounds in compute_key_ranges(batch_df, "record_id")
        )
        matched = (
            _initial_positions_table(spark, destination)
            .read()
            .filter(in_key_range)
            .join(corrections, "record_id")
            .withColumn("old", position)
        )
        if change_log.exists():
            history = (
                change_log.read(with_load=True)
                .filter(in_key_range)
                .join(corrections, "record_id", "left_semi")
            )
            previous_positions = history.groupBy("record_id").agg(
                F.max_by(position, LOAD_COLUMN).alias("earlier")
            )
            matched = matched.join(previous_positions, "record_id", "left").withColumn(
                "old", F.coalesce("earlier", "old")
            )
        new_day = F.coalesce(times.utc_day(F.col("new_timestamp")), "day")
        new_inside = F.when(F.isnull("new_location"), F.col("inside")).otherwise(
            is_inside("new_location")
        )
        with cached(
            matched.select(
                "record_id", "old", new_day.alias("day"), new_inside.alias("inside")
            )
        ) as changes:
            deltas = _daily_count_deltas(changes).union(
                _daily_count_deltas(changes.select("old.*"), sign=-1)
            )
            # Write the counts first: until they are committed, a replayed batch must still see the old positions.
            increment_counts(counts_table, deltas, ["day"], name=batch_name)
            change_log.append(changes.drop("old").orderBy("record_id"), name=batch_name)

    initial_table = _initial_positions_table(posts.sparkSession, destination)
    day = times.utc_day(F.col("timestamp"))
    initial_positions = posts.select(
        "record_id", day.alias("day"), is_inside("location").alias("inside")
    )
    initial_table.append(initial_positions.orderBy("record_id"), name=_START)
    initial_counts = _daily_count_deltas(initial_table.read())
    increment_counts(
        corrected_count_table(posts.sparkSession, destination),
        initial_counts,
        ["day"],
        name=_START,
    )
    return start_stream(
        resolve_latest_updates(updates),
        write_batch,
        destination,
        name="corrections",
        stateful=True,
        every=every,
    )
