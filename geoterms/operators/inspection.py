"""Post table profiling: row count, sample record, field completeness and data distribution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoterms.functions import points, times
from geoterms.operators.counting import degree_cell
from geoterms.operators.selection import located
from geoterms.sources.post_table import drop_layout_columns
from geoterms.sources.schemas import TIMESTAMP_FORMAT_OPTIONS

# Fields read by queries and the backfill.
REQUIRED_FIELDS = (
    "text",
    "entities.hashtags",
    "timestamp",
    "location",
    "timestamp_ms",
    "created_at",
    "coordinates",
    "geo",
)


def post_count(posts: DataFrame) -> DataFrame:
    """Return a single row with the table's ``post_count``, including duplicates."""
    return posts.agg(F.count("*").alias("post_count"))


def sample_post(posts: DataFrame) -> DataFrame:
    """Return the first scanned post as JSON, with flags for whether it has a timestamp and a location.

    Sort the input to control which post is returned.
    """
    record_id = (
        F.col("record_id") if "record_id" in posts.columns else F.lit(None).cast("long")
    )
    return (
        drop_layout_columns(posts)
        .limit(1)
        .select(
            record_id.alias("sample_record_id"),
            F.to_json(F.struct("*"), TIMESTAMP_FORMAT_OPTIONS).alias("sample_json"),
            F.isnotnull("timestamp").alias("has_timestamp"),
            F.isnotnull("location").alias("has_location"),
        )
    )


def inspect_posts(posts: DataFrame) -> DataFrame:
    """Combine :func:`post_count` and :func:`sample_post` into one row. Sample columns are null for an empty table."""
    sample = sample_post(posts)
    combined = post_count(posts).unionByName(sample, allowMissingColumns=True)
    return combined.agg(*(F.max(name).alias(name) for name in combined.columns))


def count_field_presence(
    posts: DataFrame, fields: Sequence[str] = REQUIRED_FIELDS
) -> DataFrame:
    """Count non-null values per UTC ``load_day`` and field. A sudden drop suggests that a collector has changed."""
    counts = (
        F.struct(F.lit(field).alias("field"), F.count(field).alias("present"))
        for field in fields
    )
    return (
        posts.groupBy(times.utc_day(F.col("loaded_at")).alias("load_day"))
        .agg(F.count("*").alias("post_count"), F.array(*counts).alias("fields"))
        .select("load_day", "post_count", F.inline("fields"))
        .select(
            F.col("load_day").cast("string"),
            "field",
            "post_count",
            "present",
            (F.col("present") / F.col("post_count")).alias("share"),
        )
    )


def _time_span_aggregates() -> tuple[Column, Column]:
    return F.min("timestamp").alias("first_timestamp"), F.max("timestamp").alias(
        "last_timestamp"
    )


def build_day_report(stored_posts: DataFrame) -> DataFrame:
    """Report the post count, time range, bounding box of valid locations and data file count per UTC day.

    ``stored_posts`` must be read directly from files.
    """
    lon, lat = points.lon_lat("location")
    has_valid_location = points.is_valid("location")
    bounding_box = (
        agg_func(F.when(has_valid_location, value)).alias(f"{bound}_{axis}")
        for axis, value in (("lon", lon), ("lat", lat))
        for bound, agg_func in (("min", F.min), ("max", F.max))
    )
    return (
        stored_posts.withColumn("_file", F.input_file_name())
        .groupBy(times.utc_day(F.col("timestamp")).alias("day"))
        .agg(
            F.count("*").alias("post_count"),
            *_time_span_aggregates(),
            F.count_if(has_valid_location).alias("located"),
            *bounding_box,
            F.count_distinct("_file").alias("file_count"),
        )
        .withColumn("day", times.day_label())
    )


def build_cell_report(posts: DataFrame, *, cells_per_degree: int = 10) -> DataFrame:
    """Report the post count, number of distinct UTC days and time range per non-empty grid cell."""
    day_count = F.count_distinct(times.utc_day(F.col("timestamp")))
    cells = located(posts).groupBy(*degree_cell(cells_per_degree))
    return cells.agg(
        F.count("*").alias("post_count"),
        day_count.alias("day_count"),
        *_time_span_aggregates(),
    )
