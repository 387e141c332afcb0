"""Post table corrections: keyed updates, upserts by post id, deduplication and repair of swapped coordinates.

Rows are selected with aggregates rather than windows, so skewed keys are partially aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoterms.functions import points
from geoterms.operators.normalize import normalize_posts
from geoterms.sources.post_table import (
    JOB_COLUMNS,
    rename_reserved_columns,
    drop_layout_columns,
)
from geoterms.sources.schemas import quoted


def resolve_latest_updates(updates: DataFrame) -> DataFrame:
    """Return ``new_timestamp`` and ``new_location`` per ``record_id``, each from the latest update setting it, or null.

    Updates are ordered by ``issued_at`` and then ``update_id``, so arrival order and duplicates have no effect. Invalid
    locations are ignored. ``updates`` may be a streaming DataFrame.
    """
    return updates.groupBy("record_id").agg(*latest_value_aggregates())


def latest_value_aggregates() -> list[Column]:
    """Return the aggregate expressions used by :func:`resolve_latest_updates`."""
    recency = F.struct("issued_at", "update_id")
    return [
        F.max_by("timestamp", F.when(F.isnotnull("timestamp"), recency)).alias(
            "new_timestamp"
        ),
        F.max_by("location", F.when(points.is_valid("location"), recency)).alias(
            "new_location"
        ),
    ]


def apply_updates(posts: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply the latest updates to each post and add ``update_count``, the number of distinct updates it received."""
    distinct_updates = updates.select(
        "record_id", "update_id", "issued_at", "timestamp", "location"
    ).distinct()
    latest_updates = distinct_updates.groupBy("record_id").agg(
        *latest_value_aggregates(), F.count("*").alias("_updates")
    )
    corrected_cols = {
        "timestamp": F.coalesce("new_timestamp", "timestamp"),
        "location": F.coalesce("new_location", "location"),
        "update_count": F.coalesce("_updates", F.lit(0)),
    }
    joined = drop_layout_columns(posts).join(latest_updates, "record_id", "left")
    return joined.withColumns(corrected_cols).drop(
        "new_timestamp", "new_location", "_updates"
    )


def rejected_updates(posts: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the distinct updates with an unknown record or an invalid location, and their rejection ``reason``."""
    known_records = posts.select("record_id", F.lit(True).alias("_known"))
    has_invalid_location = (
        F.isnotnull("location") & points.valid_point("location").isNull()
    )
    reason = F.when(F.isnull("_known"), "unknown_record").when(
        has_invalid_location, "invalid_location"
    )
    checked_updates = (
        updates.distinct()
        .join(known_records, "record_id", "left")
        .select(*updates.columns, reason.alias("reason"))
    )
    return checked_updates.filter(F.isnotnull("reason"))


def upsert_posts(posts: DataFrame, raw_posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert raw posts into stored posts by ``id``. Return the merged posts and, separately, all rows without an id.

    The latest message for an id replaces the whole row; without one, the stored row with the highest ``record_id`` is
    kept. ``action`` records whether the post was updated, inserted or kept. An updated post keeps its ``record_id``,
    and an inserted one has none yet.
    """
    stored = (
        drop_layout_columns(posts).drop("action").withColumn("_delivered", F.lit(False))
    )
    incoming = normalize_posts(rename_reserved_columns(raw_posts, JOB_COLUMNS))
    incoming = incoming.withColumns(
        {"loaded_at": F.col("received_at"), "_delivered": F.lit(True)}
    )
    combined = stored.unionByName(incoming, allowMissingColumns=True)
    is_incoming = F.col("_delivered")
    precedence = F.struct(
        is_incoming,
        F.when(is_incoming, F.col("received_at")),
        F.when(is_incoming, F.col("message_id")).otherwise(F.col("record_id")),
    )
    fields = [
        quoted(name)
        for name in combined.columns
        if name not in ("record_id", "id", "_delivered")
    ]
    action = (
        F.when(F.bool_and(is_incoming), "inserted")
        .when(F.bool_or(is_incoming), "updated")
        .otherwise("kept")
    )
    merged = (
        combined.filter(F.isnotnull("id"))
        .groupBy("id")
        .agg(
            F.max("record_id").alias("record_id"),
            F.max_by(F.struct(*fields), precedence).alias("_winner"),
            action.alias("action"),
        )
        .select("record_id", "id", "_winner.*", "action")
    )
    return merged, combined.filter(F.isnull("id")).drop("_delivered")


def deduplicate_posts(posts: DataFrame) -> DataFrame:
    """Keep the first-loaded row of each post ``id``, and every row without one.

    ``copies`` counts the retained row and its duplicates, including those dropped by an earlier run.
    """
    posts = drop_layout_columns(posts)
    copies = F.coalesce("copies", F.lit(1)) if "copies" in posts.columns else F.lit(1)
    fields = [quoted(name) for name in posts.columns if name != "copies"]
    first_loaded = F.min_by(F.struct(*fields), F.struct("loaded_at", "record_id"))
    return (
        posts.groupBy("id", F.when(F.isnull("id"), F.col("record_id")))
        .agg(first_loaded.alias("_first"), F.sum(copies).alias("copies"))
        .select("_first.*", "copies")
    )


def is_swapped() -> Column:
    """Return whether a post's location was copied from the latitude-first ``geo`` without reordering the axes."""
    lon, lat = points.lon_lat("geo", latitude_first=True)
    stored_lon, stored_lat = points.lon_lat("location")
    return (
        points.in_range(lon, lat)
        & (lon != lat)
        & (stored_lon == lat)
        & (stored_lat == lon)
    ).eqNullSafe(True)


def find_swapped_locations(posts: DataFrame) -> DataFrame:
    """Return the posts whose location has its axes swapped, with the correct ``lon`` and ``lat`` from ``geo``.

    ``was_searchable`` flags posts whose swapped location is still a valid point, so they have been counted there.
    """
    lon, lat = points.lon_lat("geo", latitude_first=True)
    return posts.filter(is_swapped()).select(
        "record_id",
        lon.alias("lon"),
        lat.alias("lat"),
        lon.between(-90.0, 90.0).alias("was_searchable"),
    )


def repair_swapped(posts: DataFrame) -> DataFrame:
    """Return all posts, correcting only the locations reported by :func:`find_swapped_locations`."""
    repaired = F.when(
        is_swapped(), points.valid_point("geo", latitude_first=True)
    ).otherwise(F.col("location"))
    return drop_layout_columns(posts).withColumn("location", repaired)
