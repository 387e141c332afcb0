"""SCD Type 2 history of post timestamps and locations, for reproducing counts as of an earlier point in time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from geoterms.functions import points
from geoterms.operators.corrections import latest_value_aggregates
from geoterms.operators.joins import lookup_join
from geoterms.session import materialize

_LIFECYCLE_COLUMNS = ["record_id", "loaded_at", "withdrawn_at", "timestamp", "place"]


def build_post_history(
    posts: DataFrame, updates: DataFrame, notices: DataFrame
) -> DataFrame:
    """Return one row per ``record_id`` and maximal interval with unchanged ``timestamp``, ``lon`` and ``lat``.

    A record is active from ``loaded_at`` until the first notice for its ``id``. Records withdrawn by load time are
    excluded. At any time, the updates issued so far apply as in :func:`~geoterms.operators.corrections.apply_updates`.
    ``valid_from`` is inclusive, and ``valid_to`` is exclusive or null. ``lon`` and ``lat`` are returned as stored,
    without validation. Duplicate and unmatched updates and notices have no effect.
    """
    withdrawals = (
        notices.filter(F.isnotnull("id"))
        .groupBy("id")
        .agg(F.min("issued_at").alias("withdrawn_at"))
    )
    stored_posts = posts.select(
        "record_id", "id", "loaded_at", "timestamp", _place("location").alias("place")
    )
    lifecycles = (
        lookup_join(stored_posts, materialize(withdrawals), "id", "left")
        .filter(_is_active_at("loaded_at"))
        .select(*_LIFECYCLE_COLUMNS)
    )

    deduplicated_updates = updates.groupBy("record_id", "issued_at").agg(
        *latest_value_aggregates()
    )
    new_place = F.when(F.isnotnull("new_location"), _place("new_location")).alias(
        "new_place"
    )
    matched_updates = materialize(
        deduplicated_updates.select(
            "record_id", "issued_at", "new_timestamp", new_place
        )
        .join(lifecycles, "record_id")
        .filter(_is_active_at("issued_at"))
    )
    unchanged = lifecycles.join(
        matched_updates.select("record_id").distinct(), "record_id", "left_anti"
    )
    unchanged_spans = unchanged.withColumnsRenamed(
        {"loaded_at": "valid_from", "withdrawn_at": "valid_to"}
    )
    return (
        unchanged_spans.unionByName(_build_corrected_spans(matched_updates))
        .select("*", "place.*")
        .drop("place")
    )


def as_of(history: DataFrame, timestamp: Column) -> DataFrame:
    """Return the post versions that were valid at ``timestamp``."""
    return history.filter(
        (F.col("valid_from") <= timestamp)
        & (F.isnull("valid_to") | (F.col("valid_to") > timestamp))
    )


def with_location(history: DataFrame) -> DataFrame:
    """Replace ``lon`` and ``lat`` with ``location`` so that history rows can be stored and filtered like posts."""
    return history.withColumn("location", points.as_point(F.array("lon", "lat"))).drop(
        "lon", "lat"
    )


def _place(location_col: str) -> Column:
    return F.struct(*points.lon_lat_columns(location_col))


def _is_active_at(timestamp_col: str) -> Column:
    return F.isnull("withdrawn_at") | (F.col(timestamp_col) < F.col("withdrawn_at"))


def _build_corrected_spans(updates: DataFrame) -> DataFrame:
    """Build the validity intervals of updated records.

    Updates issued before a record was loaded take effect at load time. No-op updates do not start a new interval.
    """
    fields = ["timestamp", "place"]
    valid_from = F.col("valid_from")
    latest_values = (
        F.max_by(f"new_{name}", F.when(F.isnotnull(f"new_{name}"), F.col("issued_at")))
        for name in fields
    )
    initial_values = (
        F.max(F.when(valid_from == F.col("loaded_at"), F.col(name))) for name in fields
    )
    events = (
        updates.unionByName(
            updates.select(*_LIFECYCLE_COLUMNS), allowMissingColumns=True
        )
        .withColumn("valid_from", F.greatest("issued_at", "loaded_at"))
        .groupBy("record_id", "withdrawn_at", "valid_from")
        .agg(
            *(
                F.coalesce(latest, initial).alias(name)
                for name, latest, initial in zip(fields, latest_values, initial_values)
            )
        )
    )
    forward_filled = {name: F.coalesce(name, f"last_{name}") for name in fields}
    is_new_version = F.isnull("last_valid_from") | (
        F.struct(*fields) != F.struct(*(f"last_{name}" for name in fields))
    )
    changes = (
        _with_last_non_null(events, [*fields, "valid_from"])
        .withColumns(forward_filled)
        .filter(is_new_version)
    )
    spans = _with_last_non_null(
        changes.select(*events.columns), ["valid_from"], backwards=True
    )
    return spans.select(
        "record_id",
        valid_from,
        F.coalesce("last_valid_from", "withdrawn_at").alias("valid_to"),
        *fields,
    )


def _with_last_non_null(
    events: DataFrame, names: Sequence[str], *, backwards: bool = False
) -> DataFrame:
    """Add ``last_<name>`` columns with each record's previous non-null value, or the next one if ``backwards``.

    Events are range-partitioned so that a record with many events is spread across tasks. Each partition is seeded
    with the last values from the preceding partitions.
    """

    def get_previous_non_null(window: WindowSpec, name: str) -> Column:
        return F.last(name, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    ordered = materialize(
        events.withColumn(
            "_order", F.unix_micros("valid_from") * (-1 if backwards else 1)
        )
    )
    partitioned = materialize(
        ordered.repartitionByRange("record_id", "_order").withColumn(
            "_range", F.spark_partition_id()
        )
    )
    partition_keys = ["record_id", "_range"]
    last_value_aggs = (
        F.max_by(name, F.when(F.isnotnull(name), F.col("_order"))).alias(name)
        for name in names
    )
    record_window = Window.partitionBy("record_id").orderBy("_range")
    partition_window = Window.partitionBy(partition_keys).orderBy("_order")
    seed_values = (
        partitioned.groupBy(partition_keys)
        .agg(*last_value_aggs)
        .select(
            *partition_keys,
            *(get_previous_non_null(record_window, n).alias(f"_{n}") for n in names),
        )
    )
    last_values = (
        F.coalesce(get_previous_non_null(partition_window, name), f"_{name}").alias(
            f"last_{name}"
        )
        for name in names
    )
    return partitioned.join(seed_values, partition_keys).select(
        *events.columns, *last_values
    )
