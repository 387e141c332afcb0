"""Backfill a stored post's missing timestamp or location from its raw fields, and audit those fields.

Stored values are never overwritten, even invalid ones, so the backfill is idempotent.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoterms.functions import points, sphere, times
from geoterms.sources.post_table import drop_layout_columns
from geoterms.sources.schemas import STORED_TIME_AND_LOCATION, conform

STORED = "stored"
OUTCOME_COLUMN = "_outcome"


def time_sources() -> dict[str, Column]:
    """Return a stored post's timestamp sources in priority order. Unlike at load time, milliseconds are kept."""
    return {
        STORED: F.col("timestamp"),
        "timestamp_ms": times.from_epoch_millis(F.col("timestamp_ms")),
        "created_at": times.from_english_date(F.col("created_at")),
    }


def place_sources() -> dict[str, Column]:
    """Return a stored post's location sources in priority order."""
    return {
        STORED: F.col("location"),
        "coordinates": points.valid_point("coordinates"),
        "geo": points.valid_point("geo", latitude_first=True),
    }


def _is_missing_time_or_place() -> Column:
    return F.isnull("timestamp") | F.isnull("location")


def _backfill_with_outcome(posts: DataFrame, outcome_col: str) -> DataFrame:
    """Backfill posts and record each row's outcome in a struct column named ``outcome_col``."""
    coalesced_cols = {
        "_time": F.coalesce(*time_sources().values()),
        "_place": F.coalesce(*place_sources().values()),
    }
    gained_time = F.isnull("timestamp") & F.isnotnull("_time")
    gained_place = F.isnull("location") & F.isnotnull("_place")
    outcome = F.struct(
        _is_missing_time_or_place().alias("found"),
        (gained_time | gained_place).alias("updated"),
        gained_time.alias("gained_time"),
        gained_place.alias("gained_place"),
    )
    return (
        conform(drop_layout_columns(posts), STORED_TIME_AND_LOCATION)
        .withColumns(coalesced_cols)
        .withColumns(
            {
                outcome_col: outcome,
                "timestamp": F.col("_time"),
                "location": F.col("_place"),
            }
        )
        .drop(*coalesced_cols)
    )


def backfill(posts: DataFrame, *, with_outcome: bool = False) -> DataFrame:
    """Fill null timestamps and locations. ``backfilled`` flags rows filled by this run or an earlier one.

    ``with_outcome`` adds the ``OUTCOME_COLUMN`` struct used by :func:`outcome_counts`.
    """
    already_backfilled = (
        F.col("backfilled").eqNullSafe(True)
        if "backfilled" in posts.columns
        else F.lit(False)
    )
    filled = _backfill_with_outcome(posts, OUTCOME_COLUMN).withColumn(
        "backfilled", already_backfilled | F.col(f"{OUTCOME_COLUMN}.updated")
    )
    return filled if with_outcome else filled.drop(OUTCOME_COLUMN)


def outcome_counts(outcome_col: str = OUTCOME_COLUMN) -> list[Column]:
    """Return count aggregates for ``found`` (incomplete rows), ``updated``, ``gained_time`` and ``gained_place``."""
    return [
        F.count_if(f"{outcome_col}.{name}").alias(name)
        for name in ("found", "updated", "gained_time", "gained_place")
    ]


def is_fillable() -> Column:
    """Return whether a backfill would change a post. All raw field columns must be present."""
    (timestamp, *raw_timestamps), (location, *raw_locations) = (
        time_sources().values(),
        place_sources().values(),
    )
    return (timestamp.isNull() & F.coalesce(*raw_timestamps).isNotNull()) | (
        location.isNull() & F.coalesce(*raw_locations).isNotNull()
    )


def backfill_report(posts: DataFrame, *, runs: int = 1) -> DataFrame:
    """Return the :func:`outcome_counts` of successive backfills, one row per ``run``.

    All runs are computed in a single pass over the time and location columns.
    """
    reports = []
    for run in range(1, runs + 1):
        posts = _backfill_with_outcome(posts, f"_run{run}")
        reports.append(F.struct(F.lit(run).alias("run"), *outcome_counts(f"_run{run}")))
    return posts.agg(F.array(*reports).alias("runs")).select(F.inline("runs"))


def find_missing_time_or_place(posts: DataFrame) -> DataFrame:
    """Dry-run a backfill: list posts missing a timestamp or location, with the source field for each, or ``none``."""

    def first_non_null_source(sources: dict[str, Column]) -> Column:
        return F.coalesce(
            *(F.when(value.isNotNull(), name) for name, value in sources.items()),
            F.lit("none"),
        )

    return (
        conform(posts, STORED_TIME_AND_LOCATION)
        .filter(_is_missing_time_or_place())
        .select(
            "record_id",
            first_non_null_source(time_sources()).alias("time_source"),
            first_non_null_source(place_sources()).alias("place_source"),
        )
    )


def find_source_conflicts(
    posts: DataFrame, *, min_gap_ms: int = 1_000, tolerance_m: float = 10.0
) -> DataFrame:
    """Find posts whose time fields differ by at least ``min_gap_ms``, or locations by more than ``tolerance_m``.

    For these posts the choice of source changes query results. A gap is null with fewer than two usable values.
    """
    location_cols = {
        "_location": points.valid_point("location"),
        **{
            f"_{name}": location
            for name, location in place_sources().items()
            if name != STORED
        },
    }
    span_micros = F.unix_micros(F.array_max("_times")) - F.unix_micros(
        F.array_min("_times")
    )
    distances = (
        sphere.distance_m(*points.lon_lat(a), *points.lon_lat(b))
        for a, b in combinations(location_cols, 2)
    )
    gaps = F.struct(
        F.when(
            F.size("_times") > 1, F.call_function("div", span_micros, F.lit(1000))
        ).alias("time_gap_ms"),
        F.greatest(*distances).alias("place_gap_m"),
    )
    return (
        conform(posts, STORED_TIME_AND_LOCATION)
        .withColumns(
            {
                "_times": F.array_compact(F.array(*time_sources().values())),
                **location_cols,
            }
        )
        # A generator computes the gaps once; otherwise predicate pushdown would repeat all their parsing in the filter.
        .select("record_id", F.inline(F.array(gaps)))
        .filter(
            (F.col("time_gap_ms") >= min_gap_ms) | (F.col("place_gap_m") > tolerance_m)
        )
    )
