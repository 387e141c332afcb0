"""Count the other authors with a mention nearby in space and time, exactly and without a pairwise self-join of posts.

*Time.* A mention makes its author present for one window before and after it. Time is bucketed into slots two windows
long, so in any slot a mention covers either the slot's start or its end. However often an author posts, their
presence in a slot thus reduces to two bounds, ``until`` and ``since``, which ``max`` and ``min`` aggregate map-side.
A running sum over those bounds gives the number of authors present at each timestamp.

*Space.* Mentions are indexed by the cubes of a 3D grid, which has no discontinuity at the poles or the antimeridian.
Dense cubes are split level by level. An author in range of a whole cube is counted once for all its mentions, and only
those whose range partly covers it go on to the next level. Distances are computed only to a leaf cube's few points.
"""

from __future__ import annotations

from functools import cache, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoterms.functions import sphere
from geoterms.functions.times import MICROS_PER_SECOND
from geoterms.operators.joins import lookup_join
from geoterms.session import materialize

_AXES = ("x", "y", "z")
_LOCATION_COLUMNS = ("lon", "lat", *_AXES)
_SPLITS_PER_AXIS = 4
_MAX_LEVEL = 10
_POINT_LEVEL = -1
# Safety margin for cube-level range checks, which defers boundary cases to the per-point check.
_MARGIN_M = 1e-4
# The per-point check tolerates only floating-point error.
_BOUNDARY_MARGIN_M = 1e-8


def count_corroborating_authors(
    mentions: DataFrame,
    *,
    radius_m: float = 1_000.0,
    window_s: int = 1_800,
    spots_per_cube: int = 512,
) -> DataFrame:
    """Count, per mention, the distinct ``other_authors`` with one within ``radius_m`` and ``window_s``, both inclusive.

    ``mentions`` must have non-null ``record_id``, ``user_id``, ``timestamp``, ``lon`` and ``lat``. Each cube is split
    until it contains at most ``spots_per_cube`` distinct points per slot; this setting affects only performance.
    """
    if radius_m <= 0 or window_s <= 0:
        raise ValueError("radius_m and window_s must be positive")
    max_chord_m = sphere.chord_length_m(radius_m)
    window_micros = window_s * MICROS_PER_SECOND
    edge_m = 2 * (max_chord_m + _MARGIN_M)
    position = {
        name: axis * sphere.EARTH_RADIUS_M
        for name, axis in zip(_AXES, sphere.unit_vector("lon", "lat"))
    }
    epoch_micros = F.unix_micros("timestamp")
    slotted_mentions = mentions.select(
        "record_id",
        "user_id",
        "lon",
        "lat",
        epoch_micros.alias("at"),
        _time_slot_start(epoch_micros, window_micros).alias("slot"),
    )
    probes = materialize(slotted_mentions.withColumns(position))
    points = materialize(
        probes.groupBy("slot", *_LOCATION_COLUMNS).agg(
            F.min("at").alias("first"), F.max("at").alias("last")
        )
    )

    one_author = F.lit(1).alias("authors")
    presences = materialize(_build_author_presences(probes, window_micros, edge_m))
    resolved_presences = []
    for depth in range(_MAX_LEVEL + 1):
        indexed_points = points.withColumn("node", _cube_key(edge_m, depth))
        dense_cubes = materialize(
            indexed_points.groupBy("slot", "node")
            .count()
            .filter(F.col("count") > spots_per_cube)
        )
        if depth == _MAX_LEVEL or dense_cubes.isEmpty():
            resolved_presences.append(
                _match_presences_to_points(presences, indexed_points, max_chord_m)
            )
            break
        indexed_points = lookup_join(
            indexed_points, dense_cubes, ["slot", "node"], "left"
        )
        resolved_presences.append(
            _match_presences_to_points(
                presences, indexed_points.filter(F.isnull("count")), max_chord_m
            )
        )
        points = materialize(
            indexed_points.filter(F.isnotnull("count")).drop("node", "count")
        )
        subcube_presences = materialize(
            _split_into_subcubes(presences, points, edge_m, depth + 1, max_chord_m)
        )
        resolved_presences.append(
            subcube_presences.filter(~F.col("undecided")).select(
                "slot", "node", "until", "since", one_author
            )
        )
        presences = subcube_presences.filter(F.col("undecided")).drop("undecided")

    node_keys = [
        *(_cube_key(edge_m, level) for level in range(1, depth + 1)),
        _point_key(),
    ]
    queries = probes.select(
        "record_id", "slot", "at", F.explode(F.array(*node_keys)).alias("node")
    )
    author_counts = _count_authors_present(
        reduce(DataFrame.unionByName, resolved_presences), queries
    )
    # Subtract the mention's own author, who is always included in the count.
    other_authors = (F.sum("authors") - 1).alias("other_authors")
    return (
        queries.join(author_counts, ["slot", "node", "at"])
        .groupBy("record_id")
        .agg(other_authors)
    )


def _time_slot_start(epoch_micros: Column, window_micros: int) -> Column:
    """Return the start of the slot containing a timestamp, in epoch microseconds."""
    return epoch_micros - F.pmod(epoch_micros, F.lit(2 * window_micros))


def _node_key(level: int, *indices: Column) -> Column:
    """Return a 64-bit hash key for a cube or point, which is far cheaper to join and group on than its coordinates."""
    return F.xxhash64(F.lit(level), *indices)


@cache
def _cube_key(edge_m: float, level: int) -> Column:
    return _node_key(
        level,
        *(F.floor(F.col(axis) / edge_m * _SPLITS_PER_AXIS**level) for axis in _AXES),
    )


def _point_key() -> Column:
    return _node_key(_POINT_LEVEL, F.col("lon"), F.col("lat"), F.lit(0))


def _presence_aggregates() -> tuple[Column, Column]:
    return F.max("until").alias("until"), F.min("since").alias("since")


def _overlaps_in_time() -> Column:
    return (F.col("until") >= F.col("first")) | (F.col("since") <= F.col("last"))


def _build_author_presences(
    probes: DataFrame, window_micros: int, edge_m: float
) -> DataFrame:
    """Return each author's presence per point and slot, replicated to the eight top-level cubes around the point."""
    since = F.col("at") - window_micros
    until = F.col("at") + window_micros
    null_bound = F.lit(None).cast("long")
    slot_intervals = F.array(
        F.struct(
            _time_slot_start(since, window_micros).alias("slot"),
            null_bound.alias("until"),
            since.alias("since"),
        ),
        F.struct(
            _time_slot_start(until, window_micros).alias("slot"),
            until.alias("until"),
            null_bound.alias("since"),
        ),
    )
    presences = (
        probes.select("user_id", *_LOCATION_COLUMNS, F.inline(slot_intervals))
        .groupBy("slot", "user_id", *_LOCATION_COLUMNS)
        .agg(*_presence_aggregates())
    )
    presences = presences.withColumn(
        "single_place", F.count("*").over(Window.partitionBy("slot", "user_id")) == 1
    )
    columns = presences.columns
    for axis in _AXES:
        lower_index = F.floor(F.col(axis) / edge_m - 0.5)
        presences = presences.withColumn(
            f"cube_{axis}", F.explode(F.array(lower_index, lower_index + 1))
        )
    return presences.select(
        *columns, _node_key(0, *(F.col(f"cube_{axis}") for axis in _AXES)).alias("node")
    )


def _split_into_subcubes(
    presences: DataFrame,
    points: DataFrame,
    edge_m: float,
    level: int,
    max_chord_m: float,
) -> DataFrame:
    """Propagate presences to the non-empty sub-cubes in their range.

    A presence in range of a whole sub-cube needs no further distance checks there, so its location is set to null. An
    author is ``undecided`` in a sub-cube while any of their rows still has a location.
    """
    bboxes = points.groupBy(
        "slot",
        _cube_key(edge_m, level - 1).alias("node"),
        _cube_key(edge_m, level).alias("child"),
    ).agg(
        *(F.min(axis).alias(f"low_{axis}") for axis in _AXES),
        *(F.max(axis).alias(f"high_{axis}") for axis in _AXES),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )
    offsets = [
        (F.col(f"low_{axis}") - F.col(axis), F.col(axis) - F.col(f"high_{axis}"))
        for axis in _AXES
    ]
    min_distance = F.sqrt(
        sum(F.pow(F.greatest(below, above, F.lit(0.0)), 2) for below, above in offsets)
    )
    max_distance = F.sqrt(
        sum(F.pow(F.least(below, above), 2) for below, above in offsets)
    )
    candidates = (
        lookup_join(presences, materialize(bboxes), ["slot", "node"])
        .filter(
            _overlaps_in_time()
            & (F.isnull("lon") | (min_distance <= max_chord_m + _MARGIN_M))
        )
        .withColumn("partly", max_distance > max_chord_m - _MARGIN_M)
        .withColumns(
            {
                "node": F.col("child"),
                **{
                    name: F.when(F.col("partly"), F.col(name))
                    for name in _LOCATION_COLUMNS
                },
            }
        )
    )
    multi_location = (
        candidates.filter(~F.col("single_place"))
        .groupBy("slot", "node", "user_id", "single_place", *_LOCATION_COLUMNS)
        .agg(*_presence_aggregates())
        .withColumn(
            "undecided",
            F.count("lon").over(Window.partitionBy("slot", "node", "user_id")) > 0,
        )
    )
    # An author who posted from a single location has one row per sub-cube, so no shuffle is needed.
    single_location = candidates.filter("single_place").withColumn(
        "undecided", F.isnotnull("lon")
    )
    return multi_location.union(single_location.select(*multi_location.columns))


def _match_presences_to_points(
    presences: DataFrame, points: DataFrame, max_chord_m: float
) -> DataFrame:
    """Match the remaining presences to each point of a leaf cube, counting the ``authors`` that share each presence.

    Only the time between a point's ``first`` and ``last`` mention matters. Once clipped to that interval, presences of
    single-location authors are mostly identical, so they are counted map-side instead of being shuffled individually.
    """
    target_position = F.struct(*_AXES).alias("there")
    targets = points.select(
        "slot", "node", _point_key().alias("spot"), target_position, "first", "last"
    )
    chord = F.sqrt(
        sum(F.pow(F.col(axis) - F.col(f"there.{axis}"), 2) for axis in _AXES)
    )
    clipped_bounds = {
        "until": F.when(F.col("until") >= F.col("first"), F.least("until", "last")),
        "since": F.when(F.col("since") <= F.col("last"), F.greatest("since", "first")),
    }
    is_single_location = F.col("single_place")
    return (
        lookup_join(presences, targets, ["slot", "node"])
        .filter(
            _overlaps_in_time()
            & (F.isnull("lon") | (chord <= max_chord_m + _BOUNDARY_MARGIN_M))
        )
        .withColumns({**clipped_bounds, "node": F.col("spot")})
        .groupBy(
            "slot",
            "node",
            is_single_location,
            F.when(~is_single_location, F.col("user_id")),
            *(F.when(is_single_location, F.col(bound)) for bound in clipped_bounds),
        )
        .agg(
            *_presence_aggregates(),
            F.when(is_single_location, F.count("*")).otherwise(1).alias("authors"),
        )
        .select("slot", "node", "until", "since", "authors")
    )


def _count_authors_present(presences: DataFrame, queries: DataFrame) -> DataFrame:
    """Count the ``authors`` present per slot and node at every timestamp in ``queries``."""

    def build_delta(epoch_micros: Column, sign: int) -> Column:
        return F.struct(
            epoch_micros.alias("at"), (F.col("authors") * sign).alias("change")
        )

    covers_slot_start = F.isnotnull("until")
    deltas = F.array(
        build_delta(F.when(covers_slot_start, F.col("slot")), 1),
        build_delta(
            F.when(covers_slot_start, F.least(F.col("until") + 1, "since")), -1
        ),
        build_delta(F.col("since"), 1),
    )
    return (
        presences.select("slot", "node", F.inline(deltas))
        .filter(F.isnotnull("at"))
        .unionByName(queries.select("slot", "node", "at", F.lit(0).alias("change")))
        .groupBy("slot", "node", "at")
        .agg(F.sum("change").alias("net"), F.max(F.col("change") == 0).alias("asked"))
        .withColumn(
            "authors",
            F.sum("net").over(Window.partitionBy("slot", "node").orderBy("at")),
        )
        .filter(F.col("asked"))
    )
