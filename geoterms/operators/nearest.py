"""Exact nearest-neighbour search between posts and area centres, with no maximum distance.

Centres are compared with grid cells rather than with posts. Coarse cells are pruned for each centre using the
triangle inequality, the rest are split into their non-empty child cells, and only the candidates remaining at the
finest zoom are joined to posts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoterms.functions import grid, sphere
from geoterms.operators.joins import lookup_join
from geoterms.operators.ranking import top_n_per_group
from geoterms.operators.selection import located
from geoterms.session import materialize

# Cell sizes of about 1,250 km, 40 km and 1.2 km.
_ZOOMS = (5, 10, 15)
_CELL_COLUMNS = ["x", "y"]


def _places(posts: DataFrame) -> DataFrame:
    x = grid.cell_x(F.col("lon"), _ZOOMS[-1])
    y = grid.cell_y(F.col("lat"), _ZOOMS[-1])
    return posts.select("record_id", "lon", "lat", x.alias("x"), y.alias("y"))


def _parent_cell_columns(zoom_delta: int, prefix: str = "") -> list[Column]:
    return [
        F.shiftright(axis, zoom_delta).alias(prefix + axis) for axis in _CELL_COLUMNS
    ]


def _find_candidate_cells(
    locations: DataFrame,
    areas: DataFrame,
    with_distance_bound: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the candidate (area, cell) pairs left after pruning, for non-empty cells at the finest zoom.

    ``with_distance_bound`` receives pairs with ``gap_m`` (distance from area centre to cell centre) and ``posts`` (the
    cell's post count). It adds ``sufficient_m``: the search distance that would give a complete result if every post
    were at its cell's centre.
    """
    cell_counts = materialize(
        locations.groupBy(*_CELL_COLUMNS).agg(F.count("*").alias("posts"))
    )
    centres = areas.select(
        "area_id",
        F.col("lon").alias("centre_lon"),
        F.col("lat").alias("centre_lat"),
        "radius_m",
    )
    grid_width = 1 << _ZOOMS[0]
    pairs = centres.withColumn(
        "x", F.explode(F.sequence(F.lit(0), F.lit(grid_width - 1)))
    )
    pairs = pairs.withColumn(
        "y", F.explode(F.sequence(F.lit(0), F.lit(grid_width // 2 - 1)))
    )
    for parent_zoom, zoom in zip((_ZOOMS[0], *_ZOOMS), _ZOOMS):
        cells = cell_counts.groupBy(*_parent_cell_columns(_ZOOMS[-1] - zoom)).agg(
            F.sum("posts").alias("posts")
        )
        cell_centre = grid.cell_centre(zoom, F.col("x"), F.col("y"))
        pair_distances = (
            cells.select("*", *_parent_cell_columns(zoom - parent_zoom, "parent_"))
            .join(
                pairs.withColumnsRenamed({"x": "parent_x", "y": "parent_y"}),
                ["parent_x", "parent_y"],
            )
            .withColumn(
                "gap_m", sphere.distance_m("centre_lon", "centre_lat", *cell_centre)
            )
        )
        is_candidate = F.col("gap_m") <= F.col(
            "sufficient_m"
        ) + 2 * grid.max_cell_radius_m(zoom)
        pairs = (
            with_distance_bound(pair_distances)
            .filter(is_candidate)
            .select(*centres.columns, *_CELL_COLUMNS)
        )
    return pairs


def nearest_area(posts: DataFrame, areas: DataFrame) -> DataFrame:
    """Return the area with the nearest centre for each post with a valid location.

    Includes the ``distance_m`` to that centre and whether the post is ``inside`` the area. Ties are broken by the
    smallest ``area_id``.
    """

    def with_nearest_centre_bound(pairs: DataFrame) -> DataFrame:
        return pairs.withColumn(
            "sufficient_m", F.min("gap_m").over(Window.partitionBy(*_CELL_COLUMNS))
        )

    def to_distance_struct(area: Column) -> Column:
        distance = sphere.distance_m(
            area["centre_lon"], area["centre_lat"], "lon", "lat"
        )
        return F.struct(
            distance.alias("distance_m"),
            *(area[name].alias(name) for name in ("area_id", "radius_m")),
        )

    locations = _places(located(posts))
    candidates = materialize(
        _find_candidate_cells(locations, areas, with_nearest_centre_bound)
        .groupBy(*_CELL_COLUMNS)
        .agg(
            F.collect_list(
                F.struct("area_id", "centre_lon", "centre_lat", "radius_m")
            ).alias("candidates")
        )
    )
    return (
        lookup_join(locations, candidates, _CELL_COLUMNS, "left")
        .select(
            "record_id",
            F.array_min(F.transform("candidates", to_distance_struct)).alias("nearest"),
        )
        .select("record_id", "nearest.*")
        .select(
            "record_id",
            "area_id",
            "distance_m",
            (F.col("distance_m") <= F.col("radius_m")).alias("inside"),
        )
    )


def find_nearest_posts(
    locations: DataFrame, areas: DataFrame, *, limit: int = 10
) -> DataFrame:
    """Return the ``limit`` posts nearest to each area's centre, ranked by distance.

    ``locations`` must have ``record_id`` and valid ``lon`` and ``lat``. Ties are broken by the smallest ``record_id``.
    """

    def with_kth_nearest_bound(pairs: DataFrame) -> DataFrame:
        area_window = Window.partitionBy("area_id")
        kth_distance = F.min(
            F.when(F.col("posts_so_far") >= limit, F.col("gap_m"))
        ).over(area_window)
        cumulative_counts = pairs.withColumn(
            "posts_so_far", F.sum("posts").over(area_window.orderBy("gap_m"))
        )
        return cumulative_counts.withColumn(
            "sufficient_m", F.coalesce(kth_distance, F.lit(float("inf")))
        )

    locations = materialize(_places(locations))
    candidates = materialize(
        _find_candidate_cells(locations, areas, with_kth_nearest_bound)
    )
    distance = sphere.distance_m("centre_lon", "centre_lat", "lon", "lat")
    pairs = lookup_join(locations, candidates, _CELL_COLUMNS).select(
        "area_id", "record_id", distance.alias("distance_m")
    )
    nearest_posts = top_n_per_group(
        pairs, "area_id", ["distance_m", "record_id"], limit
    )
    return nearest_posts.select("area_id", "rank", "record_id", "distance_m")
