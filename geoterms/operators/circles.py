"""Spatial joins between points and the circles that contain them."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoterms.functions import grid, sphere
from geoterms.functions.logic import any_of
from geoterms.operators.joins import get_broadcast_limit, lookup_join, total_bytes
from geoterms.session import materialize

# Cells of about 1.2 km, 10 km, 80 km, 630 km and 5,000 km.
ZOOMS = (15, 12, 9, 6, 3)
MAX_CELLS_PER_CIRCLE = 150

ColumnResolver = Callable[[str], Column]
# An extra join predicate, built from a resolver for the point's columns.
JoinCondition = Callable[[ColumnResolver], Column]

_PLACE_VECTOR = ("_x", "_y", "_z")
_PROBE_COLUMNS = (*_PLACE_VECTOR, "_finest_cell")
_CENTRE_VECTOR = ("_centre_x", "_centre_y", "_centre_z")
# A few nanometres, scaled to the unit sphere, so that floating-point error cannot exclude a point on the boundary.
_BOUNDARY_MARGIN = 1e-15
_BBOX_COLUMNS = ("_west", "_east", "_south", "_north")
# Circles centred in the same sector share one bounding box in the scan filter, giving at most 15 boxes.
_SECTOR_DEGREES = 90


@cache
def _cell_cover_projections() -> tuple[dict[str, Column], ...]:
    """Return the projections that expand a circle into cells. Cached: they are slow to build and never vary by join."""
    west, east, south, north = map(F.col, _BBOX_COLUMNS)
    zoom = F.col("_zoom")

    def fits_cell_limit(candidate_zoom: Column) -> Column:
        cells_per_degree = grid.width(candidate_zoom) / 360.0
        return ((east - west) * cells_per_degree + 2) * (
            (north - south) * cells_per_degree + 2
        ) <= MAX_CELLS_PER_CIRCLE

    first_column = grid.unwrapped_x(west, zoom)
    last_column = F.least(
        grid.unwrapped_x(east, zoom), first_column + grid.width(zoom) - 1
    )
    return (
        {
            **dict(
                zip(
                    _BBOX_COLUMNS,
                    sphere.bounding_box("centre_lon", "centre_lat", "radius_m"),
                )
            ),
            **dict(zip(_CENTRE_VECTOR, sphere.unit_vector("centre_lon", "centre_lat"))),
            "_chord": sphere.unit_chord_length(F.col("radius_m")) + _BOUNDARY_MARGIN,
        },
        {"_zoom": F.array_max(F.filter(F.lit(list(ZOOMS)), fits_cell_limit))},
        {"_column": F.explode(F.sequence(first_column, last_column))},
        {
            "_row": F.explode(
                F.sequence(grid.cell_y(south, zoom), grid.cell_y(north, zoom))
            )
        },
        {
            "_cell": grid.cell_key(
                zoom, F.pmod("_column", grid.width(zoom)), F.col("_row")
            )
        },
    )


@cache
def _probe_columns() -> Column:
    """Build ``_PROBE_COLUMNS``: a point's unit vector and its finest cell, which is null for a null point.

    A generator computes them once. Spark would inline a projection into each join condition, repeating the trigonometry
    for every circle in a method too long for the JVM to compile.
    """
    zoom = max(ZOOMS)
    cell = grid.cell_key(
        zoom, grid.cell_x(F.col("lon"), zoom), grid.cell_y(F.col("lat"), zoom)
    )
    return F.inline(
        F.array(F.struct(*map(F.zeroifnull, sphere.unit_vector("lon", "lat")), cell))
    ).alias(*_PROBE_COLUMNS)


@cache
def _cell_key_at_zoom(zoom: int, of_place: ColumnResolver = F.col) -> Column:
    return grid.parent_cell_key(of_place("_finest_cell"), max(ZOOMS), zoom)


def _circle_contains(of_place: ColumnResolver, of_circle: ColumnResolver) -> Column:
    """Test containment by chord length, which increases with arc length and needs no trigonometry."""
    squared_diffs = (
        F.pow(of_place(point_axis) - of_circle(centre_axis), 2)
        for point_axis, centre_axis in zip(_PLACE_VECTOR, _CENTRE_VECTOR)
    )
    return sum(squared_diffs) <= F.pow(of_circle("_chord"), 2)


@cache
def _is_inside(of_place: ColumnResolver = F.col) -> Column:
    return _circle_contains(of_place, F.col)


def _outer_col(name: str) -> Column:
    return F.col(name).outer()


def _apply_projections(
    df: DataFrame, projections: tuple[dict[str, Column], ...]
) -> DataFrame:
    for columns in projections:
        df = df.withColumns(columns)
    return df


class CircleIndex:
    """Spatial index of circles (``lon``, ``lat``, ``radius_m``) for matching points (valid ``lon``, ``lat``).

    Circles of any size may overlap and may cross the antimeridian or a pole. Each is indexed by a few grid cells at
    one zoom, and each point looks up its own cell at every zoom, giving an equi-join that matches a pair at most
    once. A bounding-box prefilter runs first, which enables data skipping on a spatially organised table.
    """

    def __init__(self, circles: DataFrame) -> None:
        renamed_circles = circles.withColumnsRenamed(
            {"lon": "centre_lon", "lat": "centre_lat"}
        )
        self._sized = _apply_projections(renamed_circles, _cell_cover_projections()[:2])
        cells = materialize(
            _apply_projections(self._sized, _cell_cover_projections()[2:])
        )
        self.cover = cells.select(
            *renamed_circles.columns, *_CENTRE_VECTOR, "_chord", "_cell"
        )
        sector_keys = (
            F.floor(F.col(axis) / _SECTOR_DEGREES)
            for axis in ("centre_lon", "centre_lat")
        )
        bbox = F.struct(
            *(
                agg_func(edge)
                for agg_func, edge in zip((F.min, F.max) * 2, _BBOX_COLUMNS)
            )
        ).alias("box")
        sector_aggregates = F.collect_set("_zoom").alias("zooms"), total_bytes(
            self.cover
        ).alias("bytes")
        sectors = cells.groupBy(*sector_keys).agg(bbox, *sector_aggregates).collect()
        self._in_boxes = sphere.in_any_box(sector.box for sector in sectors)
        self._zooms = sorted({zoom for sector in sectors for zoom in sector.zooms}) or [
            min(ZOOMS)
        ]
        self._small = sum(sector.bytes for sector in sectors) <= get_broadcast_limit(
            circles.sparkSession
        )

    def nearby(self, points: DataFrame) -> DataFrame:
        """Return the points within the circles' bounding boxes."""
        return points.filter(self._in_boxes)

    def narrow(self, points: DataFrame, also: JoinCondition | None = None) -> DataFrame:
        """Filter out points that :meth:`pair` would not match, ahead of expensive processing. Requires no shuffle.

        If the index is too large to broadcast, only the bounding-box filter is applied.
        """
        if not self._small:
            return self.nearby(points)
        cells = (_cell_key_at_zoom(zoom, _outer_col) for zoom in self._zooms)
        condition = (
            also(_outer_col) & _is_inside(_outer_col)
            if also
            else _is_inside(_outer_col)
        )
        exists_subqueries = (
            F.broadcast(self.cover)
            .filter((F.col("_cell") == cell) & condition)
            .exists()
            for cell in cells
        )
        return (
            self.nearby(points)
            .select("*", _probe_columns())
            .filter(any_of(exists_subqueries))
            .drop(*_PROBE_COLUMNS)
        )

    def pair(self, points: DataFrame, also: JoinCondition | None = None) -> DataFrame:
        """Join each point to every circle containing it, with the centre as ``centre_lon`` and ``centre_lat``."""
        probes = points.select("*", _probe_columns()).withColumn(
            "_cell", F.explode(F.array(*map(_cell_key_at_zoom, self._zooms)))
        )
        return (
            lookup_join(probes, self.cover, "_cell", small=self._small)
            .filter(also(F.col) & _is_inside() if also else _is_inside())
            .drop("_cell", "_chord", *_PROBE_COLUMNS, *_CENTRE_VECTOR)
        )

    def with_least(self, points: DataFrame, column: str) -> DataFrame:
        """Add the minimum of ``column`` over the circles containing each point; null for unmatched or null points.

        Preserves the row count. Best for circles of similar size, since all are indexed at the largest one's zoom.
        """
        cover = _apply_projections(
            self._sized.withColumn("_zoom", F.lit(self._zooms[0])),
            _cell_cover_projections()[2:],
        )
        cell_circles = F.collect_list(
            F.struct(column, *_CENTRE_VECTOR, "_chord")
        ).alias("_listed")
        probes = points.select("*", _probe_columns()).withColumn(
            "_cell", _cell_key_at_zoom(self._zooms[0])
        )
        values = F.transform(
            "_listed",
            lambda circle: F.when(
                _circle_contains(F.col, circle.getField), circle[column]
            ),
        )
        joined = lookup_join(
            probes,
            materialize(cover.groupBy("_cell").agg(cell_circles)),
            "_cell",
            "left",
        )
        return joined.withColumn(column, F.array_min(values)).drop(
            "_cell", "_listed", *_PROBE_COLUMNS
        )


def join_circles(
    points: DataFrame, circles: DataFrame, *, also: Column | None = None
) -> DataFrame:
    """Join each point to every circle that contains it and satisfies ``also``; see :class:`CircleIndex`."""
    index = CircleIndex(circles)
    return index.pair(index.nearby(points), None if also is None else lambda _: also)


def join_areas(points: DataFrame, areas: DataFrame, *extra_cols: str) -> DataFrame:
    """Join each point to every monitored area that contains it, adding ``area_id`` and the named area columns."""
    return join_circles(
        points, areas.select("area_id", "lon", "lat", "radius_m", *extra_cols)
    )
