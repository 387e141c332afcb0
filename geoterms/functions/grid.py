"""Hierarchical global grid. At ``zoom`` z the grid is 2**z square cells wide and half as many high."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from geoterms.functions.sphere import METRES_PER_DEGREE

# Cells of about 40 m, smaller than the area that any data file or page is likely to cover.
SORT_ZOOM = 20

Zoom = Column | int


def width(zoom: Zoom) -> Column:
    """Return the number of cells along the equator."""
    return (
        F.lit(1 << zoom)
        if isinstance(zoom, int)
        else F.call_function("shiftleft", F.lit(1), zoom)
    )


def unwrapped_x(lon: Column, zoom: Zoom) -> Column:
    """Return the cell offset east of the antimeridian.

    The offset may be negative or exceed the grid width for longitudes outside [-180, 180].
    """
    return F.floor((lon + 180.0) / 360.0 * width(zoom))


def cell_x(lon: Column, zoom: Zoom) -> Column:
    """Return the grid column of a longitude; 180 and -180 map to the same column."""
    return F.pmod(unwrapped_x(lon, zoom), width(zoom))


def cell_y(lat: Column, zoom: Zoom) -> Column:
    """Return the grid row of a latitude; the north pole maps to the top row."""
    return F.least(
        F.floor((lat + 90.0) / 360.0 * width(zoom)), F.shiftright(width(zoom), 1) - 1
    )


def cell_key(zoom: Zoom, x: Column, y: Column) -> Column:
    """Encode a cell as a single join key, unique across zoom levels up to 24."""
    return (
        F.shiftleft(F.lit(zoom).cast("long"), 48) + F.shiftleft(x.cast("long"), 24) + y
    )


def parent_cell_key(key: Column, zoom: int, parent_zoom: int) -> Column:
    """Convert a :func:`cell_key` at ``zoom`` to the key of its enclosing cell at the coarser ``parent_zoom``."""
    axis_mask = (1 << parent_zoom) - 1
    return (
        F.shiftright(key, zoom - parent_zoom)
        .bitwiseAND(axis_mask << 24 | axis_mask)
        .bitwiseOR(parent_zoom << 48)
    )


def cell_centre(zoom: Zoom, x: Column, y: Column) -> tuple[Column, Column]:
    """Return the longitude and latitude of a cell's centre."""
    cell_size_deg = 360.0 / width(zoom)
    return (x + 0.5) * cell_size_deg - 180.0, (y + 0.5) * cell_size_deg - 90.0


def max_cell_radius_m(zoom: int) -> float:
    """Return an upper bound on the distance from a cell's centre to any point in the cell."""
    return 360.0 / (1 << zoom) * METRES_PER_DEGREE * math.sqrt(0.5) + 0.01


def z_order(lon: Column, lat: Column) -> Column:
    """Return the Z-order (Morton) code, a sort key that clusters nearby points."""

    def spread_bits(index: Column) -> Column:
        # Parsing binary digits as base 4 inserts a zero bit between adjacent bits.
        return F.conv(F.bin(index), 4, 10).cast("long")

    return spread_bits(cell_x(lon, SORT_ZOOM)) * 2 + spread_bits(cell_y(lat, SORT_ZOOM))
