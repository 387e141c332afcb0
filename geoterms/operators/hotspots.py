"""Event detection: connected spatiotemporal clusters in which a word is unusually frequent."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoterms.operators.components import connected_components
from geoterms.operators.counting import degree_cell
from geoterms.operators.matching import with_hits
from geoterms.operators.selection import filter_dated_posts, located
from geoterms.session import materialize

CELLS_PER_DEGREE = 100

_CELLS_PER_180_DEGREES = 180 * CELLS_PER_DEGREE
_AXIS_BITS = 16
# Only half of the 26 neighbour offsets are needed, since the adjacent cell covers the opposite direction.
_NEIGHBOUR_OFFSETS = [
    list(offset) for offset in product((-1, 0, 1), repeat=3) if offset > (0, 0, 0)
]


def _pack_cell_key(epoch_day: Column, x: Column, y: Column) -> Column:
    """Pack (day, x, y) into an order-preserving integer key, wrapping x at the antimeridian."""
    wrapped_x = F.pmod(x + _CELLS_PER_180_DEGREES, F.lit(2 * _CELLS_PER_180_DEGREES))
    return (
        F.shiftleft(
            F.shiftleft(epoch_day.cast("long"), _AXIS_BITS) + wrapped_x, _AXIS_BITS
        )
        + y
        + _CELLS_PER_180_DEGREES
    )


def _unpack_cell_key(cell_key: Column) -> tuple[Column, Column, Column]:
    x, y = (
        F.shiftright(cell_key, shift).bitwiseAND((1 << _AXIS_BITS) - 1)
        - _CELLS_PER_180_DEGREES
        for shift in (_AXIS_BITS, 0)
    )
    return (
        F.shiftright(cell_key, 2 * _AXIS_BITS).cast("int"),
        x.cast("int"),
        y.cast("int"),
    )


def _decode_cell_columns(
    cell_key: Column, day_name: str, x_name: str, y_name: str
) -> list[Column]:
    epoch_day, x, y = _unpack_cell_key(cell_key)
    return [
        F.date_from_unix_date(epoch_day).cast("string").alias(day_name),
        x.alias(x_name),
        y.alias(y_name),
    ]


def find_word_hotspots(
    posts: DataFrame,
    word: str,
    *,
    min_mentions: int = 2,
    min_share: float = 0.25,
    **options,
) -> DataFrame:
    """Return each hot cell, labelled with its hotspot's minimum cell as ``root_day``, ``root_x`` and ``root_y``.

    A cell covers one UTC day and a 0.01-degree square. It is hot if at least ``min_mentions`` posts contain the word
    and they make up at least ``min_share`` of its posts. Hot cells that are adjacent in space or time, including
    diagonally, belong to the same hotspot.
    """
    mentions = F.count_if(F.col("hits") > 0)
    hot_cells = materialize(
        with_hits(filter_dated_posts(located(posts)), word, **options)
        .groupBy(
            _pack_cell_key(F.unix_date("day"), *degree_cell(CELLS_PER_DEGREE)).alias(
                "node"
            )
        )
        .agg(
            mentions.alias("mentions"),
            (mentions >= F.count("*") * min_share).alias("common"),
        )
        .filter(F.col("common") & (F.col("mentions") >= min_mentions))
    )
    neighbour_coords = (
        coord + F.col("step")[axis]
        for axis, coord in enumerate(_unpack_cell_key(F.col("node")))
    )
    edges = (
        hot_cells.select("node", F.explode(F.lit(_NEIGHBOUR_OFFSETS)).alias("step"))
        .select("node", _pack_cell_key(*neighbour_coords).alias("neighbour"))
        .join(
            hot_cells.select(F.col("node").alias("neighbour")), "neighbour", "left_semi"
        )
    )
    return hot_cells.join(connected_components(edges), "node", "left").select(
        *_decode_cell_columns(F.col("node"), "day", "cell_x", "cell_y"),
        "mentions",
        *_decode_cell_columns(
            F.coalesce("root", "node"), "root_day", "root_x", "root_y"
        ),
    )
