"""Suggest circular areas to monitor using spherical k-means.

Centres are initialised from a grid summary of bounded size that still represents isolated outliers. Lloyd's algorithm
then runs over all distinct locations, weighted by post count, and collects only one row per centre to the driver.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoterms.functions import grid, sphere
from geoterms.operators.ranking import exact_quantile
from geoterms.operators.selection import located
from geoterms.session import materialize

_MAX_SUMMARY_CELLS = 5_000
# Cell sizes range from 2 m to 600 km. The coarsest grid has only 2,048 cells worldwide.
_SUMMARY_ZOOMS = (24, 21, 18, 15, 12, 9, 6)
_SEED_TRIALS = 8
_MAX_PASSES = 100
_SQUARED_CHORD_SQL = "pow(x - ({}D), 2) + pow(y - ({}D), 2) + pow(z - ({}D), 2)"
_RESULT_SCHEMA = (
    "centre_no INT, lon DOUBLE, lat DOUBLE, post_count BIGINT, radius_m DOUBLE"
)

LonLat = tuple[float, float]


def suggest_areas(
    posts: DataFrame,
    *,
    count: int = 20,
    share: Fraction = Fraction(9, 10),
    tolerance: float = 0.01,
    seed: int = 0,
) -> DataFrame:
    """Return ``count`` cluster centres with their post counts, or one per distinct location if there are fewer.

    ``radius_m`` is the smallest radius covering ``share`` of a centre's ``post_count``. Iteration stops when the
    relative drop in the sum of squared distances is within ``tolerance``. Raises ``RuntimeError`` on non-convergence.
    """
    lon, lat = F.col("lon"), F.col("lat")
    canonical_lon = (
        F.when(F.abs(lat) == 90, 0.0).when(lon == 180, -180.0).otherwise(lon)
    )
    points = materialize(
        located(posts)
        .groupBy(canonical_lon.alias("lon"), "lat")
        .agg(F.count("*").alias("weight"))
        .withColumns(dict(zip("xyz", sphere.unit_vector("lon", "lat"))))
    )
    sample_rows = points.select("lon", "lat").take(count + 1)
    if not sample_rows:
        return posts.sparkSession.createDataFrame([], _RESULT_SCHEMA)
    if len(sample_rows) <= count:
        centres = [tuple(row) for row in sample_rows]
    else:
        centres = _refine_centres(
            points, _init_centres(points, count, seed), count, tolerance
        )

    members = materialize(
        _assign_nearest_centre(points, sorted(centres)).drop(
            "lon", "lat", "x", "y", "z", "gaps"
        )
    )
    sizes = members.groupBy("centre_no", "centre_lon", "centre_lat").agg(
        F.sum("weight").alias("post_count")
    )
    radii = exact_quantile(
        members,
        "centre_no",
        "distance_m",
        "weight",
        share,
        F.floor(F.log1p("distance_m") * 10_000),
    )
    return sizes.join(radii, "centre_no").toDF(
        "centre_no", "lon", "lat", "post_count", "radius_m"
    )


def _to_unit_vectors(coords: list[LonLat]) -> np.ndarray:
    lon_rad, lat_rad = np.radians(np.array(coords)).T
    return np.column_stack(
        [
            np.cos(lat_rad) * np.cos(lon_rad),
            np.cos(lat_rad) * np.sin(lon_rad),
            np.sin(lat_rad),
        ]
    )


def _double_array_literal(values) -> Column:
    return F.expr("array(" + ", ".join(f"{float(value)!r}D" for value in values) + ")")


def _assign_nearest_centre(points: DataFrame, centres: list[LonLat]) -> DataFrame:
    """Add each point's nearest centre and distance. Chord length preserves arc-length order and avoids trigonometry."""
    sq_distances_sql = ", ".join(
        _SQUARED_CHORD_SQL.format(*vector)
        for vector in _to_unit_vectors(centres).tolist()
    )
    lons, lats = (
        F.element_at(_double_array_literal(values), F.col("centre_no"))
        for values in zip(*centres)
    )
    return (
        points.withColumn("gaps", F.expr(f"array({sq_distances_sql})"))
        .withColumn(
            "centre_no", F.array_position("gaps", F.array_min("gaps")).cast("int")
        )
        .withColumns({"centre_lon": lons, "centre_lat": lats})
        .withColumn(
            "distance_m", sphere.distance_m("centre_lon", "centre_lat", "lon", "lat")
        )
    )


def _init_centres(points: DataFrame, k: int, seed: int) -> list[LonLat]:
    """Choose initial centres with greedy k-means++ on the finest grid whose estimated occupied cells fit the limit."""
    max_zoom = _SUMMARY_ZOOMS[0]
    grid_df = points.withColumns(
        {
            "column": grid.cell_x(F.col("lon"), max_zoom),
            "row": grid.cell_y(F.col("lat"), max_zoom),
        }
    )
    shifts = (max_zoom - zoom for zoom in _SUMMARY_ZOOMS)
    cell_keys = [
        F.xxhash64(F.shiftright("column", bits), F.shiftright("row", bits))
        for bits in shifts
    ]
    cell_counts = grid_df.agg(
        *(F.hll_sketch_estimate(F.hll_sketch_agg(key)) for key in cell_keys)
    ).first()
    cell_key = next(
        key
        for key, cell_count in zip(cell_keys, cell_counts)
        if cell_count <= _MAX_SUMMARY_CELLS
    )
    centroid = sphere.spherical_centroid("lon", "lat", "weight")
    summary = sorted(
        grid_df.groupBy(cell_key).agg(F.sum("weight"), *centroid).collect()
    )

    coords = [(lon, lat) for _, _, lon, lat in summary]
    vectors = _to_unit_vectors(coords)
    weights = np.array([row[1] for row in summary], dtype=float)
    rng = np.random.default_rng(seed)
    centres = []
    sq_distances = np.full(len(coords), 4.0)
    while len(centres) < k and (sampling_weights := weights * sq_distances).any():
        candidates = rng.choice(
            len(coords), _SEED_TRIALS, p=sampling_weights / sampling_weights.sum()
        )
        candidate_sq_distances = np.minimum(
            sq_distances, ((vectors[candidates, None] - vectors) ** 2).sum(axis=2)
        )
        best_index = np.argmin(candidate_sq_distances @ weights)
        centres.append(coords[candidates[best_index]])
        sq_distances = candidate_sq_distances[best_index]
    return centres


def _refine_centres(
    points: DataFrame, centres: list[LonLat], k: int, tolerance: float
) -> list[LonLat]:
    """Run Lloyd's algorithm, reinitialising missing or empty clusters at the highest-cost points."""
    cost = F.col("weight") * F.pow("distance_m", 2)
    mean_lon, mean_lat = sphere.vector_to_lon_lat(
        *(F.sum(F.col(axis) * F.col("weight")) for axis in "xyz")
    )
    previous_centres = centres
    previous_cost = math.inf
    for _ in range(_MAX_PASSES):
        members = _assign_nearest_centre(points, centres)
        clusters = sorted(
            members.groupBy("centre_no")
            .agg(F.sum(cost).alias("cost"), mean_lon, mean_lat)
            .collect()
        )
        if len(clusters) < k:
            new_centres = (
                members.orderBy(cost.desc(), "lon", "lat")
                .select("lon", "lat")
                .take(k - len(clusters))
            )
            centres = [centres[cluster.centre_no - 1] for cluster in clusters] + [
                tuple(row) for row in new_centres
            ]
            previous_cost = math.inf
            continue
        total_cost = sum(cluster.cost for cluster in clusters)
        if total_cost >= previous_cost * (1 - tolerance):
            return previous_centres
        previous_centres = centres
        previous_cost = total_cost
        centres = [(lon, lat) for _, _, lon, lat in clusters]
    raise RuntimeError(
        f"the centres are not settled after {_MAX_PASSES} passes; allow a greater tolerance"
    )
