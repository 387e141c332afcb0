"""Geometric median of each term's mentions: the point that minimises mean distance, which is robust to outliers.

Each pass aggregates a term's mentions into a polar grid centred on the current estimate, with finer cells near the
centre. This yields the estimate's exact mean distance and a summary of bounded size. Replacing mentions with their
centroid can only reduce the mean distance, so the summary's optimum gives both a lower bound on the true optimum and
the next estimate. A term converges once its estimate is close enough to that bound, usually in two or three passes.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoterms.functions import sphere
from geoterms.operators.joins import fits_broadcast, lookup_join
from geoterms.operators.matching import count_term_hits
from geoterms.operators.selection import located
from geoterms.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

# The grid has at most about 200 rings of 256 sectors per term, regardless of the number of mentions.
_SECTORS = 256
_RING_GROWTH = 1.1
_INNERMOST_RING_M = 0.1

_ELLIPSOID_ITERATIONS = 150
_FULL_STEP_PASSES = 3
_MAX_PASSES = 60

_ESTIMATE_COLUMNS = ["term_id", "guess_lon", "guess_lat"]
_EVALUATION_SCHEMA = (
    "term_id BIGINT, guess_lon DOUBLE, guess_lat DOUBLE, mentions BIGINT, mean_distance_m DOUBLE,"
    " lower_bound_m DOUBLE, east_m DOUBLE, north_m DOUBLE"
)


def find_term_epicentres(
    posts: DataFrame,
    terms: DataFrame,
    *,
    tolerance: float = 0.001,
    slack_m: float = 1.0,
) -> DataFrame:
    """Approximate the geometric median of each mentioned term.

    ``mean_distance_m`` is within the relative ``tolerance`` plus ``slack_m`` metres of the minimum. The bound uses a
    planar approximation around the estimate, which holds for regions a few hundred kilometres across.
    """
    mentions = count_term_hits(located(posts), terms, "lon", "lat")
    locations = materialize(
        mentions.groupBy("term_id", "lon", "lat").agg(F.count("*").alias("weight"))
    )
    estimates = (
        locations.groupBy("term_id")
        .agg(*sphere.spherical_centroid("lon", "lat", "weight"))
        .toDF(*_ESTIMATE_COLUMNS)
    )
    can_broadcast = fits_broadcast(estimates)

    distance = F.col("distance")
    bearing = F.col("course")
    weight = F.col("weight")
    polar_columns = {
        "distance": sphere.distance_m("guess_lon", "guess_lat", "lon", "lat"),
        "course": sphere.bearing("guess_lon", "guess_lat", "lon", "lat"),
    }
    ring = F.floor(
        F.log(_RING_GROWTH, F.greatest(distance, F.lit(_INNERMOST_RING_M)))
    ).alias("ring")
    sector = F.floor(bearing * (_SECTORS / math.tau)).alias("sector")
    moments = {
        "weight": 1,
        "distance": distance,
        "east": distance * F.sin(bearing),
        "north": distance * F.cos(bearing),
    }
    weighted_sums = [
        F.sum(weight * value).alias(name) for name, value in moments.items()
    ]
    # Reserve half of the error budget for the earth's curvature.
    is_converged = (
        F.col("mean_distance_m")
        <= F.col("lower_bound_m") * (1 + tolerance / 2) + slack_m / 2
    )

    converged = []
    for iteration in range(_MAX_PASSES):
        cells = (
            lookup_join(locations, estimates, "term_id", small=can_broadcast)
            .withColumns(polar_columns)
            .groupBy(*_ESTIMATE_COLUMNS, ring, sector)
        )
        evaluations = materialize(
            cells.agg(*weighted_sums)
            .groupBy(*_ESTIMATE_COLUMNS)
            .applyInPandas(_evaluate_estimate, _EVALUATION_SCHEMA)
        )
        converged.append(evaluations.where(is_converged))
        unconverged = evaluations.where(~is_converged)
        if unconverged.isEmpty():
            epicentres = reduce(DataFrame.union, converged).withColumnsRenamed(
                {"guess_lon": "lon", "guess_lat": "lat"}
            )
            return epicentres.select(
                "term_id", "mentions", "lon", "lat", "mean_distance_m"
            )
        # Damp later steps to avoid oscillating between two clusters of equal size.
        step_size = 1.0 if iteration < _FULL_STEP_PASSES else 0.5
        next_point = sphere.destination_point(
            "guess_lon",
            "guess_lat",
            F.col("east_m") * step_size,
            F.col("north_m") * step_size,
        )
        estimates = unconverged.select("term_id", *next_point).toDF(*_ESTIMATE_COLUMNS)
    raise RuntimeError(
        f"no epicentre within tolerance {tolerance} after {_MAX_PASSES} passes; allow a wider one"
    )


def _evaluate_estimate(guess: tuple, cells: pd.DataFrame) -> pd.DataFrame:
    weights = cells["weight"].to_numpy()
    total_weight = weights.sum()
    lower_bound, east, north = _planar_geometric_median(
        cells[["east", "north"]].to_numpy() / weights[:, None], weights / total_weight
    )
    return pd.DataFrame(
        [
            (
                *guess,
                total_weight,
                cells["distance"].sum() / total_weight,
                lower_bound,
                east,
                north,
            )
        ]
    )


def _planar_geometric_median(
    points: np.ndarray, weights: np.ndarray
) -> tuple[float, float, float]:
    """Return the minimum weighted mean distance to ``points`` and the coordinates that achieve it.

    The ellipsoid method shrinks the search region at a fixed rate, so unlike iteratively reweighted averaging
    (Weiszfeld's algorithm) it does not stall at a heavily weighted point.
    """
    centre = np.zeros(2)
    axes = np.eye(2) * (np.hypot(*points.T).max() + 1)
    best = (math.inf, 0.0, 0.0)
    for _ in range(_ELLIPSOID_ITERATIONS):
        offsets = centre - points
        distances = np.hypot(*offsets.T)
        best = min(best, (weights @ distances, *centre))
        gradient = axes.T @ ((weights / np.maximum(distances, 1e-12)) @ offsets)
        if not gradient.any():
            break
        direction = gradient / math.hypot(*gradient)
        centre = centre - axes @ direction / 3
        axes = axes * (2 / math.sqrt(3)) + np.outer(axes @ direction, direction) * (
            2 / 3 - 2 / math.sqrt(3)
        )
    return best
