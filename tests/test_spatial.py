"""Compare the spatial operators with brute-force reference implementations."""

import math
from fractions import Fraction
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from geoterms.operators import nearest
from geoterms.operators.circles import MAX_CELLS_PER_CIRCLE, CircleIndex, join_areas
from geoterms.operators.corroboration import count_corroborating_authors
from geoterms.operators.epicentres import find_term_epicentres
from geoterms.operators.ranking import exact_quantile
from geoterms.operators.selection import located
from geoterms.plans import settings, sql, terms
from tests.builders import (
    HOME,
    area,
    make_df,
    haversine_distance_m,
    moved,
    post,
    make_posts_df,
    random_point_in_circle,
    make_terms_df,
)
from tests.compare import collect_sorted_rows, run_sql

EDGE_COORDINATES = [
    HOME,
    (180.0, -16.8),
    (-179.999, 0.0),
    (0.0, -89.999),
    (45.0, 89.9),
    (0.0, 0.0),
]


def generate_multiscale_points(rng, count):
    return [
        random_point_in_circle(
            rng, rng.choice(EDGE_COORDINATES), 10 ** rng.uniform(1, 7.3)
        )
        for _ in range(count)
    ]


def make_located_df(spark, points):
    return located(make_posts_df(spark, [post(place=point) for point in points]))


def test_circle_join_returns_each_pair_once(spark):
    rng = Random(1)
    circles = [
        (centre, 10 ** rng.uniform(1, 7.4))
        for centre in generate_multiscale_points(rng, 120)
    ]
    boundary_points = [
        moved(centre, radius * 0.9999, n * math.pi / 4)
        for centre, radius in circles
        for n in range(8)
    ]
    points = [
        *generate_multiscale_points(rng, 300),
        *boundary_points,
        *EDGE_COORDINATES,
        (0.0, 90.0),
        (-180.0, -90.0),
    ]
    joined = join_areas(
        make_located_df(spark, points),
        make_df(spark, "watch_areas", [area(*circle) for circle in circles]),
    )
    assert collect_sorted_rows(joined.select("record_id", "area_id")) == [
        (record_id, area_id)
        for record_id, point in enumerate(points, 1)
        for area_id, (centre, radius) in enumerate(circles, 1)
        if haversine_distance_m(centre, point) <= radius
    ]


def test_cells_per_circle_are_bounded(spark):
    circles = make_df(
        spark,
        "watch_areas",
        [
            area(centre, 2.0**power)
            for centre in EDGE_COORDINATES
            for power in range(30)
        ],
    )
    cells = CircleIndex(circles).cover
    cell_counts = collect_sorted_rows(cells.groupBy("area_id").count().select("count"))
    assert len(cell_counts) == circles.count() and max(cell_counts) <= (
        MAX_CELLS_PER_CIRCLE,
    )


def test_nearest_area_is_exact_with_shared_centres(spark):
    rng = Random(2)
    centres = generate_multiscale_points(rng, 40) * 2
    points = generate_multiscale_points(rng, 600)
    result = nearest.nearest_area(
        make_located_df(spark, points),
        make_df(spark, "watch_areas", map(area, centres)),
    )
    assert collect_sorted_rows(result.select("record_id", "area_id")) == [
        (
            record_id,
            min(
                (haversine_distance_m(centre, point), area_id)
                for area_id, centre in enumerate(centres, 1)
            )[1],
        )
        for record_id, point in enumerate(points, 1)
    ]


@pytest.mark.parametrize("count", [2, 300])
def test_nearest_posts_are_exact_regardless_of_count_or_distance(spark, count):
    rng = Random(3)
    centres = generate_multiscale_points(rng, 40)
    points = generate_multiscale_points(rng, count) * 2
    result = nearest.find_nearest_posts(
        make_located_df(spark, points),
        make_df(spark, "watch_areas", map(area, centres)),
        limit=7,
    )
    by_distance = [
        sorted(
            (haversine_distance_m(centre, point), n)
            for n, point in enumerate(points, 1)
        )
        for centre in centres
    ]
    assert collect_sorted_rows(result.drop("distance_m")) == [
        (area_id, rank, record_id)
        for area_id, ranked in enumerate(by_distance, 1)
        for rank, (_, record_id) in enumerate(ranked[:7], 1)
    ]


@pytest.mark.parametrize("spots_per_cube", [10_000, 3])
def test_corroboration_is_exact_at_any_subdivision_depth(spark, spots_per_cube):
    rng = Random(4)

    def random_point():
        centre = rng.choice(EDGE_COORDINATES[:4])
        return rng.choice(
            [
                centre,
                random_point_in_circle(rng, centre, 60),
                random_point_in_circle(rng, centre, 1_500),
            ]
        )

    mentions = [
        (
            rng.choice([0, rng.randrange(60), rng.randrange(10**6)]),
            600 * rng.randrange(-8, 8) + rng.choice([0, 0, 0.001]),
            random_point(),
        )
        for _ in range(700)
    ]
    posts = located(
        make_posts_df(
            spark,
            [
                post(user_id=user_id, at=ts, place=point)
                for user_id, ts, point in mentions
            ],
        )
    )

    def find_nearby_authors(ts, point):
        return {
            user_id
            for user_id, other_ts, other_point in mentions
            if round(abs(other_ts - ts), 3) <= 1_800
            and haversine_distance_m(point, other_point) <= 1_000
        }

    expected = [
        (n, len(find_nearby_authors(ts, point) - {user_id}))
        for n, (user_id, ts, point) in enumerate(mentions, 1)
    ]
    assert (
        collect_sorted_rows(
            count_corroborating_authors(posts, spots_per_cube=spots_per_cube)
        )
        == expected
    )


@pytest.mark.parametrize("share", [Fraction(1, 2), Fraction(9, 10), Fraction(1)])
def test_quantiles_are_exact(spark, share):
    rng = Random(5)
    rows = [
        (rng.randrange(8), rng.randrange(100), rng.choice([1, 1, 9]))
        for _ in range(100)
    ] + [(8, 5, 1)]
    weighted = spark.createDataFrame(rows, "g INT, v INT, w BIGINT")
    result = exact_quantile(weighted, "g", "v", "w", share, F.floor(F.col("v") / 10))
    expanded_values = [
        sorted(v for g, v, w in rows if g == group for _ in range(w))
        for group in range(9)
    ]
    assert collect_sorted_rows(result) == [
        (g, values[math.ceil(len(values) * share) - 1])
        for g, values in enumerate(expanded_values)
    ]


def estimate_min_mean_distance(points):
    """Return the lowest mean distance to the points, trying each point and a Weiszfeld geometric median estimate."""
    lon, lat = np.radians(points).T
    vectors = np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )

    def compute_distances(centre):
        return (
            2
            * 6_378_100
            * np.arcsin(
                np.linalg.norm(vectors - centre / np.linalg.norm(centre), axis=1) / 2
            )
        )

    estimate = vectors.sum(axis=0)
    for _ in range(500):
        estimate = (1 / np.maximum(compute_distances(estimate), 1e-6)) @ vectors
    return min(
        compute_distances(candidate).mean()
        for candidate in [estimate, *np.unique(vectors, axis=0)]
    )


def assert_near_optimal(epicentres, points_by_term):
    assert {row.term_id for row in epicentres} == set(points_by_term)
    for row in epicentres:
        points = points_by_term[row.term_id]
        mean = np.mean(
            [haversine_distance_m((row.lon, row.lat), point) for point in points]
        )
        assert (row.mentions, row.mean_distance_m) == (
            len(points),
            pytest.approx(mean, abs=1e-6),
        )
        assert mean <= estimate_min_mean_distance(points) * 1.001 + 1


def test_epicentres_handle_clusters_ties_and_edge_coordinates(spark):
    rng = Random(6)
    far_point = moved(HOME, 90_000, 1)

    def make_cluster(centre, radius_m, count):
        return [random_point_in_circle(rng, centre, radius_m) for _ in range(count)]

    point_sets = [
        [HOME],
        [HOME, far_point],
        [HOME] * 51 + [far_point] * 50,
        [HOME] * 40 + make_cluster(far_point, 9_000, 39),
        [HOME] * 300 + [far_point],
        make_cluster(HOME, 3_000, 50) + make_cluster(far_point, 3_000, 50),
        make_cluster(HOME, 3_000, 50)
        + make_cluster(far_point, 3_000, 49)
        + [moved(HOME, 99_000, 3)],
        *(make_cluster(centre, 20_000, 60) for centre in EDGE_COORDINATES),
    ]
    posts = make_posts_df(
        spark,
        [
            post(f"w{n}", place=point)
            for n, points in enumerate(point_sets, 1)
            for point in points
        ],
    )
    result = find_term_epicentres(
        posts, make_terms_df(spark, *(f"w{n}" for n in range(1, len(point_sets) + 2)))
    )
    assert_near_optimal(result.collect(), dict(enumerate(point_sets, 1)))


def test_watched_term_epicentres_are_near_optimal(spark, data_dir):
    mentions = sql.term_hits(sql.filter_posts(settings.REGION, settings.ALL_TIME))
    points_by_term = dict(
        collect_sorted_rows(
            run_sql(
                data_dir,
                f"SELECT term_id, list([lon, lat]) FROM {mentions} GROUP BY term_id",
            )
        )
    )
    assert_near_optimal(
        terms.term_epicentres(spark, data_dir).collect(), points_by_term
    )
