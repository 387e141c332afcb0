"""Check that optimized column functions match their unoptimized equivalents."""

from itertools import product

import pytest
from pyspark.sql import functions as F

from geoterms.functions import grid, patterns, sphere, text
from geoterms.functions.logic import any_of

SHALLOW_PATTERNS = ["flood(s|ed)?", r"\S+", r"[\s\S]*", "(?:ab|o) ?", ".+?$", "x*"]
DEEP_PATTERNS = [
    r"(.|\s)*",
    "(a|b| )+",
    "(a|b| ){2,}",
    "(?x)(a|b|[^x]) *",
    r"(a|b| )\Q\E*",
    r"\X*",
    "a?" * 200,
]


@pytest.fixture(scope="module")
def places(spark):
    lons = [
        -180.0,
        -179.999,
        -170.0,
        -45.0,
        -1e-9,
        0.0,
        10.0,
        22.5,
        170.0,
        179.999,
        180.0,
    ]
    lats = [-90.0, -89.999, -45.0, 0.0, 5.0, 40.01, 89.999, 90.0]
    return spark.createDataFrame(
        list(product(lons, lats)), "lon DOUBLE, lat DOUBLE"
    ).coalesce(1)


def test_parent_cell_key_matches_directly_computed_key(places):
    def compute_cell_key(zoom):
        return grid.cell_key(
            zoom, grid.cell_x(F.col("lon"), zoom), grid.cell_y(F.col("lat"), zoom)
        )

    assert places.filter(
        any_of(
            grid.parent_cell_key(compute_cell_key(15), 15, zoom)
            != compute_cell_key(zoom)
            for zoom in range(1, 16)
        )
    ).isEmpty()


@pytest.mark.parametrize(
    "boxes",
    [
        [],
        [(165.0, 195.0, -50.0, 0.0), (-181.0, -175.0, 0.0, 50.0)],
        [(170.0, 180.0, 0.0, 5.0), (-10.0, 350.0, 89.0, 90.0)],
        [(-50.0, 30.0, -45.0, 45.0), (0.0, 10.0, 0.0, 5.0), (-50.0, 30.0, -45.0, 45.0)],
    ],
)
def test_simplified_bounding_boxes_contain_same_points(places, boxes):
    naive_predicate = any_of(sphere.in_box(*map(F.lit, box)) for box in boxes)
    assert places.filter(sphere.in_any_box(boxes) != naive_predicate).isEmpty()


def test_only_stack_safe_patterns_run_unguarded(spark):
    guarded_equivalents = {regex: f"(?:{regex}){{1}}" for regex in SHALLOW_PATTERNS}
    cases = [
        (regex, "floods " + "ab 🌊" * 50_000)
        for regex in (*SHALLOW_PATTERNS, *guarded_equivalents.values(), *DEEP_PATTERNS)
    ]
    df = spark.createDataFrame(cases, "word STRING, text STRING").coalesce(1)
    df = df.withColumn("pattern", text.normalize_search_pattern(F.col("word")))
    pattern = F.col("pattern")
    guarded_count = patterns.make_bounded_match_counter(spark)(F.col("text"), pattern)
    unguarded_count = patterns.count_harmless_matches(F.col("text"), pattern)
    match_count = F.when(patterns.is_safe_pattern(pattern), unguarded_count).otherwise(
        guarded_count
    )
    results = df.select(
        "word", patterns.is_shallow_pattern(pattern), match_count
    ).collect()
    counts = {regex: count for regex, _, count in results}
    assert [regex for regex, is_shallow, _ in results if is_shallow] == SHALLOW_PATTERNS
    assert all(
        counts[regex] == counts[guarded_regex] > 0
        for regex, guarded_regex in guarded_equivalents.items()
    )
