import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import geoterms
from geoterms.operators import bundles
from geoterms.session import session_settings
from geoterms.sources.dataset import load
from tests.builders import DAY, GLOBAL_REGION, TOWN_REGION, post, make_posts_df
from tests.compare import assert_same_rows, collect_sorted_rows

# Each case is (centre, post location, radius in metres, whether the post is inside).
RADIUS_BOUNDARY_CASES = {
    "the rim is included": ((0, 0), (0, 0), 0, True),
    "just inside": ((0, 0), (0, 1), 111_319, True),
    "just outside": ((0, 0), (0, 1), 111_318, False),
    "longitude comes first": ((0, 60), (1, 60), 56_000, True),
    "east across the antimeridian": ((179.99, 0), (-179.99, 0), 2_300, True),
    "west across the antimeridian": ((-179.99, 0), (179.99, 0), 2_300, True),
    "both spellings of the antimeridian": ((180, 10), (-180, 10), 0, True),
    "over the pole": ((0, 89.99), (180, 89.99), 2_300, True),
    "the pole at any longitude": ((0, -90), (77, -90), 0, True),
    "the whole earth": ((0, 0), (180, 0), 20_040_000, True),
    "a height is ignored": ((0, 0), (0, 0, 1_655), 0, True),
    "no location": ((0, 0), None, 20_040_000, False),
    "half a location": ((0, 0), (0,), 20_040_000, False),
    "out of range": ((0, 0), (360, 0), 20_040_000, False),
    "not a number": ((0, 0), (math.nan, 0), 20_040_000, False),
}


@pytest.fixture(scope="module")
def posts(spark, awkward_dir):
    return load(spark, awkward_dir, "posts")


def test_word_in_both_text_and_hashtags_counts_twice(spark):
    posts_df = make_posts_df(
        spark, [post("Flood in Boulder!", tags=["boulder"]), post("No issue here")]
    )
    assert collect_sorted_rows(
        geoterms.word_frequency(posts_df, "boulder", **TOWN_REGION)
    ) == [(2, 1)]
    assert collect_sorted_rows(
        geoterms.word_frequency(
            posts_df, "boulder", **TOWN_REGION, include_hashtags=False
        )
    ) == [(1, 1)]
    assert collect_sorted_rows(
        geoterms.word_frequency(posts_df, "boulder", **TOWN_REGION | {"start": 1})
    ) == [(0, 0)]


@pytest.mark.parametrize(
    "centre, place, radius_m, inside",
    RADIUS_BOUNDARY_CASES.values(),
    ids=RADIUS_BOUNDARY_CASES,
)
def test_circle_boundaries(spark, centre, place, radius_m, inside):
    region = GLOBAL_REGION | {"lon": centre[0], "lat": centre[1], "radius_m": radius_m}
    assert collect_sorted_rows(
        geoterms.region_count(make_posts_df(spark, [post(place=place)]), **region)
    ) == [(int(inside),)]


@pytest.mark.parametrize(
    "start, end, expected",
    [
        (10, DAY, [2, 3, 4]),
        (DAY, DAY, [4]),
        (DAY, 10, []),
        (-(10**30), 10**30, [1, 2, 3, 4, 5]),
    ],
)
def test_interval_boundaries(spark, start, end, expected):
    posts_df = make_posts_df(
        spark,
        [
            post(at=timestamp)
            for timestamp in (9.999, 10, DAY - 0.001, DAY, DAY + 0.001, None)
        ],
    )
    filtered_df = geoterms.in_region(
        posts_df, **TOWN_REGION | {"start": start, "end": end}
    )
    assert collect_sorted_rows(filtered_df.select("record_id")) == [
        (n,) for n in expected
    ]


@pytest.mark.parametrize(
    "change, error",
    [
        ({"lon": "west"}, TypeError),
        ({"radius_m": None}, TypeError),
        ({"start": True}, TypeError),
        ({"lat": math.nan}, ValueError),
        ({"lat": 90.1}, ValueError),
        ({"radius_m": -1}, ValueError),
        ({"end": 1.5}, ValueError),
        ({"word": None}, TypeError),
    ],
)
def test_rejects_invalid_arguments(posts, change, error):
    with pytest.raises(error):
        geoterms.word_frequency(posts, **{"word": "flood", **TOWN_REGION, **change})


def test_daily_counts_are_sorted_with_zeros_only_for_days_with_posts(spark):
    rows = [
        post("flood flood", at=3 * DAY),
        post("dry", at=DAY),
        post("flood", at=0),
        post("flood", at=None),
    ]
    daily_counts_df = geoterms.word_frequency_by_day(
        make_posts_df(spark, rows), "flood", **TOWN_REGION
    )
    assert daily_counts_df.collect() == [
        ("1970-01-01", 1),
        ("1970-01-02", 0),
        ("1970-01-04", 2),
    ]


@pytest.mark.parametrize(
    "options",
    [{}, {"match_type": "substring"}, {"regex": True}, {"include_hashtags": False}],
)
def test_daily_counts_sum_to_total_in_every_mode(posts, options):
    total = (
        geoterms.word_frequency(posts, "\ufb02ood", **TOWN_REGION, **options)
        .first()
        .occurrences
    )
    daily_counts_df = geoterms.word_frequency_by_day(
        posts, "\ufb02ood", **TOWN_REGION, **options
    )
    assert sum(row.occurrences for row in daily_counts_df.collect()) == total > 0


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    radius_m=st.floats(0, 1e7),
    wider_m=st.floats(0, 1e7),
    end=st.integers(1_386_806_400, 1_387_000_000),
)
def test_widening_search_never_decreases_count(posts, radius_m, wider_m, end):
    narrow_search_df = geoterms.word_frequency(
        posts, "flood", **TOWN_REGION | {"radius_m": radius_m, "end": end}
    )
    wide_search_df = geoterms.word_frequency(
        posts,
        "flood",
        **TOWN_REGION | {"radius_m": radius_m + wider_m},
        match_type="substring",
    )
    assert narrow_search_df.first().occurrences <= wide_search_df.first().occurrences


def test_daily_counts_are_independent_of_session_time_zone(spark, posts):
    expected = collect_sorted_rows(
        geoterms.word_frequency_by_day(posts, "flood", **TOWN_REGION)
    )
    with session_settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        assert (
            collect_sorted_rows(
                geoterms.word_frequency_by_day(posts, "flood", **TOWN_REGION)
            )
            == expected
        )


def test_pagination_preserves_daily_posts_and_bounds_page_size(posts):
    pages_df = bundles.paginate_posts_by_day(posts, page_size=20)
    assert_same_rows(
        pages_df.select("day", F.inline("docs")),
        bundles.group_posts_by_day(posts).select("day", F.inline("docs")),
    )
    assert all(
        1 <= row.page <= row.page_count and row.post_count == len(row.docs) <= 40
        for row in pages_df.collect()
    )
