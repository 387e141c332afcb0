import pytest
from pyspark.sql import functions as F

from geoterms.operators import backfill
from geoterms.operators.normalize import normalize_by_legacy_rules, normalize_posts
from tests.builders import HOME, make_df, make_message, point, post, make_posts_df
from tests.compare import assert_same_rows, collect_sorted_rows

TIMESTAMP_MS = 1_388_474_062_000
HOME_LATITUDE_FIRST = point(HOME[::-1])

# Synthetic raw fields, some deliberately malformed.
RAW_FIELDS = [
    {"timestamp_ms": "1388474062999", "coordinates": point(HOME)},
    {"created_at": "Tue Dec 31 23:30:00 -0700 2013", "geo": HOME_LATITUDE_FIRST},
    {
        "timestamp_ms": "oops",
        "created_at": "Tue Dec 31 07:14:22 +0000 2013",
        "geo": HOME_LATITUDE_FIRST,
    },
    {
        "timestamp_ms": "1388474062999",
        "coordinates": point((200, 0)),
        "geo": point((40, -105)),
    },
    {"created_at": "junk", "geo": point((40.01,))},
]
CONFLICTING_FIELDS = {
    "timestamp": "1388474062",
    "coordinates": point((10, 20)),
    "geo": point((21, 11)),
}


def collect_time_and_location(posts):
    rows = collect_sorted_rows(
        posts.select(
            posts.columns[0], F.unix_millis("timestamp"), "location.coordinates"
        )
    )
    return [row[1:] for row in rows]


@pytest.fixture
def delivery(spark):
    return make_df(
        spark,
        "raw_posts",
        [
            make_message(n, **fields)
            for n, fields in enumerate([*RAW_FIELDS, CONFLICTING_FIELDS])
        ],
    )


@pytest.fixture
def stored(spark):
    return make_posts_df(
        spark, [post(at=None, place=None, **fields) for fields in RAW_FIELDS]
    )


def test_normalize_uses_first_valid_source_field_per_row(delivery):
    assert collect_time_and_location(normalize_posts(delivery)) == [
        (TIMESTAMP_MS, HOME),
        (1_388_557_800_000, HOME),
        (TIMESTAMP_MS, HOME),
        (TIMESTAMP_MS, (-105, 40)),
        (None, None),
        (TIMESTAMP_MS, (10, 20)),
    ]


@pytest.mark.parametrize(
    "geo_order, expected", [("latlon", (11, 21)), ("lonlat", (21, 11))]
)
def test_geo_can_take_precedence_in_either_axis_order(delivery, geo_order, expected):
    assert collect_time_and_location(
        normalize_posts(delivery, geo_order=geo_order, prefer="geo")
    )[-1] == (TIMESTAMP_MS, expected)


def test_invalid_geo_order_raises(delivery):
    with pytest.raises(ValueError):
        normalize_posts(delivery, geo_order="xy")


def test_legacy_rules_skip_axis_swap_validation_and_fallback(delivery):
    assert collect_time_and_location(normalize_by_legacy_rules(delivery)) == [
        (TIMESTAMP_MS, HOME),
        (None, HOME[::-1]),
        (None, HOME[::-1]),
        (TIMESTAMP_MS, (40, -105)),
        (None, (40.01, None)),
        (None, (21, 11)),
    ]


@pytest.mark.parametrize(
    "columns, expected",
    [
        ([], (None, None)),
        (
            [
                "1388474062999L AS timestamp_ms",
                "CAST(NULL AS STRING) AS geo",
                "NULL AS location",
            ],
            (TIMESTAMP_MS, None),
        ),
        (
            ["named_struct('coordinates', array(40L, -105L), 'type', 'Point') AS geo"],
            (None, (-105, 40)),
        ),
        (["""'{"coordinates": [1.5, 2]}' AS coordinates"""], (None, (1.5, 2))),
        (["timestamp_millis(1388474062999L) AS timestamp"], (TIMESTAMP_MS + 999, None)),
    ],
    ids=[
        "absent",
        "numeric or always null",
        "whole numbers in another order",
        "JSON text",
        "already an instant",
    ],
)
def test_normalize_handles_input_schema_variations(spark, columns, expected):
    assert collect_time_and_location(
        normalize_posts(spark.range(1).selectExpr("id", *columns))
    ) == [expected]


def test_backfill_preserves_milliseconds_and_falls_back_on_invalid_values(stored):
    assert collect_time_and_location(backfill.backfill(stored)) == [
        (TIMESTAMP_MS + 999, HOME),
        (1_388_557_800_000, HOME),
        (TIMESTAMP_MS, HOME),
        (TIMESTAMP_MS + 999, (-105, 40)),
        (None, None),
    ]


def test_backfill_does_not_overwrite_existing_values(spark):
    result_df = backfill.backfill(
        make_posts_df(spark, [post(at=1, place=(999,), **RAW_FIELDS[0])])
    )
    assert collect_time_and_location(result_df) == [(1000, (999,))]
    assert not result_df.first().backfilled


def test_backfill_is_idempotent(stored):
    backfilled_df = backfill.backfill(stored)
    assert_same_rows(backfill.backfill(backfilled_df), backfilled_df)
    assert collect_sorted_rows(backfill.backfill_report(stored, runs=2)) == [
        (1, 5, 4, 4, 4),
        (2, 1, 0, 0, 0),
    ]
