import pytest
from pyspark.sql import functions as F

from geoterms.functions import times

NOON_MS = 1_388_491_200_000

# Raw input mapped to expected epoch milliseconds (None if invalid). The invalid inputs are synthetic.
MILLIS = {
    "1388474062999": 1_388_474_062_999,
    "+5": 5,
    "-1500": -1500,
    "000000000000000000000007": 7,
    "-62135596800000": -62_135_596_800_000,
    "253402300799999": 253_402_300_799_999,
    **dict.fromkeys(
        [
            "-62135596800001",
            "253402300800000",
            "9" * 19,
            "9" * 30,
            "1.38847E+12",
            "5.0",
            " 5",
            "5\n",
        ]
    ),
    **dict.fromkeys(["\uff15", "", "+", "n/a", None]),
}
SECONDS_OR_ISO = {
    "1388491200": NOON_MS,
    "2013": 2_013_000,
    "-1": -1000,
    "2013-12-31T12:00:00Z": NOON_MS,
    "2013-12-31T12:00:00": NOON_MS,
    "2013-12-31 12:00:00": NOON_MS,
    "2013-12-31T12:00": NOON_MS,
    "2013-12-31T13:00+01": NOON_MS,
    "2013-12-31T05:00:00-07:00": NOON_MS,
    "2013-12-31T17:30:00.250+0530": NOON_MS + 250,
    "20131231T120000Z": NOON_MS,
    "2013-12-31": NOON_MS - 43_200_000,
    "0001-01-01T00:00:00Z": -62_135_596_800_000,
    **dict.fromkeys(
        [
            "1388491200000",
            "2013-02-30T00:00:00Z",
            "2013-12-31T25:00:00Z",
            "0000-06-01T00:00:00Z",
        ]
    ),
    **dict.fromkeys(
        [
            "9999-12-31T23:00:00-07:00",
            "2013-12",
            "12:00:00",
            "now",
            "epoch",
            "2013-12-31T12:00:00 MST",
            None,
        ]
    ),
}
ENGLISH_DATES = {
    "Tue Dec 31 05:00:00 -0700 2013": NOON_MS,
    "Tue Dec 31 17:30:00 +0530 2013": NOON_MS,
    "Tue Dec 31 12:00:00 GMT 2013": NOON_MS,
    "Tue Dec 31 12:00:00 UTC 2013": NOON_MS,
    "Tue Dec 31 04:00:00 PST 2013": NOON_MS,
    "Tue Dec 31 08:00:00 EDT 2013": NOON_MS,
    "Tue Dec 31 17:30:00 GMT+05:30 2013": NOON_MS,
    **dict.fromkeys(["Tue Dec 31 12:00:00 XYZ 2013", "Fri Dec 31 23:00:00 PST 9999"]),
    "Thu Jan 01 00:00:00 +0000 1970": 0,
    "Mon Jan 01 00:00:00 +0000 0001": -62_135_596_800_000,
    **dict.fromkeys(
        [
            "Mon Jan 01 00:00:00 +0100 0001",
            "Sat Jan 01 00:00:00 +0000 0000",
            "Tue Dec 32 05:00:00 +0000 2013",
        ]
    ),
    **dict.fromkeys(
        [
            "Tue Foo 31 05:00:00 +0000 2013",
            "Xyz Dec 31 05:00:00 +0000 2013",
            "Thu Dec 12 08:1",
            "",
            None,
        ]
    ),
}


def parsed(spark, parser, values):
    df = spark.range(1).select(F.explode(F.lit(list(values))).alias("raw"))
    return dict(df.select("raw", F.unix_millis(parser(F.col("raw")))).collect())


@pytest.mark.parametrize(
    "parser, cases",
    [
        (times.from_epoch_millis, MILLIS),
        (times.from_seconds_or_iso, SECONDS_OR_ISO),
        (times.from_english_date, ENGLISH_DATES),
    ],
)
def test_parsers_accept_only_valid_timestamps(spark, parser, cases):
    assert parsed(spark, parser, cases) == cases


def test_whole_seconds_truncates_toward_zero(spark):
    cases = {"1999": 1000, "-1999": -1000, "-999": 0}
    assert (
        parsed(
            spark, lambda raw: times.from_epoch_millis(raw, whole_seconds=True), cases
        )
        == cases
    )


def test_day_and_hour_buckets_use_utc_and_floor_pre_epoch_timestamps(spark):
    timestamp = F.timestamp_millis(F.col("ms"))
    df = spark.range(1).select(
        F.explode(F.lit([-1, 0, 86_399_999, 86_400_000])).alias("ms")
    )
    buckets = df.select(
        times.utc_day(timestamp).cast("string"), times.epoch_hour(timestamp)
    ).collect()
    assert buckets == [
        ("1969-12-31", -1),
        ("1970-01-01", 0),
        ("1970-01-01", 23),
        ("1970-01-02", 24),
    ]


def test_local_hour_repeats_when_dst_ends(spark):
    sunday_0730_utc = 1_383_463_800
    timestamp = F.timestamp_seconds(F.col("id") * 3600 + sunday_0730_utc)
    local_time_df = spark.range(3).select(
        *times.local_weekday_and_hour(timestamp, F.lit("America/Denver"))
    )
    assert local_time_df.collect() == [(7, 1), (7, 1), (7, 2)]
