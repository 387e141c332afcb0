import pytest

import geoterms
from geoterms.sources import external
from geoterms.sources.dataset import load
from tests.builders import GLOBAL_REGION, TOWN_REGION
from tests.compare import assert_same_rows, collect_sorted_rows

ORIGIN_LOCATION_SQL = "named_struct('coordinates', array(0, 0)) AS location"


@pytest.mark.parametrize("file_format", ["orc", "json"])
def test_external_format_round_trip_preserves_daily_counts(
    spark, awkward_dir, table, file_format
):
    posts_df = load(spark, awkward_dir, "posts")
    for batch_df in posts_df.filter("record_id < 300"), posts_df.filter(
        "record_id >= 300"
    ):
        external.append_external(batch_df, file_format, path=table)
    reloaded_df = external.read_external(spark, file_format, path=table)
    assert_same_rows(
        *(
            geoterms.word_frequency_by_day(df, "flood", **TOWN_REGION)
            for df in (reloaded_df, posts_df)
        )
    )


def test_conform_posts_casts_text_to_string_and_treats_timestamp_ntz_as_utc(spark):
    entities_sql = (
        "named_struct('hashtags', array(named_struct('text', 12))) AS entities"
    )
    df = spark.range(1).selectExpr(
        "12 AS text",
        entities_sql,
        "TIMESTAMP_NTZ'2013-12-12 00:30' AS timestamp",
        ORIGIN_LOCATION_SQL,
    )
    assert collect_sorted_rows(
        geoterms.word_frequency_by_day(
            external.conform_posts(df), "12", **GLOBAL_REGION
        )
    ) == [("2013-12-12", 2)]


def test_table_without_hashtags_can_be_searched(spark, table):
    spark.range(1).selectExpr(
        "'flood' AS text", "5 AS timestamp", ORIGIN_LOCATION_SQL
    ).write.parquet(table)
    assert collect_sorted_rows(
        geoterms.word_frequency(
            geoterms.scan_posts(spark, table), "flood", **GLOBAL_REGION
        )
    ) == [(1, 1)]
