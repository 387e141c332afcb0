"""Test physical plans for predicate pushdown, shuffles and join strategies when lookups are too large to broadcast."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

import geoterms
from geoterms.operators.circles import CircleIndex
from geoterms.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    KEY_ROWS_SETTING,
    fits_broadcast,
    salted_join,
)
from geoterms.operators.searches import compute_search_totals
from geoterms.operators.selection import located
from geoterms.operators.vocabulary import top_words_by_area
from geoterms.plans.catalog import standard_reports
from geoterms.session import session_settings
from geoterms.sources.dataset import load
from geoterms.sources.post_table import rewrite_posts
from tests.builders import TOWN_REGION, area, make_df, post, make_posts_df, search
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql

REPORTS = standard_reports()
HOT_KEY_SCAN_PATTERN = r"Scan ExistingRDD\[_key#\d+L,_salts#\d+\]"
NO_BROADCAST_CONF = {
    BROADCAST_LIMIT_SETTING: "0",
    KEY_ROWS_SETTING: "20",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def get_query_plan(df, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def test_word_frequency_prunes_scan_and_shuffles_only_partial_aggregates(spark, table):
    rewrite_posts(make_posts_df(spark, [post("flood")]), table)
    plan = get_query_plan(
        geoterms.word_frequency(
            geoterms.scan_posts(spark, table), "flood", **TOWN_REGION
        )
    )
    assert re.search(r"PartitionFilters: \[[^]]*day#\d+ >= 1970-01-01", plan)
    assert all(
        f"GreaterThanOrEqual({column}," in plan
        for column in ("timestamp", "lon", "lat")
    )
    assert not re.search(r"ReadSchema: .*(location|created_at|user_id)", plan)
    assert plan.count("Exchange") == 1 and "Python" not in plan
    assert plan.rindex("Normalizer") < plan.index("+- Filter")


def test_selective_searches_and_areas_prune_scan_and_filter_before_text_normalization(
    spark, table
):
    rewrite_posts(make_posts_df(spark, [post("flood")]), table)
    posts = geoterms.scan_posts(spark, table)
    search_plan = get_query_plan(
        compute_search_totals(
            posts,
            make_df(spark, "searches", [search("flood", radius_m=100, end_s=3_600)]),
        )
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*day#\d+ >= 1970-01-01\), \(day#\d+ <= 1970-01-01",
        search_plan,
    )
    for plan in search_plan, get_query_plan(
        top_words_by_area(posts, make_df(spark, "watch_areas", [area(radius_m=100)]))
    ):
        assert (
            "GreaterThanOrEqual(lat,40.009" in plan
            and "LessThanOrEqual(lon,-105.268" in plan
        )
        assert (
            plan.rindex("Normalizer")
            < re.search("LeftSemi|ExistenceJoin", plan).start()
        )


def test_circle_joins_precompute_trigonometry_and_stay_under_jit_method_size_limit(
    spark, sample_dir
):
    index = CircleIndex(
        load(spark, sample_dir, "watch_areas").select(
            "area_id", "lon", "lat", "radius_m"
        )
    )
    located_df = located(load(spark, sample_dir, "posts")).select("text", "lon", "lat")
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        for df in index.narrow(located_df), index.pair(index.nearby(located_df)):
            assert not re.search(r"HashJoin .*COS\(", get_query_plan(df))
            assert (
                max(
                    map(
                        int,
                        re.findall(
                            r"maxMethodCodeSize:(\d+)", get_query_plan(df, "codegen")
                        ),
                    )
                )
                < 8_000
            )


def test_town_lookup_does_not_shuffle_posts(spark):
    index = CircleIndex(
        make_df(spark, "watch_areas", [area(), area()]).select(
            "area_id", "lon", "lat", "radius_m"
        )
    )
    labelled_df = index.with_least(
        located(make_posts_df(spark, [post("in"), post("out", place=(0, 0))])),
        "area_id",
    )
    assert "Exchange hashpartitioning" not in get_query_plan(labelled_df)
    assert collect_sorted_rows(labelled_df.select("text", "area_id")) == [
        ("in", 1),
        ("out", None),
    ]


@pytest.mark.parametrize(
    "name", ["top_words_by_area", "match_preview", "rising_words", "nearest_mentions"]
)
def test_rankings_apply_window_group_limit_before_shuffle(spark, awkward_dir, name):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_query_plan(REPORTS[name].run(spark, awkward_dir)),
    )


def test_fits_broadcast_accounts_for_string_and_array_sizes(spark):
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: "1000"}):
        assert fits_broadcast(spark.range(10)) and fits_broadcast(spark.range(0))
        assert not fits_broadcast(spark.range(100))
        assert not fits_broadcast(spark.sql("SELECT repeat('x', 2000) AS long_text"))
        assert not fits_broadcast(spark.sql("SELECT sequence(1, 2000) AS long_list"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_spreads_hot_key_across_partitions_without_changing_results(
    spark, how
):
    skewed_df = spark.range(0, 9_000, 1, 16).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id > 5 THEN id END AS k", "id"
    )
    lookup_df = spark.range(6_000).selectExpr("CAST(id AS INT) AS k", "id * 2 AS v")
    with session_settings(
        spark,
        {
            KEY_ROWS_SETTING: "200",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        joined_df = salted_join(skewed_df, lookup_df, ["k"], how)
        assert_same_rows(joined_df, skewed_df.join(lookup_df, "k", how))
        hot_key_df = joined_df.withColumn("task", F.spark_partition_id()).filter(
            "k = 0"
        )
        assert (
            max(row["count"] for row in hot_key_df.groupBy("task").count().collect())
            <= 1_000
        )


@pytest.mark.parametrize(
    "name",
    [
        "empty_searches",
        "area_term_matrix",
        "nearest_area",
        "term_companions",
        "hashtag_groups",
        "stream_area_counts",
    ],
)
def test_results_are_unchanged_when_lookups_are_too_large_to_broadcast(
    spark, awkward_dir, name
):
    with session_settings(spark, NO_BROADCAST_CONF):
        result_df = REPORTS[name].run(spark, awkward_dir)
        plan = get_query_plan(result_df)
        assert re.search(r"SortMergeJoin \[[^]]*_salt", plan) or name.startswith(
            "stream"
        )
        assert not re.search("Cartesian|NestedLoop", plan)
        for broadcast_input in re.findall(r"BroadcastExchange .*\n(.*)", plan):
            assert re.search(HOT_KEY_SCAN_PATTERN, broadcast_input)
        assert_same_rows(result_df, run_sql(awkward_dir, REPORTS[name].check_sql))
