"""Check that each estimate is within its stated error bound of the exact result computed by DuckDB."""

import math
from collections import Counter

from pyspark.sql import functions as F

import geoterms
from geoterms.jobs import summaries
from geoterms.operators import sketches
from geoterms.plans import estimates, settings, sql
from geoterms.sources.dataset import load
from tests.builders import DAY, GLOBAL_REGION, area, make_df, post, make_posts_df
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.failures import stopped_before_publishing

DAILY_WORD_COUNTS_SQL = f"""(
    SELECT day, word, count(*) AS n
    FROM (SELECT day, unnest(words) AS word FROM {sql.POSTS} WHERE ts IS NOT NULL) GROUP BY ALL)"""


def collect_by_key(result, num_key_columns=1):
    return {
        row[:num_key_columns]: row[num_key_columns:]
        for row in collect_sorted_rows(result)
    }


def replicate_post(spark, count, **expressions):
    """Return ``count`` copies of a post, setting columns from SQL expressions over the 1-based copy index ``n``."""
    copies_df = (
        make_posts_df(spark, [post()])
        .withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(count))))
        .repartition(4)
    )
    return copies_df.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )


def test_author_estimates(spark, data_dir):
    query = f"""
        SELECT area_id, coalesce(day, 'all'), count(*), count(DISTINCT user_id) FROM {sql.AREA_POSTS}
        WHERE ts IS NOT NULL AND user_id IS NOT NULL GROUP BY GROUPING SETS ((area_id, day), (area_id))"""
    exact = collect_by_key(run_sql(data_dir, query), 2)
    estimated = collect_by_key(estimates.approx_area_authors(spark, data_dir), 2)
    assert estimated.keys() == exact.keys()
    for key, (post_count, author_count) in exact.items():
        assert estimated[key][0] == post_count and abs(
            estimated[key][1] - author_count
        ) <= max(2, 0.05 * author_count)


def test_author_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    posts_df = replicate_post(
        spark,
        300_000,
        user_id="n % 200000L",
        timestamp=f"timestamp_seconds(n div 150001 * {DAY})",
    )
    daily_sketches_df = sketches.author_sketches(
        posts_df, make_df(spark, "watch_areas", [area()])
    )
    estimated = dict(
        collect_sorted_rows(
            sketches.estimate_authors(daily_sketches_df).select("period", "authors")
        )
    )
    assert max(collect_sorted_rows(daily_sketches_df.select(F.length("sketch")))) < (
        17_000,
    )
    assert (
        abs(estimated["all"] - 200_000) < 10_000
        and abs(estimated["1970-01-01"] - 150_000) < 7_500
    )


def assert_frequent_words(estimated, exact):
    daily_totals = Counter()
    for (day, _), (count,) in exact.items():
        daily_totals[day] += count
    assert {
        key for key, (count,) in exact.items() if count >= 0.005 * daily_totals[key[0]]
    } <= estimated.keys()
    for (day, word), (estimate, total) in estimated.items():
        (count,) = exact[day, word]
        assert (
            total == daily_totals[day]
            and count >= 0.004 * total
            and abs(estimate - count) <= 0.001 * total
        )


def test_frequent_words(spark, data_dir):
    exact = collect_by_key(run_sql(data_dir, f"FROM {DAILY_WORD_COUNTS_SQL}"), 2)
    assert_frequent_words(
        collect_by_key(estimates.approx_frequent_words(spark, data_dir), 2), exact
    )


def test_frequent_words_when_vocabulary_exceeds_sketch_capacity(spark):
    posts_df = replicate_post(
        spark,
        200_000,
        text="CASE WHEN n % 200 = 0 THEN 'enough' WHEN n % 260 = 1 THEN 'few' ELSE n || '' END",
    )
    [(_, word, estimate, total)] = collect_sorted_rows(
        sketches.estimate_frequent_words(posts_df)
    )
    assert (word, total) == ("enough", 200_000) and abs(estimate - 1_000) <= 200


def test_term_count_estimates(spark, data_dir):
    query = f"""
        SELECT term_id, day, {sql.total("if(t.word = d.word, n, 0)")}, {sql.total("n")}
        FROM {sql.TERMS} t, {DAILY_WORD_COUNTS_SQL} d GROUP BY 1, 2"""
    exact = collect_by_key(run_sql(data_dir, query), 2)
    estimated = collect_by_key(estimates.approx_term_counts(spark, data_dir), 2)
    assert {key: total for key, (_, total) in estimated.items()} == {
        key: total for key, (_, total) in exact.items()
    }
    normalized_errors = [
        (estimated[key][0] - count) / total for key, (count, total) in exact.items()
    ]
    assert min(normalized_errors) >= 0 and sum(
        error <= 0.001 for error in normalized_errors
    ) >= 0.99 * len(normalized_errors)


def test_distance_quantiles(spark, data_dir):
    distance_sql = sql.distance(*settings.HOME.values(), "lon", "lat")
    query = f"SELECT term_id, list({distance_sql}) FROM {sql.term_hits(sql.POSTS)} WHERE lon IS NOT NULL GROUP BY 1"
    exact = collect_by_key(run_sql(data_dir, query))
    estimated = collect_by_key(estimates.approx_distance_quantiles(spark, data_dir))
    assert estimated.keys() == exact.keys()
    for key, (mention_count, *radii) in estimated.items():
        (distances,) = exact[key]
        assert mention_count == len(distances) and radii == sorted(radii)
        for quantile, radius in zip((0.25, 0.5, 0.9), radii):
            lower_rank, upper_rank = (
                sum(d < radius + margin for d in distances) for margin in (-1e-6, 1e-6)
            )
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (quantile + 0.01) * mention_count
                and upper_rank >= (quantile - 0.01) * mention_count
            )


def test_region_count_estimates(spark, data_dir):
    def build_count_bound_sql(sign):
        return f"""count(*) FILTER (
            {sql.distance("s.lon", "s.lat", "p.lon", "p.lat")} <= radius_m {sign} (200 + 0.02 * radius_m)
            AND epoch(ts) {sign} 3600 >= start_s AND epoch(ts) <= end_s {sign} 3600)"""

    query = f"""
        SELECT search_id, {build_count_bound_sql("-")} AS low, {build_count_bound_sql("+")} AS high FROM searches s, {sql.POSTS} p
        WHERE abs(s.lon) <= 180 AND abs(s.lat) <= 90 AND radius_m >= 0 AND start_s <= end_s AND p.lon IS NOT NULL
        GROUP BY 1"""
    bounds = collect_by_key(run_sql(data_dir, query))
    estimated = collect_by_key(estimates.approx_region_counts(spark, data_dir))
    assert estimated.keys() == bounds.keys()
    assert all(low <= estimated[key][0] <= high for key, (low, high) in bounds.items())


def test_sampled_totals_are_within_tolerance_and_deterministic(spark, data_dir):
    query = f"""
        SELECT term_id, {sql.total("hits")}, {sql.total("hits * hits")}
        FROM watch_terms LEFT JOIN {sql.term_hits(sql.filter_posts(settings.TOWN, settings.ALL_TIME))} USING (term_id)
        GROUP BY 1"""
    exact = collect_by_key(run_sql(data_dir, query))
    estimated = collect_by_key(estimates.sampled_term_frequency(spark, data_dir))
    within_tolerance = [
        abs(estimated[key][0] - total) <= 12 * math.sqrt(sum_of_squares)
        for key, (total, sum_of_squares) in exact.items()
    ]
    assert estimated.keys() == exact.keys() and sum(within_tolerance) >= 0.95 * len(
        within_tolerance
    )
    repartitioned_df = geoterms.in_region(
        load(spark, data_dir, "posts"), **settings.TOWN, **settings.ALL_TIME
    ).repartition(3)
    assert (
        collect_by_key(
            sketches.estimate_term_frequency_from_sample(
                repartitioned_df, load(spark, data_dir, "watch_terms")
            )
        )
        == estimated
    )


def test_word_index_counts_match_text_scan(spark, awkward_dir, table):
    posts_df = load(spark, awkward_dir, "posts")
    daily_counts_df = summaries.get_daily_counts_from_index(
        summaries.build_word_index(posts_df, table), "FLOOD"
    ).drop("mentions")
    assert_same_rows(
        daily_counts_df,
        geoterms.word_frequency_by_day(posts_df, "FLOOD", **GLOBAL_REGION).filter(
            "occurrences > 0"
        ),
    )


def test_word_count_merge_is_idempotent_after_interruption(spark, table):
    late_posts_df = make_posts_df(spark, [post("a"), post("c", at=DAY)])
    summaries.merge_word_counts(
        make_posts_df(spark, [post("a a b")]), table, name="first"
    )
    with stopped_before_publishing():
        summaries.merge_word_counts(late_posts_df, table, name="late")
    assert [
        summaries.merge_word_counts(late_posts_df, table, name="late") for _ in range(2)
    ] == [True, False]
    assert summaries.merge_word_counts(late_posts_df.limit(0), table, name="empty")
    counts_df = (
        summaries.word_count_table(spark, table)
        .read()
        .select("word", "occurrences", "added", "last_load")
    )
    assert collect_sorted_rows(counts_df) == [
        ("a", 3, 1, "late"),
        ("b", 1, 1, "first"),
        ("c", 1, 1, "late"),
    ]
