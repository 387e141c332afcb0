import pyarrow.parquet as pq
import pytest

from geoterms.jobs.searches import run_searches
from geoterms.operators.searches import explain_empty_searches, totals_from_daily_counts
from geoterms.sources.table import Table
from geoterms.streaming import standing_searches
from geoterms.streaming.runner import parquet_stream
from tests.builders import make_arrow_table, make_df, post, make_posts_df, search
from tests.compare import collect_sorted_rows

POSTS = [post("flood " + "ab " * 50_000)]
REQUESTS = [
    search("flood"),
    search(r"(.|\s)*", regex=True),
    search("(", regex=True),
    search("(", radius_m=-1),
]
REQUESTS += [search("a", (200, 0))] * 50
EXPECTED_PROBLEMS = [
    (2, "pattern_too_deep"),
    (3, "bad_pattern"),
    (4, "bad_radius"),
    *((n, "bad_centre") for n in range(5, 55)),
]


def test_invalid_requests_are_reported_and_valid_request_returns_results(
    spark, table, caplog
):
    posts = make_posts_df(spark, POSTS)
    requests = make_df(spark, "searches", REQUESTS)
    totals = totals_from_daily_counts(run_searches(posts, requests, table), requests)
    assert collect_sorted_rows(totals) == [
        (1, 1, 1),
        *((n, 0, 0) for n, _ in EXPECTED_PROBLEMS),
    ]
    assert (
        collect_sorted_rows(Table(spark, table).read()) == EXPECTED_PROBLEMS
        and "53 faults" in caplog.text
    )
    assert (
        collect_sorted_rows(explain_empty_searches(posts, requests).drop("post_count"))
        == EXPECTED_PROBLEMS
    )


def test_invalid_requests_do_not_fail_stream(spark, table, tmp_path):
    pq.write_table(make_arrow_table("posts", POSTS), tmp_path / "posts.parquet")
    posts = parquet_stream(spark, str(tmp_path / "posts.parquet"))
    standing_searches.match_searches(
        posts, make_df(spark, "searches", REQUESTS), table
    ).awaitTermination()
    assert collect_sorted_rows(standing_searches.match_table(spark, table).read()) == [
        (1, 1, 1)
    ]
    assert (
        collect_sorted_rows(standing_searches.read_search_problems(spark, table))
        == EXPECTED_PROBLEMS
    )


def test_empty_requests_table_returns_no_rows(spark, table):
    assert (
        collect_sorted_rows(
            run_searches(
                make_posts_df(spark, POSTS), make_df(spark, "searches", []), table
            )
        )
        == []
    )


@pytest.mark.parametrize(
    "pattern",
    ["(.*a){30}$", r"^(a+)+\1$", "a*" * 20 + "$b", "a?" * 60 + "a" * 60 + "$"],
)
def test_catastrophic_backtracking_is_reported_without_affecting_other_matches(
    spark, table, pattern
):
    adversarial_text = "a" * 60 + "!"
    posts = make_posts_df(
        spark,
        [
            post(adversarial_text, at=1),
            post("flood", at=2, tags=[adversarial_text, "a"]),
            post("flood", at=3),
        ],
    )
    requests = [
        search(f"{pattern}|flood", regex=True, start_s=ts, end_s=ts) for ts in (1, 2, 3)
    ] + [search("flood")]
    requests = make_df(spark, "searches", requests)
    totals = totals_from_daily_counts(run_searches(posts, requests, table), requests)
    assert collect_sorted_rows(totals) == [(1, 0, 0), (2, 1, 1), (3, 1, 1), (4, 2, 2)]
    assert collect_sorted_rows(Table(spark, table).read()) == [
        (1, "pattern_too_slow"),
        (2, "pattern_too_slow"),
    ]
    assert collect_sorted_rows(explain_empty_searches(posts, requests)) == [
        (1, "pattern_too_slow", 1)
    ]
