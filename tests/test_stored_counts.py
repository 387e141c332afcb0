"""A series updated incrementally from a table's change log always matches a full recount of the table."""

import geoterms
from geoterms.jobs import maintenance
from geoterms.jobs.withdrawals import withdraw_posts
from geoterms.operators.counting import compute_daily_totals
from geoterms.operators.selection import within_radius
from geoterms.sources.post_table import append_stored_posts, rewrite_posts
from geoterms.streaming.counts import word_series_table
from geoterms.streaming.stored_counts import track_stored_word_series
from tests.builders import (
    DAY,
    HOME,
    TOWN_REGION,
    make_df,
    notice,
    point,
    post,
    make_posts_df,
    update,
)
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.failures import stopped_after_publishing, stopped_before_publishing
from tests.work import measured

CIRCLE = {name: TOWN_REGION[name] for name in ("lon", "lat", "radius_m")}


def refresh_word_series(spark, table):
    track_stored_word_series(
        spark, table, "flood", f"{table}-series", **CIRCLE
    ).awaitTermination()


def series(spark, table):
    refresh_word_series(spark, table)
    series_df = word_series_table(spark, f"{table}-series").read()
    assert_same_rows(
        series_df,
        compute_daily_totals(
            within_radius(geoterms.scan_posts(spark, table), **CIRCLE), "flood"
        ),
    )
    return [(int(day[-2:]), *counts) for day, *counts in collect_sorted_rows(series_df)]


def withdraw(spark, table, *post_ids, **options):
    withdraw_posts(
        make_df(spark, "post_deletes", [notice(n) for n in post_ids]), table, **options
    )


def test_series_tracks_all_change_types_across_interruptions(spark, table):
    incomplete_posts = post("flood", id=2, at=None, timestamp_ms="5"), post(
        "dry", id=3, place=None, geo=point(HOME[::-1])
    )
    rewrite_posts(
        make_posts_df(
            spark, [post("flood", id=1, at=DAY, tags=["Flood"]), *incomplete_posts]
        ),
        table,
    )
    assert series(spark, table) == [(2, 1, 2)]

    geoterms.backfill_table(spark, table, table)
    with stopped_after_publishing():
        withdraw(spark, table, 1, 5, name="notices")
    withdraw(spark, table, 1, 5, name="notices")
    for inject_failure in stopped_before_publishing, stopped_after_publishing:
        with inject_failure("-series/"):
            refresh_word_series(spark, table)
    assert series(spark, table) == [(1, 2, 1)]

    later_posts = [post("flood", id=n, record_id=n, at=2 * DAY) for n in (4, 5)]
    append_stored_posts(make_posts_df(spark, later_posts), table, name="later")
    geoterms.organise_table(spark, table, table)
    updates = make_df(
        spark, "post_updates", [update(1, 2, at=3 * DAY), update(2, 3, place=(0, 0))]
    )
    maintenance.update_table(spark, table, updates, table)
    assert series(spark, table) == [(3, 1, 1), (4, 1, 1)]

    track_stored_word_series(
        spark, table, "flood", f"{table}-second", **CIRCLE
    ).awaitTermination()
    assert_same_rows(
        *(
            word_series_table(spark, f"{table}-{name}").read()
            for name in ("second", "series")
        )
    )


def test_incremental_refresh_does_not_scan_table(spark, table):
    rewrite_posts(
        make_posts_df(spark, [post("flood", id=n) for n in range(5_000)]), table
    )
    refresh_word_series(spark, table)
    withdraw(spark, table, 7)
    with measured(spark) as metrics:
        refresh_word_series(spark, table)
    assert metrics["parquet"] < 10 and series(spark, table) == [(1, 4_999, 4_999)]
