import json
from pathlib import Path

import pytest

import geoterms
from geoterms.jobs import maintenance
from geoterms.operators.inspection import build_day_report
from geoterms.plans import inspection
from geoterms.sources.dataset import load, table_path
from geoterms.sources.post_table import post_table, rewrite_posts
from tests.builders import (
    DAY,
    HOME,
    TOWN_REGION,
    make_df,
    make_message,
    point,
    post,
    make_posts_df,
    update,
    to_naive_utc,
)
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.failures import stopped_before_publishing
from tests.work import measured


def stored(spark, table, *columns):
    return collect_sorted_rows(
        geoterms.scan_posts(spark, table).select(*columns or "*")
    )


def test_backfill_recovers_from_failure_preserves_other_columns_and_is_idempotent(
    spark, awkward_dir, table
):
    source = table_path(awkward_dir, "posts")
    original_df = load(spark, awkward_dir, "posts").drop("timestamp", "location")
    with stopped_before_publishing():
        geoterms.backfill_table(spark, source, table)
    first_run = geoterms.backfill_table(spark, source, table)
    backfilled_rows = stored(spark, table)
    second_run = geoterms.backfill_table(spark, table, table)
    assert (
        first_run.updated
        == geoterms.scan_posts(spark, table).filter("backfilled").count()
        > 0
    )
    assert second_run.updated == 0 < second_run.found < first_run.found
    assert stored(spark, table) == backfilled_rows
    assert_same_rows(
        geoterms.scan_posts(spark, table).select(*original_df.columns), original_df
    )


def test_in_place_backfill_rewrites_only_affected_partitions(spark, table):
    def list_data_files():
        return set(Path(table).rglob("*.parquet"))

    incomplete_posts = [
        post("timeless", at=None, timestamp_ms="5"),
        post("placeless", place=None, coordinates=point(HOME)),
    ]
    rewrite_posts(
        make_posts_df(
            spark, incomplete_posts + [post(at=0)] * 300 + [post(at=DAY)] * 500
        ),
        table,
    )
    files_before = list_data_files()
    with measured(spark) as metrics:
        assert geoterms.backfill_table(
            spark, table, table
        ) == maintenance.BackfillOutcome(2, 2, 1, 1)
    assert metrics["shuffled"] < 30 and metrics["written"] <= 302
    assert {path.parent.name for path in list_data_files() - files_before} == {
        "day=1970-01-01"
    }
    day_report_df = build_day_report(geoterms.scan_posts(spark, table)).select(
        "day", "post_count", "located"
    )
    assert collect_sorted_rows(day_report_df) == [
        ("1970-01-01", 302, 302),
        ("1970-01-02", 500, 500),
    ]

    files_before = list_data_files()
    assert (
        geoterms.backfill_table(spark, table, table) == maintenance.BackfillOutcome()
        and list_data_files() == files_before
    )
    geoterms.append_delivery(
        make_df(spark, "raw_posts", [make_message(1)] * 600), table
    )
    assert len(set(stored(spark, table, "record_id"))) == 1_402


def test_backfill_handles_empty_table(spark, table):
    rewrite_posts(make_posts_df(spark, []), table)
    for destination in table, f"{table}-copy":
        assert (
            geoterms.backfill_table(spark, table, destination)
            == maintenance.BackfillOutcome()
        )


def test_maintenance_reports_stage_counts_and_rejects_updates_to_dropped_rows(
    spark, table
):
    swapped = HOME[::-1]
    rows = [
        post(id=1),
        post(id=1),
        post(place=swapped, geo=point(swapped)),
        post(at=None, timestamp_ms="5"),
        post(),
    ]
    rewrite_posts(make_posts_df(spark, rows), table)
    updates_df = make_df(
        spark,
        "post_updates",
        [update(1, 2, at=9), update(2, 5, at=DAY), update(3, 1, at=0)],
    )
    for expected in (1, 1, 1, 1), (0, 0, 0, 0):
        assert maintenance.run_table_maintenance(
            spark, table, updates_df, table
        ) == maintenance.MaintenanceOutcome(*expected)
        rejected_df = post_table(spark, table).attachment(maintenance.REJECTED_UPDATES)
        assert collect_sorted_rows(rejected_df.select("update_id", "reason")) == [
            (1, "unknown_record")
        ]


def test_plain_parquet_is_never_rewritten_in_place(spark, awkward_dir):
    with pytest.raises(FileExistsError):
        geoterms.backfill_table(
            spark, table_path(awkward_dir, "posts"), table_path(awkward_dir, "posts")
        )


def test_update_resolves_fields_independently_and_rejects_invalid_updates(spark, table):
    rewrite_posts(
        make_posts_df(spark, [post("moved"), post("left alone", place=(999,))]), table
    )
    updates = [
        update(1, 1, issued=9, at=DAY),
        update(2, 1, issued=9, at=2 * DAY, place=(200, 0)),
        update(3, 1, issued=1, at=5, place=(1, 2)),
        update(4, 99, at=5),
        update(5, 2),
    ]
    for _ in range(2):
        maintenance.update_table(
            spark, table, make_df(spark, "post_updates", updates * 2), table
        )
        assert stored(
            spark,
            table,
            "text",
            "timestamp",
            "location.coordinates",
            "lon",
            "update_count",
        ) == [
            ("left alone", to_naive_utc(0), (999,), None, 1),
            ("moved", to_naive_utc(2 * DAY), (1, 2), 1, 3),
        ]
        rejected_df = post_table(spark, table).attachment(maintenance.REJECTED_UPDATES)
        assert collect_sorted_rows(rejected_df.select("update_id", "reason")) == [
            (2, "invalid_location"),
            (4, "unknown_record"),
        ]


def test_upsert_is_idempotent(spark, table):
    existing_posts = [
        post("old", id=1),
        post("older copy", id=2),
        post("newer copy", id=2),
        post("stored without id"),
    ]
    rewrite_posts(make_posts_df(spark, existing_posts), table)
    messages = [
        make_message(1, received=5, id=1, text="edited", timestamp=str(DAY)),
        make_message(2, received=4, id=1, text="stale", coordinates=point(HOME)),
        make_message(3, id=3, text="new"),
        make_message(4, text="delivered without id"),
    ]
    snapshots = []
    for _ in range(2):
        maintenance.upsert_table(
            spark, table, make_df(spark, "raw_posts", messages), table
        )
        snapshots.append(
            stored(spark, table, "id", "text", "timestamp", "lon", "record_id")
        )
        missing_id_df = post_table(spark, table).attachment(
            maintenance.POSTS_WITHOUT_ID
        )
        assert collect_sorted_rows(missing_id_df.select("text")) == [
            ("delivered without id",),
            ("stored without id",),
        ]
    assert snapshots[0] == snapshots[1]
    assert snapshots[0][:2] == [
        (1, "edited", to_naive_utc(DAY), None, 1),
        (2, "newer copy", to_naive_utc(0), HOME[0], 3),
    ]
    assert snapshots[0][2][:2] == (3, "new") and snapshots[0][2][-1] > 4


def test_drop_reloaded_rows_is_idempotent(spark, table):
    rows = [
        post("late", id=1, loaded=5),
        post("first", id=1, loaded=2),
        post("tie", id=1, loaded=2),
        post("a"),
        post("a"),
    ]
    rewrite_posts(make_posts_df(spark, rows), table)
    for _ in range(2):
        maintenance.drop_reloaded_rows(spark, table, table)
        assert stored(spark, table, "record_id", "text", "copies") == [
            (2, "first", 3),
            (4, "a", 1),
            (5, "a", 1),
        ]


def test_location_repair_is_idempotent_and_makes_posts_searchable(spark, table):
    swapped = HOME[::-1]
    rows = [
        post(place=swapped, geo=point(swapped)),
        post(geo=point(swapped)),
        post(place=(5, 5), geo=point((5, 5))),
    ]
    rewrite_posts(make_posts_df(spark, rows), table)
    assert collect_sorted_rows(
        maintenance.repair_swapped_locations(spark, table, table)
    ) == [(1, *HOME, False)]
    assert (
        collect_sorted_rows(maintenance.repair_swapped_locations(spark, table, table))
        == []
    )
    assert stored(spark, table, "record_id", "location.coordinates") == [
        (1, HOME),
        (2, HOME),
        (3, (5, 5)),
    ]
    assert collect_sorted_rows(
        geoterms.region_count(geoterms.scan_posts(spark, table), **TOWN_REGION)
    ) == [(2,)]


def test_inspect_posts_returns_count_and_sample_record(spark):
    single_post_df = make_posts_df(spark, [post("hi", at=1.5, place=None, tags=["x"])])
    summary = geoterms.inspect_posts(single_post_df).first()
    assert (summary.post_count, summary.sample_record_id) == (1, 1)
    assert (summary.has_timestamp, summary.has_location) == (True, False)
    assert json.loads(summary.sample_json) == {
        "record_id": 1,
        "loaded_at": "1970-01-01T00:00:00.000000Z",
        "text": "hi",
        "entities": {"hashtags": [{"text": "x"}]},
        "timestamp": "1970-01-01T00:00:01.500000Z",
    }
    assert collect_sorted_rows(geoterms.inspect_posts(single_post_df.limit(0))) == [
        (0, None, None, None, None)
    ]


@pytest.mark.parametrize(
    "report", [inspection.inspect_posts, inspection.sample_post_json]
)
def test_sample_and_flags_come_from_same_row(spark, data_dir, report):
    [row] = report(spark, data_dir).collect()
    sample = json.loads(row.sample_json)
    assert (sample["record_id"], "timestamp" in sample, "location" in sample) == (
        row.sample_record_id,
        row.has_timestamp,
        row.has_location,
    )
