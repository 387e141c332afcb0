"""Table metadata is carried over with the rows, and the current folder is plain Parquet. The feed is synthetic."""

import json
import shutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.dataset
import pytest
from pyspark.sql import functions as F

import geoterms
from geoterms.jobs import ingest, maintenance, withdrawals
from geoterms.sources.post_table import append_stored_posts, post_table, rewrite_posts
from geoterms.sources.schemas import FEED
from geoterms.streaming.loading import load_feed
from geoterms.streaming.runner import line_stream
from tests.builders import (
    HOME,
    make_df,
    make_message,
    notice,
    point,
    post,
    make_posts_df,
    update,
)
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.failures import stopped_after_renames

REWRITES = {
    "backfill": geoterms.backfill_table,
    "organise": geoterms.organise_table,
    "drop reloads": maintenance.drop_reloaded_rows,
    "unswap": maintenance.repair_swapped_locations,
    "update": lambda spark, old, new: maintenance.update_table(
        spark, old, make_df(spark, "post_updates", []), new
    ),
    "upkeep": lambda spark, old, new: maintenance.run_table_maintenance(
        spark, old, make_df(spark, "post_updates", []), new
    ),
    "upsert": lambda spark, old, new: maintenance.upsert_table(
        spark, old, delivery(spark, 1, 4), new
    ),
    "rewrite": lambda spark, old, new: rewrite_posts(
        geoterms.scan_posts(spark, old).withColumn("x", F.lit(1)), new
    ),
}


def delivery(spark, *post_ids):
    return make_df(
        spark, "raw_posts", [make_message(n, id=n) for n in post_ids]
    ).select("message_id", "received_at", "id")


def write_feed(path, *post_ids, deleting=()):
    messages = [{"id": n} for n in post_ids] + [
        {"delete": {"status": {"id": n}}} for n in deleting
    ]
    path.parent.mkdir(exist_ok=True)
    path.write_text(
        "".join(f"{json.dumps(message)}\n" for message in messages) + "junk\n"
    )
    return str(path.parent)


def load(spark, feed, table):
    return geoterms.ingest_new_files(
        spark, feed, table, schema=FEED, honour_deletes=True
    )


def ids(spark, table):
    return [
        post_id
        for (post_id,) in collect_sorted_rows(
            geoterms.scan_posts(spark, table).select("id")
        )
    ]


def withdraw(spark, table, *post_ids):
    withdrawals.withdraw_posts(
        make_df(spark, "post_deletes", [notice(n) for n in post_ids]), table
    )


def assert_readable_as_plain_parquet(spark, table):
    folder = geoterms.describe_layout(spark, table).folder
    posts = geoterms.scan_posts(spark, table)
    assert_same_rows(spark.read.parquet(folder).select(*posts.columns), posts)
    assert pyarrow.dataset.dataset(folder).count_rows() == posts.count()


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    """Return a feed and a table with posts 2 and 3 from the feed and 4 from a named load. Posts 1 and 9 are withdrawn."""
    folder = tmp_path_factory.mktemp("loaded")
    table = str(folder / "odd [name] 50%")
    load(spark, write_feed(folder / "feed/a.json", 1, 2), table)
    load(spark, write_feed(folder / "feed/b.json", 3, deleting=[1, 9]), table)
    geoterms.append_delivery(delivery(spark, 4), table, name="monday")
    return str(folder / "feed"), table


@pytest.mark.parametrize("rewrite", REWRITES.values(), ids=REWRITES)
def test_rewrite_to_new_path_preserves_load_history_and_withdrawals(
    spark, loaded, table, rewrite
):
    feed, source = loaded
    rewrite(spark, source, table)
    assert load(spark, feed, table) == 0
    assert not geoterms.append_delivery(delivery(spark, 4), table, name="monday")
    assert geoterms.append_delivery(delivery(spark, 1, 5, 9), table)
    assert ids(spark, table) == [2, 3, 4, 5]
    assert collect_sorted_rows(geoterms.malformed_lines(spark, table)) == [
        ("a.json", "junk"),
        ("b.json", "junk"),
    ]


def test_overwrite_replaces_destination_load_history_but_keeps_delete_notices(
    spark, loaded, table, tmp_path
):
    _, source = loaded
    destination_feed = write_feed(tmp_path / "feed/c.json", 6, deleting=[2])
    load(spark, destination_feed, table)
    geoterms.append_delivery(delivery(spark, 7), table, name="tuesday")
    for _ in range(2):
        geoterms.organise_table(spark, source, table)
        assert ids(spark, table) == [3, 4]
        assert collect_sorted_rows(withdrawals.withdrawn_posts(spark, table)) == [
            ("a.json", 1),
            ("a.json", 2),
        ]
        assert collect_sorted_rows(withdrawals.get_unmatched_notices(spark, table)) == [
            ("b.json", 9)
        ]
        assert collect_sorted_rows(ingest.build_file_report(spark, table)) == [
            ("a.json", 0, 0, 1),
            ("b.json", 1, 1, 1),
        ]
    assert load(spark, destination_feed, table) == 1 and geoterms.append_delivery(
        delivery(spark, 7), table, name="tuesday"
    )
    assert (ids(spark, table), ids(spark, source)) == ([3, 4, 6, 7], [2, 3, 4])


def test_rewriting_union_merges_metadata_of_both_tables(spark, loaded, table, tmp_path):
    feed, source = loaded
    destination_feed = write_feed(tmp_path / "feed/c.json", 6, 9, deleting=[2])
    load(spark, destination_feed, table)
    dfs = (geoterms.scan_posts(spark, path) for path in (table, source))
    rewrite_posts(next(dfs).unionByName(next(dfs), allowMissingColumns=True), table)
    assert (
        load(spark, feed, table),
        load(spark, destination_feed, table),
        ids(spark, table),
    ) == (0, 0, [3, 4, 6])


def test_rejected_updates_are_carried_over_to_new_table(spark, table):
    rewrite_posts(make_posts_df(spark, [post()]), table)
    maintenance.update_table(
        spark, table, make_df(spark, "post_updates", [update(1, 98)]), table
    )
    maintenance.update_table(
        spark, table, make_df(spark, "post_updates", [update(2, 99)]), f"{table}-new"
    )
    rejected = post_table(spark, f"{table}-new").attachment(
        maintenance.REJECTED_UPDATES
    )
    assert collect_sorted_rows(rejected.select("update_id")) == [(1,), (2,)]


def test_writes_do_not_restore_withdrawn_posts_or_reuse_their_record_ids(spark, table):
    withdraw(spark, table, 3, None)
    posts = make_posts_df(spark, [post(id=2), post(id=1), post(id=3)])
    rewrite_posts(posts, table)
    withdraw(spark, table, 1)
    append_stored_posts(posts.filter("id = 1"), table, name="restored")
    maintenance.upsert_table(spark, table, delivery(spark, 1, 3, 4), table)
    assert ids(spark, table) == [2, 4]
    assert geoterms.scan_posts(spark, table).filter("id = 4").first().record_id > 3


def test_stream_requires_checkpoint_to_resume_on_rewritten_table(
    spark, table, tmp_path
):
    feed = write_feed(tmp_path / "feed/a.json", 1)
    new_table = f"{table}-new"
    load_feed(line_stream(spark, feed), table).awaitTermination()
    geoterms.backfill_table(spark, table, new_table)
    write_feed(tmp_path / "feed/b.json", 2)
    with pytest.raises(FileNotFoundError, match="copy it"):
        load_feed(line_stream(spark, feed), new_table)
    shutil.copytree(Path(table, "_checkpoints"), Path(new_table, "_checkpoints"))
    load_feed(line_stream(spark, feed), new_table).awaitTermination()
    assert ids(spark, new_table) == [1, 2]


def test_current_folder_stays_plain_parquet_and_scans_need_no_file_filter(spark, table):
    rewrite_posts(
        make_posts_df(
            spark, [post(id=1), post(id=2), post(id=3, at=None, timestamp_ms="5")]
        ),
        table,
    )
    withdraw(spark, table, 1)
    assert_readable_as_plain_parquet(spark, table)
    geoterms.backfill_table(spark, table, f"file:{table}/")
    assert_readable_as_plain_parquet(spark, table)
    assert (
        ids(spark, table) == [2, 3]
        and geoterms.describe_layout(spark, table).loads == 3
    )
    assert (
        "Filter"
        not in geoterms.scan_posts(spark, table)
        ._jdf.queryExecution()
        .analyzed()
        .toString()
    )


@pytest.mark.parametrize("renames", range(1, 8))
def test_backfill_interrupted_between_renames_is_completed_on_next_read(
    spark, table, renames
):
    incomplete_posts = [
        post(id=1, at=None, timestamp_ms="5"),
        post(id=2, place=None, coordinates=point(HOME)),
    ]
    rewrite_posts(make_posts_df(spark, incomplete_posts), table)
    with stopped_after_renames(renames):
        geoterms.backfill_table(spark, table, table)
    assert collect_sorted_rows(
        geoterms.scan_posts(spark, table).select("id", "backfilled")
    ) == [(1, True), (2, True)]
    assert_readable_as_plain_parquet(spark, table)


def test_concurrent_jobs_in_one_application_are_serialised(spark, table):
    with ThreadPoolExecutor(4) as pool:
        futures = [
            pool.submit(geoterms.append_delivery, delivery(spark, n, 9), table)
            for n in range(3)
        ]
        for future in [*futures, pool.submit(withdraw, spark, table, 9)]:
            future.result()
    assert ids(spark, table) == [0, 1, 2]
