"""Streaming results match batch results regardless of micro-batch boundaries, input order and interruptions."""

import json
import shutil
from random import Random

import pyarrow.parquet as pq
import pytest

import geoterms
from geoterms.plans import streams
from geoterms.sources.dataset import load
from geoterms.sources.post_table import rewrite_posts
from geoterms.sources.table import Table
from geoterms.streaming import (
    alerts,
    corrected_counts,
    counts,
    episodes,
    loading,
    standing_searches,
)
from geoterms.streaming.runner import line_stream, parquet_stream
from tests.builders import (
    DAY,
    HOME,
    TOWN_REGION,
    area,
    make_arrow_table,
    make_df,
    make_message,
    point,
    post,
    make_posts_df,
    update,
    to_naive_utc,
)
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.failures import stopped_after_publishing, stopped_before_publishing
from tests.work import measured

CIRCLE = {name: TOWN_REGION[name] for name in ("lon", "lat", "radius_m")}


class FileStreamSource:
    """A streaming source directory in which each file becomes one micro-batch."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.files = 0
        folder.mkdir()

    def deliver(self, rows):
        self.files += 1
        pq.write_table(rows, self.folder / f"{self.files}.parquet")
        return self.stream()

    def stream(self):
        return parquet_stream(self.spark, str(self.folder), files_per_batch=1)


@pytest.fixture
def inbox(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "inbox")


# Per stream: input table, start function, result reader, reference SQL, and the last load written by its second batch.
JOBS = {
    "word series": (
        "posts",
        lambda stream, load_static, path: counts.track_word_series(
            geoterms.in_region(stream, **TOWN_REGION), "boulder", path
        ),
        lambda spark, path: counts.word_series_table(spark, path).read(),
        streams.STREAM_WORD_FREQUENCY_BY_DAY_SQL,
        "counts-1",
    ),
    "area counts": (
        "posts",
        lambda stream, load_static, path: counts.track_area_counts(
            stream, load_static("watch_areas"), path
        ),
        lambda spark, path: counts.area_counts_table(spark, path).read(),
        streams.STREAM_AREA_COUNTS_SQL,
        "counts-1",
    ),
    "standing searches": (
        "posts",
        lambda stream, load_static, path: standing_searches.match_searches(
            stream, load_static("searches"), path
        ),
        lambda spark, path: standing_searches.match_table(spark, path).read(),
        streams.STREAM_STANDING_SEARCHES_SQL,
        "matches-1",
    ),
    "alerts": (
        "posts",
        lambda stream, load_static, path: alerts.raise_word_alerts(
            stream, load_static("watch_areas"), "flood", path
        ),
        lambda spark, path: alerts.alert_table(spark, path).read(),
        streams.STREAM_WORD_ALERTS_SQL,
        "/alerts/",
    ),
    "episodes": (
        "posts",
        lambda stream, load_static, path: episodes.track_word_episodes(
            stream, load_static("watch_areas"), "flood", path
        ),
        lambda spark, path: episodes.episode_table(spark, path).read(),
        streams.STREAM_WORD_EPISODES_SQL,
        "/episodes/",
    ),
    "corrected counts": (
        "post_updates",
        lambda stream, load_static, path: corrected_counts.track_corrected_counts(
            load_static("posts"), stream, path, **CIRCLE
        ),
        lambda spark, path: corrected_counts.corrected_count_table(spark, path).read(),
        streams.STREAM_CORRECTED_COUNTS_SQL,
        "/moved/",
    ),
    "unique messages": (
        "raw_posts",
        lambda stream, load_static, path: loading.load_unique_messages(stream, path),
        lambda spark, path: geoterms.scan_posts(spark, path).select(
            "message_id", "received_at", "id", "text", "timestamp", "lon", "lat"
        ),
        streams.STREAM_UNIQUE_MESSAGES_SQL,
        "messages-1",
    ),
}


@pytest.mark.parametrize(
    "source, start, read, statement, last_load", JOBS.values(), ids=JOBS
)
def test_stream_matches_reference_sql_despite_shuffled_batches_and_restarts(
    spark, awkward_dir, inbox, table, source, start, read, statement, last_load
):
    rows = pq.read_table(f"{awkward_dir}/{source}.parquet")
    order = Random(1).sample(range(len(rows)), len(rows))

    def run_query(stream):
        start(
            stream, lambda name: load(spark, awkward_dir, name), table
        ).awaitTermination()

    run_query(inbox.deliver(rows.take(order[0::3])))
    with stopped_before_publishing(last_load):
        run_query(inbox.deliver(rows.take(order[1::3])))
    with stopped_after_publishing(last_load):
        run_query(inbox.stream())
    inbox.deliver(rows.slice(0, 0))
    run_query(inbox.deliver(rows.take(order[2::3])))
    assert_same_rows(read(spark, table), run_sql(awkward_dir, statement))


def test_later_posts_raise_update_and_retract_alert(spark, inbox, table):
    def process_batch(*rows):
        stream = inbox.deliver(make_arrow_table("posts", rows))
        areas = make_df(spark, "watch_areas", [area()])
        alerts.raise_word_alerts(
            stream, areas, "flood", table, window_hours=2
        ).awaitTermination()
        return collect_sorted_rows(alerts.alert_table(spark, table).read())

    assert (
        process_batch(
            post("flood", at=-1, user_id=1),
            post("flood", at=-1, user_id=2),
            post("flood", at=-1),
        )
        == []
    )
    assert process_batch(post("flood", user_id=3)) == [
        (1, to_naive_utc(-3_600), 4, 4, 3)
    ]
    assert process_batch(*[post("dry")] * 12) == [(1, to_naive_utc(-3_600), 16, 4, 3)]
    assert process_batch(post("dry")) == []


def test_late_mention_merges_two_episodes(spark, inbox, table):
    def process_batch(*timestamps):
        stream = inbox.deliver(
            make_arrow_table("posts", [post("flood flood", at=ts) for ts in timestamps])
        )
        episodes.track_word_episodes(
            stream, make_df(spark, "watch_areas", [area()]), "flood", table
        ).awaitTermination()
        return collect_sorted_rows(episodes.episode_table(spark, table).read())

    assert len(process_batch(0, 7_200, 10_800.001)) == 3
    assert process_batch(3_600) == [
        (1, to_naive_utc(0), to_naive_utc(7_200), 3, 6),
        (1, to_naive_utc(10_800.001), to_naive_utc(10_800.001), 1, 2),
    ]


def test_corrected_counts_move_post_to_new_day_and_ignore_stale_values(
    spark, inbox, table
):
    def process_batch(*updates):
        posts = make_posts_df(spark, [post()])
        stream = inbox.deliver(make_arrow_table("post_updates", updates))
        corrected_counts.track_corrected_counts(
            posts, stream, table, **CIRCLE
        ).awaitTermination()
        return collect_sorted_rows(
            corrected_counts.corrected_count_table(spark, table).read()
        )

    assert process_batch(
        update(1, 1, issued=9, at=DAY), update(2, 99, at=0, place=HOME)
    ) == [("1970-01-02", 1)]
    assert process_batch(update(3, 1, issued=1, at=0, place=(0, 0))) == []
    assert process_batch(update(4, 1, issued=2, place=HOME)) == [("1970-01-02", 1)]


def test_feed_stream_resumes_and_picks_up_new_files(spark, inbox, table):
    def start_query(**options):
        return loading.load_feed(
            line_stream(spark, str(inbox.folder), files_per_batch=1), table, **options
        )

    def write_feed_file(post_id):
        # The second line is intentionally truncated.
        staging_path = inbox.folder / ".arriving"
        staging_path.write_text(
            json.dumps({"id": post_id, "timestamp": post_id}) + '\n{"id":\n'
        )
        staging_path.rename(inbox.folder / f"{post_id}.json")

    write_feed_file(1)
    with stopped_after_publishing():
        start_query().awaitTermination()
    query = start_query(every="1 second")
    try:
        query.processAllAvailable()
        write_feed_file(2)
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(
        geoterms.scan_posts(spark, table).select("id", "timestamp")
    ) == [(1, to_naive_utc(1)), (2, to_naive_utc(2))]
    assert collect_sorted_rows(geoterms.malformed_lines(spark, table)) == [
        ("1.json", '{"id":'),
        ("2.json", '{"id":'),
    ]


def test_post_table_stream_reads_appends_and_skips_rewrites(spark, table, tmp_path):
    raw_posts = make_df(
        spark,
        "raw_posts",
        [make_message(1, text="flood", timestamp="5", coordinates=point(HOME))],
    )
    series_path = str(tmp_path / "series")
    for expected in 1, 2:
        geoterms.append_delivery(raw_posts, table)
        geoterms.organise_table(spark, table, table)
        stream = geoterms.in_region(
            parquet_stream(spark, table, resuming=series_path), **TOWN_REGION
        )
        counts.track_word_series(stream, "flood", series_path).awaitTermination()
        assert collect_sorted_rows(
            counts.word_series_table(spark, series_path).read()
        ) == [("1970-01-01", expected, expected)]


def test_backfill_fails_existing_stream_and_is_visible_to_new_stream(
    spark, table, tmp_path
):
    def start_query(destination, **options):
        stream = geoterms.in_region(parquet_stream(spark, table), **TOWN_REGION)
        return counts.track_word_series(
            stream, "flood", str(tmp_path / destination), **options
        )

    def compute_post_counts(destination):
        start_query(destination).awaitTermination()
        return collect_sorted_rows(
            counts.word_series_table(spark, str(tmp_path / destination))
            .read()
            .select("post_count")
        )

    rewrite_posts(
        make_posts_df(
            spark, [post("flood"), post("flood", place=None, coordinates=point(HOME))]
        ),
        table,
    )
    geoterms.organise_table(spark, table, table)
    query = start_query("old", every="1 second")
    try:
        query.processAllAvailable()
        geoterms.backfill_table(spark, table, table)
        with pytest.raises(Exception, match="changed after this stream began"):
            query.awaitTermination(60)
    finally:
        query.stop()
    with pytest.raises(RuntimeError, match="changed after this stream began"):
        start_query("old")
    assert compute_post_counts("new") == [(2,)]
    table = str(
        shutil.copytree(
            table, tmp_path / "retired", ignore=shutil.ignore_patterns("v000001")
        )
    )
    assert compute_post_counts("without old versions") == [(2,)]


def test_single_mention_batch_does_not_reprocess_full_history(spark, inbox, table):
    def process_batch(hours):
        stream = inbox.deliver(
            make_arrow_table(
                "posts", [post("flood", at=3_600 * hour) for hour in hours]
            )
        )
        areas = make_df(spark, "watch_areas", [area()] * 20)
        episodes.track_word_episodes(stream, areas, "flood", table).awaitTermination()

    process_batch(range(0, 20_000, 2))
    with measured(spark) as metrics:
        process_batch([5_001])
    episodes_per_week = 20 * 7 * 12
    assert metrics["written"] == episodes_per_week - 20 and metrics["parquet"] < 10_000
    assert episodes.episode_table(spark, table).read().count() == 200_000 - 20


def test_small_correction_batch_does_not_reprocess_full_history(spark, inbox, table):
    posts = (
        spark.range(300_000)
        .toDF("record_id")
        .join(make_posts_df(spark, [post()]).drop("record_id"))
    )

    def process_batch(record_ids, day):
        template = make_arrow_table("post_updates", [update(day, 0, at=day * DAY)])
        stream = inbox.deliver(
            template.take([0] * len(record_ids)).set_column(
                1, "record_id", [record_ids]
            )
        )
        corrected_counts.track_corrected_counts(
            posts, stream, table, **CIRCLE
        ).awaitTermination()

    process_batch(range(300_000), 1)
    with measured(spark) as metrics:
        process_batch([0, 299_999], 2)
    assert metrics["written"] == 4 and metrics["parquet"] < 100_000
    daily_counts = corrected_counts.corrected_count_table(spark, table).read()
    assert collect_sorted_rows(daily_counts) == [
        ("1970-01-02", 299_998),
        ("1970-01-03", 2),
    ]


@pytest.mark.parametrize("inner_table", ["", "/inner"])
def test_stream_with_missing_checkpoint_fails_to_start(
    spark, inbox, table, inner_table
):
    Table(spark, table + inner_table).append(spark.range(1), name="counts-0")
    with pytest.raises(FileNotFoundError, match="is gone"):
        counts.track_word_series(
            inbox.deliver(make_arrow_table("posts", [post()])), "flood", table
        )
