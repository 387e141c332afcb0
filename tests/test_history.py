from random import Random

from pyspark.sql import functions as F

import geoterms
from geoterms.jobs.history import build_history, region_count_as_of
from geoterms.operators.corrections import apply_updates
from geoterms.operators.history import build_post_history
from geoterms.session import session_settings
from tests.builders import (
    HOME,
    TOWN_REGION,
    make_df,
    notice,
    post,
    make_posts_df,
    update,
    to_naive_utc,
)
from tests.compare import collect_sorted_rows

PLACES = [HOME, HOME, (1.0, 2.0, 3.0), (200.0, 0.0), (5.0,), None, None, None]


def replay_post_history(posts, updates, delete_notices):
    """Compute the expected validity intervals by replaying each post's state second by second.

    Each post is a ``(post_id, loaded_at, timestamp, location)`` tuple.
    """
    intervals = []
    for record_id, (post_id, loaded_at, timestamp, location) in enumerate(posts, 1):
        deleted_at = min(
            (
                issued_at
                for deleted_id, issued_at in delete_notices
                if deleted_id == post_id is not None
            ),
            default=None,
        )
        for second in range(400 if deleted_at is None else deleted_at):
            for _, _, new_timestamp, new_location in (
                row for row in updates if row[:2] == (record_id, second)
            ):
                timestamp = timestamp if new_timestamp is None else new_timestamp
                location = new_location if new_location in PLACES[:3] else location
            state = [to_naive_utc(timestamp), *(*(location or ()), None, None)[:2]]
            if second == loaded_at or (
                second > loaded_at and state != intervals[-1][3:]
            ):
                if second > loaded_at:
                    intervals[-1][2] = to_naive_utc(second)
                intervals.append(
                    [record_id, to_naive_utc(second), to_naive_utc(deleted_at), *state]
                )
    return list(map(tuple, intervals))


def test_history_matches_replay_and_reproduces_point_in_time_counts(spark, table):
    rng = Random(1)

    def sample_timestamp_and_location():
        return rng.choice([None, None, None, 5, -5]), rng.choice(PLACES)

    posts = [
        (None, 50, None, None),
        *(
            (rng.randrange(30), rng.randrange(9), *sample_timestamp_and_location())
            for _ in range(60)
        ),
    ]
    updates = [
        (1, rng.randrange(400), *sample_timestamp_and_location()) for _ in range(500)
    ]
    updates += [
        (rng.randrange(70), rng.randrange(12), *sample_timestamp_and_location())
        for _ in range(150)
    ]
    delete_notices = [
        (None, 0),
        *((rng.randrange(40), rng.randrange(12)) for _ in range(30)),
    ]
    posts_df = make_posts_df(
        spark,
        [
            post(id=n, loaded=loaded_at, at=timestamp, place=location)
            for n, loaded_at, timestamp, location in posts
        ],
    )
    update_rows = [
        update(n, record_id, issued=issued_at, at=timestamp, place=location)
        for n, (record_id, issued_at, timestamp, location) in enumerate(updates)
    ]
    updates_df = make_df(
        spark,
        "post_updates",
        rng.sample(update_rows, len(update_rows)) + update_rows[:99],
    )
    deletes_df = make_df(
        spark,
        "post_deletes",
        [notice(n, issued=issued_at) for n, issued_at in delete_notices],
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert collect_sorted_rows(
            build_history(posts_df, updates_df, deletes_df, table)
        ) == replay_post_history(posts, updates, delete_notices)

    for as_of in 0, 4, 8, 1_000:
        is_issued = F.unix_seconds("issued_at") <= as_of
        snapshot_df = posts_df.filter(F.unix_seconds("loaded_at") <= as_of).join(
            deletes_df.filter(is_issued), "id", "left_anti"
        )
        expected_df = geoterms.region_count(
            apply_updates(snapshot_df, updates_df.filter(is_issued)), **TOWN_REGION
        )
        assert collect_sorted_rows(
            region_count_as_of(spark, table, as_of=as_of, **TOWN_REGION)
        ) == collect_sorted_rows(expected_df)


def test_empty_inputs(spark):
    updates_df = make_df(spark, "post_updates", [])
    deletes_df = make_df(spark, "post_deletes", [])
    assert collect_sorted_rows(
        build_post_history(make_posts_df(spark, [post()]), updates_df, deletes_df)
    ) == [(1, to_naive_utc(0), None, to_naive_utc(0), *HOME)]
    assert (
        collect_sorted_rows(
            build_post_history(make_posts_df(spark, []), updates_df, deletes_df)
        )
        == []
    )
