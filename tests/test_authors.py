from geoterms.operators.authors import build_author_profiles, count_moves_between_towns
from tests.builders import DAY, area, make_df, post, make_posts_df
from tests.compare import collect_sorted_rows


def test_flags_account_posting_hourly_from_one_location_as_automated(spark):
    bot_posts = [post(user_id=1, at=3_600 * hour) for hour in range(20)]
    human_posts = [
        post(user_id=2, at=timestamp, place=(timestamp % 7, 0))
        for timestamp in (0, 0, 1.5, DAY, 3 * DAY)
    ]
    reloaded_posts = [
        post(user_id=3, id=5, at=None),
        post(user_id=3, id=5),
        post(user_id=4, id=5),
        post(),
    ]
    assert collect_sorted_rows(
        build_author_profiles(
            make_posts_df(spark, bot_posts + human_posts + reloaded_posts)
        )
    ) == [
        (1, 20, 20, 1.0, 3_600, True),
        (2, 5, 1, 0.4, DAY / 2, False),
        (3, 1, 1, 1.0, None, False),
    ]


def test_moves_have_no_time_limit_and_skip_posts_outside_towns(spark):
    towns_df = make_df(spark, "watch_areas", [area(), area(), area((0, 0))])
    outbound_posts = [
        post(user_id=1),
        post(user_id=1, at=5, place=(50, 50)),
        post(user_id=1, at=9 * DAY, place=(0, 0)),
    ]
    immediate_return_posts = [
        post(user_id=1, at=9 * DAY),
        post(at=10 * DAY, place=(0, 0)),
    ]
    moves_df = count_moves_between_towns(
        make_posts_df(spark, outbound_posts + immediate_return_posts), towns_df
    )
    assert collect_sorted_rows(moves_df) == [
        ("1970-01-10", 1, 3, 1, 1),
        ("1970-01-10", 3, 1, 1, 1),
    ]
