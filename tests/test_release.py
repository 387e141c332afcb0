from geoterms.jobs.release import ReleaseOutcome, publish_word_counts
from geoterms.sources.table import Table
from tests.builders import post, make_posts_df
from tests.compare import collect_sorted_rows


def test_release_coarsens_locations_only_where_needed_and_accounts_for_all_posts(
    spark, table
):
    same_cell = [post("flood", place=(0.005, 0.005), user_id=n) for n in range(5)]
    adjacent_cells = [
        post("dry", place=(0.015 + n / 100, 0.005), user_id=n) for n in range(5)
    ]
    same_region = [
        post("flood flood", place=(-0.15 - n / 10, 0.5), user_id=n % 5)
        for n in range(6)
    ]
    too_few_authors = [
        post("flood", place=(0.55, 0.55), user_id=n % 4) for n in range(40)
    ]
    unusable = [
        post(),
        post(user_id=1, at=None),
        post(user_id=1, place=(200, 0)),
        post(user_id=1, place=None),
    ]
    posts = make_posts_df(
        spark, same_cell + adjacent_cells + same_region + too_few_authors + unusable
    )
    assert publish_word_counts(posts, "flood", table) == ReleaseOutcome(
        published=16, withheld=40, unusable=4
    )
    assert collect_sorted_rows(Table(spark, table).read()) == [
        ("1970-01-01", 1, -1, 0, 6, 5, 12),
        ("1970-01-01", 10, 0, 0, 5, 5, 0),
        ("1970-01-01", 100, 0, 0, 5, 5, 5),
    ]


def test_empty_table_produces_empty_release(spark, table):
    assert publish_word_counts(
        make_posts_df(spark, []), "flood", table
    ) == ReleaseOutcome(0, 0, 0)
