from fractions import Fraction
from itertools import combinations, pairwise
from random import Random

import pytest

from geoterms.operators import hashtags
from geoterms.operators.components import connected_components
from geoterms.operators.hotspots import find_word_hotspots
from tests.builders import DAY, post, make_posts_df
from tests.compare import collect_sorted_rows
from tests.work import measured


def make_tagged_posts_df(spark, *tag_lists):
    return make_posts_df(spark, [post(tags=tags) for tags in tag_lists])


@pytest.mark.parametrize("nodes_per_task", [2, 100_000])
def test_connected_components_handles_long_chains_at_any_task_size(
    spark, nodes_per_task
):
    rng = Random(1)
    nodes = rng.sample(range(1_000), 400)
    chain = nodes[:300]
    star = nodes[300:350]
    ladder = nodes[350:]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *pairwise(ladder),
        *zip(ladder, reversed(ladder)),
    ]
    rng.shuffle(edges)
    components_df = connected_components(
        spark.createDataFrame(edges, "a BIGINT, b BIGINT"),
        nodes_per_task=nodes_per_task,
    )
    assert collect_sorted_rows(components_df) == sorted(
        (node, min(component))
        for component in (chain, star, ladder)
        for node in component
        if node != min(component)
    )


def test_hashtag_edges_require_two_posts_and_ten_percent_jaccard_similarity(spark):
    at_threshold = [["A", "b", "b"]] * 2 + [["a"]] * 16 + [["b", "c"]] * 2
    below_threshold = [["x", "y"]] * 2 + [["x"]] * 19
    groups_df = hashtags.hashtag_groups(
        make_tagged_posts_df(
            spark, *at_threshold, *below_threshold, ["p", "q", "", None], None
        )
    )
    assert collect_sorted_rows(groups_df) == [
        ("a", 18, "a", 3),
        ("b", 4, "a", 3),
        ("c", 2, "a", 3),
        ("p", 1, "p", 1),
        ("q", 1, "q", 1),
        ("x", 21, "x", 1),
        ("y", 2, "y", 1),
    ]


def test_large_repeated_tag_list_forms_one_group_without_pair_explosion(spark):
    repeated_tags = [f"t{n:05d}" for n in range(30_000)]
    groups_df = hashtags.hashtag_groups(
        make_tagged_posts_df(spark, repeated_tags, [*repeated_tags, "alone"])
    )
    assert collect_sorted_rows(
        groups_df.select("group_tag", "group_size").distinct()
    ) == [("alone", 1), ("t00000", 30_000)]


def test_large_list_of_tags_used_in_other_posts_avoids_pair_explosion(spark):
    spam_tags = [f"t{n:05d}" for n in range(10_000)]
    with measured(spark) as metrics:
        groups_df = hashtags.hashtag_groups(
            make_tagged_posts_df(
                spark, spam_tags, spam_tags[:2], *([tag] for tag in spam_tags)
            )
        )
        assert collect_sorted_rows(
            groups_df.filter("group_size > 1").select("hashtag")
        ) == [("t00000",), ("t00001",)]
    assert metrics["shuffled"] < 50 * len(spam_tags)


def test_groups_from_long_tag_lists_match_brute_force(spark):
    rng = Random(2)
    tag_lists = [rng.sample([f"t{n:03d}" for n in range(900)], 200) for _ in range(12)]
    posts_by_tag = {
        tag: {n for n, tags in enumerate(tag_lists) if tag in tags}
        for tag in set().union(*tag_lists)
    }
    group_by_tag = {tag: {tag} for tag in posts_by_tag}
    for a, b in combinations(posts_by_tag, 2):
        if len(posts_by_tag[a] & posts_by_tag[b]) >= max(
            2, 0.8 * len(posts_by_tag[a] | posts_by_tag[b])
        ):
            group_by_tag |= dict.fromkeys(
                merged := group_by_tag[a] | group_by_tag[b], merged
            )
    groups_df = hashtags.hashtag_groups(
        make_tagged_posts_df(spark, *tag_lists), min_overlap=Fraction(4, 5)
    )
    assert collect_sorted_rows(groups_df) == sorted(
        (tag, len(posts_by_tag[tag]), min(group_by_tag[tag]), len(group_by_tag[tag]))
        for tag in posts_by_tag
    )


def test_scores_propagate_one_hop_per_step_and_sum_to_one(spark):
    posts_df = make_tagged_posts_df(spark, *pairwise("abcdefghi"), ["x", "y"])
    scores = dict(
        collect_sorted_rows(hashtags.rank_related_hashtags(posts_df, "A", steps=6))
    )
    assert list(scores) == list("abcdefg") and sum(scores.values()) == pytest.approx(1)


def test_isolated_seed_has_no_related_hashtags(spark):
    assert (
        collect_sorted_rows(
            hashtags.rank_related_hashtags(
                make_tagged_posts_df(spark, ["a", "A"], ["x", "y"]), "a", steps=2
            )
        )
        == []
    )


def test_hotspots_merge_across_antimeridian_and_midnight(spark):
    cells = [
        (-1, 179.995, 0.005),
        (0, 180, 0.015),
        (DAY, -179.985, 0.025),
        (3 * DAY, -179.985, 0.025),
    ]
    hotspot_posts = [
        post("flood", at=timestamp, place=(lon, lat))
        for timestamp, lon, lat in cells * 2
    ]
    below_threshold_posts = [
        post(text, at=2 * DAY, place=(-179.985, 0.025))
        for text in ["flood"] * 2 + ["dry"] * 7
    ]
    assert collect_sorted_rows(
        find_word_hotspots(
            make_posts_df(spark, hotspot_posts + below_threshold_posts), "flood"
        )
    ) == [
        ("1969-12-31", 17999, 0, 2, "1969-12-31", 17999, 0),
        ("1970-01-01", -18000, 1, 2, "1969-12-31", 17999, 0),
        ("1970-01-02", -17999, 2, 2, "1969-12-31", 17999, 0),
        ("1970-01-04", -17999, 2, 2, "1970-01-04", -17999, 2),
    ]
