"""Evaluate models on held-out posts or on synthetic posts with known ground truth."""

import math
from collections import Counter, defaultdict
from datetime import date
from functools import partial
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from geoterms.learning import classifiers, similarity, topics
from geoterms.learning.areas import suggest_areas
from geoterms.learning.forecast import forecast_area_posts
from geoterms.plans import models, sql
from geoterms.session import session_settings
from geoterms.sources.dataset import load
from tests.builders import (
    DAY,
    HOME,
    area,
    make_df,
    haversine_distance_m,
    post,
    make_posts_df,
    random_point_in_circle,
    make_terms_df,
)
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.work import measured

EVEN_DAY_FILTER = f"day({sql.utc('loaded_at')}) % 2 = 0"
TOPIC_VOCABULARIES = [
    [f"{subject}{letter}" for letter in "abcdefgh"]
    for subject in ("river", "music", "sport")
]


def generate_topic_posts(count):
    """Generate single-topic posts mixed with stop words, placing topic k at longitude k."""
    rng = Random(1)
    rows = [post(None), post("", at=None, place=None)]
    for n in range(count):
        words = rng.sample(TOPIC_VOCABULARIES[n % 3], 4) + rng.sample(
            ["the", "a", "to", "is", "my"], 3
        )
        rows.append(post(" ".join(rng.sample(words, 7)), place=(n % 3, 0)))
    return rows


def test_every_mention_has_a_probability_and_its_majority_label(spark, data_dir):
    query = f"""
        SELECT record_id, CASE WHEN lead > 0 THEN 1 WHEN lead < 0 THEN 0 END AS label, {EVEN_DAY_FILTER} AS held_out
        FROM {sql.POSTS} LEFT JOIN (SELECT record_id, sum(2 * relevant - 1) AS lead FROM mention_labels GROUP BY 1)
        USING (record_id) WHERE {sql.hits("flood")} > 0"""
    predictions_df = models.classify_flood_mentions(spark, data_dir)
    assert_same_rows(predictions_df.drop("probability"), run_sql(data_dir, query))
    assert all(0 <= row.probability <= 1 for row in predictions_df.collect())


@pytest.mark.parametrize("scale, least", [("sf0.01", 0.75), ("sf0.1", 0.88)])
def test_relevance_classifier_meets_minimum_holdout_accuracy(
    spark, data_root, scale, least
):
    holdout_df = models.classify_flood_mentions(spark, str(data_root / scale)).filter(
        "held_out AND label IS NOT NULL"
    )
    assert (
        np.mean([(row.probability >= 0.5) == row.label for row in holdout_df.collect()])
        >= least
    )


@pytest.mark.parametrize("judged_record, expected", [(1, 1.0), (2, 0.5)])
def test_holdout_labels_do_not_leak_into_training(spark, judged_record, expected):
    posts = make_posts_df(spark, [post("flood", loaded=0), post("flood", loaded=DAY)])
    labels = make_df(
        spark, "mention_labels", [{"record_id": judged_record, "relevant": 1}]
    )
    assert (
        collect_sorted_rows(
            classifiers.classify_mentions(posts, labels, "flood").select("probability")
        )
        == [(expected,)] * 2
    )


def test_town_classifier_beats_majority_class_baseline(spark, sample_dir):
    query = f"""
        SELECT record_id, town AS known_area_id FROM posts LEFT JOIN (
            SELECT record_id, min(area_id) AS town FROM {sql.AREA_POSTS} JOIN watch_areas USING (area_id)
            WHERE kind = 'town' GROUP BY 1) USING (record_id)
        WHERE town IS NULL OR {EVEN_DAY_FILTER}"""
    predictions_df = models.infer_post_town(spark, sample_dir)
    assert_same_rows(
        predictions_df.select("record_id", "known_area_id"), run_sql(sample_dir, query)
    )
    rows = predictions_df.collect()
    labelled_rows = [row for row in rows if row.known_area_id is not None]
    baseline_accuracy = Counter(row.known_area_id for row in labelled_rows).most_common(
        1
    )[0][1] / len(labelled_rows)
    assert (
        np.mean([row.predicted_area_id == row.known_area_id for row in labelled_rows])
        >= baseline_accuracy + 0.3
    )
    assert all(
        row.predicted_area_id is not None and 0 < row.confidence <= 1 for row in rows
    )


def test_town_prediction_is_null_without_training_data(spark):
    posts = make_posts_df(spark, [post(None, loaded=DAY), post("lost", place=None)])
    predictions_df = classifiers.predict_towns(
        posts, make_df(spark, "watch_areas", [area(), area()])
    )
    assert collect_sorted_rows(predictions_df) == [
        (1, 1, None, None),
        (2, None, None, None),
    ]


def test_forecast_beats_previous_week_baseline(spark, sample_dir):
    query = f"""
        SELECT a.area_id, {sql.day("d")} AS day, count(*) FILTER (CAST(ts AS DATE) = d) AS actual,
            count(*) FILTER (CAST(ts AS DATE) + 7 = d) AS week_before
        FROM (FROM watch_areas, generate_series(DATE '2014-01-03', DATE '2014-01-09', INTERVAL 1 DAY) span(d)) a
        LEFT JOIN {sql.AREA_POSTS} p USING (area_id) GROUP BY 1, 2"""
    forecast_df = models.forecast_area_posts(spark, sample_dir)
    assert_same_rows(forecast_df.drop("forecast"), run_sql(sample_dir, query))
    rows = forecast_df.collect()
    total_abs_error = sum(abs(row.forecast - row.actual) for row in rows)
    assert total_abs_error < 0.8 * sum(
        abs(row.week_before - row.actual) for row in rows
    )


def test_forecast_ignores_spikes_and_future_data(spark):
    baseline = [post(at=n * DAY) for n in range(21)]
    spike = [post(at=14 * DAY)] * 50
    future = [post(at=21 * DAY, place=(0, 0))]
    posts = make_posts_df(spark, baseline + spike + future)
    areas = make_df(spark, "watch_areas", [area(), area((0, 0))])
    forecast_df = forecast_area_posts(
        posts, areas, first_day=date(1970, 1, 1), last_day=date(1970, 1, 21), horizon=1
    )
    assert collect_sorted_rows(forecast_df) == [
        (1, "1970-01-22", 0, 51, 1.0),
        (2, "1970-01-22", 1, 0, 0.0),
    ]


def squared_distances_to_mean(points):
    lon, lat = np.radians(points).T
    x = (np.cos(lat) * np.cos(lon)).sum()
    y = (np.cos(lat) * np.sin(lon)).sum()
    z = np.sin(lat).sum()
    centroid = math.degrees(math.atan2(y, x)), math.degrees(
        math.atan2(z, math.hypot(x, y))
    )
    return sum(haversine_distance_m(centroid, point) ** 2 for point in points)


def assert_cluster_quality(clusters_df, points):
    centroids = {row.centre_no: row for row in clusters_df.collect()}
    clusters = defaultdict(list)
    for point in points:
        distance, cluster_id = min(
            (haversine_distance_m((row.lon, row.lat), point), n)
            for n, row in centroids.items()
        )
        clusters[cluster_id].append((distance, point))
    assert sorted(centroids) == sorted(clusters) == list(range(1, 21))
    for cluster_id, members in clusters.items():
        assert centroids[cluster_id].post_count == len(members)
        assert centroids[cluster_id].radius_m == pytest.approx(
            sorted(members)[-(-9 * len(members) // 10) - 1][0], abs=1e-6
        )
    cost = sum(distance**2 for members in clusters.values() for distance, _ in members)
    assert cost <= squared_distances_to_mean(points) / 5
    assert (
        sum(
            squared_distances_to_mean([point for _, point in members])
            for members in clusters.values()
        )
        >= 0.98 * cost
    )


def test_suggested_areas_are_compact_and_converged(spark, data_dir):
    points = collect_sorted_rows(
        run_sql(data_dir, f"SELECT lon, lat FROM {sql.POSTS} WHERE lon IS NOT NULL")
    )
    assert_cluster_quality(models.suggest_areas(spark, data_dir), points)


@pytest.mark.parametrize("radius_m, strays", [(2, []), (3_000, [(75.0, -40.0)])])
def test_suggest_areas_handles_a_single_dense_cluster(spark, radius_m, strays):
    rng = Random(2)
    points = [random_point_in_circle(rng, HOME, radius_m) for _ in range(200)] + strays
    assert_cluster_quality(
        suggest_areas(make_posts_df(spark, [post(place=point) for point in points])),
        points,
    )


def test_suggest_areas_raises_when_centroids_do_not_converge(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr("geoterms.learning.areas._MAX_PASSES", 1)
    with pytest.raises(RuntimeError, match="not settled"):
        models.suggest_areas(spark, sample_dir)


def test_fewer_locations_than_clusters_yields_one_area_per_distinct_location(spark):
    posts = make_posts_df(
        spark,
        [
            post(place=point)
            for point in [(180, 0), (-180, 0), (5, 90), (6, 90), (1, 2), None]
        ],
    )
    assert collect_sorted_rows(suggest_areas(posts)) == [
        (1, -180, 0, 2, 0),
        (2, 0, 90, 2, 0),
        (3, 1, 2, 1, 0),
    ]
    assert collect_sorted_rows(suggest_areas(posts.limit(0))) == []


def test_similar_words_belong_to_the_same_topic(spark):
    similar_df = similarity.find_similar_words(
        make_posts_df(spark, generate_topic_posts(600)),
        make_terms_df(spark, "RiverA", "unused"),
        limit=7,
    )
    assert collect_sorted_rows(similar_df.select("term_id", "word")) == [
        (1, word) for word in TOPIC_VOCABULARIES[0][1:]
    ]


def test_finds_synonym_without_direct_cooccurrence(spark):
    texts = [
        "big flood closes road",
        "big deluge closes road",
        "new song sounds great",
        "big game sounds great",
    ] * 5
    similar_df = similarity.find_similar_words(
        make_posts_df(spark, map(post, texts)), make_terms_df(spark, "flood"), limit=1
    )
    assert collect_sorted_rows(similar_df.select("word", "similarity")) == [
        ("deluge", pytest.approx(1))
    ]


def test_recovers_synthetic_topics(spark):
    areas = make_df(spark, "watch_areas", [area((k, 0)) for k in range(3)])
    rows = (
        topics.summarise_topics_by_area(
            make_posts_df(spark, generate_topic_posts(600)), areas, topics=3
        )
        .orderBy("area_id")
        .collect()
    )
    assert [
        (sorted(row.top_words.split(", ")), row.post_count, row.share) for row in rows
    ] == [(vocabulary, 200, 1.0) for vocabulary in TOPIC_VOCABULARIES]


def test_recovers_topic_made_only_of_the_rarest_words(spark):
    rng = Random(3)
    common_words = [f"w{n}" for n in range(5_000)] * 25
    rng.shuffle(common_words)
    noise_posts = [
        post(" ".join(common_words[start : start + 10]))
        for start in range(0, len(common_words), 10)
    ]
    topic_posts = [
        post(
            " ".join(
                rng.sample(TOPIC_VOCABULARIES[0], 4) + rng.sample(common_words, 3)
            ),
            place=(0, 0),
        )
        for _ in range(32)
    ]
    areas = make_df(spark, "watch_areas", [area((0, 0))])
    [summary] = topics.summarise_topics_by_area(
        make_posts_df(spark, noise_posts + topic_posts), areas
    ).collect()
    assert (sorted(summary.top_words.split(", ")), summary.post_count) == (
        TOPIC_VOCABULARIES[0],
        32,
    )


def test_tasks_shuffle_only_their_partition_words_when_all_slots_are_used(spark):
    slots = np.arange(1 << 18, dtype=np.int32)
    num_partitions = 16
    bags = spark.range(0, len(slots), 8, num_partitions).selectExpr(
        "sequence(int(id), int(id) + 7) AS bag"
    )
    with measured(spark) as metrics:
        counts = topics._compute_expected_counts(
            bags,
            slots,
            lambda post_idx, word_idx, num_posts: np.full((21, num_posts), 0.5),
            21,
        )
    assert (counts[:, :-1] == 0.5).all() and (counts[:, -1] == len(slots) / 16).all()
    assert metrics["shuffled"] == len(slots) + num_partitions


def test_training_iterations_do_not_read_one_record_per_post(spark):
    posts = make_posts_df(spark, generate_topic_posts(3_000))
    with measured(spark) as metrics:
        topics.fit_topics(posts, topics=3)
    assert 0 < metrics["rdd"] < 4 * 3_000


def test_batched_expected_counts_and_cooccurrences_match_matrix_products(
    spark, monkeypatch
):
    for name in (
        "_BAGS_PER_BLOCK",
        "_WORDS_PER_BATCH",
        "_GATHERED_VALUES",
        "_HELD_PAIRS",
    ):
        monkeypatch.setattr(topics, name, 23)
    rng = np.random.default_rng(4)
    slots = rng.permutation(1_000)[:60].astype(np.int32)
    log_weights = rng.normal(size=(60, 5))
    has_word = rng.random((400, 60)) < rng.choice([0, 0.02, 0.2, 1], (400, 1))
    has_word[:50] = False
    bags_df = spark.createDataFrame(
        [(slots[row].tolist(),) for row in has_word], "bag ARRAY<INT>"
    ).coalesce(2)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        materialized_df = topics._materialize_in_blocks(bags_df)
        counts = topics._compute_expected_counts(
            materialized_df,
            slots,
            partial(topics._compute_posteriors, np.zeros(5), log_weights),
            5,
        )
        cooccurrences = collect_sorted_rows(
            topics._count_candidate_cooccurrences(materialized_df, slots[:7])
        )
    scores = np.exp(has_word @ log_weights).T
    assert counts == pytest.approx(
        scores / scores.sum(axis=0) @ np.column_stack([has_word, np.ones(400)]),
        rel=1e-9,
    )
    pair_counts = has_word[:, :7].T.astype(int) @ has_word
    assert sorted(cooccurrences) == sorted(
        (i, slots[j], pair_counts[i, j]) for i, j in np.argwhere(pair_counts)
    )


def test_every_post_with_words_is_assigned_a_topic(spark, sample_dir):
    posts = load(spark, sample_dir, "posts")
    assert (
        topics.assign_topics(posts, topics.fit_topics(posts, topics=3))
        .filter("size(words) > 0 AND topic = 0")
        .isEmpty()
    )


def test_fitted_topics_are_distinct_and_coherent(spark, sample_dir):
    topic_words = [
        set(words)
        for words in topics.fit_topics(load(spark, sample_dir, "posts")).top_words()
    ]
    assert all(
        len(first & second) < 6 for first, second in combinations(topic_words, 2)
    )
    for related in (
        {"flood", "water", "river"},
        {"coffee", "lunch"},
        {"game", "team", "win"},
        {"work", "inbox"},
    ):
        assert sum(related <= words for words in topic_words) == 1


def test_topic_shares_sum_to_one(spark, data_dir):
    totals = (
        models.topics_by_area(spark, data_dir)
        .groupBy("area_id", "day")
        .agg(F.round(F.sum("share"), 9).alias("total"))
    )
    assert collect_sorted_rows(totals.select("total").distinct()) == [(1.0,)]


def test_posts_without_words_have_no_topics(spark):
    assert (
        collect_sorted_rows(
            topics.summarise_topics_by_area(
                make_posts_df(spark, [post(None)]),
                make_df(spark, "watch_areas", [area()]),
            )
        )
        == []
    )
