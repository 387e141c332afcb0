"""Test that Naive Bayes predictions stay consistent and task sizes stay bounded as the model and input grow."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from geoterms.learning.naive_bayes import NaiveBayes
from geoterms.operators.joins import BROADCAST_LIMIT_SETTING
from geoterms.session import session_settings
from tests.work import measured

SCHEMA = "record_id BIGINT, label INT, features ARRAY<STRING>"
WORDS = [f"word{n}" for n in range(30)]
# Broadcast limit that fits the word weights, but not the author weights as well.
WORDS_ONLY_LIMIT = "5000"


def generate_training_examples():
    """Generate labelled rows, each with twenty common words and a unique author feature."""
    rng = Random(1)
    return [
        (n, rng.randrange(4), [*rng.sample(WORDS, 20), f"author={n}"])
        for n in range(300)
    ]


def compute_reference_probabilities(examples, features):
    class_counts = np.zeros(4)
    feature_totals = np.zeros(4)
    feature_counts = np.zeros((len(features), 4))
    for _, label, example_features in examples:
        class_counts[label] += 1
        feature_totals[label] += len(example_features) + 1
        feature_counts[:, label] += [
            feature in example_features for feature in features
        ]
    feature_counts = feature_counts[feature_counts.any(axis=1)]
    scores = class_counts * (
        1
        + feature_counts
        / (4 * feature_counts.sum(axis=1, keepdims=True))
        * feature_totals.sum()
        / feature_totals
    ).prod(axis=0)
    return scores / scores.sum()


@pytest.fixture(scope="module")
def model(spark):
    return NaiveBayes.fit(
        spark.createDataFrame(generate_training_examples(), SCHEMA), background=4
    )


@pytest.mark.parametrize("limit", ["0", WORDS_ONLY_LIMIT, "1000000"])
def test_predictions_use_all_features_regardless_of_broadcast_limit(
    spark, model, limit
):
    examples = generate_training_examples()
    edge_cases = [
        None,
        [],
        ["unseen"],
        ["author=1"],
        ["author=2", "author=3", "word4", "unseen"],
    ]
    rows = examples[:20] + [
        (1_000 + n, None, features) for n, features in enumerate(edge_cases)
    ]
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: limit}):
        predictions = sorted(
            model.predict(
                spark.createDataFrame(rows, SCHEMA), "record_id", "label"
            ).collect()
        )
    assert [row[:2] for row in predictions] == [row[:2] for row in rows]
    for row, (_, _, features) in zip(predictions, rows):
        assert row.probabilities == pytest.approx(
            compute_reference_probabilities(examples, features or []), rel=1e-9
        )


def test_model_too_large_to_broadcast_shuffles_only_rare_features(spark, model):
    examples = generate_training_examples()
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: WORDS_ONLY_LIMIT}), measured(
        spark
    ) as metrics:
        predictions = model.predict(
            spark.createDataFrame(examples, SCHEMA), "record_id"
        ).collect()
    assert len(predictions) == len(examples)
    assert metrics["shuffled"] < 5 * len(examples)


def test_predict_repartitions_large_input_to_bound_task_size(spark, model, monkeypatch):
    monkeypatch.setattr("geoterms.learning.naive_bayes._TASK_BYTES", 50_000)
    num_rows = 2_000 * spark.sparkContext.defaultParallelism
    features_df = spark.range(0, num_rows, 1, 1).select(
        "id", F.lit(WORDS[:3]).alias("features")
    )
    predictions = (
        model.predict(features_df, "id")
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert len(predictions) == num_rows
    assert np.bincount([row.task for row in predictions]).max() < 700
