"""Reports from machine learning models trained on the posts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoterms.learning import areas, classifiers, forecast, similarity, topics
from geoterms.plans.settings import EVENT_WORD, FIRST_DAY, LAST_DAY
from geoterms.sources.dataset import load


def suggest_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster post locations into twenty candidate watch areas, each with a centre and radius."""
    return areas.suggest_areas(load(spark, data_dir, "posts"))


def infer_post_town(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the most likely watched town for each post outside the training set."""
    towns = load(spark, data_dir, "watch_areas").filter(F.col("kind") == "town")
    return classifiers.predict_towns(load(spark, data_dir, "posts"), towns)


def classify_flood_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each mention of "flood" refers to an actual flood."""
    labels = load(spark, data_dir, "mention_labels")
    return classifiers.classify_mentions(
        load(spark, data_dir, "posts"), labels, EVENT_WORD
    )


def forecast_area_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each area's daily post counts for the final week, training on the preceding weeks."""
    train_range = {"first_day": FIRST_DAY, "last_day": LAST_DAY - timedelta(days=7)}
    return forecast.forecast_area_posts(
        load(spark, data_dir, "posts"),
        load(spark, data_dir, "watch_areas"),
        **train_range,
    )


def similar_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten words most similar in usage to each watched term."""
    return similarity.find_similar_words(
        load(spark, data_dir, "posts"), load(spark, data_dir, "watch_terms")
    )


def topics_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model on the posts, and return the topics with their shares by area and day."""
    return topics.summarise_topics_by_area(
        load(spark, data_dir, "posts"), load(spark, data_dir, "watch_areas")
    )
