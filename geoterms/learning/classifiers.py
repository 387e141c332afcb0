"""Classifiers that predict whether a mention refers to a real event and which town a post comes from.

Both hold out posts loaded on even UTC days of the month, so their output can be used for evaluation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoterms.functions import points, text, times
from geoterms.learning.naive_bayes import NaiveBayes
from geoterms.operators.circles import CircleIndex
from geoterms.operators.matching import filter_mentions, with_words
from geoterms.session import materialize


def _is_held_out() -> Column:
    return (F.dayofmonth(times.utc_day(F.col("loaded_at"))) % 2 == 0).alias("held_out")


def _extract_features(*columns: str) -> Column:
    """Return a post's distinct tokens, hashtags and ``columns`` values, the last two prefixed to avoid collisions."""
    tags = F.transform(
        text.non_empty(F.col("tags")), lambda tag: F.concat(F.lit("#"), tag)
    )
    metadata = F.array(
        *(F.concat(F.lit(f"{name}="), F.col(name).cast("string")) for name in columns)
    )
    return F.array_distinct(
        F.concat("tokens", tags, F.array_compact(metadata.cast("array<string>")))
    ).alias("features")


def get_majority_labels(annotations: DataFrame) -> DataFrame:
    """Return the majority ``relevant`` vote (0 or 1) per ``record_id`` as ``label``. Ties are dropped."""
    vote_margin = F.count_if(F.col("relevant") == 1) - F.count_if(
        F.col("relevant") == 0
    )
    votes = (
        annotations.groupBy("record_id")
        .agg(vote_margin.alias("lead"))
        .filter(F.col("lead") != 0)
    )
    return votes.select("record_id", (F.col("lead") > 0).cast("int").alias("label"))


def classify_mentions(
    posts: DataFrame, annotations: DataFrame, word: str, **options
) -> DataFrame:
    """Predict the ``probability`` that annotators would label each mention of a word relevant, using its text only.

    This lets counts exclude figurative uses. ``label`` is the annotators' majority vote, if there is one.
    """
    mentions = filter_mentions(posts, word, **options).select(
        "record_id", _is_held_out(), _extract_features()
    )
    examples = materialize(
        mentions.join(get_majority_labels(annotations), "record_id", "left")
    )
    model = NaiveBayes.fit(
        examples.filter(F.isnotnull("label") & ~F.col("held_out")),
        pseudo_count=5,
        background=0.1,
    )
    if 1 in model.labels:
        probability = F.get("probabilities", model.labels.index(1))
    else:
        probability = F.lit(0.0 if model.labels else 0.5)
    key_cols = ("record_id", "label", "held_out")
    return model.predict(examples, *key_cols).select(
        *key_cols, probability.alias("probability")
    )


def predict_towns(posts: DataFrame, towns: DataFrame) -> DataFrame:
    """Predict a post's town from its words, hashtags, language and author, for use when its location is missing.

    Returns one row per post outside the training set, with ``predicted_area_id``, its ``confidence``, and
    ``known_area_id``, the smallest id among the ``towns`` that actually contain the post.
    """
    is_valid = points.is_valid("location")
    coords_df = posts.withColumns(
        dict(
            zip(
                ("lon", "lat"),
                (F.when(is_valid, axis) for axis in points.lon_lat("location")),
            )
        )
    )
    index = CircleIndex(
        towns.select(F.col("area_id").alias("label"), "lon", "lat", "radius_m")
    )
    labelled_df = with_words(index.with_least(coords_df, "label"))
    examples = materialize(
        labelled_df.select(
            "record_id", "label", _is_held_out(), _extract_features("lang", "user_id")
        )
    )
    is_training = F.isnotnull("label") & ~F.col("held_out")
    model = NaiveBayes.fit(examples.filter(is_training), background=4)
    confidence = F.array_max("probabilities")
    position = F.array_position("probabilities", confidence).cast("int")
    predicted_label = F.get(F.lit(model.labels).cast("array<bigint>"), position - 1)
    return model.predict(examples.filter(~is_training), "record_id", "label").select(
        "record_id",
        F.col("label").alias("known_area_id"),
        predicted_label.alias("predicted_area_id"),
        confidence.alias("confidence"),
    )
