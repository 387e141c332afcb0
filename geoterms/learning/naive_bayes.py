"""Naive Bayes over sets of string features, implemented with joins and aggregations.

The model is a table with one row per feature, so it scales to billions of words and authors without hashing them into
a vector that has to fit on one machine. Only the list of classes is held on the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoterms.operators.joins import get_broadcast_limit, salted_join, total_bytes
from geoterms.session import materialize

# Approximate aggregation memory budget per task. Each group has a fixed overhead plus one sum per class.
_TASK_BYTES = 32 << 20
_BYTES_PER_GROUP = 64


@dataclass(frozen=True)
class NaiveBayes:
    """A fitted model: ``labels`` in ascending order, with ``log_priors`` and per-feature ``weights`` in the same order.

    Most features occur in only one class, so weight arrays omit leading and trailing zeros. ``skipped`` is the number
    of leading zeros omitted, and ``seen`` is the number of examples containing the ``feature``.
    """

    labels: list[int]
    log_priors: list[float]
    evidence: DataFrame

    @classmethod
    def fit(
        cls, examples: DataFrame, *, pseudo_count: float = 0.0, background: float = 0.0
    ) -> NaiveBayes:
        """Fit the model on rows with an integer ``label`` and an array of distinct, non-null ``features``.

        Feature counts are smoothed with pseudo-counts distributed in proportion to class size: a fixed
        ``pseudo_count``, which downweights rare features, plus ``background`` per observed occurrence, which stops
        many common features from outweighing a discriminative one. At least one of the two must be positive.
        """
        if min(pseudo_count, background) < 0 or pseudo_count + background == 0:
            raise ValueError("smoothing must be positive")
        # Append a null sentinel feature to every example so the same aggregation also counts examples.
        counts = materialize(
            examples.select(
                "label",
                F.explode(F.array_append("features", F.lit(None).cast("string"))).alias(
                    "feature"
                ),
            )
            .groupBy("feature", "label")
            .agg(F.count("*").alias("seen"))
        )
        classes = (
            counts.groupBy("label")
            .agg(
                F.sum(F.when(F.isnull("feature"), F.col("seen"))).alias("examples"),
                F.sum("seen").alias("mass"),
            )
            .collect()
        )
        classes.sort(key=lambda row: row.label)
        total_mass = sum(row.mass for row in classes)
        smoothing = f"(sum(seen) * {float(background)}D + {float(pseudo_count)}D)"
        weights = _double_array(
            f"log1p(sum(if(label = {row.label:d}, seen, 0)) / {smoothing} * {total_mass / row.mass}D)"
            for row in classes
        )
        labels = [row.label for row in classes]
        position = F.array_position(
            F.lit(labels).cast("array<bigint>"), F.col("label")
        ).cast("int")
        first_pos = F.min(position)
        last_pos = F.max(position)
        feature_counts = counts.filter(F.isnotnull("feature"))
        feature_weights = materialize(
            feature_counts.repartition(
                _estimate_num_partitions(feature_counts, len(labels)), "feature"
            )
            .groupBy("feature")
            .agg(
                (first_pos - 1).alias("skipped"),
                F.slice(weights, first_pos, last_pos - first_pos + 1).alias("weights"),
                F.sum("seen").alias("seen"),
            )
        )
        return cls(labels, [math.log(row.examples) for row in classes], feature_weights)

    def predict(self, df: DataFrame, *key_cols: str) -> DataFrame:
        """Return ``key_cols``, which must form a unique key, and class ``probabilities`` given each row's ``features``.

        Rows are repartitioned by key before the broadcast join with the common feature weights, so per-class sums are
        never shuffled. Only features too rare to be included in the broadcast are looked up with a shuffle join.
        """
        scores = _double_array(
            f"coalesce(sum(get(weights, {i} - skipped)), 0) + {prior}D"
            for i, prior in enumerate(self.log_priors)
        )
        min_frequency = self._least_seen_to_broadcast()
        is_common = F.col("seen") >= min_frequency
        weights_struct = F.struct("skipped", "weights")
        common_weights = self.evidence.filter(is_common).select(
            "feature", weights_struct.alias("common")
        )
        inputs = df.select(
            *key_cols,
            "features",
            F.lit(None).cast(common_weights.schema["common"].dataType).alias("rare"),
        )
        if min_frequency:
            rare_weights = self.evidence.filter(~is_common).select(
                "feature", weights_struct.alias("rare")
            )
            exploded_df = df.select(*key_cols, F.explode("features").alias("feature"))
            unmatched_df = exploded_df.join(
                F.broadcast(common_weights.select("feature")), "feature", "anti"
            )
            rare_matches = salted_join(unmatched_df, rare_weights, ["feature"]).drop(
                "feature"
            )
            inputs = inputs.unionByName(rare_matches, allowMissingColumns=True)
        return (
            inputs.repartition(
                _estimate_num_partitions(df, len(self.labels)), *key_cols
            )
            .select(*key_cols, "rare", F.explode_outer("features").alias("feature"))
            .join(F.broadcast(common_weights), "feature", "left")
            .select(
                *key_cols,
                *(
                    F.coalesce("common", "rare")[name].alias(name)
                    for name in ("skipped", "weights")
                ),
            )
            .groupBy(*key_cols)
            .agg(scores.alias("scores"))
            .select(*key_cols, _softmax(F.col("scores")).alias("probabilities"))
        )

    def _least_seen_to_broadcast(self) -> int:
        """Return a ``seen`` threshold such that the features at or above it fit the broadcast limit; 0 if all fit."""
        size_bytes = total_bytes(self.evidence)
        buckets = (
            self.evidence.groupBy(F.length(F.bin("seen")).alias("bits"))
            .agg(size_bytes)
            .collect()
        )
        remaining_bytes = get_broadcast_limit(self.evidence.sparkSession)
        for bits, bucket_bytes in sorted(buckets, reverse=True):
            remaining_bytes -= bucket_bytes
            if remaining_bytes < 0:
                return 1 << bits
        return 0


def _estimate_num_partitions(df: DataFrame, num_classes: int) -> int:
    """Return enough partitions to bound task memory, even if every row is its own group with one sum per class."""
    min_partitions = math.ceil(
        df.count() * (_BYTES_PER_GROUP + 8 * num_classes) / _TASK_BYTES
    )
    return max(min_partitions, df.sparkSession.sparkContext.defaultParallelism)


def _double_array(expressions: Iterable[str]) -> Column:
    return F.expr(f"array({', '.join(expressions)})").cast("array<double>")


def _softmax(scores: Column) -> Column:
    def log_add_exp(acc: Column, score: Column) -> Column:
        return F.greatest(acc, score) + F.log1p(F.exp(-F.abs(acc - score)))

    def to_probabilities(log_total: Column) -> Column:
        return F.transform(scores, lambda score: F.exp(score - log_total))

    return F.aggregate(scores, F.lit(-math.inf), log_add_exp, to_probabilities)
