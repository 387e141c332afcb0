"""Precomputed counts and sketches that serve later queries without rescanning post text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoterms.functions import text, times
from geoterms.operators import vocabulary
from geoterms.operators.counting import sums
from geoterms.session import materialize
from geoterms.sources.result_table import ResultTable
from geoterms.sources.table import Table


def write_summary(
    summary: DataFrame,
    destination: str,
    order: Sequence[str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Overwrite a table with ``summary``, sorted by ``order`` to enable data skipping, and read it back."""
    table = Table(summary.sparkSession, destination, partition_by)
    table.replace(
        summary.repartitionByRange(*partition_by, *order).sortWithinPartitions(
            *partition_by, *order
        )
    )
    return table.read()


def build_word_index(
    posts: DataFrame, destination: str, *, cells_per_degree: int = 10
) -> DataFrame:
    """Write word counts by day and grid cell, partitioned by day and sorted by word, and read them back."""
    index = vocabulary.word_index(posts, cells_per_degree=cells_per_degree)
    return write_summary(
        index, destination, ["word", "cell_x", "cell_y"], partition_by=["day"]
    )


def get_daily_counts_from_index(index: DataFrame, word: str) -> DataFrame:
    """Return a word's daily ``occurrences`` and ``mentions`` from a word index, which may be pre-filtered by cell."""
    return (
        index.filter(F.col("word") == text.normalize_word(word))
        .groupBy("day")
        .agg(
            F.sum(F.col("text_hits") + F.col("tag_hits")).alias("occurrences"),
            F.sum("post_count").alias("mentions"),
        )
        .withColumn("day", times.day_label())
    )


def word_count_table(spark: SparkSession, path: str) -> ResultTable:
    """Return the table of ``occurrences`` per ``day`` and ``word``, with each row's ``last_load`` and ``added``."""
    return ResultTable(spark, path, "day")


def merge_word_counts(new_posts: DataFrame, destination: str, *, name: str) -> bool:
    """Merge a load of posts into a :func:`word_count_table`. Return False and skip it if ``name`` was already loaded.

    Only the new posts are counted and only their day partitions are rewritten, even for late-arriving data.
    """
    table = word_count_table(new_posts.sparkSession, destination)
    if table.has_load(name):
        return False
    audit_cols = {"added": F.col("occurrences"), "last_load": F.lit(name)}
    counts = vocabulary.daily_word_counts(new_posts).withColumns(audit_cols)
    days = []
    if table.exists():
        counts = materialize(counts)
        days = table.partitions_of(counts)
        audit_aggs = (
            F.max_by(column, F.col("last_load") == name).alias(column)
            for column in audit_cols
        )
        counts = (
            counts.unionByName(table.read(days))
            .groupBy("day", "word")
            .agg(*sums("occurrences"), *audit_aggs)
        )
    return table.overwrite(counts, days, name=name)
