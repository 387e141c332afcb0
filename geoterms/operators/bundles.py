"""Group selected posts into bundles for readers or downstream tools."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoterms.functions import times
from geoterms.operators.joins import lookup_join
from geoterms.operators.selection import filter_dated_posts, select_text_and_hashtags
from geoterms.session import materialize


def _aggregate_posts(posts: DataFrame, *group_cols: str) -> DataFrame:
    docs = F.sort_array(F.collect_list(F.struct("record_id", "text", "hashtags")))
    return (
        select_text_and_hashtags(posts, *group_cols, "record_id")
        .groupBy(*group_cols)
        .agg(F.count("*").alias("post_count"), docs.alias("docs"))
        .withColumn("day", times.day_label())
    )


def group_posts_by_day(posts: DataFrame) -> DataFrame:
    """Return one row per UTC day, with every post's text and hashtags in ``docs``, ordered by ``record_id``.

    Each day must fit in a single row, so this suits small selections. Otherwise, use :func:`paginate_posts_by_day`.
    """
    return _aggregate_posts(filter_dated_posts(posts), "day")


def paginate_posts_by_day(posts: DataFrame, *, page_size: int = 1_000) -> DataFrame:
    """Like :func:`group_posts_by_day`, but split each day into ``page_count`` pages of about ``page_size`` posts.

    Every post is included, and row size does not grow with daily volume.
    """
    dated_posts = filter_dated_posts(posts)
    page_counts = materialize(
        dated_posts.groupBy("day").agg(
            F.ceil(F.count("*") / page_size).alias("page_count")
        )
    )
    paged = lookup_join(dated_posts, page_counts, "day").withColumn(
        "page", F.pmod(F.xxhash64("record_id"), "page_count") + 1
    )
    return _aggregate_posts(paged, "day", "page", "page_count")
