"""Counts for external release, with locations generalised until each cell has a minimum number of authors."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoterms.functions import points
from geoterms.operators.counting import degree_cell, post_and_hit_aggregates, sums
from geoterms.operators.joins import lookup_join
from geoterms.operators.matching import with_hits
from geoterms.operators.selection import filter_dated_posts, located
from geoterms.session import materialize

_GROUP_COLUMNS = ["day", "cell_x", "cell_y"]


def has_required_fields() -> Column:
    """Return whether a post has the author, timestamp and valid location required for release."""
    return (
        F.isnotnull("user_id") & F.isnotnull("timestamp") & points.is_valid("location")
    ).eqNullSafe(True)


def compute_releasable_counts(
    posts: DataFrame,
    word: str,
    *,
    min_authors: int = 5,
    levels: Sequence[int] = (100, 10, 1),
    **options,
) -> DataFrame:
    """Return ``post_count``, ``authors`` and ``occurrences`` per UTC ``day``, ``cells_per_degree`` and cell.

    For each of ``levels`` in order, publish the cells whose remaining posts have at least ``min_authors`` distinct
    authors. No post is counted twice, which prevents differencing between published counts. Posts remaining after the
    last level are suppressed.
    """
    if not levels or min_authors < 1:
        raise ValueError("a release needs at least one level and one author per figure")
    cell_columns = [
        F.struct(*degree_cell(level)).alias(f"cell_{level}") for level in levels
    ]
    post_hits = with_hits(
        filter_dated_posts(located(posts.filter(F.isnotnull("user_id")))),
        word,
        **options,
    )
    remaining = post_hits.groupBy("day", "user_id", *cell_columns).agg(
        *post_and_hit_aggregates()
    )
    published = []
    for level in levels:
        author_cells = materialize(remaining).select("*", f"cell_{level}.*")
        author_count = F.count_distinct("user_id").alias("authors")
        cell_counts = materialize(
            author_cells.groupBy(*_GROUP_COLUMNS).agg(
                *sums("post_count"), author_count, *sums("occurrences")
            )
        )
        is_releasable = F.col("authors") >= min_authors
        output_columns = (
            "day",
            F.lit(level).alias("cells_per_degree"),
            *cell_counts.columns[1:],
        )
        published.append(cell_counts.filter(is_releasable).select(*output_columns))
        if len(published) < len(levels):
            remaining = lookup_join(
                author_cells,
                cell_counts.filter(~is_releasable).select(*_GROUP_COLUMNS),
                _GROUP_COLUMNS,
                "left_semi",
            ).drop(*_GROUP_COLUMNS[1:])
    return reduce(DataFrame.union, published)
