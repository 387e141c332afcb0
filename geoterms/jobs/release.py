"""Publish a word's counts for external use and reconcile them with the input posts."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoterms.functions import times
from geoterms.jobs.summaries import write_summary
from geoterms.operators.release import has_required_fields, compute_releasable_counts

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReleaseOutcome:
    """Counts of posts published, withheld (too few nearby authors) and unusable (no author, timestamp or location)."""

    published: int
    withheld: int
    unusable: int


def publish_word_counts(
    posts: DataFrame, word: str, destination: str, **options
) -> ReleaseOutcome:
    """Publish :func:`~geoterms.operators.release.compute_releasable_counts`, which omits ids, text and exact points."""
    counts = compute_releasable_counts(posts, word, **options).withColumn(
        "day", times.day_label()
    )
    published_df = write_summary(
        counts, destination, ["day", "cells_per_degree", "cell_x", "cell_y"]
    )
    published_count = published_df.agg(F.zeroifnull(F.sum("post_count"))).first()[0]
    total_count, usable_count = posts.agg(
        F.count("*"), F.count_if(has_required_fields())
    ).first()
    outcome = ReleaseOutcome(
        published_count, usable_count - published_count, total_count - usable_count
    )
    _log.info("release %s: %s", destination, outcome)
    return outcome
