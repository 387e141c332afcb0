"""Run a table of saved searches and record their errors."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from geoterms.operators.searches import (
    find_matching_problems,
    search_problems,
    aggregate_search_hits,
)
from geoterms.session import materialize
from geoterms.sources.table import Table

_log = logging.getLogger(__name__)


def run_searches(
    posts: DataFrame, searches: DataFrame, problems_path: str
) -> DataFrame:
    """Return :func:`~geoterms.operators.searches.aggregate_search_hits` and write all errors to ``problems_path``."""
    hit_counts = materialize(aggregate_search_hits(posts, searches))
    report_problems(
        search_problems(searches).union(find_matching_problems(hit_counts)),
        problems_path,
    )
    return hit_counts


def report_problems(problems: DataFrame, path: str) -> None:
    """Write request errors to a table and log a warning, so their zero counts are not mistaken for real results."""
    table = Table(problems.sparkSession, path)
    table.replace(problems)
    if problem_count := table.read().count():
        _log.warning("%d faults in requests are listed in %s", problem_count, path)
