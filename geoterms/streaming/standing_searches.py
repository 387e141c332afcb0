"""Match incoming posts against saved searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geoterms.jobs.searches import report_problems
from geoterms.operators.searches import (
    find_matching_problems,
    find_search_hits,
    search_problems,
)
from geoterms.session import materialize
from geoterms.sources.table import Table
from geoterms.streaming.runner import start_stream

_PROBLEMS_DIR = "problems"


def match_table(spark: SparkSession, path: str) -> Table:
    """Return the table of matches: ``search_id``, ``record_id`` and ``hits``."""
    return Table(spark, path)


def read_search_problems(spark: SparkSession, path: str) -> DataFrame:
    """Return ``search_id`` and ``problem`` for searches that were invalid at the last start or failed on a post."""
    problems = Table(spark, f"{path}/_{_PROBLEMS_DIR}").read()
    matches = match_table(spark, path)
    return (
        problems.union(matches.attachment(_PROBLEMS_DIR)).distinct()
        if matches.exists()
        else problems
    )


def match_searches(
    posts: DataFrame, searches: DataFrame, destination: str, *, every: str | None = None
) -> StreamingQuery:
    """Append each match once to a :func:`match_table`. The stream is stateless, and invalid searches do not stop it."""
    report_problems(search_problems(searches), f"{destination}/_{_PROBLEMS_DIR}")
    is_match = F.col("hits") > 0

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        results = materialize(batch_df)
        matches = results.filter(is_match).drop("least_count").hint("rebalance")
        problems = find_matching_problems(results)
        match_table(batch_df.sparkSession, destination).append(
            matches, name=batch_name, attachments={_PROBLEMS_DIR: problems}
        )

    matches_and_errors = find_search_hits(posts, searches, "record_id").filter(
        is_match | (F.col("least_count") < 0)
    )
    return start_stream(
        matches_and_errors, write_batch, destination, name="matches", every=every
    )
