"""Word counts by location and time over geotagged posts, built on Apache Spark.

This module re-exports the main entry points; see the subpackages for the rest of the API.
"""

from geoterms.jobs.history import build_history, region_count_as_of
from geoterms.jobs.ingest import (
    append_delivery,
    ingest_new_files,
    ingest_posts,
    malformed_lines,
)
from geoterms.jobs.maintenance import backfill_table, describe_layout, organise_table
from geoterms.jobs.release import publish_word_counts
from geoterms.jobs.withdrawals import withdraw_posts
from geoterms.operators.backfill import backfill_report
from geoterms.operators.counting import (
    region_count,
    word_frequency,
    word_frequency_by_day,
)
from geoterms.operators.inspection import inspect_posts
from geoterms.operators.selection import in_region
from geoterms.session import build_session
from geoterms.sources.post_table import scan_posts

__all__ = [
    "append_delivery",
    "backfill_report",
    "backfill_table",
    "build_history",
    "build_session",
    "describe_layout",
    "in_region",
    "ingest_new_files",
    "ingest_posts",
    "inspect_posts",
    "malformed_lines",
    "organise_table",
    "publish_word_counts",
    "region_count",
    "region_count_as_of",
    "scan_posts",
    "withdraw_posts",
    "word_frequency",
    "word_frequency_by_day",
]
