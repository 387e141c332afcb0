"""Streams that maintain a post table. See :func:`geoterms.streaming.runner.start_stream` for ``every``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from geoterms.jobs.ingest import append_delivery, load_lines
from geoterms.jobs.withdrawals import withdraw_posts
from geoterms.sources.post_table import append_stored_posts
from geoterms.sources.schemas import FEED
from geoterms.streaming.runner import start_stream


def load_feed(
    lines: DataFrame,
    destination: str,
    *,
    schema: StructType = FEED,
    every: str | None = None,
    **location_options: str,
) -> StreamingQuery:
    """Ingest a :func:`~geoterms.streaming.runner.line_stream` exactly like a batch load, including malformed lines."""

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        load_lines(batch_df, destination, schema, name=batch_name, **location_options)

    return start_stream(lines, write_batch, destination, name="feed", every=every)


def load_unique_messages(
    messages: DataFrame, destination: str, *, every: str | None = None
) -> StreamingQuery:
    """Deduplicate an at-least-once stream by ``message_id``, with no time limit, then normalise and append it."""

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        append_delivery(batch_df, destination, name=batch_name)

    deduplicated = messages.dropDuplicates(["message_id"])
    return start_stream(
        deduplicated,
        write_batch,
        destination,
        name="messages",
        stateful=True,
        every=every,
    )


def load_stored_posts(
    posts: DataFrame, destination: str, *, name: str = "posts", every: str | None = None
) -> StreamingQuery:
    """Append a stream of another table's rows unchanged. Each stream into the same table needs a unique ``name``."""

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        append_stored_posts(batch_df, destination, name=batch_name)

    return start_stream(posts, write_batch, destination, name=name, every=every)


def apply_delete_notices(
    notices: DataFrame, destination: str, *, every: str | None = None
) -> StreamingQuery:
    """Apply a stream of delete notices by ``id``, both to stored posts and to posts that arrive later."""

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        withdraw_posts(batch_df, destination, name=batch_name)

    return start_stream(notices, write_batch, destination, name="notices", every=every)
