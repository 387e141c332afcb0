"""Metadata records stored alongside a post table, and helpers that keep them consistent on every write.

*Load records* track row provenance to prevent duplicate loads. They are copied and dropped together with the rows.
*Delete notices* are permanent tombstones: every write excludes the posts they reference. A table may also keep a
*change log* of inserted and deleted posts, which streaming queries use to maintain their counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from geoterms.operators.joins import lookup_join
from geoterms.session import materialize
from geoterms.sources.schemas import POINT, SEARCHED_FIELDS, conform, quoted
from geoterms.sources.table import Attachments, Table

LOADED_FILES = "loaded_files"
MALFORMED_LINES = "malformed_lines"
DELETE_NOTICES = "delete_notices"
WITHDRAWN_POSTS = "withdrawn_posts"
CHANGE_LOG = "changes"

# Holds the name of the feed file that a post was loaded from.
SOURCE_FILE_COLUMN = "source_file"
# ``copies`` is the number of copies of a post inserted (or deleted, if negative) by the first write after ``position``.
CHANGE_LOG_SCHEMA = StructType(
    [
        *SEARCHED_FIELDS,
        StructField("copies", LongType()),
        StructField("position", LongType()),
    ]
)

_LOAD_RECORD_KINDS = (LOADED_FILES, MALFORMED_LINES)


def split_withdrawn_posts(
    posts: DataFrame, notices: Iterable[DataFrame]
) -> tuple[DataFrame, Attachments]:
    """Return the posts whose ``id`` matches no delete notice, and withdrawal records for the rest."""
    id_dfs = [df.select("id") for df in notices]
    if not id_dfs or "id" not in posts.columns:
        return posts, {}
    ids = materialize(reduce(DataFrame.union, id_dfs).distinct())
    return exclude_ids(posts, ids), {
        WITHDRAWN_POSTS: build_withdrawal_records(
            lookup_join(posts, ids, "id", "left_semi")
        )
    }


def exclude_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``id`` is not in ``ids``, which is expected to be distinct."""
    joined = lookup_join(df, ids.withColumn("_named", F.lit(True)), "id", "left")
    return joined.filter(F.isnull("_named")).select(*map(quoted, df.columns))


def build_withdrawal_records(posts: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``file_name``, ``id`` and ``record_id`` of withdrawn posts. A missing file name or record id is null."""
    conformed = conform(
        posts, StructType.fromDDL(f"{SOURCE_FILE_COLUMN} STRING, record_id BIGINT")
    )
    return conformed.select(
        F.col(SOURCE_FILE_COLUMN).alias("file_name"), "id", "record_id", *extra_columns
    )


def get_by_kind(
    kind: str, tables: Iterable[Table], new_attachments: Attachments
) -> list[DataFrame]:
    """Return the attachments of the given kind from ``tables`` and ``new_attachments``."""
    existing = [
        table.attachment(kind) for table in tables if table.has_attachment(kind)
    ]
    return existing + [new_attachments[kind]] if kind in new_attachments else existing


def merge_for_rewrite(
    table: Table, sources: Sequence[Table], new_attachments: Attachments
) -> tuple[Attachments, list[str] | None]:
    """Return the updated attachments and load names (None if unchanged) for rewriting ``table`` from ``sources``.

    The table inherits all source records except change logs. Its own load records are dropped unless it is one of the
    sources, or the sources are unknown. Its other records are preserved, and rerunning a rewrite adds no duplicates.
    """
    other_sources = [source for source in sources if source.location != table.location]
    discards_rows = bool(other_sources) and len(other_sources) == len(sources)
    existing_kinds = table.attachment_kinds()
    merged = {
        kind: table.attachment(kind).limit(0)
        for kind in _LOAD_RECORD_KINDS
        if discards_rows and kind in existing_kinds
    }
    for kind in {
        *new_attachments,
        *(kind for source in other_sources for kind in source.attachment_kinds()),
    } - {CHANGE_LOG}:
        input_tables = [table] * (kind not in merged) + other_sources
        merged[kind] = reduce(
            _multiset_union, get_by_kind(kind, input_tables, new_attachments)
        )
    return merged, (
        [name for source in sources for name in source.load_names()]
        if other_sources
        else None
    )


def build_change_log_entries(
    table: Table, *, added: DataFrame | None = None, removed: DataFrame | None = None
) -> Attachments:
    """Build a write's change log entries, if the log is enabled. Matching inserts and deletes cancel out."""
    if not table.has_attachment(CHANGE_LOG):
        return {}
    hashtags = F.transform(
        "entities.hashtags.text", lambda tag: F.struct(tag.alias("text"))
    ).alias("hashtags")
    location = F.struct(*(f"location.{name}" for name in POINT.names))
    searched_columns = (
        "text",
        F.struct(hashtags).alias("entities"),
        "timestamp",
        location.alias("location"),
    )
    deltas = [
        conform(posts, SEARCHED_FIELDS).select(
            *searched_columns, F.lit(sign).cast("long").alias("copies")
        )
        for posts, sign in ((added, 1), (removed, -1))
        if posts is not None
    ]
    changes = reduce(DataFrame.union, deltas)
    if len(deltas) > 1:
        changes = (
            changes.groupBy(*SEARCHED_FIELDS.names)
            .agg(F.sum("copies").alias("copies"))
            .filter("copies != 0")
        )
    return {
        CHANGE_LOG: changes.withColumn(
            "position", F.lit(table.current().position).cast("long")
        )
    }


def _multiset_union(first: DataFrame, second: DataFrame) -> DataFrame:
    """Union two DataFrames so that each row's count is the maximum of its counts in the two inputs."""
    empty_df = first.limit(0).unionByName(second.limit(0), allowMissingColumns=True)
    first, second = (
        empty_df.unionByName(df, allowMissingColumns=True) for df in (first, second)
    )
    return first.union(second.exceptAll(first))
