"""The post table, clustered for time-range and radius queries.

Posts are partitioned by UTC ``day`` and, within a day, sorted along a Z-order curve (``cell``). Flat ``lon`` and
``lat`` columns duplicate each valid location, because Parquet statistics cannot describe individual list elements. The
filters in :mod:`geoterms.operators.selection` use these columns to prune partitions and skip files and pages.

All writes go through this module, which keeps the table's :mod:`~geoterms.sources.records` consistent with its rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoterms.functions import grid, points, times
from geoterms.sources import records
from geoterms.sources.files import escape_glob
from geoterms.sources.schemas import SEARCHED_FIELDS, conform
from geoterms.sources.table import (
    FILE_COLUMN,
    LOAD_COLUMN,
    Attachments,
    Table,
    list_input_tables,
)

LAYOUT_COLUMNS = ("day", "cell", "lon", "lat")
# Audit columns written by maintenance jobs.
JOB_COLUMNS = ("action", "backfilled", "copies", "update_count")
TABLE_COLUMNS = ("record_id", "loaded_at", LOAD_COLUMN, *LAYOUT_COLUMNS, *JOB_COLUMNS)

_SORT_COLUMNS = ("day", "cell", "timestamp")
# Marks loads that assigned new record ids.
_NEW_IDS_SUFFIX = "-new"


def post_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, path, partition_by=["day"])


def is_clustered(posts: DataFrame) -> bool:
    """Return whether the posts have all the layout columns of a clustered table."""
    return set(LAYOUT_COLUMNS) <= set(posts.columns)


def drop_layout_columns(posts: DataFrame) -> DataFrame:
    """Drop the layout columns, which become stale when a timestamp or location changes."""
    return posts.drop(*LAYOUT_COLUMNS) if is_clustered(posts) else posts


def rename_reserved_columns(
    df: DataFrame, reserved_names: tuple[str, ...]
) -> DataFrame:
    """Rename input columns that collide with reserved names to ``input_<name>``."""
    renames = {
        name: f"input_{name}" for name in df.columns if name.lower() in reserved_names
    }
    return df.withColumnsRenamed(renames) if renames else df


@cache
def _spatial_columns() -> dict[str, Column]:
    lon, lat = points.lon_lat("location")
    valid = points.is_valid("location")
    return {
        "cell": F.when(valid, grid.z_order(lon, lat)),
        "lon": F.when(valid, lon),
        "lat": F.when(valid, lat),
    }


def repartition_by_layout(posts: DataFrame) -> DataFrame:
    """Add the layout columns and range-partition the rows, so each file covers one cell range of one day.

    The last range key acts as a salt that splits large groups of identical rows. Computing the range boundaries takes
    an extra pass over the input.
    """
    rows = rename_reserved_columns(
        drop_layout_columns(posts), (*LAYOUT_COLUMNS, LOAD_COLUMN)
    )
    keys = {
        "day": times.utc_day(F.col("timestamp")),
        **_spatial_columns(),
        "_origin": F.spark_partition_id(),
    }
    return (
        rows.withColumns(keys)
        .repartitionByRange(*_SORT_COLUMNS, "_origin")
        .drop("_origin")
    )


def sort_for_storage(posts: DataFrame) -> DataFrame:
    return posts.sortWithinPartitions(*_SORT_COLUMNS)


def organise(posts: DataFrame) -> DataFrame:
    """Cluster posts for storage: apply :func:`repartition_by_layout`, then sort within partitions."""
    return sort_for_storage(repartition_by_layout(posts))


def scan_posts(spark: SparkSession, path: str) -> DataFrame:
    """Read a post table, or a plain Parquet file, directory or glob of posts. Missing searched fields are null."""
    table = post_table(spark, path)
    return (
        table.read()
        if table.exists()
        else conform(spark.read.parquet(str(path)), SEARCHED_FIELDS)
    )


def rewrite_posts(
    posts: DataFrame,
    destination: str,
    *,
    source: str | None = None,
    attachments: Attachments | None = None,
    new_ids_after: int | None = None,
    same_rows: bool = False,
    after_shuffle: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> None:
    """Overwrite the table at ``destination`` with ``posts``, which may have been read from that same table.

    The ``source`` table's metadata records are carried over, so the destination tracks which files, named loads and
    delete notices the rows reflect. By default, sources are inferred from the tables that ``posts`` reads; pass one
    explicitly if the DataFrame was cached or checkpointed, or may be empty. Posts matching a delete notice in any of
    these tables are excluded. ``attachments`` are merged with the existing ones and are not duplicated on a rerun.

    If ``new_ids_after`` is set, rows with a null ``record_id`` get unique ids above that value. ``after_shuffle`` is
    applied after repartitioning, where each row is processed exactly once.
    """
    spark = posts.sparkSession
    source_paths = (
        [source]
        if source and post_table(spark, source).exists()
        else list_input_tables(posts)
    )
    table, *sources = (post_table(spark, path) for path in (destination, *source_paths))
    new_attachments = attachments or {}
    withdrawals = {}
    changes = {}
    with table.turn:
        if not same_rows:
            posts, withdrawals = records.split_withdrawn_posts(
                posts,
                records.get_by_kind(
                    records.DELETE_NOTICES, [table, *sources], new_attachments
                ),
            )
            changes = (
                records.build_change_log_entries(
                    table, added=posts, removed=table.read()
                )
                if table.exists()
                else {}
            )
        merged_attachments, load_names = records.merge_for_rewrite(
            table, sources, {**new_attachments, **withdrawals}
        )
        rows = sort_for_storage(after_shuffle(repartition_by_layout(posts)))
        if new_ids_after is not None:
            rows = rows.withColumn(
                "record_id",
                F.coalesce("record_id", _generate_record_ids(new_ids_after)),
            )
        all_attachments = {**merged_attachments, **changes}
        append_kinds = [records.CHANGE_LOG]
        table.replace(
            rows,
            attachments=all_attachments,
            extending=append_kinds,
            load_names=load_names,
            same_rows=same_rows,
        )


def read_posts_from_files(table: Table, files: Sequence[str]) -> DataFrame:
    return (
        table.read(with_file=True)
        .filter(F.col(FILE_COLUMN).isin(*files))
        .drop(FILE_COLUMN)
    )


def replace_files(
    table: Table,
    files: Sequence[str],
    *,
    unchanged: DataFrame,
    outdated: DataFrame,
    changed: DataFrame | None = None,
    name: str | None = None,
    attachments: Attachments | None = None,
) -> None:
    """Rewrite files of a clustered table, replacing ``outdated`` with ``changed``. Only changed rows are shuffled."""
    rows = (
        unchanged
        if changed is None
        else unchanged.unionByName(
            repartition_by_layout(changed), allowMissingColumns=True
        )
    )
    attachments = {
        **(attachments or {}),
        **records.build_change_log_entries(table, added=changed, removed=outdated),
    }
    table.append(
        sort_for_storage(rows), name=name, attachments=attachments, replacing=files
    )


def write_attachments(
    table: Table, attachments: Attachments, *, name: str | None = None
) -> None:
    """Write attachments without adding posts, creating an empty table if none exists."""
    empty_posts = table.spark.createDataFrame([], SEARCHED_FIELDS).limit(0)
    table.append(organise(empty_posts), name=name, attachments=attachments)


def enable_change_log(table: Table) -> None:
    """Log the posts that subsequent writes add and remove, at the cost of storing a copy of their searched fields."""
    if not table.has_attachment(records.CHANGE_LOG):
        write_attachments(
            table,
            {
                records.CHANGE_LOG: table.spark.createDataFrame(
                    [], records.CHANGE_LOG_SCHEMA
                ).limit(0)
            },
        )


def append_stored_posts(posts: DataFrame, destination: str, *, name: str) -> bool:
    """Like :func:`append_posts`, but copy another post table's rows as is. Record ids must not already exist here."""
    return _append(
        posts, post_table(posts.sparkSession, destination), name, {}, stamped=False
    )


def append_posts(
    posts: DataFrame,
    destination: str,
    *,
    name: str | None = None,
    attachments: Attachments | None = None,
) -> bool:
    """Append normalised posts without deduplicating, assigning each a new ``record_id`` and ``loaded_at``.

    Withdrawn posts are excluded. A load with a ``name`` is idempotent. Return True if this call wrote the load, or
    False if it was already committed.
    """
    posts = rename_reserved_columns(posts, ("record_id", "loaded_at", *JOB_COLUMNS))
    return _append(
        posts,
        post_table(posts.sparkSession, destination),
        name,
        attachments or {},
        stamped=True,
    )


def _append(
    posts: DataFrame,
    table: Table,
    name: str | None,
    attachments: Attachments,
    *,
    stamped: bool,
) -> bool:
    with table.turn:
        if table.has_load(name):
            return False
        posts, withdrawals = records.split_withdrawn_posts(
            posts, records.get_by_kind(records.DELETE_NOTICES, [table], attachments)
        )
        rows = organise(posts)
        if stamped:
            record_ids = _generate_record_ids(get_max_record_id(table))
            rows = rows.withColumns(
                {"record_id": record_ids, "loaded_at": F.current_timestamp()}
            )
        attachments = {
            **attachments,
            **withdrawals,
            **records.build_change_log_entries(table, added=posts),
        }
        return table.append(
            rows,
            name=name,
            attachments=attachments,
            label=_NEW_IDS_SUFFIX if stamped else "",
        )


def _generate_record_ids(offset: int) -> Column:
    """Generate unique ids above ``offset``. Use after the last shuffle, where a task retry replaces all its output."""
    record_id = F.try_add(F.monotonically_increasing_id() + 1, F.lit(offset))
    return F.coalesce(record_id, F.raise_error("the table has run out of record ids"))


def get_max_record_id(table: Table) -> int:
    """Return the maximum record id across stored and withdrawn posts, or 0 if there are none.

    New ids exceed all earlier ones, so loads are scanned newest first, stopping at the latest that generated ids.
    """

    def read_max_id(path: str) -> int | None:
        ids = table.spark.read.schema("record_id BIGINT").parquet(escape_glob(path))
        return ids.agg(F.max("record_id")).first()[0]

    snapshot, max_ids = table.current(), []
    for load in reversed(snapshot.loads if snapshot else []):
        max_ids.append(read_max_id(f"{snapshot.folder}/{LOAD_COLUMN}={load}"))
        if max_ids[-1] is not None and load.endswith(_NEW_IDS_SUFFIX):
            break
    if table.has_attachment(records.WITHDRAWN_POSTS):
        max_ids.append(read_max_id(table.attachment_folder(records.WITHDRAWN_POSTS)))
    return max([0, *filter(None, max_ids)])
