"""Jobs that rewrite a post table.

Each job reads ``source`` (a post table or plain Parquet) and writes a partitioned, sorted table to ``destination``.
The source's metadata is carried over, so ingestion can resume in the destination without reloading a file, repeating
a named load or restoring a withdrawn post. Source and destination may be the same post table, in which case a backfill
or swapped-location repair rewrites only the files with changed rows. A failure leaves both tables unchanged, and
rerunning a job produces the same posts.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from geoterms.operators import backfill, corrections
from geoterms.session import materialize
from geoterms.sources.post_table import (
    LAYOUT_COLUMNS,
    get_max_record_id,
    post_table,
    read_posts_from_files,
    replace_files,
    rewrite_posts,
    scan_posts,
)
from geoterms.sources.schemas import STORED_TIME_AND_LOCATION, conform
from geoterms.sources.table import FILE_COLUMN, Table, list_input_files

_log = logging.getLogger(__name__)

REJECTED_UPDATES = "rejected_updates"
POSTS_WITHOUT_ID = "posts_without_id"


@dataclass(frozen=True)
class BackfillOutcome:
    """Counts of rows missing a timestamp or location, rows updated, and rows filled for each of the two fields."""

    found: int = 0
    updated: int = 0
    gained_time: int = 0
    gained_place: int = 0


@dataclass(frozen=True)
class MaintenanceOutcome:
    """Number of rows removed or changed by each stage of :func:`run_table_maintenance`."""

    reloads_removed: int
    swaps_repaired: int
    backfilled: int
    corrected: int


@dataclass(frozen=True)
class TableLayout:
    """Physical layout of a table. Plain Parquet has no partition column, sort order or loads."""

    folder: str
    partitioned_by: tuple[str, ...] = ()
    sorted_by: tuple[str, ...] = ()
    loads: int = 0

    def __str__(self) -> str:
        if not self.partitioned_by:
            return f"{self.folder} is not organised for time or radius reads"
        partitions = ", ".join(self.partitioned_by)
        order = ", ".join(self.sorted_by)
        return f"{self.folder} holds {self.loads} load(s), each partitioned by {partitions} and sorted by {order}"


def describe_layout(spark: SparkSession, path: str) -> TableLayout:
    table = post_table(spark, path)
    snapshot = table.current()
    if snapshot and set(LAYOUT_COLUMNS) <= set(snapshot.schema.names):
        return TableLayout(
            snapshot.folder, ("day",), ("cell", "timestamp"), len(snapshot.loads)
        )
    return TableLayout(table.path)


def _is_in_place(spark: SparkSession, source: str, destination: str) -> bool:
    """Return whether ``source`` and ``destination`` refer to the same partitioned post table."""
    is_same_table = (
        post_table(spark, source).location == post_table(spark, destination).location
    )
    return is_same_table and bool(describe_layout(spark, source).partitioned_by)


@contextmanager
def _lock_and_read_posts(
    spark: SparkSession, source: str, destination: str
) -> Iterator[DataFrame]:
    """Yield the source posts while both tables are locked against writes by other jobs in this application."""
    first, second = sorted(
        (post_table(spark, path) for path in (source, destination)),
        key=lambda t: t.location,
    )
    with first.turn, second.turn:
        yield scan_posts(spark, source)


def _repair_files(
    table: Table,
    files: list[str],
    is_invalid: Column,
    repair: Callable[[DataFrame], DataFrame],
) -> None:
    if files:
        posts = conform(read_posts_from_files(table, files), STORED_TIME_AND_LOCATION)
        unchanged = posts.filter(~is_invalid)
        outdated = posts.filter(is_invalid)
        replace_files(
            table,
            files,
            unchanged=unchanged,
            outdated=outdated,
            changed=materialize(repair(outdated)),
        )


def organise_table(spark: SparkSession, source: str, destination: str) -> None:
    """Rewrite all rows and columns in a layout optimised for time-range and radius queries, compacting all loads."""
    with _lock_and_read_posts(spark, source, destination) as posts:
        rewrite_posts(
            posts,
            destination,
            source=source,
            same_rows=_is_in_place(spark, source, destination),
        )


def backfill_table(
    spark: SparkSession, source: str, destination: str
) -> BackfillOutcome:
    """Backfill missing timestamps and locations from the raw fields. An in-place run with no changes writes nothing."""
    metrics = Observation()

    def observe(df: DataFrame) -> DataFrame:
        return df.observe(metrics, *backfill.outcome_counts()).drop(
            backfill.OUTCOME_COLUMN
        )

    with _lock_and_read_posts(spark, source, destination) as posts:
        if _is_in_place(spark, source, destination):
            outcome = _backfill_files(post_table(spark, source))
        else:
            rewrite_posts(
                backfill.backfill(posts, with_outcome=True),
                destination,
                source=source,
                after_shuffle=observe,
            )
            outcome = (
                BackfillOutcome()
                if scan_posts(spark, destination).isEmpty()
                else BackfillOutcome(**metrics.get)
            )
    _log.info(
        "backfill of %s: %d rows lacked a time or place, %d were updated",
        source,
        outcome.found,
        outcome.updated,
    )
    return outcome


def _backfill_files(table: Table) -> BackfillOutcome:
    """Backfill in place. One scan of the time and location columns yields both the counts and the files to rewrite."""
    backfilled_df = backfill.backfill(table.read(with_file=True), with_outcome=True)
    file_to_rewrite = F.when(
        F.col(f"{backfill.OUTCOME_COLUMN}.updated"), F.col(FILE_COLUMN)
    )
    counts_by_file = (
        backfilled_df.groupBy(file_to_rewrite)
        .agg(F.struct(*backfill.outcome_counts()))
        .collect()
    )
    _repair_files(
        table,
        [name for name, _ in counts_by_file if name],
        backfill.is_fillable(),
        backfill.backfill,
    )
    return BackfillOutcome(*map(sum, zip(*(counts for _, counts in counts_by_file))))


def run_table_maintenance(
    spark: SparkSession, source: str, updates: DataFrame, destination: str
) -> MaintenanceOutcome:
    """Deduplicate reloaded rows, repair swapped locations, backfill and apply corrections in a single rewrite.

    Invalid corrections, including those for unknown or dropped records, are attached as ``rejected_updates``.
    """
    time_and_location = F.struct("timestamp", "location")
    with _lock_and_read_posts(spark, source, destination) as posts:
        deduplicated_df = corrections.deduplicate_posts(
            conform(posts, STORED_TIME_AND_LOCATION)
        )
        repaired_df = corrections.repair_swapped(
            deduplicated_df.withColumn("_swapped", corrections.is_swapped())
        )
        backfilled_df = backfill.backfill(repaired_df, with_outcome=True).withColumn(
            "_before", time_and_location
        )
        cleaned_df = materialize(corrections.apply_updates(backfilled_df, updates))
        change_flags = (
            "_swapped",
            f"{backfill.OUTCOME_COLUMN}.updated",
            time_and_location != F.col("_before"),
        )
        remaining_count, *change_counts = cleaned_df.agg(
            F.count("*"), *map(F.count_if, change_flags)
        ).first()
        outcome = MaintenanceOutcome(posts.count() - remaining_count, *change_counts)

        output_df = cleaned_df.drop("_swapped", "_before", backfill.OUTCOME_COLUMN)
        attachments = {
            REJECTED_UPDATES: corrections.rejected_updates(cleaned_df, updates)
        }
        rewrite_posts(output_df, destination, source=source, attachments=attachments)
    _log.info("upkeep of %s: %s", source, outcome)
    return outcome


def update_table(
    spark: SparkSession, source: str, updates: DataFrame, destination: str
) -> None:
    """Apply timestamp and location corrections by ``record_id``; invalid ones are attached as ``rejected_updates``."""
    with _lock_and_read_posts(spark, source, destination) as posts:
        attachments = {REJECTED_UPDATES: corrections.rejected_updates(posts, updates)}
        rewrite_posts(
            corrections.apply_updates(posts, updates),
            destination,
            source=source,
            attachments=attachments,
        )


def upsert_table(
    spark: SparkSession, source: str, batch_df: DataFrame, destination: str
) -> None:
    """Upsert a batch by post id, keeping one row per id; rows with a null id are attached as ``posts_without_id``."""
    with _lock_and_read_posts(spark, source, destination) as posts:
        merged_df, null_id_df = corrections.upsert_posts(posts, batch_df)
        table = post_table(spark, source)
        max_record_id = (
            get_max_record_id(table)
            if table.exists()
            else posts.agg(F.max("record_id")).first()[0] or 0
        )
        attachments = {POSTS_WITHOUT_ID: null_id_df}
        rewrite_posts(
            merged_df,
            destination,
            source=source,
            attachments=attachments,
            new_ids_after=max_record_id,
        )


def drop_reloaded_rows(spark: SparkSession, source: str, destination: str) -> None:
    """Remove duplicates left by repeated loads, since they inflate every count."""
    with _lock_and_read_posts(spark, source, destination) as posts:
        rewrite_posts(corrections.deduplicate_posts(posts), destination, source=source)


def repair_swapped_locations(
    spark: SparkSession, source: str, destination: str
) -> DataFrame:
    """Fix locations that a legacy loader stored latitude first, and return a report of the repaired rows."""
    with _lock_and_read_posts(spark, source, destination) as posts:
        repair_report = materialize(corrections.find_swapped_locations(posts))
        if _is_in_place(spark, source, destination):
            table = post_table(spark, source)
            is_swapped = corrections.is_swapped()
            files = list_input_files(table.read(with_file=True).filter(is_swapped))
            _repair_files(table, files, is_swapped, corrections.repair_swapped)
        else:
            rewrite_posts(corrections.repair_swapped(posts), destination, source=source)
    return repair_report
