"""Helpers for starting streams that write each batch exactly once.

Spark replays the last batch after an interruption. Each batch is therefore committed under a load name built from the
stream name and batch id, and tables skip names already committed. The checkpoint is stored inside the destination so
that it stays with the data. No stream sets a watermark: late posts are always counted, and one bad timestamp cannot
cause other posts to be dropped.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from geoterms.session import materialize, session_defaults
from geoterms.sources import feed
from geoterms.sources.files import Storage, escape_glob
from geoterms.sources.post_table import drop_layout_columns
from geoterms.sources.staging import NAMES_FOLDER
from geoterms.sources.table import Table, relative_file_path

DEFAULT_BATCH_BYTES = 64 << 30

# State is never evicted without a watermark, so keep it off-heap unless the session is configured otherwise.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_START_OPTION = "geoterms.start"


@dataclass(frozen=True)
class _TableStartVersion:
    """A source table's version number and change count at the time a stream started."""

    path: str
    number: int
    changes: int

    def pin_path(self, destination: str) -> str:
        return f"{destination}/_checkpoints/_start-{hashlib.sha256(self.path.encode()).hexdigest()[:16]}.json"

    def pinned(
        self, spark: SparkSession, destination: str
    ) -> _TableStartVersion | None:
        storage = Storage(spark, str(destination))
        path = self.pin_path(destination)
        return (
            _TableStartVersion(**json.loads(storage.read_text(path)))
            if storage.is_file(path)
            else None
        )

    def require_unchanged(self, spark: SparkSession) -> None:
        if Table(spark, self.path).change_count() != self.changes:
            raise RuntimeError(
                f"rows of {self.path} changed after this stream began; start it in a new destination"
            )


def _file_reader(spark: SparkSession, files_per_batch: int | None) -> DataStreamReader:
    if files_per_batch is None:
        return spark.readStream.option("maxBytesPerTrigger", DEFAULT_BATCH_BYTES)
    return spark.readStream.option("maxFilesPerTrigger", files_per_batch)


def parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    *,
    files_per_batch: int | None = None,
    resuming: str | None = None,
) -> DataFrame:
    """Stream a table, an append-only Parquet folder or a single file. An empty folder requires a ``schema``.

    A table yields its current snapshot and all later appends. The stream fails if a job modifies existing rows.
    Layout-only rewrites are allowed; to restart a stream after one, pass its destination as ``resuming``. To maintain
    counts across row changes, see :mod:`geoterms.streaming.stored_counts`.
    """
    reader = _file_reader(spark, files_per_batch)
    source = escape_glob(str(path))
    table = Table(spark, path)
    if snapshot := table.current():
        start_version = _TableStartVersion(
            table.path, snapshot.number, table.change_count()
        )
        start_version = (
            resuming and start_version.pinned(spark, resuming)
        ) or start_version
        reader = reader.schema(schema or snapshot.schema).option(
            _START_OPTION, json.dumps(asdict(start_version))
        )
        file_path = relative_file_path()
        file_version = F.substring(relative_file_path(), 2, 6).cast("int")
        is_later_append = (file_version > start_version.number) & ~file_path.contains(
            "/load=00000001/"
        )
        stream_df = reader.parquet(
            source, recursiveFileLookup=True, pathGlobFilter="*.parquet"
        )
        return drop_layout_columns(
            stream_df.filter((file_version == start_version.number) | is_later_append)
        )
    read_schema = spark.read.parquet(source).schema if schema is None else schema
    if Storage(spark, str(path)).is_file(str(path)):
        # The file stream source accepts a folder or a glob but not a single file, so wrap the name in a glob.
        folder, separator, name = source.rpartition("/")
        source = f"{folder}{separator}{{{name}}}"
    return reader.schema(read_schema).parquet(source)


def line_stream(
    spark: SparkSession, folder: str, *, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the text files under a folder as ``file_name`` and ``line`` rows."""
    return feed.select_lines_with_file_name(
        _file_reader(spark, files_per_batch).text(str(folder), recursiveFileLookup=True)
    )


def start_stream(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, str], object],
    destination: str,
    *,
    name: str,
    stateful: bool = False,
    every: str | None = None,
) -> StreamingQuery:
    """Call ``write_batch(batch_df, batch_name)`` for each batch, resuming from the checkpoint for ``name``.

    The stream stops once it has caught up, unless ``every`` sets a trigger interval such as ``"1 minute"``. A
    ``stateful`` stream runs in update mode and passes only new or changed rows, already materialized.
    """
    spark = stream_df.sparkSession
    checkpoint = f"{destination}/_checkpoints/{name}"
    storage = Storage(spark, checkpoint)
    committed_batches_glob = f"{escape_glob(str(destination))}/{{{NAMES_FOLDER},*/{NAMES_FOLDER}}}/{name}-[0-9]*"
    if not storage.children(checkpoint) and storage.matches_anything(
        committed_batches_glob
    ):
        # Without the checkpoint, batch ids would restart and new batches would be skipped as already committed.
        recovery_hint = "restore it, copy it from the table that this one was rewritten from, or choose a new destination"
        raise FileNotFoundError(f"{checkpoint} is gone; {recovery_hint}")

    start_versions = list(_get_table_start_versions(stream_df))
    for start_version in start_versions:
        pinned_version = start_version.pinned(spark, destination)
        if pinned_version is None:
            storage.write_text(
                start_version.pin_path(destination), json.dumps(asdict(start_version))
            )
            continue
        pinned_version.require_unchanged(spark)
        if pinned_version != start_version:
            raise ValueError(
                f"{start_version.path} was reorganised; give parquet_stream this destination as resuming"
            )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        for start_version in start_versions:
            start_version.require_unchanged(spark)
        # State only updates when the batch is computed, so compute it once even if the write is skipped as a replay.
        write_batch(
            materialize(batch_df) if stateful else batch_df, f"{name}-{batch_id}"
        )

    writer = (
        stream_df.writeStream.outputMode("update" if stateful else "append")
        .option("checkpointLocation", checkpoint)
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .foreachBatch(process_batch)
    )
    with session_defaults(spark, _STATE_DEFAULTS):
        return writer.start()


def _get_table_start_versions(stream_df: DataFrame) -> Iterator[_TableStartVersion]:
    """Yield the start versions that :func:`parquet_stream` recorded for the source tables of ``stream_df``."""
    plan_leaves = stream_df._jdf.queryExecution().analyzed().collectLeaves()
    for source in map(plan_leaves.apply, range(plan_leaves.size())):
        if (
            source.nodeName() == "StreamingRelation"
            and source.dataSource().options().contains(_START_OPTION)
        ):
            yield _TableStartVersion(
                **json.loads(source.dataSource().options().apply(_START_OPTION))
            )
