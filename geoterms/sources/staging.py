"""Staged commits that protect plain Parquet folders from corruption by interrupted or retried jobs.

A write is staged in ``_staging`` and committed by a single rename into ``_pending``. Replaced files are then moved out,
ending up in ``_retired``, and the new files are moved in. If a job stops partway, the next reader or writer completes
the moves. A write can record a load name in ``_names`` to make retries idempotent. Parquet readers ignore all four
folders. Files are never deleted, and only one application may write to a folder at a time.
"""

from __future__ import annotations

import json
import re
import threading
import uuid
from collections.abc import Callable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from geoterms.session import session_defaults, session_settings
from geoterms.sources.files import Storage, escape_glob

NAMES_FOLDER = "_names"
# Parquet's standard summary file. It gives readers the full schema, including columns missing from some or all files.
SCHEMA_FILE = "_common_metadata"

_SPARK_SCHEMA_KEY = b"org.apache.spark.sql.parquet.row.metadata"
_LOAD_NAME = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]*")
# Spark's default INT96 timestamps have no statistics, which prevents data skipping on time filters.
_WRITE_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
# Opening files dominates the cost of a small partitioned load, so avoid coalescing it into a single task.
_PARTITIONED_WRITE_SETTINGS = {
    **_WRITE_SETTINGS,
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}
# Listing a few months of daily partitions is faster on the driver than in a Spark job.
_READ_DEFAULTS = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "128"}

_write_locks: dict[str, threading.RLock] = {}


class StagedFolder:
    """Base class for post and result tables. The ``turn`` lock serialises commits within one application."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        if not path:
            raise ValueError("a table needs a path")
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._storage = Storage(spark, self.path)
        self.location = self._storage.uri(self.path)
        self.turn = _write_locks.setdefault(self.location, threading.RLock())

    def has_load(self, name: str | None) -> bool:
        """Return whether a load with this name has been committed."""
        if name is None:
            return False
        if not _LOAD_NAME.fullmatch(name):
            raise ValueError(
                f"a load name is a letter or digit, then more of them, '_', '.' or '-', unlike {name!r}"
            )
        self._finish_moves()
        return self._storage.is_file(f"{self.path}/{NAMES_FOLDER}/{name}")

    def load_names(self) -> list[str]:
        self._finish_moves()
        return self._storage.children(f"{self.path}/{NAMES_FOLDER}")

    def _require_vacant(self) -> None:
        if self._storage.is_file(self.path) or self._storage.children(self.path):
            raise FileExistsError(
                f"{self.path} holds other data; choose a new folder for the table"
            )

    def _files_in(self, folder: str) -> list[str]:
        return [
            f"{folder}/{name}"
            for name in self._storage.children(f"{self.path}/{folder}")
        ]

    def _read_rows(self, folder: str, schema: StructType) -> DataFrame:
        with session_defaults(self.spark, _READ_DEFAULTS):
            return self.spark.read.schema(schema).parquet(escape_glob(folder))

    def _write_rows(
        self, folder: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        with session_settings(
            df.sparkSession,
            _PARTITIONED_WRITE_SETTINGS if partition_by else _WRITE_SETTINGS,
        ):
            df.write.parquet(folder, partitionBy=list(partition_by) or None)

    def _read_schema(self, folder: str) -> StructType:
        summary = pq.read_metadata(
            pa.BufferReader(self._storage.read_bytes(f"{folder}/{SCHEMA_FILE}"))
        )
        return StructType.fromJson(json.loads(summary.metadata[_SPARK_SCHEMA_KEY]))

    def _write_schema(self, folder: str, schema: StructType) -> None:
        buffer = pa.BufferOutputStream()
        pq.ParquetWriter(
            buffer,
            to_arrow_schema(schema).with_metadata({_SPARK_SCHEMA_KEY: schema.json()}),
        ).close()
        self._storage.write_bytes(
            f"{folder}/{SCHEMA_FILE}", buffer.getvalue().to_pybytes()
        )

    def _new_stage(self) -> str:
        """Return a unique staging path, whose contents must mirror the table's directory layout."""
        return f"{self.path}/_staging/{uuid.uuid4().hex}/new"

    def _publish(
        self,
        staging_dir: str,
        names: Sequence[str],
        replacing: Sequence[str],
        is_current: Callable[[], bool],
    ) -> None:
        """Record ``names`` and commit staged files in place of ``replacing``. Raise if ``is_current()`` is false."""
        commit_dir = staging_dir.rpartition("/")[0]
        for name in names:
            self._storage.write_text(f"{staging_dir}/{NAMES_FOLDER}/{name}", "")
        self._storage.write_text(f"{commit_dir}/replaced.txt", "\n".join(replacing))
        with self.turn:
            if not is_current():
                raise RuntimeError(
                    f"another job wrote to {self.path} meanwhile; run this one again"
                )
            self._storage.rename(
                commit_dir,
                f"{self.path}/_pending/{'-'.join([*names[:1], uuid.uuid4().hex])}",
            )
            self._finish_moves()

    def _finish_moves(self) -> None:
        for name in self._storage.children(f"{self.path}/_pending"):
            commit_dir = f"{self.path}/_pending/{name}"
            with self.turn:
                if not self._storage.exists(commit_dir):
                    continue
                for index, file in enumerate(
                    self._storage.read_text(f"{commit_dir}/replaced.txt").splitlines()
                ):
                    self._storage.move_missing(
                        f"{self.path}/{file}", f"{commit_dir}/{index}.retired"
                    )
                self._storage.move_missing(f"{commit_dir}/new", self.path)
                self._storage.move_missing(commit_dir, f"{self.path}/_retired/{name}")
