"""Versioned tables of plain Parquet, written in named loads.

::

    <table>/v000002/load=00000001/day=2013-12-12/part-....parquet
    <table>/_attachments/<kind>/part-....parquet

Each append is a *load*, stored in its own partition. A rewrite creates a new ``v...`` folder, and the latest one is the
*current version*. It contains only the table's rows, so any Parquet reader can use it. *Attachments* are auxiliary
records, such as the rows' source files, and are committed together with the rows.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from geoterms.sources.files import escape_glob
from geoterms.sources.schemas import merge_types, quoted, types_conflict
from geoterms.sources.staging import NAMES_FOLDER, SCHEMA_FILE, StagedFolder

LOAD_COLUMN = "load"
FILE_COLUMN = "_stored_file"

_ATTACHMENTS = "_attachments"
_CHANGE_MARKERS = "_changed"
_VERSION_PATTERN = r"v\d{6}"
_STORED_FILE_PATTERN = rf"^(.*)/({_VERSION_PATTERN}/{LOAD_COLUMN}=.*)"

Attachments = Mapping[str, DataFrame]


@dataclass(frozen=True)
class TableSnapshot:
    """A table's version folder, ``load`` partition values (oldest first) and full schema."""

    folder: str
    loads: list[str]
    schema: StructType

    @property
    def number(self) -> int:
        return int(self.folder.rpartition("/v")[2])

    @property
    def position(self) -> int:
        """A sequence number that increases with every write."""
        return self.number * 10**8 + len(self.loads)


def relative_file_path() -> Column:
    """Return the path of each row's data file, relative to the table root."""
    return F.regexp_extract("_metadata.file_path", _STORED_FILE_PATTERN, 2)


def list_input_files(rows: DataFrame) -> list[str]:
    """Return the distinct data files of rows read using ``with_file``, a subset of Spark's own file listing."""
    return [name for (name,) in rows.select(FILE_COLUMN).distinct().collect()]


def list_input_tables(rows: DataFrame) -> list[str]:
    """Return the paths of the tables that a DataFrame reads from."""
    return sorted(
        {
            unquote(match[1])
            for file in rows.inputFiles()
            if (match := re.match(_STORED_FILE_PATTERN, file))
        }
    )


class Table(StagedFolder):
    """A folder of Parquet loads with optional partition columns."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ) -> None:
        super().__init__(spark, path)
        self._partition_by = partition_by

    def current(self) -> TableSnapshot | None:
        """Return the current snapshot, or None if nothing has been written."""
        self._finish_moves()
        versions = [
            name
            for name in self._storage.children(self.path)
            if re.fullmatch(_VERSION_PATTERN, name)
        ]
        if not versions:
            return None
        folder = f"{self.path}/{versions[-1]}"
        loads = [child.partition("=")[2] for child in self._storage.children(folder)]
        return TableSnapshot(folder, loads, self._read_schema(folder))

    def exists(self) -> bool:
        return self.current() is not None

    def change_count(self) -> int:
        """Return the number of commits that updated or deleted existing rows."""
        self._finish_moves()
        return len(self._storage.children(f"{self.path}/{_CHANGE_MARKERS}"))

    def read(self, *, with_load: bool = False, with_file: bool = False) -> DataFrame:
        """Read the current snapshot. It stays valid after appends and rewrites, but not if a repair replaces its files.

        ``with_file`` adds ``FILE_COLUMN``; filtering on that column prunes the files scanned.
        """
        snapshot = self.current()
        if snapshot is None:
            raise FileNotFoundError(f"no table at {self.path}")
        read_schema = StructType(
            [*snapshot.schema, StructField(LOAD_COLUMN, StringType())]
        )
        columns = map(quoted, (read_schema if with_load else snapshot.schema).names)
        return self._read_rows(snapshot.folder, read_schema).select(
            *columns, *[relative_file_path().alias(FILE_COLUMN)] * with_file
        )

    def attachment_kinds(self) -> list[str]:
        self._finish_moves()
        return self._storage.children(f"{self.path}/{_ATTACHMENTS}")

    def has_attachment(self, kind: str) -> bool:
        return kind in self.attachment_kinds()

    def attachment_folder(self, kind: str) -> str:
        return f"{self.path}/{_ATTACHMENTS}/{kind}"

    def attachment(self, kind: str) -> DataFrame:
        """Read the attachment records of one kind, such as malformed lines."""
        if not self.has_attachment(kind):
            raise FileNotFoundError(f"{self.path} has no {kind}")
        return self.spark.read.parquet(escape_glob(self.attachment_folder(kind)))

    def append(
        self,
        rows: DataFrame,
        *,
        name: str | None = None,
        attachments: Attachments | None = None,
        replacing: Sequence[str] = (),
        label: str = "",
    ) -> bool:
        """Append rows and attachments. Return False without writing if ``name`` was already committed.

        Files in ``replacing`` are retired in the same commit. New columns and nested fields extend the schema; existing
        ones must keep their type. ``label`` is appended to the load's folder name, except for the first load.
        """
        snapshot = self.current()
        if snapshot is None:
            return self.replace(rows, name=name, attachments=attachments)
        if self.has_load(name):
            return False
        if types_conflict(snapshot.schema, rows.schema):
            raise ValueError(
                f"{rows.schema.simpleString()} does not fit a table of {snapshot.schema.simpleString()}"
            )
        version = snapshot.folder.rpartition("/")[2]
        schema = merge_types(snapshot.schema, rows.schema)
        staging_dir = self._stage(
            rows,
            _load_folder(version, len(snapshot.loads) + 1) + label,
            attachments,
            bool(replacing),
        )
        if schema.simpleString() != snapshot.schema.simpleString():
            self._write_schema(f"{staging_dir}/{version}", schema)
            replacing = [*replacing, f"{version}/{SCHEMA_FILE}"]
        self._publish(
            staging_dir,
            [name] if name else [],
            replacing,
            lambda: self.current() == snapshot,
        )
        return True

    def replace(
        self,
        rows: DataFrame,
        *,
        name: str | None = None,
        attachments: Attachments | None = None,
        extending: Collection[str] = (),
        load_names: Sequence[str] | None = None,
        same_rows: bool = False,
    ) -> bool:
        """Overwrite the table with ``rows``, which may be derived from it. ``name`` works as in ``append``.

        Attachments overwrite those of the same kind, except that kinds listed in ``extending`` are appended to.
        ``load_names`` replaces the recorded load names. Set ``same_rows`` if the rewrite changes only the layout, so
        that streams reading the table can continue.
        """
        snapshot = self.current()
        if self.has_load(name):
            return False
        if snapshot is None:
            self._require_vacant()
        version = f"v{snapshot.number + 1 if snapshot else 1:06d}"
        staging_dir = self._stage(
            rows,
            _load_folder(version, 1),
            attachments,
            bool(snapshot) and not same_rows,
        )
        self._write_schema(f"{staging_dir}/{version}", rows.schema)
        stale_folders = [
            f"{_ATTACHMENTS}/{kind}"
            for kind in attachments or {}
            if kind not in extending
        ]
        stale_folders += [NAMES_FOLDER] * (load_names is not None)
        names = list(dict.fromkeys(filter(None, [name, *(load_names or ())])))
        replacing = [
            file for folder in stale_folders for file in self._files_in(folder)
        ]
        self._publish(staging_dir, names, replacing, lambda: self.current() == snapshot)
        return True

    def _stage(
        self,
        rows: DataFrame,
        load_folder: str,
        attachments: Attachments | None,
        changes_rows: bool,
    ) -> str:
        staging_dir = self._new_stage()
        self._write_rows(f"{staging_dir}/{load_folder}", rows, self._partition_by)
        for kind, attachment_df in (attachments or {}).items():
            self._write_rows(
                f"{staging_dir}/{_ATTACHMENTS}/{kind}", attachment_df.hint("rebalance")
            )
        if changes_rows:
            self._storage.write_text(
                f"{staging_dir}/{_CHANGE_MARKERS}/{uuid.uuid4().hex}", ""
            )
        return staging_dir


def _load_folder(version: str, load_number: int) -> str:
    return f"{version}/{LOAD_COLUMN}={load_number:08d}"
