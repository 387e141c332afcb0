"""Plain Parquet result tables that jobs update by overwriting whole partitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoterms.sources.staging import SCHEMA_FILE, StagedFolder


class ResultTable(StagedFolder):
    """A Parquet directory partitioned by a date column, either existing or derived with ``partition_expr``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_column: str,
        partition_expr: Column | None = None,
    ) -> None:
        super().__init__(spark, path)
        self._partition = partition_column
        self._derived = (
            {} if partition_expr is None else {partition_column: partition_expr}
        )

    def exists(self) -> bool:
        self._finish_moves()
        return self._storage.is_file(f"{self.path}/{SCHEMA_FILE}")

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values of ``df``."""
        dates = (
            df.withColumns(self._derived)
            .select(F.col(self._partition).cast("string"))
            .distinct()
        )
        return [date for (date,) in dates.collect()]

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the whole table or the given partitions. Consume the result before any of them is overwritten."""
        if not self.exists():
            raise FileNotFoundError(f"no table at {self.path}")
        schema = self._read_schema(self.path)
        df = self._read_rows(self.path, schema)
        if partitions is not None:
            df = df.filter(F.col(self._partition).cast("string").isin(*partitions))
        return df.select(*(name for name in schema.names if name not in self._derived))

    def overwrite(self, df: DataFrame, partitions: Sequence[str], *, name: str) -> bool:
        """Overwrite ``partitions`` with ``df``. Skip the write and return False if ``name`` was already committed."""

        def list_partition_files() -> list[str]:
            return [
                file
                for date in partitions
                for file in self._files_in(f"{self._partition}={date}")
            ]

        if self.has_load(name):
            return False
        df = df.withColumns(self._derived)
        staging_dir = self._new_stage()
        files_to_replace = list_partition_files()
        if is_new := not self.exists():
            self._require_vacant()
        self._write_rows(
            staging_dir, df.hint("rebalance", self._partition), [self._partition]
        )
        if is_new:
            self._write_schema(staging_dir, df.schema)
        self._publish(
            staging_dir,
            [name],
            files_to_replace,
            lambda: list_partition_files() == files_to_replace,
        )
        return True
