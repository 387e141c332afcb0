"""File system operations for tables, on any storage configured in Hadoop."""

from __future__ import annotations

import re

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Storage:
    """A wrapper around the Hadoop ``FileSystem`` for a given path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def uri(self, path: str) -> str:
        """Return the canonical, fully qualified URI of a path."""
        return (
            self._path(self._files.makeQualified(self._path(path)).toString())
            .toUri()
            .toString()
        )

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._files.isFile(self._path(path))

    def matches_anything(self, pattern: str) -> bool:
        return bool(self._files.globStatus(self._path(pattern)))

    def children(self, path: str, *, hidden: bool = False) -> list[str]:
        """List sorted entry names, excluding hidden ones by default. Return an empty list if not a directory."""
        if not self._files.isDirectory(self._path(path)):
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._path(path))
        )
        return sorted(
            name for name in names if hidden or not name.startswith(("_", "."))
        )

    def read_bytes(self, path: str) -> bytes:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        return self.read_bytes(path).decode()

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._files.create(self._path(path), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def rename(self, source: str, target: str) -> None:
        """Rename a fully written file or directory, failing if the target already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        self._files.mkdirs(self._path(target).getParent())
        if not self._files.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def move_missing(self, source: str, target: str) -> None:
        """Recursively move files that are missing from the target. Idempotent and safe to run concurrently."""
        if self.exists(target):
            for name in self.children(source, hidden=True):
                self.move_missing(f"{source}/{name}", f"{target}/{name}")
            return
        try:
            self.rename(source, target)
        except (OSError, Py4JJavaError):
            if self.exists(source):
                raise

    def remove_at_exit(self, path: str) -> None:
        """Mark a scratch directory created by this application for deletion on exit."""
        self._files.deleteOnExit(self._path(path))
