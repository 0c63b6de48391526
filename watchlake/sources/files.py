"""Directory listings and marker files on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from typing import Self
from urllib.parse import quote

from pyspark.sql import SparkSession


class StoragePath:
    """A path on local disk, HDFS or an object store, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._text = path
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> Self:
        return type(self)(self._spark, f"{self._text}/{name}")

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of direct children matching a glob `pattern`; empty if the directory is missing."""
        return sorted(status.getPath().getName() for status in self._entries(pattern))

    def holds(self, pattern: str) -> bool:
        """Return whether any direct child of this directory matches a glob `pattern`."""
        return len(self._entries(pattern)) > 0

    def matching(self, pattern: str) -> list[str]:
        """Return the paths under this directory that match a glob `pattern`, which may span several levels."""
        statuses = self._file_system.globStatus((self / pattern)._path)
        return [status.getPath().toString() for status in statuses or []]

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._file_system.getContentSummary(self._path).getLength()

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._file_system.makeQualified(self._path).toString()

    def depth(self) -> int:
        """Return the number of components in the absolute path."""
        return self._file_system.makeQualified(self._path).depth()

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._path)

    def touch(self) -> None:
        """Create an empty file and any missing parent directories."""
        self._file_system.create(self._path, True).close()

    def new_child(self, prefix: str) -> OwnedPath:
        """Return a unique child path named with `prefix` and a random suffix."""
        return OwnedPath(self._spark, f"{self._text}/{prefix}-{uuid.uuid4().hex}")

    def _entries(self, pattern: str) -> Sequence:
        if not self.exists():
            return []
        return self._file_system.listStatus(
            self._path, self._spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
        )


class OwnedPath(StoragePath):
    """A path from `new_child`, or a descendant. Only these can be deleted, since this run created their contents."""

    def remove(self) -> None:
        self._file_system.delete(self._path, True)


def arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to an Arrow URI. A path with no scheme uses the default file system, which may not be local."""
    return quote(
        re.sub(r"^s3[an]:", "s3:", StoragePath(spark, path).qualified()), safe="/:@"
    )
