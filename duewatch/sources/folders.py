"""Basic file operations for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A path on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._to_path = self._jvm.org.apache.hadoop.fs.Path
        self._root = self._to_path(self.path)
        self._fs = self._root.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def is_file(self) -> bool:
        return self._fs.isFile(self._root)

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._fs.getContentSummary(self._root).getLength()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name that matches a glob pattern, or None if nothing matches."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> bool:
        """Create a text file atomically. Return False if it already exists."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        target_path = self._child(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self._fs.exists(target_path) and self._fs.rename(
            temp_path, target_path
        )

    def rename(self, name: str, new_name: str) -> None:
        if not self._fs.rename(self._child(name), self._child(new_name)):
            raise OSError(f"Can't rename {name} to {new_name} in {self.path}")

    def _child(self, name: str):
        return self._to_path(f"{self.path}/{name}")

    def _matches(self, pattern: str):
        return self._fs.globStatus(self._child(pattern)) or []
