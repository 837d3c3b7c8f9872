"""Small-file operations on any file system Spark is configured for (local, HDFS, object stores)."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def exact_path(uri: str) -> str:
    """Decode a file URI reported by a scan and escape glob characters so Spark readers match only that file."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri))


class Files:
    """Wrapper around the Hadoop file system for ``location``. Never overwrites existing files."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        path = self._path(directory)
        if not self._system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(path)
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or the recursive size of a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, so it resolves identically on every node."""
        return self._system.makeQualified(self._path(path)).toString()

    def read_text(self, path: str) -> str:
        return self.read_bytes(path).decode()

    def read_bytes(self, path: str) -> bytes:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        self.create_bytes(path, text.encode())

    def create_bytes(self, path: str, content: bytes) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        target_path = self._path(path)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(path)

    def create_scratch(self, path: str, df: DataFrame) -> Callable[[], object]:
        """Write ``df`` to a temporary Parquet directory and return a callback that deletes it.

        The directory is also deleted when the application exits. Fails if the path already exists.
        """
        df.write.mode("errorifexists").parquet(path)
        self._system.deleteOnExit(self._path(path))
        return lambda: self._system.delete(self._path(path), True)
