"""File utilities built on the Hadoop file system that Spark is configured to use."""

from __future__ import annotations

import uuid
from urllib.parse import quote, unquote, urlsplit

from pyspark.sql import SparkSession


def normalize_uri(uri: str) -> str:
    """Normalize a file URI to ``scheme://host/path``, decoding percent escapes."""
    parts = urlsplit(uri)
    return f"{parts.scheme}://{parts.netloc}{unquote(parts.path)}"


class HadoopPath:
    """A file or folder accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(str(path))
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        """Return the fully qualified path, including scheme and host."""
        return normalize_uri(self._system.makeQualified(self._path).toUri().toString())

    def uri(self) -> str:
        return quote(self.absolute(), safe=":/@")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self._system.isDirectory(self._path)

    def size(self) -> int:
        """Return the total size in bytes of the files at or under this path."""
        return self._system.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        ]

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create the file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._new_path(self._path.getParent(), f".draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_path, self._path):
            raise FileExistsError(self._path.toString())


class TemporaryFolder(HadoopPath):
    """A randomly named temporary folder. This is the only path type that supports deletion."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/stage-{uuid.uuid4().hex}"
        super().__init__(spark, self.path)

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion on application exit. It must already exist."""
        self._system.deleteOnExit(self._path)
