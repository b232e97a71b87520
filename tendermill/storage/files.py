"""Path utilities for the cluster's configured file system: HDFS, an object store or a mount."""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class HadoopPath:
    """A file or directory accessed through the Hadoop FileSystem API with the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._files = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(jvm_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self._spark, f"{self}/{name}")

    def depth(self) -> int:
        """Return the number of components in the absolute path."""
        return self._path.depth()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of entries in this directory that match a glob pattern."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of `names(pattern)` without fetching the others, or None if nothing matches."""
        matches = self._matches(pattern)
        return matches[-1].getPath().getName() if matches else None

    def read_text(self) -> str:
        """Read the entire file as text. Use only for small files."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, content: bytes) -> None:
        """Create this file atomically, raising FileExistsError if it already exists."""
        temp_path = self._path.suffix(f".{uuid4().hex}.tmp")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._files.exists(self._path) or not self._files.rename(
            temp_path, self._path
        ):
            self._files.delete(temp_path, False)
            raise FileExistsError(str(self))

    def new_folder(self, prefix: str) -> ManagedFolder:
        """Return the path of a uniquely named subdirectory."""
        return ManagedFolder(self, prefix)

    def _matches(self, pattern: str) -> Sequence[JavaObject]:
        return self._files.globStatus((self / pattern)._path) or []


class ManagedFolder(HadoopPath):
    """A uniquely named directory owned by this process. These are the only directories the library deletes."""

    def __init__(self, parent: HadoopPath, prefix: str):
        self.name = f"{prefix}-{uuid4().hex}"
        super().__init__(parent._spark, f"{parent}/{self.name}")

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Create the directory and register it for deletion when the application exits."""
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)
