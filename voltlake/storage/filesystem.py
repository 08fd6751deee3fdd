"""Basic file operations on any file system available through the cluster's Hadoop configuration."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def get_java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


class SharedPath:
    """A path or URI, resolved the same way Spark resolves it."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self._system.isDirectory(self._path)

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Write to a temporary file and rename it into place, so readers never see a partial file."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_path, self._path):
            raise FileExistsError(self.uri())

    def new_temporary_child(self) -> str:
        """Create a temporary subdirectory that is deleted when the application exits."""
        temp_dir = self._path.suffix(f"/temporary-{uuid.uuid4().hex}")
        self._system.mkdirs(temp_dir)
        self._system.deleteOnExit(temp_dir)
        return temp_dir.toString()

    @contextmanager
    def passing_child(self) -> Iterator[str]:
        """Yield a temporary subdirectory that is deleted when the context exits."""
        temp_dir = self._path.suffix(f"/passing-{uuid.uuid4().hex}")
        self._system.mkdirs(temp_dir)
        try:
            yield temp_dir.toString()
        finally:
            self._system.delete(temp_dir, True)
