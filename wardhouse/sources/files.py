"""Small-file access on any file system Spark is configured for (HDFS, S3, local, ...)."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class HadoopPath:
    """A path on a Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = self._java("org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def _java(self, class_name: str):
        return getattr(self._spark.sparkContext._jvm, class_name)

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI, which resolves the same on every node."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self.exists() and self._files.getFileStatus(self._path).isDirectory()

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def read_text(self) -> str:
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_new(self, content: str | bytes) -> bool:
        """Create the file atomically via a rename. Return False if it already exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(
                bytearray(content.encode() if isinstance(content, str) else content)
            )
        return not self.exists() and self._files.rename(temp_path, self._path)


class TemporaryFolder(HadoopPath):
    """A new, uniquely named folder that is deleted on `discard` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, self.path)
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def discard(self) -> None:
        self._files.cancelDeleteOnExit(self._path)
        self._files.delete(self._path, True)
