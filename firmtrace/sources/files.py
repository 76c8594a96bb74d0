"""Basic folder operations on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or a local disk. It need not exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path().getFileSystem(spark._jsc.hadoopConfiguration())

    def _path(self, name: str = ""):
        return self._hadoop_path(f"{self.location}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified URI, which is valid from any working directory."""
        return self._system.makeQualified(self._path()).toString()

    def exists(self, name: str = "") -> bool:
        return self._system.exists(self._path(name))

    def create(self) -> None:
        self._system.mkdirs(self._path())

    def names(self) -> list[str]:
        """Return the sorted names of the files and folders directly inside this folder."""
        if not self.exists():
            return []
        entries = self._system.listStatus(self._path())
        return sorted(
            entries[index].getPath().getName() for index in range(len(entries))
        )

    def size(self) -> int:
        """Return the total size in bytes of all files in this folder and its subfolders."""
        return self._system.getContentSummary(self._path()).getLength()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._system.create(self._path(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def move(self, name: str, new_name: str) -> None:
        if not self._system.rename(self._path(name), self._path(new_name)):
            raise OSError(f"cannot move {name} to {new_name} in {self.location}")


class TemporaryFolder(Folder):
    """A new, uniquely named folder inside ``parent``, deleted on application exit unless removed earlier.

    This is the only kind of folder that the library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/firmtrace-{uuid.uuid4().hex}")
        self.create()
        self._system.deleteOnExit(self._path())

    def remove(self) -> None:
        self._system.delete(self._path(), True)
        self._system.cancelDeleteOnExit(self._path())
