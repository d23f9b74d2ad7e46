"""Small-file I/O and directory listing through the Hadoop FileSystem API."""

from __future__ import annotations

from functools import cached_property
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Location:
    """A path on a Hadoop-compatible file system: HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = str(uri).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri}/{name}")

    @cached_property
    def _path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _files(self) -> JavaObject:
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def absolute_uri(self) -> str:
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def any_file(self) -> Location | None:
        """Return the first file found at or recursively under this path, or None."""
        if (
            not self.exists()
            or not (file_iterator := self._files.listFiles(self._path, True)).hasNext()
        ):
            return None
        return Location(self.spark, file_iterator.next().getPath().toString())

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths matching ``pattern``, relative to this folder."""
        depth = pattern.count("/") + 1
        matches = self._files.globStatus((self / pattern)._path) or []
        paths = (match.getPath().toString() for match in matches)
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str = "") -> None:
        """Create a file atomically by writing to a temporary file and renaming it."""
        temp_file = Location(
            self.spark, f"{self.uri.rpartition('/')[0]}/.draft-{uuid4().hex}"
        )
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_file._path, self._path):
            raise OSError(f"could not create {self.uri}")


class TemporaryFolder(Location):
    """A new, uniquely named folder that is deleted on application exit unless removed earlier."""

    def __init__(self, parent: Location):
        super().__init__(parent.spark, f"{parent.uri}/basketlens-{uuid4().hex}")
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
