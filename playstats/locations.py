"""Paths on any file system that Spark can read: local, HDFS or an object store."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory accessed through the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    def resolve(self) -> tuple[JavaObject, JavaObject]:
        """Return the Hadoop `FileSystem` and `Path` for this location."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        fs, path = self.resolve()
        return fs.makeQualified(path).toUri().toASCIIString()

    def exists(self) -> bool:
        fs, path = self.resolve()
        return fs.exists(path)

    def is_file(self) -> bool:
        fs, path = self.resolve()
        return fs.isFile(path)

    def names(self) -> list[str]:
        """Return the sorted names of the directory's direct children, or an empty list if it does not exist."""
        fs, path = self.resolve()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def holds(self, pattern: str) -> bool:
        """Return whether any path under the directory matches a glob pattern."""
        fs, path = (self / pattern).resolve()
        return bool(fs.globStatus(path))

    def changed_since(self, epoch_seconds: float) -> bool:
        """Return whether any of the directory's direct children was modified after `epoch_seconds`."""
        fs, path = self.resolve()
        return any(
            status.getModificationTime() > 1000 * epoch_seconds
            for status in fs.listStatus(path)
        )

    def make_folder(self) -> None:
        fs, path = self.resolve()
        fs.mkdirs(path)

    def write_bytes(self, content: bytes) -> None:
        """Create a small file. Fails if it already exists."""
        fs, path = self.resolve()
        stream = fs.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def read_text(self) -> str:
        """Read a small file as text."""
        fs, path = self.resolve()
        stream = fs.open(path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def draft(self) -> Location:
        """Return a unique sibling path for staging output before moving it into place."""
        return Location(self.spark, f"{self.path}.draft-{uuid.uuid4().hex}")

    def move_to(self, target: Location) -> None:
        fs, path = self.resolve()
        if not fs.rename(path, target.resolve()[1]):
            raise OSError(f"Could not move {self.path} to {target.path}")
