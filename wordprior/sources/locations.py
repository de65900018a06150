"""Hadoop file system paths, for the few operations that are not table I/O."""

from __future__ import annotations

from copy import copy

from pyspark.sql import SparkSession


class Location:
    """A fully qualified file or folder path. Pass ``str(location)`` to Spark's readers."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._parse = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._parse(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> Location:
        child = copy(self)
        child._path = self._parse(f"{self}/{name}")
        return child

    @property
    def name(self) -> str:
        """The last path segment."""
        return self._path.getName()

    @property
    def uri(self) -> str:
        """The percent-encoded URI."""
        return self._path.toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._fs.exists(self._path)

    def children(self) -> list[str]:
        """Return the folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def subfolders(self) -> list[str]:
        """Return the sorted names of the immediate subfolders."""
        entries = self._fs.listStatus(self._path)
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def total_bytes(self) -> int:
        """Return the size in bytes of the file, or of all files under the folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def starts_with(self, prefix: bytes) -> bool:
        """Return whether the file's contents start with ``prefix``."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readNBytes(len(prefix))) == prefix
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small UTF-8 file; fails if it exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, target: Location) -> None:
        """Rename the file or folder; fails if ``target`` exists."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")

    def remove(self) -> None:
        """Delete the file or folder recursively. Only use on paths created by the current run."""
        self._fs.delete(self._path, True)
