"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import re
import time
from contextlib import closing

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Location:
    """A path or URI resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        unqualified = sc._jvm.org.apache.hadoop.fs.Path(str(path))
        self._spark = spark
        self._fs = unqualified.getFileSystem(sc._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(unqualified)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> Location:
        child = Location.__new__(Location)
        child._spark, child._fs, child._path = (
            self._spark,
            self._fs,
            self._path.suffix(f"/{name}"),
        )
        child.uri = f"{self.uri}/{name}"
        return child

    @property
    def pattern(self) -> str:
        """The glob-escaped URI to pass to Spark's readers."""
        return escape_glob(self.uri)

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def is_complete(self) -> bool:
        """Return whether this folder has the ``_SUCCESS`` marker of a completed write."""
        return (self / "_SUCCESS").exists()

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if the folder does not exist."""
        if not self._fs.isDirectory(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def read_text(self) -> str:
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        with closing(self._fs.create(self._path, False)) as stream:
            stream.write(text.encode())

    def last_byte(self) -> bytes:
        """Return the last byte of this file, or empty bytes if the file is empty."""
        with closing(self._fs.open(self._path)) as stream:
            if size := self._fs.getFileStatus(self._path).getLen():
                stream.seek(size - 1)
            return bytes(stream.readAllBytes())

    def move_to(self, target: Location) -> Location:
        if target.uri != self.uri and not self._fs.rename(self._path, target._path):
            raise OSError(f"Cannot move {self.uri} to {target.uri}")
        return target

    def remove(self) -> None:
        """Delete this folder recursively. Use only on folders created by this application."""
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)

    def count_visible(self) -> int:
        """Count the entries in this folder, excluding the hidden ones that Spark ignores."""
        return len(
            self._fs.globStatus(Location(self._spark, f"{self.pattern}/[!._]*")._path)
        )

    def date_files_in_name_order(self) -> None:
        """Set modification times so that a file stream processes the files in name order."""
        now = int(time.time())
        for offset_ms, name in enumerate(reversed(self.names())):
            self._fs.setTimes((self / name)._path, 1000 * now - offset_ms, -1)


class OwnedFolder(Location):
    """A temporary folder that this application creates and may safely delete. Deleted on exit if not removed earlier."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(self.uri)
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)
