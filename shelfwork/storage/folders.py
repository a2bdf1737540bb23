"""Folder operations on any file system Spark supports, using the Hadoop FileSystem API."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A handle to a folder that may not exist yet. The file system is resolved from its path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._as_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop_path = self._as_path(path)
        self._files = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._hadoop_path)

    def absolute_path(self) -> str:
        return self._files.makeQualified(self._hadoop_path).toString()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        entries = self._files.listStatus(self._hadoop_path)
        return sorted(entry.getPath().getName() for entry in entries)

    def sizes(self, prefix: str) -> dict[str, int]:
        """Return the size in bytes of each entry starting with ``prefix``, keyed by unprefixed name."""
        return {
            name.removeprefix(prefix): self._files.getContentSummary(
                self._entry(name)
            ).getLength()
            for name in self.names()
            if name.startswith(prefix)
        }

    def read_text(self, name: str) -> str:
        with closing(self._files.open(self._entry(name))) as file:
            return bytes(file.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        with closing(self._files.create(self._entry(name), False)) as file:
            file.write(text.encode())

    def _entry(self, name: str):
        return self._as_path(f"{self.path}/{name}")


class ManagedFolder(Folder):
    """A folder with a unique random name. Only managed folders are ever moved or deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")

    def move_to(self, target: Folder) -> None:
        if target.exists() or not self._files.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def remove(self) -> None:
        self._files.cancelDeleteOnExit(self._hadoop_path)
        self._files.delete(self._hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Create the folder if needed and register it for deletion on application exit."""
        if not self.exists():
            self._files.mkdirs(self._hadoop_path)
        self._files.deleteOnExit(self._hadoop_path)


class NumberedFolders:
    """Immutable, write-once folders named ``<prefix>_<number>`` under a common parent.

    The library uses these to store output without deleting earlier versions. Concurrent
    writers are not supported.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._parent = Folder(spark, parent)
        self._prefix = prefix

    def numbers(self) -> list[int]:
        """Return the published folder numbers in ascending order."""
        matches = (
            re.fullmatch(rf"{self._prefix}_(-?\d+)", name)
            for name in self._parent.names()
        )
        return sorted(int(match[1]) for match in matches if match)

    def path(self, number: int) -> str:
        return f"{self._parent.path}/{self._prefix}_{number}"

    def latest(self) -> str:
        return self.path(self.numbers()[-1])

    @contextmanager
    def publishing(self, number: int | None = None) -> Iterator[str]:
        """Yield a hidden staging path and, on success, publish it as ``number`` (default: next).

        Publishing is atomic on file systems with atomic renames, such as HDFS.
        """
        spark = self._parent.spark
        if number is None:
            number = max(self.numbers(), default=0) + 1
        staging_folder = ManagedFolder(spark, self._parent.path, "_draft")
        try:
            yield staging_folder.path
            staging_folder.move_to(Folder(spark, self.path(number)))
        except Exception:
            staging_folder.remove()
            raise
