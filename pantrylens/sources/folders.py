"""Folder operations on any file system that Spark can access."""

from __future__ import annotations

import os
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A path on the Hadoop file system determined by its URI scheme."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike):
        self.spark = spark
        self.path = os.fspath(path).rstrip("/")
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def parent(self) -> Folder:
        """The parent folder of this path."""
        return Folder(
            self.spark, self._files.makeQualified(self._location).getParent().toString()
        )

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._files.exists(self._location)

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._files.mkdirs(self._location)

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those Spark treats as hidden. Empty if the folder is missing."""
        entries = self._files.listStatus(self._location) if self.exists() else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def stamp(self) -> tuple[int, int]:
        """Return the modification time and size of the file or folder at this path."""
        status = self._files.getFileStatus(self._location)
        return status.getModificationTime(), status.getLen()

    def read_text(self) -> str:
        """Read the small file at this path as text."""
        with closing(self._files.open(self._location)) as file:
            return bytes(file.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Write a small text file at this path, which must not already exist."""
        with closing(self._files.create(self._location, False)) as file:
            file.write(text.encode())

    def rename(self, target: Folder) -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists() or not self._files.rename(self._location, target._location):
            raise OSError(f"cannot rename {self.path} to {target.path}")

    def merge_into(self, target: Folder) -> None:
        """Move the folder's data files to the same relative paths under ``target``. File names must be unique."""
        if not target.exists():
            self.rename(target)
            return
        for name in self.names():
            (self / name).merge_into(target / name)
