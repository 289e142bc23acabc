"""Directory operations on any Hadoop-compatible file system."""

from __future__ import annotations

import posixpath
from urllib.parse import unquote

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system that contains `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """List the sorted entries of `folder`, if it exists, excluding marker and hidden files."""
        if not self.exists(folder):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._hadoop.listStatus(self._path(folder))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self, uri: str) -> int:
        """Return the file size in bytes for a URI reported by `DataFrame.inputFiles`."""
        return self._hadoop.getFileStatus(self._path(unquote(uri))).getLen()

    def uri(self, path: str) -> str:
        """Return `path` as a fully qualified URI for readers unaware of the default file system."""
        return self._hadoop.makeQualified(self._path(path)).toUri().toASCIIString()

    def matches_any(self, pattern: str) -> bool:
        return bool(self._hadoop.globStatus(self._path(pattern)))

    def make_folder(self, path: str) -> None:
        self._hadoop.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Rename `source` to `target`, which must not exist yet."""
        if self.exists(target):
            raise FileExistsError(target)
        self.make_folder(posixpath.dirname(target) or ".")
        if not self._hadoop.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")


class OwnedFolders(FileSystem):
    """A file system that can also delete directories, but only those it claimed in this run."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._owned: set[str] = set()

    def claim(self, path: str) -> str:
        """Register `path`, which must not exist yet, as owned by this run."""
        if self.exists(path):
            raise FileExistsError(path)
        self._owned.add(path)
        return path

    def release(self, keep: frozenset[str] = frozenset()) -> None:
        """Delete every claimed directory that is not in `keep`."""
        for path in self._owned - keep:
            self._hadoop.delete(self._path(path), True)
        self._owned &= keep
