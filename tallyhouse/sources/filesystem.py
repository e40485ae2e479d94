"""Directory utilities for any file system that Spark can read."""

import re

from pyspark.sql import SparkSession

# Write the `_SUCCESS` marker even if the cluster config disables it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def escape_glob_path(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A directory accessed through the Hadoop FileSystem API: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._created = False

    def uri(self) -> str:
        """Return the fully qualified URI."""
        return self._file_system.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """List entry names. A missing path returns an empty list, and a file returns its own name."""
        if not self._file_system.exists(self._path):
            return []
        return [
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path)
        ]

    def size(self) -> int:
        """Return the total size of all files in bytes."""
        return self._file_system.getContentSummary(self._path).getLength()

    def is_complete(self) -> bool:
        """Check for the `_SUCCESS` marker of a completed Spark write."""
        return self._file_system.exists(self._new_path(self._path, "_SUCCESS"))

    def mark_complete(self) -> None:
        """Write the `_SUCCESS` marker."""
        self._file_system.create(self._new_path(self._path, "_SUCCESS")).close()

    def complete_children(self) -> list[str]:
        """List the names of subdirectories that contain a `_SUCCESS` marker."""
        markers = (
            self._file_system.globStatus(self._new_path(self._path, "*/_SUCCESS")) or []
        )
        return [marker.getPath().getParent().getName() for marker in markers]

    def create(self, temporary: bool = False) -> None:
        """Create the directory, which must not exist yet. If `temporary`, delete it when the application exits."""
        if self._file_system.exists(self._path):
            raise FileExistsError(self._path.toString())
        self._created = self._file_system.mkdirs(self._path)
        if temporary:
            self._file_system.deleteOnExit(self._path)

    def discard(self) -> None:
        """Delete the directory only if this instance created it."""
        if self._created:
            self._file_system.cancelDeleteOnExit(self._path)
            self._file_system.delete(self._new_path(self._path, "_SUCCESS"), False)
            self._file_system.delete(self._path, True)
            self._created = False
