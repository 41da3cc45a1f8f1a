"""Basic file operations for any Hadoop-compatible file system."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or directory on the cluster's file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        raw_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._file_system = raw_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._hadoop_path = self._file_system.makeQualified(raw_path)

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._hadoop_path)
        )

    def signature(self) -> tuple[int, int]:
        """Return a cheap change-detection signature: a file's mtime and size, or a directory's file count and size."""
        status = self._file_system.getFileStatus(self._hadoop_path)
        if status.isFile():
            return status.getModificationTime(), status.getLen()
        summary = self._file_system.getContentSummary(self._hadoop_path)
        return summary.getFileCount(), summary.getLength()

    def depth(self) -> int:
        """Return the number of components in the absolute path."""
        return self._hadoop_path.depth()

    def touch(self) -> None:
        self._file_system.createNewFile(self._hadoop_path)

    def publish(self, write_fn: Callable[[str], None]) -> None:
        """Write this directory atomically.

        ``write_fn`` writes to a hidden sibling staging directory, which is then renamed. Like streaming
        checkpoints, this requires a file system with atomic renames. Nothing is overwritten or deleted:
        partial output from an interrupted attempt stays hidden from readers.
        """
        staging_dir = Location(
            self.spark,
            f"{self._hadoop_path.getParent().toString()}/_draft-{uuid4().hex}",
        )
        write_fn(staging_dir.path)
        if self.exists() or not self._file_system.rename(
            staging_dir._hadoop_path, self._hadoop_path
        ):
            raise OSError(
                f"Could not publish {self.path}. Is another run writing to the same folder?"
            )
