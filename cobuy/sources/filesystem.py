"""Directory checks and metadata file I/O for any file system that Spark supports."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from cobuy.errors import ConcurrentCommitError, OutputExistsError


class Location:
    """A local, HDFS or object-store path. Datasets are always read and written through Spark."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path)
        self._spark = spark

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self.path.rstrip('/')}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        filesystem, path = self._resolve()
        return filesystem.makeQualified(path).toString()

    def exists(self) -> bool:
        filesystem, path = self._resolve()
        return filesystem.exists(path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        filesystem, path = self._resolve()
        return filesystem.getContentSummary(path).getLength()

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the directory entries that match a glob pattern."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of :meth:`names`, if any, without fetching the other names."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if len(matches) else None

    def read_text(self) -> str:
        filesystem, path = self._resolve()
        stream = filesystem.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        filesystem, path = self._resolve()
        stream = filesystem.create(path, True)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        if self.exists():
            raise ConcurrentCommitError(f"another writer has published {self.path}")
        tmp_file = (
            Location(self._spark, self.path.rpartition("/")[0])
            / f"{uuid.uuid4().hex}.draft"
        )
        tmp_file.write_text(text)
        tmp_file.rename_to(self)

    def rename_to(self, target: Location) -> None:
        filesystem, path = self._resolve()
        if not filesystem.rename(path, target._resolve()[1]):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def create_temporary_folder(self) -> None:
        """Create this directory and mark it for deletion when the application exits."""
        filesystem, path = self._resolve()
        filesystem.mkdirs(path)
        filesystem.deleteOnExit(path)

    def remove(self) -> None:
        """Delete recursively. Use only on uniquely named directories this application wrote."""
        filesystem, path = self._resolve()
        filesystem.delete(path, True)

    def _matches(self, pattern: str):
        filesystem, path = (self / pattern)._resolve()
        return filesystem.globStatus(path) or []

    def _resolve(self):
        path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self._spark._jsc.hadoopConfiguration()), path


def check_output_path(spark: SparkSession, path: str, overwrite: bool) -> None:
    """Fail fast if ``path`` exists and ``overwrite`` is not set."""
    if not overwrite and Location(spark, path).exists():
        raise OutputExistsError(
            f"{path} exists; choose another folder or ask to overwrite it"
        )


def get_save_mode(overwrite: bool) -> str:
    """Return the Spark save mode for the ``overwrite`` flag."""
    return "overwrite" if overwrite else "errorifexists"
