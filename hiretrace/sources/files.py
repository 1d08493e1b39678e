"""Minimal wrapper around the Hadoop FileSystem API for the directory operations the sinks need."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """A path on a Hadoop-compatible file system. The path need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self._file_system.makeQualified(self._path).getName()

    @property
    def uri(self) -> str:
        """The fully qualified URI, even if the original path was relative."""
        return self._file_system.makeQualified(self._path).toString()

    @property
    def parent(self) -> Folder:
        """The parent directory."""
        parent = self._file_system.makeQualified(self._path).getParent()
        return Folder(self.spark, parent.toString())

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._file_system.exists(self._path)

    def child_names(self) -> list[str]:
        """Return the sorted names of the direct children, or an empty list if the path is missing."""
        entries = self._file_system.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def move_to(self, target: Folder) -> None:
        """Rename this path to ``target``, which must not exist."""
        self._file_system.mkdirs(target.parent._path)
        if target.exists() or not self._file_system.rename(self._path, target._path):
            raise OSError(f"cannot move {self} to {target}")

    def make_temporary(self, name: str) -> TemporaryFolder:
        """Create a temporary subdirectory that is deleted when the application exits."""
        return TemporaryFolder(self.spark, f"{self}/{name}")


class TemporaryFolder(Folder):
    """A temporary directory created by this run. The library never deletes any other kind."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists() or not self._file_system.mkdirs(self._path):
            raise OSError(f"cannot create a new folder at {self}")
        self._file_system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the directory now instead of on application exit."""
        self._file_system.delete(self._path, True)
        self._file_system.cancelDeleteOnExit(self._path)
