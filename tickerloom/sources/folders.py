"""List and move folders and manage small marker files on any file system Spark is configured for."""

from __future__ import annotations

import copy
import uuid

from pyspark.sql import SparkSession

# Schema of Spark's ``binaryFile`` data source.
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class Folder:
    """A folder on a Hadoop file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._files.makeQualified(hadoop_path)

    @property
    def path(self) -> str:
        """The folder's fully qualified path."""
        return self._root.toString()

    @property
    def local_part(self) -> str:
        """The folder's path without the URI scheme and authority."""
        return self._root.toUri().getPath()

    @property
    def store(self) -> str:
        """The root URI of the folder's file system, such as ``hdfs://host/``."""
        return self.path.removesuffix(self.local_part) + "/"

    def exists(self) -> bool:
        """Return whether the folder exists."""
        return self._files.exists(self._root)

    def child(self, name: str) -> Folder:
        """Return the subfolder at the given relative path."""
        subfolder = copy.copy(self)
        subfolder._root = self._child(name)
        return subfolder

    def entries(self) -> list[str]:
        """Return the sorted names of the folder's immediate children."""
        return sorted(status.getPath().getName() for status in self._listing())

    def subfolders(self) -> list[str]:
        """Return the sorted names of the immediate subfolders."""
        return sorted(
            status.getPath().getName()
            for status in self._listing()
            if status.isDirectory()
        )

    def move_to(self, target: Folder) -> None:
        """Move the folder within its file system. The target must not exist, so nothing is overwritten."""
        self._files.mkdirs(target._root.getParent())
        if target.exists() or not self._files.rename(self._root, target._root):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def has(self, name: str) -> bool:
        """Return whether a file or folder exists at the given relative path."""
        return self._files.exists(self._child(name))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._child(name)):
            raise OSError(f"Could not publish {name} in {self.path}")

    def _listing(self):
        return self._files.listStatus(self._root) if self.exists() else []

    def _child(self, name: str):
        return self._new_path(f"{self.path}/{name}")
