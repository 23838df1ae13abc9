"""Small-file I/O through the Hadoop Files API, so paths resolve as they do in Spark."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Files:
    """Wrapper around the Hadoop file system that contains `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self, path: str) -> str:
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """The sorted names in a folder; none if it does not exist."""
        if not self.exists(folder):
            return []
        entries = self._system.listStatus(self._path(folder))
        return sorted(entry.getPath().getName() for entry in entries)

    def make_folder(self, folder: str) -> None:
        self._system.mkdirs(self._path(folder))

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a file atomically. The path must not already exist."""
        temp_path = f"{path}.unfinished"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder, failing if the target exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")


class NewFolder(Files):
    """A new, empty folder with a random name. This package never deletes data outside of these."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, parent)
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        self._made = self._path(self.path)
        self._system.mkdirs(self._made)

    def remove(self, child: str | None = None) -> None:
        """Recursively delete the folder, or only `child` if given."""
        self._system.delete(
            self._path(self._made, child) if child else self._made, True
        )

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._made)
