"""File operations on any file system that Spark can access, using Spark's credentials."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from itertools import chain
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """A wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, which is absolute and includes the scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the sorted non-hidden names in a folder, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        names = [
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(folder))
        ]
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def walk(self, folder: str) -> list[str]:
        """Recursively list the relative paths of all files in a folder, including hidden files."""

        def list_entries(prefix: str) -> list[str]:
            statuses = self._system.listStatus(self._path(f"{folder}/{prefix}"))
            return [
                prefix + status.getPath().getName() + "/" * status.isDirectory()
                for status in statuses
            ]

        files, folders = [], [""]
        with ThreadPoolExecutor() as pool:
            while folders:
                entries = list(chain.from_iterable(pool.map(list_entries, folders)))
                files += [entry for entry in entries if not entry.endswith("/")]
                folders = [entry for entry in entries if entry.endswith("/")]
        return sorted(files)

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files in a folder."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def total_size(self, *paths: str) -> int:
        """Return the total size in bytes of the given paths, skipping any that do not exist."""
        return sum(self.size(path) for path in paths if self.exists(path))

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically; raise ``FileExistsError`` if it already exists."""
        folder, _, name = path.rpartition("/")
        temp_path = f"{folder}/.{name}.{uuid4().hex}"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder; raise ``FileExistsError`` if ``target`` already exists."""
        self._system.mkdirs(self._path(target).getParent())
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            error_type = FileExistsError if self.exists(target) else OSError
            raise error_type(f"cannot move {source} to {target}")

    def create_folder(self, folder: str) -> None:
        self._system.mkdirs(self._path(folder))

    def create_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named folder that is deleted when this application exits."""
        folder = f"{self.qualified(parent)}/{prefix}-{uuid4().hex}"
        self.create_folder(folder)
        self._system.deleteOnExit(self._path(folder))
        return folder

    def remove_own_folder(self, folder: str) -> None:
        """Remove a folder that this application wrote inside its own temporary folder."""
        self._system.delete(self._path(folder), True)
