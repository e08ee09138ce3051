"""Basic file operations for any file system that Spark can access."""

import uuid
from pathlib import PurePosixPath

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Directories created by this run. Nothing outside them is ever deleted.
_own_folders: set[PurePosixPath] = set()


class FileSystem:
    """Wrapper for the Hadoop file system at ``path``, using the session's config and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop: JavaObject = self._path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._hadoop.getFileStatus(self._path(path)).isFile()

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern."""
        statuses = self._hadoop.globStatus(self._path(pattern)) or []
        return [status.getPath().toString() for status in statuses]

    def parquet_files(self, directory: str) -> dict[str, int]:
        """Recursively list the Parquet files in a directory, with their sizes in bytes."""
        statuses = self._hadoop.listFiles(self._path(directory), True)
        sizes = {}
        while statuses.hasNext():
            status = statuses.next()
            sizes[status.getPath().toString()] = status.getLen()
        return {path: size for path, size in sizes.items() if path.endswith(".parquet")}

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Write a new file via a temp file and rename, so that readers never see a partial write."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self._hadoop.create(self._path(temp_path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.move(temp_path, path)

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not exist yet."""
        if self.exists(target):
            raise FileExistsError(target)
        self._hadoop.mkdirs(self._path(target).getParent())
        if not self._hadoop.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not move {source} to {target}")

    def make_folder(self, path: str, temporary: bool = False) -> None:
        """Create a new directory. If ``temporary``, it is deleted when the application exits."""
        if self.exists(path):
            raise FileExistsError(path)
        self._hadoop.mkdirs(self._path(path))
        _own_folders.add(PurePosixPath(self.qualified(path)))
        if temporary:
            self._hadoop.deleteOnExit(self._path(path))

    def remove_own(self, path: str) -> bool:
        """Delete a directory if this run created it or an ancestor; otherwise return False."""
        qualified_path = PurePosixPath(self.qualified(path))
        if _own_folders.isdisjoint([qualified_path, *qualified_path.parents]):
            return False
        self._hadoop.delete(self._path(path), True)
        self._hadoop.cancelDeleteOnExit(self._path(path))
        _own_folders.discard(qualified_path)
        return True
