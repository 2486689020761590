"""Directory helpers for any file system Spark is configured for: HDFS, object store or local disk."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Split lines on LF only, because a carriage return is valid whitespace in JSON.
LINE_END = "\n"


class Folder:
    """A directory accessed through the Hadoop FileSystem API. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.name = self.path.rpartition("/")[2]
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._written: set[str] = set()
        self._files = self._entry().getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        """Return whether the directory, or the named entry in it, exists."""
        return self._files.exists(self._entry(name))

    def is_on_local_disk(self) -> bool:
        """Return whether the path is on a locally mounted file system."""
        return self._files.getUri().getScheme() == "file"

    def qualified_path(self) -> str:
        """Return the fully qualified path, including its scheme, so all nodes resolve it alike."""
        return self._files.makeQualified(self._entry()).toString()

    def create(self) -> Folder:
        """Create the directory and its parents if they do not exist."""
        self._files.mkdirs(self._entry())
        return self

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._entry())
        )

    def last_name(self, pattern: str) -> str | None:
        """Return the last name in sort order that matches a glob pattern, or None."""
        matches = self._files.globStatus(self._entry(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def has_below(self, pattern: str) -> bool:
        """Return whether a non-hidden subdirectory at any depth has an entry matching a glob."""
        subdir_glob = "[^._]*/"
        while self.last_name(f"{subdir_glob}*") is not None:
            if self.last_name(subdir_glob + pattern) is not None:
                return True
            subdir_glob += "[^._]*/"
        return False

    def is_folder(self, name: str) -> bool:
        """Return whether the named entry is a directory."""
        return self._files.getFileStatus(self._entry(name)).isDirectory()

    def size_in_bytes(self, name: str = "") -> int:
        """Return the total size of the files under the directory, or under the named entry."""
        return self._files.getContentSummary(self._entry(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file, failing if it already exists."""
        temp_name = f".{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._entry(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, f"{self.path}/{name}")
        self._written.add(name)

    def discard_text(self, name: str) -> None:
        """Delete a file written by this instance. Raise KeyError for any other name."""
        self._written.remove(name)
        self._files.delete(self._entry(name), False)

    def move(self, name: str, target: str) -> None:
        """Move an entry within the same file system, failing if ``target`` already exists."""
        destination = self._hadoop_path(target)
        if self._files.exists(destination):
            raise FileExistsError(target)
        if not self._files.rename(self._entry(name), destination):
            raise OSError(f"could not move {self.path}/{name} to {target}")

    def _entry(self, name: str = ""):
        return self._hadoop_path(f"{self.path}/{name}")


class OwnedFolder(Folder):
    """A new, uniquely named directory owned by this process. No other ``Folder`` can be deleted.

    When used as a context manager, the directory is deleted on exit.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")

    def __enter__(self) -> OwnedFolder:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.discard()

    def discard(self, name: str = "") -> None:
        """Recursively delete the directory, or the named entry in it."""
        self._files.delete(self._entry(name), True)
