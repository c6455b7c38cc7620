"""File utilities for any storage Spark can access, using the Hadoop FileSystem API."""

from __future__ import annotations

import copy
import uuid

from pyspark.sql import SparkSession


class StoragePath:
    """A file or directory path, in the format accepted by Spark's readers and writers."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._to_hadoop = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop_path = self._to_hadoop(self.path)
        self._fs = self._hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> StoragePath:
        return self._at(f"{self.path}/{name}")

    @property
    def full_path(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._hadoop_path).toString().rstrip("/")

    @property
    def name(self) -> str:
        return self.full_path.rpartition("/")[2]

    def beside(self, name: str) -> StoragePath:
        """Return the sibling path with the given name."""
        return self._at(f"{self.full_path.rpartition('/')[0]}/{name}")

    def is_empty_folder(self) -> bool:
        return not self._fs.listStatusIterator(self._hadoop_path).hasNext()

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop_path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._hadoop_path).getLength()

    def names(self, pattern: str) -> list[str]:
        """List the names in this directory that match a glob pattern, in ascending order."""
        return [status.getPath().getName() for status in self._glob(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name in this directory that matches a glob pattern, or None."""
        matches = self._glob(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self) -> str:
        return self.tail(self.size()).decode()

    def tail(self, length: int) -> bytes:
        """Read the last ``length`` bytes of this file."""
        stream = self._fs.open(self._hadoop_path)
        try:
            stream.seek(max(0, self.size() - length))
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, name: str, text: str) -> None:
        """Create a text file in this directory via a temp file and rename, so readers never see a partial write."""
        temp_file = self / f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(temp_file._hadoop_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        temp_file.rename(self / name)

    def rename(self, target: StoragePath) -> None:
        if target.exists() or not self._fs.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"cannot rename {self.path} to {target.path}")

    def remove(self) -> None:
        self._fs.delete(self._hadoop_path, True)

    def _at(self, path: str) -> StoragePath:
        clone = copy.copy(self)
        clone.path, clone._hadoop_path = path, self._to_hadoop(path)
        return clone

    def _glob(self, pattern: str):
        return self._fs.globStatus((self / pattern)._hadoop_path) or []
