"""File operations not provided by Spark's readers and writers, for any Hadoop-compatible file system."""

import re
import uuid

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A directory on shared storage. All names and patterns are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _resolve(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def _matches(self, pattern: str):
        return (
            self._fs.globStatus(
                self._hadoop_path(f"{escape_glob(self.path)}/{pattern}")
            )
            or []
        )

    @staticmethod
    def _relative_name(status, pattern: str) -> str:
        return "/".join(
            status.getPath().toString().split("/")[-pattern.count("/") - 1 :]
        )

    def has(self, name: str) -> bool:
        """Return whether a file or directory with this name exists."""
        return self._fs.exists(self._resolve(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the names that match a glob pattern, in sorted order."""
        return [
            self._relative_name(status, pattern) for status in self._matches(pattern)
        ]

    def last(self, pattern: str) -> str | None:
        """Return the last matching name in sorted order, or ``None`` if nothing matches."""
        matches = self._matches(pattern)
        return self._relative_name(matches[-1], pattern) if matches else None

    def describe_file(self, name: str) -> str | None:
        """Return a file's full path, size and modification time, or ``None`` for a directory."""
        status = self._fs.getFileStatus(self._resolve(name))
        if status.isDirectory():
            return None
        return f"{status.getPath().toString()} {status.getLen()} {status.getModificationTime()}"

    def make_folder(self, name: str) -> None:
        """Create a directory if it does not exist."""
        self._fs.mkdirs(self._resolve(name))

    def move(self, name: str, new_name: str) -> None:
        """Move a file or directory. This is a no-op if the target exists, for example on a retry."""
        target = self._resolve(new_name)
        self._fs.mkdirs(target.getParent())
        if not (
            self._fs.exists(target) or self._fs.rename(self._resolve(name), target)
        ):
            raise OSError(f"cannot move {name} to {new_name} in {self.path}")

    def discard_file(self, name: str) -> None:
        """Delete a single file written by this run. Fails on a non-empty directory."""
        self._fs.delete(self._resolve(name), False)

    def read_text(self, name: str) -> str:
        """Read a small text file into memory."""
        stream = self._fs.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. An existing file is never overwritten."""
        temp_path = self._resolve(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, self._resolve(name)):
            raise FileExistsError(f"{self.path}/{name} was written by another job")
