"""Read and write small control files on any file system that the session can access."""

from __future__ import annotations

import json
import re
import uuid
from typing import Any

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark treats every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A folder identified by URI and accessed through the same Hadoop FileSystem API as Spark."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self.spark = spark
        self.uri = uri.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._hadoop_path(self.uri)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> str:
        return f"{self.uri}/{name}"

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder doesn't exist."""
        if not self._fs.exists(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def has(self, name: str) -> bool:
        return self._fs.exists(self._entry(name))

    def has_files(self) -> bool:
        """Return whether the folder contains a file at any depth."""
        return (
            self._fs.exists(self._path)
            and self._fs.listFiles(self._path, True).hasNext()
        )

    def find_files(self, pattern: str) -> list[tuple[str, int]]:
        """Return the URI and modification time (ms) of each non-empty file matching a name glob.

        The search is recursive, but skips folders whose names begin with ``.`` or ``_``.
        """
        matches, folder_glob = [], escape_glob(self.uri)
        while self._fs.globStatus(self._hadoop_path(folder_glob)):
            matches += self._fs.globStatus(
                self._hadoop_path(f"{folder_glob}/{pattern}")
            )
            folder_glob += "/[^._]*"
        files = (status for status in matches if status.isFile() and status.getLen())
        return [
            (file.getPath().toUri().toString(), file.getModificationTime())
            for file in files
        ]

    def read_json(self, name: str) -> Any:
        stream = self._fs.open(self._entry(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_json(self, name: str, content: Any) -> None:
        self.create_file(name, json.dumps(content).encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._entry(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(
            self._entry(temp_name), self._entry(name)
        ):
            raise FileExistsError(self.child(name))

    def create_temporary(self, prefix: str) -> str:
        """Create a uniquely named subfolder, deleted on application exit, and return its URI."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._entry(name))
        self._fs.deleteOnExit(self._entry(name))
        return self.child(name)

    def remove(self) -> None:
        """Delete the folder recursively. Intended for the current run's scratch tables."""
        self._fs.delete(self._path, True)

    def _entry(self, name: str) -> Any:
        return self._hadoop_path(self.child(name))
