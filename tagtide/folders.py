"""Read and write small JSON documents on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class WriteOnceFolder:
    """A directory whose files are written atomically and never overwritten."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(self.path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.path}/{name}"

    def address(self, name: str) -> str:
        """Return the fully qualified URI of an entry."""
        return self._fs.makeQualified(self._entry(name)).toUri().toString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._fs.exists(self._root)

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._fs.mkdirs(self._root)

    def create_temporary_child(self) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        name = f"temporary-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._entry(name))
        self._fs.deleteOnExit(self._entry(name))
        return self.child(name)

    def holds(self, name: str) -> bool:
        """Return whether the named entry exists."""
        return self._fs.exists(self._entry(name))

    def names(self) -> list[str]:
        """Return the sorted names of all entries."""
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._root)
        )

    def last_number(self, pattern: str) -> int:
        """Return the highest n among entries named `pattern.format(n)`, or 0 if there are none.

        Assumes consecutive numbering from 1. Uses binary search instead of listing the directory,
        because a stream can add an entry every minute for years.
        """
        low, high = 0, 1
        while self.holds(pattern.format(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if self.holds(pattern.format(mid)):
                low = mid
            else:
                high = mid
        return low

    def read_json(self, name: str) -> dict[str, Any]:
        """Read and parse a JSON file."""
        stream = self._fs.open(self._entry(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, document: dict[str, Any]) -> None:
        """Write a document to a new JSON file."""
        self.write_bytes(
            name, json.dumps(document, ensure_ascii=False, indent=2).encode()
        )

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically by writing a hidden temporary file and renaming it."""
        temp_path = self._entry(f".draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.holds(name) or not self._fs.rename(temp_path, self._entry(name)):
            raise FileExistsError(
                f"{self.child(name)} has been written by someone else"
            )

    def _entry(self, name: str) -> Any:
        return self._hadoop_path(self._root, name)
