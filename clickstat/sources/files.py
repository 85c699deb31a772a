"""File utilities built on the Hadoop FileSystem that Spark resolves for a path."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def _locate(self, name: str) -> Any:
        return self._hadoop_path(f"{self.path}/{name}")

    def levels(self) -> list[str]:
        """Return the segments of the directory's absolute path."""
        absolute_path = (
            self._files.makeQualified(self._hadoop_path(self.path)).toUri().getPath()
        )
        return [segment for segment in absolute_path.split("/") if segment]

    def exists(self, name: str = "") -> bool:
        """Return whether the directory, or its entry ``name``, exists."""
        return self._files.exists(self._locate(name))

    def create(self, name: str = "") -> None:
        """Create the directory, or its subdirectory ``name``, including missing parents."""
        self._files.mkdirs(self._locate(name))

    def names(self, name: str = "") -> list[str]:
        """List the sorted entry names of the directory or a subdirectory; empty if missing."""
        if not self.exists(name):
            return []
        statuses = self._files.listStatus(self._locate(name))
        return sorted(status.getPath().getName() for status in statuses)

    def file_sizes(self) -> Iterator[int]:
        """Lazily yield the size in bytes of every file in the directory tree."""
        listing = self._files.listFiles(self._locate(""), True)
        while listing.hasNext():
            yield listing.next().getLen()

    def move(self, source: str, target: str) -> None:
        """Rename an entry, raising ``FileExistsError`` if the target exists."""
        if self.exists(target):
            raise FileExistsError(f"{self.path}/{target} already exists")
        if not self._files.rename(self._locate(source), self._locate(target)):
            raise OSError(f"Could not rename {source} to {target} in {self.path}")

    def remove(self, name: str) -> None:
        """Recursively delete the entry ``name``. Intended for the caller's own scratch tables."""
        if not name:
            raise ValueError("Name the entry to remove")
        self._files.delete(self._locate(name), True)

    def write_json(self, name: str, value: Any) -> None:
        """Write a new JSON file atomically by renaming a temporary file."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._locate(temp_name), False)
        try:
            stream.write(json.dumps(value, indent=1).encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def read_json(self, name: str) -> Any:
        """Read and parse a JSON file in the directory."""
        stream = self._files.open(self._locate(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()
