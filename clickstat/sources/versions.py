"""Versioned directories with atomic commits, so an interrupted job never exposes partial results.

Each version writes its Parquet tables to new subdirectories, then commits a JSON manifest to
``commits/``. Readers resolve tables only through these manifests. Earlier versions are retained
for in-flight readers and rollback; expiring them is the owner's responsibility.
"""

from __future__ import annotations

import uuid
from collections.abc import Container, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from clickstat.sources.files import Folder

UNDATED = "undated"
_WHOLE_TABLE = "all"


def day_partition_name(day: Column) -> Column:
    """Return the partition value for a day: its ISO date, or :data:`UNDATED` if null."""
    return coalesce(day.cast("string"), lit(UNDATED))


@dataclass
class Version:
    """A snapshot of a directory's named tables, with small metadata values in ``notes``.

    Tables that a version does not write are inherited from the previous version.
    """

    spark: SparkSession
    folder: Folder
    number: int
    tables: dict[str, dict] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def _new_location(self, name: str) -> str:
        return f"{name}/v{self.number:06d}-{uuid.uuid4().hex[:8]}"

    def write(self, name: str, df: DataFrame) -> None:
        """Overwrite a table in this version."""
        location = self._new_location(name)
        df.write.parquet(f"{self.folder.path}/{location}")
        self.tables[name] = {
            "schema": df.schema.jsonValue(),
            "parts": {_WHOLE_TABLE: [location]},
        }

    def write_parts(
        self,
        name: str,
        df: DataFrame,
        partition_expr: Column,
        append: bool = False,
        kind: str = "of_part",
    ) -> list[str]:
        """Overwrite or append to the partitions present in ``df``, leaving the others unchanged.

        ``partition_expr`` gives a short key, and each partition is written to ``<kind>=<key>``.
        Rows are first rebalanced by key, so the file count scales with data size rather than
        tasks times partitions. Returns the keys of the written partitions.
        """
        location = self._new_location(name)
        rebalanced_df = df.withColumn(kind, partition_expr).hint("rebalance", kind)
        rebalanced_df.write.partitionBy(kind).parquet(f"{self.folder.path}/{location}")
        entries = self.folder.names(location)
        written_keys = [
            entry.partition("=")[2] for entry in entries if entry.startswith(kind)
        ]
        partitions = dict(self.tables[name]["parts"]) if name in self.tables else {}
        for key in written_keys:
            partitions[key] = [
                *(partitions.get(key, []) if append else []),
                f"{location}/{kind}={key}",
            ]
        self.tables[name] = {"schema": df.schema.jsonValue(), "parts": partitions}
        return written_keys

    def write_days(
        self, name: str, df: DataFrame, day: Column, append: bool = False
    ) -> list[str]:
        """Write daily partitions with :meth:`write_parts`, keyed by :func:`day_partition_name`."""
        return self.write_parts(
            name, df, day_partition_name(day), append, kind="of_day"
        )

    def drop_parts(self, name: str, partitions: Container[str]) -> None:
        """Drop partitions from this version of a table. Earlier versions are unaffected."""
        remaining = {
            key: paths
            for key, paths in self.tables[name]["parts"].items()
            if key not in partitions
        }
        self.tables[name] = self.tables[name] | {"parts": remaining}

    def paths(self, name: str, partitions: Iterable[str] | None = None) -> list[str]:
        """Return a table's data directories, optionally limited to the given partitions."""
        locations = self.tables[name]["parts"]
        keys = (
            locations.keys()
            if partitions is None
            else locations.keys() & set(partitions)
        )
        return [
            f"{self.folder.path}/{path}"
            for key in sorted(keys)
            for path in locations[key]
        ]

    def read_paths(self, name: str, paths: Sequence[str]) -> DataFrame:
        """Read ``paths`` using the schema of the table ``name``."""
        schema = StructType.fromJson(self.tables[name]["schema"])
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*paths)

    def read(self, name: str, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read a table, optionally limited to the given partitions."""
        return self.read_paths(name, self.paths(name, partitions))


class VersionedFolder:
    """A numbered sequence of :class:`Version` snapshots. Supports a single writer at a time."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)

    @staticmethod
    def _commit_file(number: int) -> str:
        return f"commits/{number:06d}.json"

    def numbers(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        commit_files = [
            name for name in self._folder.names("commits") if name.endswith(".json")
        ]
        return sorted(int(name.removesuffix(".json")) for name in commit_files)

    def get(self, number: int) -> Version | None:
        """Return the given version, or None if it has not been committed."""
        if not self._folder.exists(self._commit_file(number)):
            return None
        manifest = self._folder.read_json(self._commit_file(number))
        return Version(
            self._spark, self._folder, number, manifest["tables"], manifest["notes"]
        )

    def history(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        return [self.get(number) for number in self.numbers()]

    def latest(self) -> Version | None:
        """Return the latest committed version, or None if there are no commits."""
        numbers = self.numbers()
        return self.get(numbers[-1]) if numbers else None

    def current(self) -> Version:
        """Return the latest committed version, raising ``FileNotFoundError`` if there is none."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(
                f"Nothing has been published in {self._folder.path}"
            )
        return version

    def read(self, name: str) -> DataFrame:
        """Read a table from the latest committed version."""
        return self.current().read(name)

    def read_all(self, name: str) -> DataFrame:
        """Read the union of all versions of a table that every version overwrites.

        This lets a table grow incrementally while each commit lists only its own directory.
        """
        paths = [path for version in self.history() for path in version.paths(name)]
        return self.current().read_paths(name, paths)

    @contextmanager
    def publish(self, number: int | None = None) -> Iterator[Version]:
        """Yield the next version and commit it if the ``with`` block exits without error.

        Version numbers start at 0. Passing the next ``number`` avoids a directory listing.
        """
        parent = self.latest() if number is None else self.get(number - 1)
        if number is None:
            number = parent.number + 1 if parent else 0
        version = Version(
            self._spark, self._folder, number, parent.tables if parent else {}
        )
        yield version
        manifest = {"tables": version.tables, "notes": version.notes}
        self._folder.write_json(self._commit_file(number), manifest)
