"""Streaming jobs with append-only or versioned sinks, both exactly-once across restarts."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clickstat.runtime import is_local
from clickstat.sources.versions import Version, VersionedFolder


@contextmanager
def _stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for configs the user has not set. A query copies them on start.

    Late rows are never dropped, so state can outgrow the heap and is stored in RocksDB.
    """
    state_store_prefix = "spark.sql.streaming.stateStore"
    defaults = {
        f"{state_store_prefix}.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        f"{state_store_prefix}.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if is_local(spark):
        # Each partition opens its own state store, and streams do not coalesce small partitions.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class StreamJob(ABC):
    """Base class for a streaming query that stores its result and checkpoint under ``output``."""

    def __init__(self, stream_df: DataFrame, output: str) -> None:
        self._spark = stream_df.sparkSession
        self._stream = stream_df
        self._output = output

    @abstractmethod
    def _writer(self) -> DataStreamWriter:
        """Return a stream writer configured with the job's sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the output that the job has written so far."""

    def start(self, **trigger: bool | str) -> StreamingQuery:
        """Start or restart the query, with a trigger such as ``processingTime="1 minute"``."""
        writer = self._writer().option(
            "checkpointLocation", f"{self._output}/checkpoint"
        )
        with _stream_defaults(self._spark):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        query = self.start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()


class AppendJob(StreamJob):
    """Appends the stream to a Parquet table whose commit log hides uncommitted micro-batches."""

    def _writer(self) -> DataStreamWriter:
        return self._stream.writeStream.format("parquet").option(
            "path", f"{self._output}/table"
        )

    def result(self) -> DataFrame:
        """Read the rows of all committed micro-batches."""
        return self._spark.read.schema(self._stream.schema).parquet(
            f"{self._output}/table"
        )


class VersionedJob(StreamJob):
    """Commits one version per micro-batch. By default, each batch overwrites the whole table.

    The batch ID is used as the version number, which makes retries after a crash idempotent.
    """

    output_mode = "complete"
    table = "table"

    def __init__(self, stream_df: DataFrame, output: str) -> None:
        super().__init__(stream_df, output)
        self.versions = VersionedFolder(self._spark, output)

    def _revise(self, batch_df: DataFrame, version: Version) -> None:
        """Apply ``batch_df`` to ``version``, which inherits the previous batch's tables."""
        version.write(self.table, batch_df)

    def _added_up(self, deltas_df: DataFrame, version: Version, key: str) -> DataFrame:
        """Return the stored totals plus ``deltas_df``, summing each non-key column by ``key``."""
        if self.table in version.tables:
            deltas_df = deltas_df.unionByName(
                version.read(self.table).select(*deltas_df.columns)
            )
        return deltas_df.groupBy(key).agg(
            *(F.sum(c).alias(c) for c in deltas_df.columns if c != key)
        )

    def process_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit the version for a micro-batch, unless an earlier attempt already committed it."""
        if self.versions.get(batch_id):
            # The batch must still be evaluated, or Spark would not commit its state.
            batch_df.write.format("noop").mode("append").save()
            return
        with self.versions.publish(batch_id) as version:
            self._revise(batch_df, version)

    def _writer(self) -> DataStreamWriter:
        writer = self._stream.writeStream.outputMode(self.output_mode)
        return writer.foreachBatch(self.process_batch)

    def result(self) -> DataFrame:
        """Read the table as of the last committed micro-batch."""
        return self.versions.read(self.table)
