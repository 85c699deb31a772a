"""Streaming file sources and deduplication of replayed rows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from clickstat.sources.click_log import with_file_names
from clickstat.tasks import register_module_by_value

register_module_by_value(__name__)

# Approximate micro-batch size per core when processing a backlog.
BATCH_BYTES_PER_CORE = 128 << 20


def _create_stream_reader(spark: SparkSession) -> DataStreamReader:
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return spark.readStream.options(
        recursiveFileLookup=True, maxBytesPerTrigger=batch_bytes
    )


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Stream rows from Parquet files arriving anywhere under ``path``."""
    return _create_stream_reader(spark).schema(schema).parquet(path)


def read_log_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream ``file_name`` and ``line`` from log files arriving anywhere under ``path``."""
    return with_file_names(_create_stream_reader(spark).text(path), path)


def _last_per_key(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str], order: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        columns = [
            batch[name].to_numpy(zero_copy_only=False) for name in (*keys, *order)
        ]
        sort_indices = np.lexsort(columns[::-1])
        key_changes = [
            column[sort_indices[1:]] != column[sort_indices[:-1]]
            for column in columns[: len(keys)]
        ]
        yield batch.take(sort_indices[np.append(np.any(key_changes, axis=0), True)])


def deduplicate_within_batches(
    stream_df: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate each Arrow batch on ``keys``, keeping the last row by ``order``.

    Spark's streaming deduplication and custom stateful operators have no map-side combine, so
    all rows for a hot key would otherwise be shuffled to a single task.
    """
    return stream_df.mapInArrow(
        partial(_last_per_key, keys=keys, order=order), stream_df.schema
    )


def deduplicate_stream(
    stream_df: DataFrame, key: str, replay_horizon: str | None = None
) -> DataFrame:
    """Deduplicate a stream on ``key``, however late duplicates arrive. State holds only the keys.

    If the producer only replays within a ``replay_horizon``, such as "3 days", older keys are
    evicted to bound the state. The watermark uses processing time, so new rows are never dropped.
    """
    stream_df = deduplicate_within_batches(stream_df, [key])
    if replay_horizon is None:
        return stream_df.dropDuplicates([key])
    return (
        stream_df.withColumn("_delivered_at", current_timestamp())
        .withWatermark("_delivered_at", replay_horizon)
        .dropDuplicatesWithinWatermark([key])
        .drop("_delivered_at")
    )
