"""Replay stored tables through a streaming job for backfills and testing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit, pmod, rand, xxhash64

from clickstat.functions.hashing import DEFAULT_SEED
from clickstat.sources.click_log import log_folder_name, write_log_names
from clickstat.sources.files import Folder
from clickstat.sources.workspace import new_output_path
from clickstat.streaming.inputs import read_log_stream, read_parquet_stream
from clickstat.streaming.job import StreamJob


class StreamReplay:
    """Replays tables through a job in ``deliveries`` batches, restarting it between batches."""

    def __init__(self, spark: SparkSession, deliveries: int = 2) -> None:
        self._spark = spark
        self._folder = Folder(spark, new_output_path(spark, "replay"))
        self._deliveries = deliveries
        self._sources = 0
        self.output = f"{self._folder.path}/output"

    def _new_source(self) -> tuple[str, str]:
        """Register a new source and return its staging and stream input directories."""
        self._sources += 1
        self._folder.create(f"inbox/{self._sources}")
        return tuple(
            f"{self._folder.path}/{subdir}/{self._sources}"
            for subdir in ("waiting", "inbox")
        )

    def _delivery(self, key: str | None) -> Column:
        if key is None:
            return floor(rand(DEFAULT_SEED + self._sources) * self._deliveries)
        return pmod(xxhash64(key), lit(self._deliveries))

    def rows(self, df: DataFrame, key: str | None = None) -> DataFrame:
        """Return a table as a stream, partitioned into batches by a hash of ``key`` or at random.

        Random partitioning spreads duplicates across batches and reorders events, as in production.
        """
        staging_dir, input_dir = self._new_source()
        batched_df = df.withColumn("delivery", self._delivery(key))
        batched_df.write.partitionBy("delivery").parquet(staging_dir)
        if not any(
            name.startswith("delivery=")
            for name in Folder(self._spark, staging_dir).names()
        ):
            # Write an empty file for an empty table so that the job still publishes a result.
            df.write.parquet(f"{staging_dir}/delivery=0")
        return read_parquet_stream(self._spark, input_dir, df.schema)

    def log_files(self, lines_df: DataFrame) -> DataFrame:
        """Return archived lines as a stream of log files, with all parts of a file in one batch."""
        staging_dir, input_dir = self._new_source()
        lines_df.select(
            self._delivery("file_name").alias("delivery"),
            log_folder_name(col("file_name")).alias("log"),
            "line",
        ).write.partitionBy("delivery", "log").text(staging_dir)
        write_log_names(lines_df, input_dir)
        return read_log_stream(self._spark, input_dir)

    def through(self, job: StreamJob) -> DataFrame:
        """Run the job from its checkpoint as each batch arrives, and return its final result."""
        for batch_id in range(self._deliveries):
            for source_id in range(1, self._sources + 1):
                staging_dir = f"waiting/{source_id}/delivery={batch_id}"
                if self._folder.exists(staging_dir):
                    self._folder.move(staging_dir, f"inbox/{source_id}/{batch_id}")
            job.catch_up()
        return job.result()
