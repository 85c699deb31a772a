"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from clickstat.runtime import is_local, session_setting
from clickstat.sources.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """Return a directory that all executors can access and that survives executor loss.

    It must be configured except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="clickstat-"))
    return sc.getCheckpointDir()


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared directory for the output of one run."""
    path = f"{shared_folder(spark)}/clickstat/{prefix}-{uuid.uuid4().hex[:12]}"
    logging.getLogger(__name__).info("Writing to %s", path)
    return path


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so all consumers see the same data."""
    spark = rows.sparkSession
    shared_dir = shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir)
    return rows.checkpoint()


class ScratchSpace:
    """Stores the intermediate tables of one run under a new path in the shared directory.

    Like a checkpoint, a materialized table truncates lineage and survives executor loss. It also
    supports column pruning, gives the planner an accurate size, and can be deleted on demand.
    """

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, new_output_path(spark, prefix))
        self._names: dict[DataFrame, str] = {}

    def keep(self, rows: DataFrame, compression: str | None = None) -> DataFrame:
        """Materialize ``rows`` as Parquet, clean up its shuffle files and read it back.

        ``compression`` overrides the session's Parquet codec.
        """
        name = uuid.uuid4().hex[:12]
        path = f"{self._folder.path}/{name}"
        with session_setting(self._spark, SHUFFLE_CLEANUP_SETTING, "true"):
            rows.write.parquet(path, compression=compression)
        materialized_df = self._spark.read.schema(rows.schema).parquet(path)
        self._names[materialized_df] = name
        return materialized_df

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by :meth:`keep`. They must not be read afterwards."""
        for table in tables:
            self._folder.remove(self._names.pop(table))

    def release_all(self) -> None:
        """Delete all remaining tables returned by :meth:`keep`."""
        self.release(*self._names)
