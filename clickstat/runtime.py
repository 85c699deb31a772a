"""SparkSession setup and execution utilities."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Above this input size per core, a table has enough row groups to keep the cores busy.
SMALL_INPUT_BYTES_PER_CORE = 8 << 20


def build_session(app_name: str = "clickstat") -> SparkSession:
    """Get or create a SparkSession; master and resources come from ``spark-submit``."""
    return SparkSession.builder.appName(app_name).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode (a single JVM)."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def has_small_input(df: DataFrame) -> bool:
    """Return whether the input files of ``df`` are too small to give every core a row group."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    input_bytes = sum(
        int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())
    )
    return (
        input_bytes
        < df.sparkSession.sparkContext.defaultParallelism * SMALL_INPUT_BYTES_PER_CORE
    )


def repartition_small_input(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input across all cores before work that costs much more than the scan.

    Spark cannot split a Parquet row group, so the work would otherwise run on a single core.
    Large inputs are returned unchanged to avoid a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(parallelism, *keys) if has_small_input(df) else df


@contextmanager
def persisted(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of a ``with`` block. Lost partitions are recomputed.

    A DataFrame that was already cached is not unpersisted on exit.
    """
    if df.is_cached:
        yield df
        return
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session config for the duration of a ``with`` block."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    This lets the short final stages of one action overlap with the scan of another. The actions
    inherit the caller's job group, so cancelling the group cancels them too.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
