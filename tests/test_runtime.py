"""Tests for caching, concurrent actions, repartitioning and task function serialisation."""

import subprocess
import sys
from functools import partial

import pytest
from pyspark import cloudpickle

from clickstat import runtime
from clickstat.learning import blocks


def test_cache_is_released_on_failure_but_not_by_nested_context(spark):
    df = spark.range(3)
    with pytest.raises(InterruptedError), runtime.persisted(df):
        with runtime.persisted(df):
            pass
        assert df.is_cached
        raise InterruptedError
    assert not df.is_cached


def test_concurrent_actions_preserve_result_order_and_propagate_errors(spark):
    assert runtime.run_concurrently(
        spark, spark.range(5).count, spark.range(2).count
    ) == [5, 2]
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, spark.range(5).count, lambda: 1 / 0)


def test_only_small_inputs_are_repartitioned(spark):
    repartitioned_df = runtime.repartition_small_input(spark.range(0, 100, 1, 1))
    assert (
        repartitioned_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    )
    large_df = spark.range(10**10)
    assert runtime.repartition_small_input(large_df) is large_df


def test_task_functions_unpickle_without_package_installed(tmp_path):
    task_fn = partial(blocks._pack_blocks, shape=blocks.RowShape(1, 1, 3))
    script = "import pickle, sys; sys.modules['clickstat'] = None; pickle.load(sys.stdin.buffer)"
    pickled = cloudpickle.dumps(task_fn)
    subprocess.run(
        [sys.executable, "-c", script], input=pickled, cwd=tmp_path, check=True
    )
