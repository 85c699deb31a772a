"""Fit an exact isotonic regression of clicks on margins, and apply the resulting step function.

Uses the pool adjacent violators algorithm (PAVA): adjacent margins are pooled until click rates
strictly increase. The result does not depend on the pooling order, so each task pools its own range
partition of margins, and the few remaining steps are merged over progressively fewer partitions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from clickstat.functions.logistic import is_valid_label, margin_sort_key
from clickstat.operators.ordering import with_row_index, with_running_totals
from clickstat.sources.workspace import ScratchSpace
from clickstat.tasks import register_module_by_value

register_module_by_value(__name__)

MERGE_FAN_IN = 32
_STEP_SCHEMA = "grade double, row_count bigint, click_rows bigint"


def _pool_adjacent_violators(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    sort_keys = np.zeros(0)
    row_counts = np.zeros(0, np.int64)
    clicks = np.zeros(0, np.int64)
    for batch in batches:
        sort_keys, row_counts, clicks = map(
            np.append, (sort_keys, row_counts, clicks), batch.columns
        )
        while not (is_increasing := np.diff(clicks / row_counts, prepend=-1) > 0).all():
            step_starts = np.flatnonzero(is_increasing)
            row_counts, clicks = np.add.reduceat(
                [row_counts, clicks], step_starts, axis=1
            )
            sort_keys = sort_keys[step_starts]
    yield pa.record_batch(
        {"grade": sort_keys, "row_count": row_counts, "click_rows": clicks}
    )


def fit_isotonic_calibration(
    scored_df: DataFrame, label_col: str, scratch: ScratchSpace
) -> DataFrame:
    """Fit the non-decreasing step function of ``margin`` that is closest to the 0/1 labels.

    Each zero-based ``step`` has its lowest ``grade`` (see :func:`margin_sort_key`), its row and
    click counts, and its click rate as ``calibrated``. The rates are distinct, so n rows produce
    at most about n**(2/3) steps.
    """
    steps = (
        scored_df.filter(is_valid_label(col(label_col)))
        .groupBy(margin_sort_key(col("margin")).alias("grade"))
        .agg(count("*").alias("row_count"), F.sum(label_col).alias("click_rows"))
    )
    num_partitions = int(
        scored_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    while num_partitions:
        sorted_df = steps.repartitionByRange(
            num_partitions, "grade"
        ).sortWithinPartitions("grade")
        steps = scratch.keep(
            sorted_df.mapInArrow(_pool_adjacent_violators, _STEP_SCHEMA)
        )
        num_partitions = (
            math.ceil(num_partitions / MERGE_FAN_IN) if num_partitions > 1 else 0
        )
    steps, _ = with_row_index(steps, ["grade"], scratch.keep)
    click_rate = col("click_rows") / col("row_count")
    return steps.withColumnRenamed("position", "step").withColumn(
        "calibrated", click_rate
    )


def apply_isotonic_calibration(
    scored_df: DataFrame, steps: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Add ``calibrated`` from the last step starting at or below the margin, else the first step.

    The distinct margins are ranked among the steps, so neither side has to fit in memory.
    """
    keyed_df = scored_df.withColumn("grade", margin_sort_key(col("margin")))
    points = keyed_df.selectExpr("grade", "0 AS starts").union(
        steps.selectExpr("grade", "1")
    )
    points = points.groupBy("grade").agg(F.max("starts").alias("starts"))
    rate_lookup = scratch.keep(
        with_running_totals(points, [], "grade", ["starts"])
        .selectExpr("grade", "greatest(starts_before + starts - 1, 0) AS step")
        .join(steps.select("step", "calibrated"), "step")
        .drop("step")
    )
    return keyed_df.join(rate_lookup, "grade", "left").drop("grade")
