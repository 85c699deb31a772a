"""Approximate column profiles that shuffle compact sketches instead of every distinct value."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    percentile_approx,
    posexplode_outer,
    spark_partition_id,
)

from clickstat.functions.wide import isolate_codegen, name_at, nan_as_null, quoted
from clickstat.operators.frequency import cells

# Partial sketches are first merged in this many salt buckets to avoid a single-task bottleneck.
MERGE_SALT_BUCKETS = 256


def estimate_medians(
    rows: DataFrame, columns: Sequence[str], rank_error: float = 0.01
) -> DataFrame:
    """Estimate each column's median as an observed value within ``rank_error`` of the true rank."""
    median = percentile_approx("value", 0.5, math.ceil(1 / rank_error))
    return (
        cells(rows, columns)
        .groupBy("ordinal")
        .agg(count("value").alias("present"), median.alias("median"))
        .select(name_at(columns).alias("feature"), "present", "median")
    )


def estimate_distinct_growth(
    rows: DataFrame, columns: Sequence[str], day_col: str, precision_bits: int = 14
) -> DataFrame:
    """Estimate daily and cumulative distinct counts for each column.

    Daily HyperLogLog sketches are merged for the cumulative count, so the input is scanned once.
    The default precision has a standard error of 0.8%. Values are hashed first, since the sketch
    would skip the empty string.
    """
    hash_exprs = {
        f"_hash_{ordinal}": f"if({expr} IS NULL, NULL, xxhash64({expr}))"
        for ordinal, expr in enumerate(nan_as_null(rows, columns))
    }
    stats_sql = ", ".join(
        f"struct(count({name}) AS present, hll_sketch_agg({name}, {precision_bits}) AS sketch)"
        for name in hash_exprs
    )
    cumulative_window = Window.partitionBy("ordinal").orderBy(day_col)
    return (
        rows.selectExpr(
            "*",
            *(f"{isolate_codegen(sql)} AS {name}" for name, sql in hash_exprs.items()),
        )
        .withColumn("_lane", spark_partition_id() % MERGE_SALT_BUCKETS)
        .groupBy(day_col, "_lane")
        .agg(F.expr(f"array({stats_sql}) AS figures"))
        .select(day_col, posexplode_outer("figures").alias("ordinal", "part"))
        .groupBy(day_col, "ordinal")
        .agg(
            F.sum("part.present").alias("present"),
            hll_union_agg("part.sketch").alias("sketch"),
        )
        .select(
            day_col,
            name_at(columns).alias("feature"),
            "present",
            hll_sketch_estimate("sketch").alias("day_distinct"),
            hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
                "total_distinct"
            ),
        )
    )


def find_heavy_hitters(
    rows: DataFrame, columns: Sequence[str], share: float = 0.01, error: float = 0.002
) -> DataFrame:
    """Find every token in at least ``share`` of the rows, and none in less than ``share - error``.

    Each task summarises a column in a frequent-items sketch, so the long tail never reaches the
    shuffle. Sketch error is at most ``error / 4``, and each salt bucket reports every token whose
    share exceeds ``error / 2``. An estimate is therefore at most 3/4 of ``error`` too low and 1/4
    too high, regardless of row order.
    """
    total_rows = rows.agg(count("*")).scalar()
    top_k = math.ceil(2 / error)
    max_items_tracked = math.ceil(12 / error)
    top_k_exprs = [
        F.expr(f"approx_top_k({quoted(name)}, {top_k}, {max_items_tracked})")
        for name in columns
    ]
    return (
        rows.withColumn("_lane", spark_partition_id() % MERGE_SALT_BUCKETS)
        .groupBy("_lane")
        .agg(array(*top_k_exprs).alias("leaders"))
        .select(posexplode_outer("leaders").alias("ordinal", "of_column"))
        .select("ordinal", inline("of_column").alias("token", "seen"))
        .filter("token IS NOT NULL")
        .groupBy("ordinal", "token")
        .agg(F.sum("seen").alias("estimated_rows"))
        .filter(col("estimated_rows") >= (share - 0.75 * error) * total_rows)
        .select(name_at(columns).alias("feature"), "token", "estimated_rows")
    )
