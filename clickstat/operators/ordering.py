"""Ranks and running totals over groups that are too large for one task.

A plain window sorts each group in one task, and here a group may be every distinct token of a
column. These operators split the sort order into range buckets, process the buckets in parallel,
and exchange only one subtotal per bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc_nulls_last,
    first,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    spark_partition_id,
    xxhash64,
)

from clickstat.functions.wide import literal_column
from clickstat.sources.workspace import checkpointed

RANKING_SALT_BUCKETS = 256
INTEGERS_PER_RANGE_BUCKET = 1 << 16


def top_per_group(
    rows: DataFrame, by: Sequence[str], order: Sequence[Column], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per group by ``order``, with a 1-based rank in ``place``.

    For small limits, Spark prunes each partition before the shuffle. Above the threshold for that
    optimisation, a preliminary ranking within salt buckets prunes the rows instead.
    """

    def rank_and_limit(df: DataFrame, *keys: str | Column) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return df.withColumn("place", rank).filter(col("place") <= limit)

    if limit > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        rows = rank_and_limit(
            rows, *by, pmod(xxhash64(*rows.columns), lit(RANKING_SALT_BUCKETS))
        )
    return rank_and_limit(rows, *by)


def _with_range_bucket(rows: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Add ``_slice``, a range bucket ID that is non-decreasing in ``value_col`` within a group."""
    if dict(rows.dtypes)[value_col] in ("tinyint", "smallint", "int"):
        # 32-bit integers yield at most 65,536 buckets of at most 65,536 values each.
        return rows.withColumn(
            "_slice", floor(col(value_col) / INTEGERS_PER_RANGE_BUCKET)
        )
    # Range boundaries are resampled on each evaluation, so checkpoint to keep bucket IDs stable.
    partitioned_df = rows.repartitionByRange(*by, value_col)
    return checkpointed(partitioned_df.withColumn("_slice", spark_partition_id()))


def with_running_totals(
    rows: DataFrame, by: Sequence[str], value_col: str, sum_cols: Sequence[str]
) -> DataFrame:
    """Add an exclusive running total by ``value_col`` and a group total for each of ``sum_cols``.

    ``rows`` must have one row per group and value, as in a frequency table, so frequent values
    cannot skew the buckets. The new columns are ``<column>_before`` and ``<column>_total``.
    """
    bucketed_df = _with_range_bucket(rows, by, value_col)

    group_window = Window.partitionBy(*by)
    preceding_buckets = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    bucket_sums = bucketed_df.groupBy(*by, "_slice").agg(
        *(F.sum(c).alias(c) for c in sum_cols)
    )
    bucket_offsets = bucket_sums.select(
        *by,
        "_slice",
        *(
            coalesce(F.sum(c).over(preceding_buckets), lit(0)).alias(c)
            for c in sum_cols
        ),
        *(F.sum(c).over(group_window).alias(f"{c}_total") for c in sum_cols),
        lit(True).alias("_opening"),
    )

    # Union each bucket's offset in as its first row; a join would require another shuffle.
    preceding_rows = (
        Window.partitionBy(*by, "_slice")
        .orderBy(desc_nulls_last("_opening"), value_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bucketed_df.unionByName(bucket_offsets, allowMissingColumns=True)
        .withColumns(
            {f"{c}_before": F.sum(c).over(preceding_rows) for c in sum_cols}
            | {f"{c}_total": first(f"{c}_total").over(preceding_rows) for c in sum_cols}
        )
        .filter(col("_opening").isNull())
        .drop("_slice", "_opening")
    )


def with_row_index(
    rows: DataFrame,
    order: Sequence[Column | str],
    materialise: Callable[[DataFrame], DataFrame] = checkpointed,
) -> tuple[DataFrame, int]:
    """Add a contiguous 0-based ``position`` column and return the result with its row count.

    ``order`` must be a total order. The sorted rows are stored once, using ``materialise``.
    """
    sorted_df = materialise(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {"_slice": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_slice").agg(F.min("_serial"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    total_rows = 0
    for partition_id, first_row_id, row_count in partition_stats:
        offsets[partition_id] = total_rows - first_row_id
        total_rows += row_count
    position = col("_serial") + literal_column(offsets, "array<bigint>")[col("_slice")]
    return (
        sorted_df.withColumn("position", position).drop("_slice", "_serial"),
        total_rows,
    )
