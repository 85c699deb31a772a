"""Pearson correlations over pairwise-complete observations.

Fourteen columns make 91 pairs, and 91 ``corr`` aggregates are too many for whole-stage codegen.
Instead, NumPy computes partial aggregates for each Arrow batch and Spark merges them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from clickstat.functions.wide import name_at, quoted
from clickstat.tasks import register_module_by_value

register_module_by_value(__name__)

MERGE_BUCKETS = 1024
CORRELATION_DECIMALS = 9

# Per pair: the column ordinals and row count; each column's origin (an observed value) and the
# offset of its mean from that origin; and the centred sums of squares and cross products.
_SUMMARY_COLUMNS = (
    "a",
    "b",
    "n",
    "origin_a",
    "origin_b",
    "offset_a",
    "offset_b",
    "aa",
    "bb",
    "ab",
)


def _pair_moments(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    if len(x) == 0:
        return (0.0,) * 8
    origins = x[0], y[0]
    x, y = x - x[0], y - y[0]
    offsets = x.mean(), y.mean()
    x, y = x - offsets[0], y - offsets[1]
    return len(x), *origins, *offsets, x @ x, y @ y, x @ y


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        valid_masks = [~np.isnan(column) for column in values]
        summaries = []
        for a, b in zip(*np.tril_indices(len(values), -1)):
            valid_idx = np.flatnonzero(valid_masks[a] & valid_masks[b])
            summaries.append(
                (a, b, *_pair_moments(values[a][valid_idx], values[b][valid_idx]))
            )
        summary_matrix = np.array(summaries, float).reshape(-1, len(_SUMMARY_COLUMNS))
        yield pa.record_batch(dict(zip(_SUMMARY_COLUMNS, summary_matrix.T)))


def _merge_summaries(summaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial aggregates, squaring only differences to preserve precision on large values."""
    window = Window.partitionBy(*keys)
    origins = {
        f"shared_{x}": expr(f"max(if(n > 0, origin_{x}, NULL))").over(window)
        for x in "ab"
    }
    deltas = {f"d{x}": expr(f"(origin_{x} - shared_{x}) + offset_{x}") for x in "ab"}
    count_sql = "greatest(sum(n), 1)"
    aggs = ["sum(n) AS n"]
    for x in "ab":
        aggs += [
            f"max(shared_{x}) AS origin_{x}",
            f"sum(n * d{x}) / {count_sql} AS offset_{x}",
        ]
    for x, y in ("aa", "bb", "ab"):
        between_group_sql = (
            f"sum(n * d{x} * d{y}) - sum(n * d{x}) * sum(n * d{y}) / {count_sql}"
        )
        aggs.append(f"sum({x}{y}) + ({between_group_sql}) AS {x}{y}")
    return (
        summaries.withColumns(origins)
        .withColumns(deltas)
        .groupBy(*keys)
        .agg(*map(expr, aggs))
    )


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the strict lower triangle of the correlation matrix, with each pair's row count.

    A correlation is null if either column is constant over the pair's complete rows.
    """
    summaries = (
        df.selectExpr(
            *(f"double({quoted(name)}) AS {quoted(name)}" for name in columns)
        )
        .mapInArrow(
            _summarise, ", ".join(f"{name} double" for name in _SUMMARY_COLUMNS)
        )
        .withColumns(
            {
                "a": col("a").cast("int"),
                "b": col("b").cast("int"),
                "lane": spark_partition_id() % MERGE_BUCKETS,
            }
        )
    )
    coefficient = expr("if(aa > 0 AND bb > 0, ab / sqrt(aa) / sqrt(bb), NULL)")
    return _merge_summaries(
        _merge_summaries(summaries, ["a", "b", "lane"]), ["a", "b"]
    ).select(
        name_at(columns, "a").alias("column_a"),
        name_at(columns, "b").alias("column_b"),
        col("n").cast("bigint").alias("pair_rows"),
        F.round(coefficient, CORRELATION_DECIMALS).alias("correlation"),
    )
