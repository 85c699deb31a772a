"""Exact measures of how strongly one categorical column determines another.

The metrics are defined over row pairs but computed from counts: n rows with the same value form
n(n - 1) ordered pairs. Only column pairs are enumerated, using integer-encoded tokens. A token that
occurs once cannot be in a matching pair, so each column's long tail is excluded from that step.

Each task pre-aggregates combination counts per block of rows. The counts are shuffled as compressed
lists, one per column pair and hash partition (``lane``), and then merged. A combination's codes
determine its partition, and each block emits it only once, so frequent tokens do not cause skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, posexplode, try_divide

from clickstat.functions.wide import literal_column, name_at
from clickstat.operators.frequency import value_counts
from clickstat.operators.ordering import with_row_index
from clickstat.operators.sparse import with_entries
from clickstat.roles import ColumnRoles
from clickstat.sources.tables import small_table
from clickstat.sources.workspace import ScratchSpace
from clickstat.tasks import rebatch, register_module_by_value

register_module_by_value(__name__)

AGREEMENT_DECIMALS = 9
# Number of encoded rows a task holds in memory at a time.
BLOCK_ROWS = 1 << 18
# Target number of rows per hash partition of a column pair.
ROWS_PER_LANE = 1 << 21


class _RepeatedTokenStats(NamedTuple):
    """Distinct count and total occurrences of a column's tokens that occur more than once."""

    tokens: int = 0
    cells: int = 0


def _count_row_pairs(count: str) -> Column:
    row_count = col(count).cast("decimal(18)")
    return row_count * (row_count - 1)


def _margins(counts: DataFrame, non_null_count_cols: Sequence[str]) -> DataFrame:
    """Count rows where columns ``a`` and ``b`` are both non-null, and their pairs matching on a."""
    exploded_df = counts.select(
        col("ordinal").alias("a"), posexplode(array(*non_null_count_cols))
    )
    return exploded_df.groupBy("a", col("pos").alias("b")).agg(
        F.sum("col"), F.sum(_count_row_pairs("col"))
    )


def _compress_counts(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Compress ascending keys and their counts using delta encoding, byte shuffling and zstd.

    Key deltas and counts are small, so most bytes form runs of zeros.
    """
    values = np.concatenate([np.diff(keys, prepend=0), counts], dtype="<i8")
    return pa.compress(
        values.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True
    )


def _decompress_counts(data: bytes, size: int) -> np.ndarray:
    """Decode ``size`` keys and their counts from the output of :func:`_compress_counts`."""
    byte_planes = np.frombuffer(
        pa.decompress(data, 16 * size, "zstd"), np.uint8
    ).reshape(8, -1)
    deltas, counts = np.ascontiguousarray(byte_planes.T).view("<i8").reshape(2, size)
    return np.stack([deltas.cumsum(), counts])


def _encode_categories(
    batch: pa.RecordBatch, columns: Sequence[_RepeatedTokenStats]
) -> pa.RecordBatch:
    """Encode each categorical column as 1-based codes, with 0 for nulls and singleton tokens."""
    entries = batch["entries"]
    code, ordinal = np.divmod(entries.flatten().to_numpy(), len(columns))
    row_indices = np.repeat(np.arange(len(entries)), entries.value_lengths().to_numpy())
    codes = np.zeros((len(columns), len(entries)), np.int64)
    codes[ordinal, row_indices] = code + 1
    dtypes = [np.min_scalar_type(column.tokens) for column in columns]
    return pa.record_batch(
        {str(i): codes[i].astype(dtype) for i, dtype in enumerate(dtypes)}
    )


def _partition_keys(keys: np.ndarray, num_partitions: int) -> dict[int, np.ndarray]:
    """Return key indices per hash partition. Nearby keys share a partition to keep deltas small."""
    hashes = (keys.view(np.uint64) >> 6) * np.uint64(0x9E3779B97F4A7C15) >> 32
    partition_ids = (hashes % num_partitions).astype(np.min_scalar_type(num_partitions))
    order = np.argsort(partition_ids, kind="stable")
    partitions = np.split(order, np.flatnonzero(np.diff(partition_ids[order])) + 1)
    return {
        int(partition_ids[indices[0]]): indices
        for indices in partitions
        if len(indices)
    }


def _count_block_combinations(
    batches: Iterator[pa.RecordBatch], columns: Sequence[_RepeatedTokenStats]
) -> Iterator[pa.RecordBatch]:
    """Yield compressed counts of code combinations per row block, column pair and partition."""
    for block in rebatch(
        (_encode_categories(batch, columns) for batch in batches), BLOCK_ROWS
    ):
        codes = [column.to_numpy() for column in block.columns]
        for b, a in combinations(range(len(columns)), 2):
            row_indices = np.flatnonzero((codes[a] > 0) & (codes[b] > 0))
            if not len(row_indices):
                continue
            smaller, larger = sorted(
                (a, b), key=lambda ordinal: columns[ordinal].tokens
            )
            dims = columns[smaller].tokens + 1, columns[larger].tokens + 1
            keys = np.ravel_multi_index(
                (codes[smaller][row_indices], codes[larger][row_indices]), dims
            )
            keys, counts = np.unique(keys, return_counts=True)
            max_rows = min(columns[a].cells, columns[b].cells)
            partitions = _partition_keys(keys, math.ceil(max_rows / ROWS_PER_LANE))
            yield pa.record_batch(
                {
                    "a": [a] * len(partitions),
                    "b": [b] * len(partitions),
                    "lane": list(partitions),
                    "size": [len(indices) for indices in partitions.values()],
                    "counts": [
                        _compress_counts(keys[indices], counts[indices])
                        for indices in partitions.values()
                    ],
                }
            )


def _merge_partition_counts(lane: pa.Table) -> pa.Table:
    """Merge a partition's partial counts into the number of ``combinations`` per ``count``."""
    partial_counts = map(
        _decompress_counts, lane["counts"].to_pylist(), lane["size"].to_pylist()
    )
    keys, counts = np.hstack(list(partial_counts))
    order = np.argsort(keys, kind="stable")
    totals = np.add.reduceat(
        counts[order], np.flatnonzero(np.diff(keys[order], prepend=-1))
    )
    frequencies, num_combinations = np.unique(totals, return_counts=True)
    pair = {name: pa.repeat(lane[name][0], len(frequencies)) for name in ("a", "b")}
    return pa.table(pair | {"count": frequencies, "combinations": num_combinations})


def _compute_joint_counts(
    rows: DataFrame, roles: ColumnRoles, counts: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Per column pair, count rows that duplicate a combination and row pairs matching on both."""
    columns = roles.categorical
    repeated_tokens = counts.filter("row_count > 1").select(
        "ordinal", "value", "row_count"
    )
    repeated_tokens, _ = with_row_index(
        repeated_tokens, ["ordinal", desc("row_count"), "value"], scratch.keep
    )
    totals = (
        repeated_tokens.groupBy("ordinal")
        .agg(F.count("*"), F.sum("row_count"))
        .collect()
    )
    stats_by_ordinal = {
        ordinal: _RepeatedTokenStats(*stats) for ordinal, *stats in totals
    }
    column_stats = [
        stats_by_ordinal.get(ordinal, _RepeatedTokenStats())
        for ordinal in range(len(columns))
    ]

    offsets = np.cumsum([0, *(stats.tokens for stats in column_stats)]).tolist()
    code = col("position") - literal_column(offsets, "array<bigint>")[col("ordinal")]
    lookup_df = repeated_tokens.withColumn(
        "entry", code * len(columns) + col("ordinal")
    )
    partial_counts_schema = (
        "a bigint, b bigint, lane bigint, size bigint, counts binary"
    )
    count_histogram = (
        with_entries(rows.select(roles.key, *columns), columns, roles.key, lookup_df)
        .select("entries")
        .mapInArrow(
            partial(_count_block_combinations, columns=column_stats),
            partial_counts_schema,
        )
        .groupBy("a", "b", "lane")
        .applyInArrow(
            _merge_partition_counts,
            "a bigint, b bigint, count bigint, combinations bigint",
        )
    )
    return count_histogram.groupBy("a", "b").agg(
        F.sum((col("count") - 1) * col("combinations")).alias("repeats"),
        F.sum(_count_row_pairs("count") * col("combinations")).alias("both"),
    )


def compute_category_agreement(rows: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Compute agreement for each pair of categorical columns, over rows where both are non-null.

    ``a_implies_b`` is the share of row pairs matching on a that also match on b. ``agreement`` is
    the adjusted Rand index: near 0 for unrelated columns, and 1 if one relabels the other.
    """
    spark = rows.sparkSession
    columns = roles.categorical
    non_null_conditions = {
        f"beside_{i}": col(name).isNotNull() for i, name in enumerate(columns)
    }
    scratch = ScratchSpace(spark, "redundancy")
    counts = scratch.keep(
        value_counts(rows, columns, **non_null_conditions).filter("value IS NOT NULL")
    )

    marginal_counts = _margins(counts, list(non_null_conditions))
    pairs = (
        small_table(spark, combinations(range(len(columns)), 2), "b int, a int")
        .join(marginal_counts.toDF("a", "b", "pair_rows", "in_a"), ["a", "b"], "left")
        .join(marginal_counts.toDF("b", "a", "same_rows", "in_b"), ["a", "b"], "left")
        .join(_compute_joint_counts(rows, roles, counts, scratch), ["a", "b"], "left")
        .fillna(0)
    )
    share_a, share_b, share_both = (
        try_divide(col(name).cast("double"), _count_row_pairs("pair_rows"))
        for name in ("in_a", "in_b", "both")
    )
    agreement = try_divide(
        share_both - share_a * share_b, (share_a + share_b) / 2 - share_a * share_b
    )
    return pairs.select(
        name_at(columns, "a").alias("feature_a"),
        name_at(columns, "b").alias("feature_b"),
        "pair_rows",
        (col("pair_rows") - col("repeats")).alias("combinations"),
        try_divide(share_both, share_a).alias("a_implies_b"),
        try_divide(share_both, share_b).alias("b_implies_a"),
        F.round(agreement, AGREEMENT_DECIMALS).alias("agreement"),
    )
