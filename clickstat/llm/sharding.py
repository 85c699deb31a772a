"""Uniformly shuffle rows into shards of exact sizes using only built-in Spark functions.

Follows Gustedt (2003). Rows are counted per partition, and a communication matrix giving the number
of rows each partition sends to each shard is sampled from the multivariate hypergeometric
distribution. Each partition is permuted locally and split by its row of the matrix, the rows are
exchanged, and each shard is permuted again. Only counts are collected or broadcast.

Partitions and permutations come from seeded hashes instead of the physical layout, so a retried
task, or a run on another cluster, puts every row in the same slot.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    explode,
    from_json,
    get,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
)

from clickstat.llm.columns import column, unique_column_name
from clickstat.llm.hot_keys import salt_hot_keys

# Caps the size of the broadcast matrix. Past this limit, partitions grow and their sorts spill.
MAX_MATRIX_CELLS = 1 << 21


def shard_sizes(rows: int, num_shards: int) -> np.ndarray:
    """Return shard sizes that differ by at most one, largest first."""
    return rows // num_shards + (np.arange(num_shards) < rows % num_shards)


def _sample_shard_counts(
    capacity: np.ndarray, count: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample ``count`` free slots without replacement and return the count per shard.

    NumPy samples from at most a billion items, so the free slots are first thinned to the order of
    ``count``. This adds no bias, because a uniform subset of a uniform subset is uniform.
    """
    fraction = min(1.0, (2 * count + 64) / max(capacity.sum(), 1))
    while (thinned := rng.binomial(capacity, fraction)).sum() < count:
        continue
    return rng.multivariate_hypergeometric(thinned, count)


def communication_matrix(
    counts: Sequence[int], num_shards: int, seed: int
) -> np.ndarray:
    """Sample the number of rows each partition sends to each shard in a uniform shuffle."""
    rng = np.random.default_rng(seed)
    capacity = shard_sizes(sum(counts), num_shards)
    matrix = np.zeros((len(counts), num_shards), np.int64)
    for shard_counts, count in zip(matrix, counts):
        shard_counts[:] = _sample_shard_counts(capacity, count, rng)
        capacity -= shard_counts
    return matrix


def _compute_shard_boundaries(
    partition_ids: DataFrame, num_shards: int, seed: int
) -> DataFrame:
    """Return the cumulative sums of each partition's row of the communication matrix."""
    partition_counts = sorted(partition_ids.groupBy("origin").count().collect())
    matrix = communication_matrix(
        [count for _, count in partition_counts], num_shards, seed
    )
    bounds = {
        origin: row
        for (origin, _), row in zip(partition_counts, matrix.cumsum(axis=1).tolist())
    }
    bounds_map = from_json(lit(json.dumps(bounds)), "map<string,array<bigint>>")
    entries = partition_ids.sparkSession.range(0, 1, numPartitions=1).select(
        explode(bounds_map)
    )
    return entries.select(col("key").cast("long"), "value")


def _bisect_right(bounds: Column, place: Column, num_shards: int) -> Column:
    """Count the ascending ``bounds`` that are at most ``place``, using binary search."""
    strides = array(
        *(lit(1 << bit) for bit in reversed(range(num_shards.bit_length())))
    )

    def advance(index: Column, stride: Column) -> Column:
        return when(get(bounds, index + stride - 1) <= place, index + stride).otherwise(
            index
        )

    return aggregate(strides, lit(0), advance)


def shuffle_into_shards(
    rows: DataFrame,
    num_shards: int,
    keys: Sequence[str] = ("doc_id",),
    seed: int = 0,
    rows_per_task: int = 100_000,
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based position within the shard.

    Shard sizes differ by at most one row. ``keys`` should uniquely identify rows. Rows with equal
    keys, null or not, still get distinct slots, but may swap them between runs. A key with more than
    ``rows_per_task`` rows is salted, making the order reproducible only for the same input layout.
    Text content is not used. Empty input returns no rows, other columns pass through, and existing
    ``shard`` and ``slot`` columns are replaced.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    names = ("salt", "origin", "place", "cuts", "luck", "part", "passed")
    salt, origin, position, bounds, sort_key, bucket, offset = (
        unique_column_name(rows, name) for name in names
    )
    key_hash = xxhash64(*map(column, keys))
    salted, row_count = salt_hot_keys(rows, key_hash, lit(1), rows_per_task, salt)
    key_cols = [column(name) for name in (*keys, salt)]
    target_partitions = max(1024, math.ceil(row_count / rows_per_task))
    num_partitions = max(1, min(target_partitions, MAX_MATRIX_CELLS // num_shards))

    def seeded_hash(namespace: str, *values: Column | str) -> Column:
        return xxhash64(lit(f"{namespace} {seed}"), *values)

    partitioned = salted.withColumn(
        origin, pmod(seeded_hash("origin", *key_cols), lit(num_partitions))
    )
    boundaries = _compute_shard_boundaries(
        partitioned.select(col(origin).alias("origin")), num_shards, seed
    )
    partition_window = Window.partitionBy(origin).orderBy(
        seeded_hash("place", *key_cols), *key_cols
    )
    sharded = (
        partitioned.withColumn(position, row_number().over(partition_window) - 1)
        .join(broadcast(boundaries.toDF(origin, bounds)), origin)
        .withColumn("shard", _bisect_right(col(bounds), col(position), num_shards))
        .withColumn(sort_key, seeded_hash("slot", origin, position))
        .withColumn(bucket, pmod(sort_key, lit(math.ceil(num_partitions / num_shards))))
    )

    # Split shards into random buckets and concatenate them, so no task has to sort a whole shard.
    preceding_rows = F.sum("count").over(
        Window.partitionBy("shard").orderBy(bucket)
    ) - col("count")
    offsets = (
        sharded.groupBy("shard", bucket)
        .count()
        .select("shard", bucket, preceding_rows.alias(offset))
    )
    bucket_window = Window.partitionBy("shard", bucket).orderBy(
        sort_key, origin, position
    )
    slot = col(offset) + row_number().over(bucket_window) - 1
    passthrough_cols = [column(name) for name in rows.drop("shard", "slot").columns]
    with_offsets = sharded.join(broadcast(offsets), ["shard", bucket])
    return with_offsets.select(*passthrough_cols, "shard", slot.alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write rows from ``shuffle_into_shards`` as a new Parquet table partitioned by shard.

    Reading a shard's files in filename order yields its rows in slot order.
    """
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
