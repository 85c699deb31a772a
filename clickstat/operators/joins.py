"""Joins that handle data skew, where one join key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

JOIN_SALT_BUCKETS = 1024
MAX_BROADCAST_KEYS = 1_000_000


def salted_join(
    fact_df: DataFrame, dim_df: DataFrame, key: str, salt: str
) -> DataFrame:
    """Inner join ``fact_df`` with ``dim_df``, which must have at most one row per ``key``.

    Fact rows are assigned to salt buckets by hashing the ``salt`` column. Each dimension row is
    replicated only to the buckets its key occupies: one for a typical key, all for a hot key.
    """
    salted_df = fact_df.withColumn(
        "_lane", pmod(xxhash64(salt), lit(JOIN_SALT_BUCKETS))
    )
    replicated_df = salted_df.select(key, "_lane").distinct().join(dim_df, key)
    return salted_df.join(replicated_df, [key, "_lane"]).drop("_lane")


def semi_join(rows: DataFrame, right_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose numeric ``key`` occurs in ``right_df``.

    If ``right_df`` is small, its keys are broadcast to avoid shuffling ``rows``.
    """
    keys = right_df.select(key).distinct()
    if right_df.count() <= MAX_BROADCAST_KEYS:
        keys = broadcast(keys)
    return rows.join(keys, key, "left_semi")
