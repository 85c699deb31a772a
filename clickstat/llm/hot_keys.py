"""Salt hot keys to mitigate data skew, using only built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    when,
)

from clickstat.llm.columns import column
from clickstat.operators.joins import MAX_BROADCAST_KEYS
from clickstat.sources.workspace import ScratchSpace


def salt_hot_keys(
    df: DataFrame, key: Column, weight: Column, threshold: int, salt_col: str
) -> tuple[DataFrame, int]:
    """Return ``df`` with a ``salt_col`` that is unique among hot-key rows, and the total weight.

    ``key`` is a 64-bit hash. A key is hot if it has multiple rows whose combined weight exceeds
    both ``threshold`` and a millionth of the total, which bounds the number of broadcast keys.
    Other rows get salt 0.

    Hashing cannot separate exact duplicates, and a random salt would change on task retry. Hot rows
    are therefore given ids without a shuffle and materialized once to shared scratch storage.
    """
    by_key = df.select(key.alias("key"), weight.alias("weight")).groupBy("key")
    key_stats = by_key.agg(F.sum("weight").alias("load"), count("*").alias("members"))
    splittable_weight = when(col("members") > 1, col("load"))
    total_weight, max_weight = key_stats.agg(
        F.sum("load"), F.max(splittable_weight)
    ).first()
    total_weight = total_weight or 0
    max_weight = max_weight or 0
    threshold = max(threshold, total_weight // MAX_BROADCAST_KEYS)
    default_salt = lit(0).cast("long")
    if max_weight <= threshold:
        return df.withColumn(salt_col, default_salt), total_weight

    scratch = ScratchSpace(df.sparkSession, "salted")
    hot_keys = broadcast(
        scratch.keep(
            key_stats.filter(splittable_weight > threshold).select("key")
        ).toDF(salt_col)
    )
    hot_df, cold_df = (
        df.join(hot_keys, key == column(salt_col), how) for how in ("semi", "anti")
    )
    salted_df = scratch.keep(hot_df.withColumn(salt_col, monotonically_increasing_id()))
    return cold_df.withColumn(salt_col, default_salt).union(salted_df), total_weight
