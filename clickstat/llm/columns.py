"""Column, broadcast and UDF helpers for applying batch text functions to DataFrames."""

from __future__ import annotations

import pickle
from collections.abc import Callable
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from clickstat.llm.arrays import RaggedArray
from clickstat.operators.joins import MAX_BROADCAST_KEYS


class _SelfContainedPickle:
    """Unpickles as the wrapped value, even where this package is not installed."""

    def __init__(self, value: Any) -> None:
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model of bounded size to the executors, along with its code."""
    return spark.sparkContext.broadcast(_SelfContainedPickle(model))


def column(name: str) -> Column:
    """Reference a column by its exact name, escaping any special characters."""
    return col(f"`{name.replace('`', '``')}`")


def sanitize_text(name: str) -> Column:
    """Replace nulls in a text column with empty strings, and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(column(name), lit("")))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it matches no lowercased column name in ``df``."""
    existing_names = {existing.lower() for existing in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def exclude_ids(docs: DataFrame, id_col: str, ids: DataFrame) -> DataFrame:
    """Drop the rows whose id is in ``ids``, using a null-safe anti join.

    ``ids`` must be a materialized table with one long column. It is counted and, if small enough,
    broadcast to avoid shuffling the texts.
    """
    excluded_id_col = unique_column_name(docs, "unwanted")
    ids = ids.toDF(excluded_id_col)
    if ids.count() <= MAX_BROADCAST_KEYS:
        ids = F.broadcast(ids)
    return docs.join(ids, column(id_col).eqNullSafe(col(excluded_id_col)), "anti")


def lowest_hash_prefilter(row_hash: Column, k: int, row_count: int) -> Column:
    """Return a predicate that keeps roughly the lowest ``2 * k`` of ``row_count`` 64-bit hashes.

    A subsequent top-k merges a bounded number of rows, regardless of the partition count.
    """
    return row_hash / 2.0**64 + 0.5 <= (2 * k + 100) / max(row_count, 1)


def apply_text_udf(
    func: Callable[[RaggedArray], np.ndarray], text_col: str, return_type: str
) -> Column:
    """Compute a number of SQL type ``return_type`` per text. Other columns stay in the JVM."""

    @arrow_udf(return_type)
    def measure(texts: pa.Array) -> pa.Array:
        return pa.array(func(RaggedArray.from_arrow(texts)))

    return measure(sanitize_text(text_col))
