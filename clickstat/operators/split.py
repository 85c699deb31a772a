"""Deterministic train/test splitting, fold assignment and sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    expr,
    floor,
    least,
    lit,
    md5,
    sequence,
    struct,
    to_json,
    when,
)

from clickstat.functions.hashing import DEFAULT_SEED, hash_percent, hash_uniform
from clickstat.sources.workspace import ScratchSpace

TEST_PERCENT = 20
TRAIN, TEST = "train", "test"
_MAX_COPIES_PER_ROW = 4096


def with_split(
    df: DataFrame,
    key: str | None,
    test_percent: int = TEST_PERCENT,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a ``split`` column: 'test' for about ``test_percent`` of rows and 'train' for the rest.

    Assignment uses a hash of the ``key`` column, or of the whole row if there is no key. It is
    therefore stable across repartitioning, task retries and appended rows, and requires no
    shuffle or cache.
    """
    hash_input = col(key) if key else to_json(struct("*"))
    is_test = hash_percent(hash_input, seed) < test_percent
    return df.withColumn("split", when(is_test, TEST).otherwise(TRAIN))


def is_training() -> Column:
    """Return a predicate that selects the training rows from :func:`with_split`."""
    return col("split") == TRAIN


def assign_fold(key: str, num_folds: int, seed: int = DEFAULT_SEED) -> Column:
    """Return the zero-based fold. With five folds, fold 0 is the :func:`with_split` test set."""
    return floor(hash_percent(col(key), seed) * num_folds / 100).cast("int")


def sample_values(
    df: DataFrame,
    column: str,
    fraction: float,
    scratch: ScratchSpace,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample a string column with probability ``fraction``, treating duplicates independently.

    Sampling hashes each value with its occurrence number, so it needs no key and is independent of
    partitioning, file layout and the train/test split. Only digests are shuffled to find
    duplicates.
    """
    values_df = df.select(column, md5(column).alias("_digest"))

    def is_sampled(occurrence: Column) -> Column:
        return (
            hash_uniform(concat_ws(":", "_digest", occurrence), f"{seed}:sample")
            < fraction
        )

    sampled_duplicates_df = scratch.keep(
        values_df.groupBy("_digest")
        .count()
        .filter("count > 1")
        .withColumn(
            "first", expr(f"explode(sequence(2, count, {_MAX_COPIES_PER_ROW}))")
        )
        .withColumn("last", least("count", col("first") + _MAX_COPIES_PER_ROW - 1))
        .select("_digest", explode(sequence("first", "last")).alias("copy"))
        .filter(is_sampled(col("copy")))
    )
    first_occurrences_df = values_df.filter(is_sampled(lit(1))).distinct()
    duplicate_values_df = values_df.join(
        sampled_duplicates_df.select("_digest").distinct(), "_digest", "semi"
    ).distinct()
    return first_occurrences_df.select(column).union(
        duplicate_values_df.join(sampled_duplicates_df, "_digest").select(column)
    )
