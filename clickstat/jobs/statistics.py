"""Statistics updated incrementally each day, without rescanning historical rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    first,
    lit,
    sqrt,
    try_divide,
)

from clickstat.functions.timestamps import day_of
from clickstat.functions.wide import name_at
from clickstat.operators.frequency import cells, value_counts
from clickstat.roles import ColumnRoles
from clickstat.sources.versions import VersionedFolder

# Compact the stored counts into a single table once this many days have been appended.
DAYS_PER_COMPACTION = 30


class TokenCounts:
    """Persisted row counts per categorical feature and token, including nulls.

    Each merged day is written as a separate increment containing only that day's tokens, and the
    increments are aggregated on read. The full vocabulary is rewritten only during periodic
    compaction, which limits the number of increments.
    """

    def __init__(self, spark: SparkSession, path: str, roles: ColumnRoles) -> None:
        self._spark = spark
        self._store = VersionedFolder(spark, path)
        self._roles = roles

    def start(self, history_df: DataFrame) -> None:
        """Initialise the counts from historical data, unless the table already exists."""
        if self._store.latest():
            return
        counts_df = value_counts(history_df, self._roles.categorical).selectExpr(
            "feature",
            "value AS token",
            "row_count",
            "0L AS feed_rows",
            "date(NULL) AS last_feed_day",
        )
        with self._store.publish() as version:
            version.write("counts", counts_df)
            version.notes["merged_days"] = []

    def merge(self, feed_df: DataFrame) -> list[str]:
        """Merge complete days of feed data, by ``received_at``, and return the days merged.

        Replayed rows are deduplicated. The list of merged days is committed atomically with the
        counts, so the merge is idempotent: a resubmitted day is skipped, even after a crash.
        """
        current = self._store.current()
        columns = self._roles.categorical
        feed_day = day_of("received_at")
        new_rows_df = (
            feed_df.filter(~feed_day.cast("string").isin(current.notes["merged_days"]))
            .select(self._roles.key, feed_day.alias("last_feed_day"), *columns)
            .distinct()
        )
        daily_counts_df = value_counts(
            new_rows_df, columns, by=["last_feed_day"]
        ).selectExpr(
            "feature",
            "value AS token",
            "row_count",
            "row_count AS feed_rows",
            "last_feed_day",
        )
        with self._store.publish(current.number + 1) as version:
            days = version.write_days("counts", daily_counts_df, col("last_feed_day"))
            version.notes["merged_days"] = [*current.notes["merged_days"], *days]
            if len(version.paths("counts")) > DAYS_PER_COMPACTION:
                version.write("counts", self._added_up(version.read("counts")))
        return days

    @staticmethod
    def _added_up(partial_counts_df: DataFrame) -> DataFrame:
        return partial_counts_df.groupBy("feature", "token").agg(
            F.sum("row_count").alias("row_count"),
            F.sum("feed_rows").alias("feed_rows"),
            F.max("last_feed_day").alias("last_feed_day"),
        )

    def read(self) -> DataFrame:
        """Return the total count, feed-only count and last feed day per feature and token."""
        return self._added_up(self._store.read("counts"))


class RunningProfile:
    """Persisted daily summaries of numeric columns, used to derive cumulative statistics."""

    def __init__(self, spark: SparkSession, path: str, columns: Sequence[str]) -> None:
        self._store = VersionedFolder(spark, path)
        self._columns = columns

    def add_days(self, df: DataFrame) -> list[str]:
        """Summarise ``df`` by ``shown_at`` day, overwriting existing summaries for those days."""
        dated_df = df.filter("shown_at IS NOT NULL").withColumn(
            "shown_day", day_of("shown_at")
        )
        summaries_df = (
            cells(dated_df, self._columns, ["shown_day"])
            .groupBy("shown_day", "ordinal")
            .agg(
                count("value").alias("present"),
                expr("count_if(value IS NULL) AS missing"),
                avg("value").alias("mean"),
                expr("var_pop(value) * count(value) AS squares"),
                F.min("value").alias("min_value"),
                F.max("value").alias("max_value"),
            )
            .withColumn("feature", name_at(self._columns))
            .drop("ordinal")
        )
        with self._store.publish() as version:
            return version.write_days("summaries", summaries_df, col("shown_day"))

    def read(self) -> DataFrame:
        """Return cumulative statistics per day and feature, up to and including that day.

        Each day contributes its within-day sum of squared deviations, plus a between-day term for
        the difference between its mean and the prior cumulative mean. Unlike a raw sum of squares,
        this is numerically stable for very large values.
        """
        running_window = Window.partitionBy("feature").orderBy("shown_day")
        prior_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
        n_day = col("present")
        shifted_mean = col("mean") - col("origin")
        n_prior = F.sum(n_day).over(prior_window)
        n_total = F.sum(n_day).over(running_window)
        delta = shifted_mean - try_divide(
            F.sum(n_day * shifted_mean).over(prior_window), n_prior
        )
        ss_between = coalesce(
            delta * delta * try_divide(n_prior, n_total) * n_day, lit(0.0)
        )
        variance = try_divide(F.sum("added").over(running_window), n_total - 1)
        mean = col("origin") + try_divide(
            F.sum(n_day * shifted_mean).over(running_window), n_total
        )
        return (
            self._store.read("summaries")
            .withColumn("origin", first("mean", ignorenulls=True).over(running_window))
            .withColumn("added", col("squares") + ss_between)
            .select(
                "shown_day",
                "feature",
                n_total.alias("present"),
                F.sum("missing").over(running_window).alias("missing"),
                mean.alias("mean"),
                sqrt(variance).alias("sample_stddev"),
                F.min("min_value").over(running_window).alias("min_value"),
                F.max("max_value").over(running_window).alias("max_value"),
            )
        )
