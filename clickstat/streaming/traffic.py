"""Streaming jobs that ingest, score and aggregate incoming traffic.

Jobs that deduplicate impressions accept a ``replay_horizon``; see :func:`deduplicate_stream`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, try_divide

from clickstat.functions.logistic import is_valid_label
from clickstat.functions.timestamps import hour_of, seconds_after
from clickstat.functions.wide import missing_count
from clickstat.operators.frequency import get_top_values, value_counts
from clickstat.operators.scoring import Scorer, with_predictions
from clickstat.roles import CLICK_LOG, ColumnRoles
from clickstat.sources.click_log import parse_lines
from clickstat.sources.versions import Version
from clickstat.streaming.inputs import deduplicate_stream
from clickstat.streaming.job import AppendJob, VersionedJob
from clickstat.streaming.lookups import ModelLookup

LATE_AFTER_SECONDS = 3600


class LogIngest(AppendJob):
    """Parses a ``file_name``/``line`` stream and appends to a typed table, keeping file names."""

    def __init__(
        self, lines_df: DataFrame, output: str, roles: ColumnRoles = CLICK_LOG
    ) -> None:
        super().__init__(parse_lines(lines_df, roles, keep=["file_name"]), output)
        self._roles = roles

    def summary(self) -> DataFrame:
        """Count rows, labelled rows, clicks, and null numeric and categorical values per file."""
        df, roles = self.result(), self._roles
        return df.groupBy("file_name").agg(
            count("*").alias("row_count"),
            count_if(is_valid_label(col(roles.label))).alias("labelled_rows"),
            count_if(col(roles.label) == 1).alias("click_rows"),
            F.sum(missing_count(df, roles.numeric)).alias("null_counters"),
            F.sum(missing_count(df, roles.categorical)).alias("null_tokens"),
        )


class LiveScoring(VersionedJob):
    """Publishes one score per impression, even with duplicate or late-arriving events."""

    output_mode = "append"
    table = "scores"

    def __init__(
        self,
        feed_df: DataFrame,
        model: Scorer,
        output: str,
        replay_horizon: str | None = None,
    ) -> None:
        self._margins = ModelLookup(model, model.score, "margin")
        self._kept = model.roles.key, "request_id"
        events_df = self._margins.on_stream(feed_df, *self._kept)
        super().__init__(
            deduplicate_stream(events_df, model.roles.key, replay_horizon), output
        )

    def _revise(self, batch_df: DataFrame, version: Version) -> None:
        with self._margins.on_batch(batch_df) as scored_df:
            output_df = with_predictions(scored_df).select(
                *self._kept, "probability", "prediction"
            )
            version.write(self.table, output_df)

    def result(self) -> DataFrame:
        """Return the scores from all completed batches."""
        return self.versions.read_all(self.table)


class HourlyClickRate(VersionedJob):
    """Maintains the hourly click rate by ``shown_at``. Late rows update their event-time hour."""

    table = "hours"

    def __init__(
        self, impressions: DataFrame, output: str, roles: ColumnRoles = CLICK_LOG
    ) -> None:
        label = col(roles.label)
        hourly_df = (
            impressions.filter("shown_at IS NOT NULL")
            .groupBy(hour_of("shown_at").alias("hour_start"))
            .agg(
                count("*").alias("row_count"),
                count_if(is_valid_label(label)).alias("labelled_rows"),
                count_if(label == 1).alias("click_rows"),
            )
            .withColumn("click_rate", try_divide("click_rows", "labelled_rows"))
        )
        super().__init__(hourly_df, output)


class TopCategories(VersionedJob):
    """Maintains the top-N values per categorical feature, by exact count of distinct impressions.

    The state store holds all counts, and each batch emits only the updated ones. Counts never
    decrease, so the new top N can be computed from those updates and the previous top N.
    """

    output_mode = "update"
    table = "leaders"

    def __init__(
        self,
        feed_df: DataFrame,
        output: str,
        places: int = 3,
        roles: ColumnRoles = CLICK_LOG,
        replay_horizon: str | None = None,
    ) -> None:
        categorical_df = feed_df.select(roles.key, *roles.categorical)
        deduplicated_df = deduplicate_stream(categorical_df, roles.key, replay_horizon)
        counts_df = value_counts(deduplicated_df, roles.categorical)
        super().__init__(counts_df.select("feature", "value", "row_count"), output)
        self._places = places

    def _revise(self, batch_df: DataFrame, version: Version) -> None:
        top_df = get_top_values(batch_df, self._places)
        if self.table in version.tables:
            previous_top_df = version.read(self.table).withColumnRenamed(
                "token", "value"
            )
            grouped = top_df.unionByName(previous_top_df).groupBy("feature", "value")
            latest_counts_df = grouped.agg(F.max("row_count").alias("row_count"))
            top_df = get_top_values(latest_counts_df, self._places)
        columns = ["feature", "place", col("value").alias("token"), "row_count"]
        version.write(self.table, top_df.select(*columns))


class FeedHealth(VersionedJob):
    """Maintains hourly data quality metrics for a feed, by ``received_at``.

    ``deliveries`` includes duplicates. The other metrics use deduplicated impressions: late rows,
    rows with no event time, null values, and categorical values with no dedicated ``model`` term.
    """

    output_mode = "append"
    table = "hours"

    def __init__(
        self,
        feed_df: DataFrame,
        model: Scorer,
        output: str,
        replay_horizon: str | None = None,
    ) -> None:
        self._unknown = ModelLookup(model, model.count_unknown, "unknown_cells")
        key = model.roles.key
        is_late = col("received_at") > seconds_after("shown_at", LATE_AFTER_SECONDS)
        self._figures = {
            "row_count": lit(1),
            "late_rows": is_late.eqNullSafe(True).cast("int"),
            "undated_rows": col("shown_at").isNull().cast("int"),
            "null_cells": missing_count(feed_df, model.roles.features),
        }
        hourly_df = feed_df.withColumn(
            "hour_start", hour_of("received_at")
        ).withColumns(self._figures)
        metrics_df = self._unknown.on_stream(
            hourly_df, key, "hour_start", *self._figures
        )
        deliveries_df = hourly_df.select("hour_start", lit(1).alias("deliveries"))
        deduplicated_df = deduplicate_stream(metrics_df, key, replay_horizon)
        super().__init__(
            deliveries_df.unionByName(deduplicated_df, allowMissingColumns=True), output
        )

    def _revise(self, batch_df: DataFrame, version: Version) -> None:
        with self._unknown.on_batch(batch_df) as metrics_df:
            increments_df = metrics_df.select(
                "hour_start", "deliveries", *self._figures, "unknown_cells"
            )
            version.write(
                self.table, self._added_up(increments_df, version, "hour_start")
            )
