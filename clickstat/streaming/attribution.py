"""Streaming click attribution: label impressions with their clicks, regardless of arrival order."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, lit, pmod

from clickstat.functions.timestamps import hour_number
from clickstat.operators.joins import semi_join
from clickstat.operators.labels import (
    ATTRIBUTION_WINDOW_SECONDS,
    attribute_clicks,
    with_click_labels,
)
from clickstat.roles import CLICK_LOG, ColumnRoles
from clickstat.runtime import persisted
from clickstat.sources.versions import Version
from clickstat.streaming.job import VersionedJob

_KEY = "impression_id"


def _shift_hour_partitions(partitions: Iterable[str], hour_offsets: range) -> set[str]:
    hour_buckets = [partition.split("_") for partition in partitions]
    return {
        f"{int(hour) + offset}_{bucket}"
        for hour, bucket in hour_buckets
        for offset in hour_offsets
    }


class ClickAttribution(VersionedJob):
    """Labels each impression by whether a click was reported within its attribution window.

    After every micro-batch, the ``labelled`` table has exactly one row per impression, with its
    features and all clicks so far, so it can be used directly for training.

    Spark's stream-stream join would delay unclicked impressions until the watermark passes, then
    drop late clicks. Instead, both sides are stored partitioned by hour and by one of ``buckets``
    hash buckets of the impression ID. Clicks are close in event time to their impressions, so each
    batch reads only nearby partitions. It appends new impressions and rewrites the partitions in
    which an existing impression received a click.
    ``buckets`` is fixed by the first batch; choose it so that a partition is cheap to rewrite.
    """

    output_mode = "append"
    table = "labelled"

    def __init__(
        self,
        feed_df: DataFrame,
        reports_df: DataFrame,
        output: str,
        window_seconds: int = ATTRIBUTION_WINDOW_SECONDS,
        roles: ColumnRoles = CLICK_LOG,
        buckets: int = 1,
    ) -> None:
        self._impression_columns = [_KEY, "shown_at", *roles.features]
        self._click_columns = [_KEY, "report_id", "reported_at"]
        self._window_seconds = window_seconds
        self._reach = math.ceil(window_seconds / 3600)
        self._buckets = buckets
        impressions_df = feed_df.filter("shown_at IS NOT NULL").select(
            *self._impression_columns
        )
        clicks_df = reports_df.filter(f"label = 1 AND {_KEY} IS NOT NULL").select(
            *self._click_columns
        )
        super().__init__(
            impressions_df.unionByName(clicks_df, allowMissingColumns=True), output
        )

    def _part(self, timestamp_col: str) -> Column:
        return concat_ws(
            "_", hour_number(timestamp_col), pmod(F.hash(_KEY), lit(self._buckets))
        )

    def _parts_of(self, impressions_df: DataFrame) -> set[str]:
        return {
            key
            for (key,) in impressions_df.select(self._part("shown_at"))
            .distinct()
            .collect()
        }

    def _revise(self, batch_df: DataFrame, version: Version) -> None:
        if version.number:
            self._buckets = self.versions.get(version.number - 1).notes["buckets"]
        version.notes["buckets"] = self._buckets
        with persisted(batch_df):
            new_clicks_df = (
                batch_df.filter("report_id IS NOT NULL")
                .select(self._click_columns)
                .distinct()
            )
            click_partitions = version.write_parts(
                "clicks", new_clicks_df, self._part("reported_at"), True
            )
            impressions_df = batch_df.filter("report_id IS NULL").select(
                *self._impression_columns
            )
            pending_df, partitions = impressions_df.distinct(), self._parts_of(
                impressions_df
            )

            if self.table in version.tables:
                existing_ids_df = version.read(self.table, partitions).select(_KEY)
                candidates_df = version.read(
                    self.table,
                    _shift_hour_partitions(click_partitions, range(-self._reach, 1)),
                )
                stale_partitions = self._parts_of(
                    semi_join(candidates_df, new_clicks_df, _KEY)
                )
                stale_df = version.read(self.table, stale_partitions).select(
                    *self._impression_columns
                )
                pending_df = pending_df.join(existing_ids_df, _KEY, "anti").union(
                    stale_df
                )
                version.drop_parts(self.table, stale_partitions)
                partitions |= stale_partitions

            clicks_df = version.read(
                "clicks", _shift_hour_partitions(partitions, range(self._reach + 1))
            )
            with persisted(pending_df):
                attributed_df = attribute_clicks(
                    pending_df, clicks_df, self._window_seconds
                )
                labelled_df = with_click_labels(pending_df, attributed_df)
                version.write_parts(
                    self.table, labelled_df, self._part("shown_at"), append=True
                )
