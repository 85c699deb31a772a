"""Upsert outcome reports into the table of labelled impressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, lit, when

from clickstat.functions.timestamps import day_of
from clickstat.operators.joins import salted_join
from clickstat.operators.labels import (
    REPORT_STRUCT_TYPE,
    is_valid_report,
    get_latest_reports,
)
from clickstat.runtime import persisted
from clickstat.sources.versions import Version, VersionedFolder, day_partition_name

_KEY = "impression_id"


def _build_initial_table(impressions_df: DataFrame) -> DataFrame:
    """Add the audit columns that track how merges change each labelled impression."""
    return impressions_df.withColumns(
        {
            "starting_label": col("label"),
            "inserted": lit(False),
            "decided_by": lit(None).cast(REPORT_STRUCT_TYPE),
        }
    )


def _get_new_impressions(
    feed_df: DataFrame, target_df: DataFrame, latest_reports_df: DataFrame
) -> DataFrame:
    """Return deduplicated feed impressions that have a valid report and are not in the target."""
    return (
        feed_df.select(*(name for name in target_df.columns if name in feed_df.columns))
        .distinct()
        .join(target_df, _KEY, "left_anti")
        .join(latest_reports_df, _KEY)
        .withColumn("inserted", lit(True))
    )


def _get_affected_days(
    target_df: DataFrame, feed_df: DataFrame, latest_reports_df: DataFrame
) -> list[str]:
    day = day_partition_name(day_of("shown_at")).alias("day")
    impression_days_df = target_df.select(_KEY, day).union(
        feed_df.select(_KEY, day).distinct()
    )
    affected_df = impression_days_df.join(latest_reports_df, _KEY, "left_semi")
    return [row.day for row in affected_df.select("day").distinct().collect()]


def _get_rejected_reports(
    reports_df: DataFrame, latest_reports_df: DataFrame, target_df: DataFrame
) -> DataFrame:
    """Return reports that are invalid or match no row in the merged table, with a ``reason``."""
    unmatched_ids_df = latest_reports_df.select(_KEY).join(target_df, _KEY, "left_anti")
    valid_df = reports_df.filter(is_valid_report()).distinct()
    unmatched_df = salted_join(valid_df, unmatched_ids_df, _KEY, salt="report_id")
    invalid_df = (
        reports_df.filter(~is_valid_report())
        .distinct()
        .withColumn("reason", lit("ignored"))
    )
    return invalid_df.unionByName(unmatched_df.withColumn("reason", lit("unmatched")))


def merge_labels(
    impressions_df: DataFrame, feed_df: DataFrame, reports_df: DataFrame, output: str
) -> Version:
    """Upsert a batch of reports and publish the result as the next version in ``output``.

    Existing rows take the label of their latest valid report; feed impressions are inserted once
    they have one. The first merge starts from ``impressions_df`` and writes every ``shown_at`` day
    partition. Later merges start from the stored table and rewrite only the affected partitions.

    The ``impressions`` table records the report that set each label, and ``set_aside`` stores
    ignored and unmatched reports for later merges to retry. Merges are therefore idempotent and
    independent of batch order.
    """
    store = VersionedFolder(impressions_df.sparkSession, output)
    previous_version = store.latest()
    if previous_version:
        reports_df = reports_df.unionByName(
            previous_version.read("set_aside").drop("reason")
        )

    with persisted(
        get_latest_reports(reports_df)
    ) as latest_reports_df, store.publish() as version:
        if previous_version:
            target_df = previous_version.read("impressions")
            affected_df = previous_version.read(
                "impressions", _get_affected_days(target_df, feed_df, latest_reports_df)
            )
        else:
            target_df = affected_df = _build_initial_table(impressions_df)
        merged_df = (
            affected_df.join(latest_reports_df, _KEY, "left")
            .unionByName(
                _get_new_impressions(feed_df, target_df, latest_reports_df),
                allowMissingColumns=True,
            )
            .withColumn("decided_by", greatest("decided_by", "verdict"))
            .withColumn("label", coalesce("decided_by.label", "label"))
        )
        version.write_days(
            "impressions", merged_df.select(*target_df.columns), day_of("shown_at")
        )
        version.write(
            "set_aside",
            _get_rejected_reports(
                reports_df, latest_reports_df, version.read("impressions")
            ),
        )
    return version


def merge_result() -> Column:
    """Classify a merged row as 'inserted', 'updated' or 'kept' relative to the initial table."""
    is_unchanged = col("label").eqNullSafe(col("starting_label"))
    return (
        when(col("inserted"), "inserted")
        .when(is_unchanged, "kept")
        .otherwise("updated")
    )
