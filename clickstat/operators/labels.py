"""Derive labels from outcome reports, handling late arrivals, duplicates and corrections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from clickstat.functions.logistic import is_valid_label
from clickstat.functions.timestamps import seconds_after
from clickstat.operators.joins import salted_join

ATTRIBUTION_WINDOW_SECONDS = 3600
REPORT_STRUCT_TYPE = "struct<reported_at: timestamp_ntz, report_id: bigint, label: int>"


def is_valid_report() -> Column:
    """Check that a report has an impression ID and a label of 0 or 1. Never evaluates to null."""
    return col("impression_id").isNotNull() & is_valid_label(col("label")).eqNullSafe(
        True
    )


def build_report_struct() -> Column:
    """Build a struct whose maximum is the latest report, with ties broken by highest report ID."""
    return struct("reported_at", "report_id", "label")


def get_latest_reports(reports: DataFrame) -> DataFrame:
    """Return the latest valid report per impression as ``verdict``. Duplicates have no effect."""
    valid_reports = reports.filter(is_valid_report())
    return valid_reports.groupBy("impression_id").agg(
        F.max(build_report_struct()).alias("verdict")
    )


def attribute_clicks(
    impressions: DataFrame,
    clicks: DataFrame,
    window_seconds: int = ATTRIBUTION_WINDOW_SECONDS,
) -> DataFrame:
    """Compute ``click_reports`` and ``first_click_at`` for each clicked impression.

    A click is attributed if it is reported between ``shown_at`` and ``window_seconds`` later,
    inclusive. Both inputs are deduplicated.
    """
    deduped_clicks = clicks.select(
        "impression_id", "report_id", "reported_at"
    ).distinct()
    deduped_impressions = impressions.select("impression_id", "shown_at").distinct()
    window_end = seconds_after("shown_at", window_seconds)
    return (
        salted_join(
            deduped_clicks, deduped_impressions, "impression_id", salt="report_id"
        )
        .filter(col("reported_at").between(col("shown_at"), window_end))
        .groupBy("impression_id", "shown_at")
        .agg(
            count("*").alias("click_reports"),
            F.min("reported_at").alias("first_click_at"),
        )
    )


def with_click_labels(
    impressions: DataFrame, attributed_clicks: DataFrame
) -> DataFrame:
    """Add a 0/1 ``label`` and the click statistics from :func:`attribute_clicks` to impressions."""
    click_stats = attributed_clicks.select(
        "impression_id", "click_reports", "first_click_at"
    )
    return impressions.join(click_stats, "impression_id", "left").select(
        *impressions.columns,
        col("click_reports").isNotNull().cast("int").alias("label"),
        coalesce("click_reports", lit(0)).alias("click_reports"),
        "first_click_at",
    )
