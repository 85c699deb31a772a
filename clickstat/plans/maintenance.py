"""Queries that incrementally update stored tables and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickstat.jobs.labels import merge_labels, merge_result
from clickstat.jobs.refresh import refresh_history, refresh_model
from clickstat.jobs.statistics import RunningProfile, TokenCounts
from clickstat.plans.inputs import LIVE_MODEL, feed, read_impressions
from clickstat.roles import CLICK_LOG
from clickstat.sources.tables import read_table
from clickstat.sources.workspace import new_output_path


def label_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all label reports and return the labelled table with each row's merge result."""
    reports = read_table(spark, data_dir, "label_reports")
    output_path = new_output_path(spark, "labels")
    merged = merge_labels(
        read_impressions(spark, data_dir), feed(spark, data_dir), reports, output_path
    )
    return merged.read("impressions").select(
        CLICK_LOG.key, "shown_at", CLICK_LOG.label, merge_result().alias("merge_result")
    )


def category_count_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the log's stored token counts in daily batches and return the totals."""
    counts = TokenCounts(spark, new_output_path(spark, "token-counts"), CLICK_LOG)
    counts.start(read_impressions(spark, data_dir))
    counts.merge(feed(spark, data_dir))
    return counts.read()


def running_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative statistics per numeric feature and day from stored daily aggregates."""
    profile = RunningProfile(
        spark, new_output_path(spark, "running-profile"), CLICK_LOG.numeric
    )
    profile.add_days(read_impressions(spark, data_dir))
    return profile.read()


def daily_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live model's daily loss before and after five training steps on that day's data."""
    terms = read_table(spark, data_dir, "model_terms")
    output_path = new_output_path(spark, "daily-model")
    refresh_model(read_impressions(spark, data_dir), terms, LIVE_MODEL, output_path)
    return refresh_history(spark, output_path)
