"""Input readers shared across queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickstat.operators.scoring import Scorer
from clickstat.operators.split import with_split
from clickstat.roles import CLICK_LOG
from clickstat.sources.tables import read_table

# Saved models: the production model, and one with hundreds of tokens per categorical feature.
LIVE_MODEL = "live"
WIDE_MODEL = "wide"


def load_live_model(spark: SparkSession, data_dir: str) -> Scorer:
    """Load a scorer for the production model."""
    return Scorer(read_table(spark, data_dir, "model_terms"), CLICK_LOG, LIVE_MODEL)


def read_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled impression log."""
    return read_table(spark, data_dir, "impressions")


def read_split_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled impression log and add the standard ``split`` column."""
    return with_split(read_impressions(spark, data_dir), CLICK_LOG.key)


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw feed of new, unlabelled traffic, including exact duplicates from replays."""
    return read_table(spark, data_dir, "impression_feed")


def read_deduplicated_feed(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read the ID and ``columns`` from the feed, deduplicated to one row per impression."""
    return feed(spark, data_dir).select(CLICK_LOG.key, *columns).distinct()
