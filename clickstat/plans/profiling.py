"""Queries that profile the labelled log and measure drift in the impression feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickstat.functions.timestamps import day_of
from clickstat.jobs.profiling import TOP_COUNTS, TOP_VALUE_COUNTERS, top_counter_values
from clickstat.operators import (
    click_rates,
    drift,
    frequency,
    missing,
    profile,
    sketches,
)
from clickstat.operators.correlation import correlations
from clickstat.operators.redundancy import compute_category_agreement
from clickstat.plans.inputs import (
    read_deduplicated_feed,
    read_impressions,
    read_split_impressions,
)
from clickstat.roles import CLICK_LOG


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row counts and proportions per split and label to show class imbalance."""
    return profile.compute_label_distribution(
        read_split_impressions(spark, data_dir), CLICK_LOG.label
    )


def complete_case_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows with no nulls and summarise their labels."""
    return profile.complete_cases(read_impressions(spark, data_dir), CLICK_LOG)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's type, null count, exact cardinality, moments, min, max and median."""
    df = read_impressions(spark, data_dir)
    numeric_counts = frequency.value_counts(df, CLICK_LOG.label_and_numeric)
    token_counts = frequency.value_counts(df, CLICK_LOG.categorical)
    return profile.describe(numeric_counts, token_counts, dict(df.dtypes))


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of the label and each numeric feature, using 30 equal-width bins."""
    counts = frequency.value_counts(
        read_impressions(spark, data_dir), CLICK_LOG.label_and_numeric
    )
    return profile.compute_histograms(counts, bins=30)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations across the label and numeric features."""
    return correlations(read_impressions(spark, data_dir), CLICK_LOG.label_and_numeric)


def top_numeric_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent values of i0 to i10 to help spot integer-encoded categories."""
    numeric_columns = CLICK_LOG.numeric[:TOP_VALUE_COUNTERS]
    return top_counter_values(
        frequency.value_counts(read_impressions(spark, data_dir), numeric_columns)
    )


def top_counts_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the top three value counts into one column per feature to show value concentration."""
    df = read_impressions(spark, data_dir)
    counts = [
        frequency.value_counts(df, columns)
        for columns in (CLICK_LOG.numeric, CLICK_LOG.categorical)
    ]
    return frequency.pivot_top_counts(counts, CLICK_LOG.features, TOP_COUNTS)


def numeric_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quartiles, 99th percentile and skewness of each numeric feature."""
    return profile.shape(
        frequency.value_counts(read_impressions(spark, data_dir), CLICK_LOG.numeric)
    )


def category_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact cardinality and long-tail statistics of each categorical feature."""
    counts = frequency.value_counts(
        read_impressions(spark, data_dir), CLICK_LOG.categorical
    )
    return frequency.compute_cardinality(counts)


def category_redundancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each categorical feature determines every other to find redundant ones."""
    return compute_category_agreement(read_impressions(spark, data_dir), CLICK_LOG)


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-split coverage for each categorical feature's top 3 to 10,000 training tokens."""
    df = read_split_impressions(spark, data_dir)
    return frequency.compute_vocabulary_coverage(
        df, CLICK_LOG.categorical, (3, 10, 100, 1_000, 10_000)
    )


def category_click_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute frequency, click rate and lift per categorical feature and token."""
    return click_rates.rates_by_token(read_impressions(spark, data_dir), CLICK_LOG)


def counter_click_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the click rate by decile of each numeric feature to show non-linear effects."""
    return click_rates.rates_by_quantile_bin(
        read_impressions(spark, data_dir), CLICK_LOG
    )


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's null count and the click rates of its null and non-null rows."""
    return missing.missing_by_feature(read_impressions(spark, data_dir), CLICK_LOG)


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and click rate of each combination of missing features."""
    return missing.count_missing_patterns(read_impressions(spark, data_dir), CLICK_LOG)


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed tokens that are absent from the log, per categorical feature and day received."""
    feed_df = read_deduplicated_feed(
        spark, data_dir, "received_at", *CLICK_LOG.categorical
    )
    feed_df = feed_df.withColumn("received_day", day_of("received_at"))
    log_df = read_impressions(spark, data_dir)
    return drift.find_unseen_tokens(
        log_df, feed_df, CLICK_LOG.categorical, "received_day"
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift between the log and the feed."""
    feed_df = read_deduplicated_feed(spark, data_dir, *CLICK_LOG.features)
    return drift.compute_feature_drift(
        read_impressions(spark, data_dir), feed_df, CLICK_LOG
    )


def approx_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each numeric feature's median using a sketch with at most 1% rank error."""
    return sketches.estimate_medians(
        read_impressions(spark, data_dir), CLICK_LOG.numeric
    )


def approx_distinct_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct counts for each feature."""
    df = read_impressions(spark, data_dir).filter(col("shown_at").isNotNull())
    dated_df = df.withColumn("shown_day", day_of("shown_at"))
    return sketches.estimate_distinct_growth(dated_df, CLICK_LOG.features, "shown_day")


def approx_frequent_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tokens that occur in at least 1% of rows, with count error within 0.2% of all rows."""
    df = read_impressions(spark, data_dir)
    return sketches.find_heavy_hitters(
        df, CLICK_LOG.categorical, share=0.01, error=0.002
    )
