"""Queries that fit feature encodings on the training split and apply them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickstat.jobs.features import build_feature_table, build_sparse_vectors
from clickstat.jobs.history import build_click_history
from clickstat.learning.design import compute_gram_matrix
from clickstat.operators.click_rates import bucketing_mutual_information
from clickstat.operators.correlation import CORRELATION_DECIMALS
from clickstat.operators.encoding import Encoding
from clickstat.operators.fitting import KEEP_COUNT, fit_encoding
from clickstat.operators.frequency import get_top_values, value_counts
from clickstat.operators.split import is_training
from clickstat.plans.inputs import (
    read_deduplicated_feed,
    read_impressions,
    read_split_impressions,
)
from clickstat.roles import CLICK_LOG, ColumnRoles
from clickstat.sources.models import load_encoding, save_encoding
from clickstat.sources.tables import small_table, write_table
from clickstat.sources.workspace import new_output_path


def _load_splits_and_fit_encoding(
    spark: SparkSession, data_dir: str, roles: ColumnRoles = CLICK_LOG
) -> tuple[DataFrame, Encoding]:
    """Return the rows of both splits and an encoding fitted on the training split."""
    df = read_split_impressions(spark, data_dir)
    return df, fit_encoding(df.filter(is_training()), roles)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 80/20 split with all columns and return each impression's assignment."""
    df = read_split_impressions(spark, data_dir)
    written_df = write_table(
        df, new_output_path(spark, "split"), partition_by=["split"]
    )
    return written_df.select(CLICK_LOG.key, "split")


def frequent_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three training values per categorical feature, counting null as a value."""
    train_df = read_split_impressions(spark, data_dir).filter(is_training())
    top_values_df = get_top_values(
        value_counts(train_df, CLICK_LOG.categorical), KEEP_COUNT
    )
    return top_values_df.select(
        "feature", "place", col("value").alias("token"), "row_count"
    )


def fill_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the imputation values: training medians (numeric) and modes (categorical)."""
    _, encoding = _load_splits_and_fit_encoding(spark, data_dir)
    records = [
        (slot.feature, slot.fill, None, slot.train_missing) for slot in encoding.numeric
    ]
    records += [
        (c.feature, None, c.fill, c.train_missing) for c in encoding.categorical
    ]
    schema = "feature string, fill_number int, fill_token string, train_missing bigint"
    return small_table(spark, records, schema)


def impute_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute nulls in both splits with the training medians and modes."""
    df, encoding = _load_splits_and_fit_encoding(spark, data_dir)
    return encoding.impute(df).select(CLICK_LOG.key, "split", *CLICK_LOG.features)


def bucket_rare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute categoricals in both splits and map all but the top training values to 'rare'."""
    df, encoding = _load_splits_and_fit_encoding(
        spark, data_dir, CLICK_LOG.only_categorical()
    )
    return encoding.bucket(df).select(CLICK_LOG.key, "split", *CLICK_LOG.categorical)


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bucketed training token's slot, numbered after the bias and numeric slots."""
    _, encoding = _load_splits_and_fit_encoding(
        spark, data_dir, CLICK_LOG.only_categorical()
    )
    entries = [
        (c.feature, *entry)
        for c in encoding.categorical
        for entry in c.train_rows.items()
    ]
    records = [
        (slot, *entry) for slot, entry in enumerate(entries, 1 + len(CLICK_LOG.numeric))
    ]
    return small_table(
        spark, records, "slot int, feature string, token string, train_rows bigint"
    )


def one_hot_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode impressions as unscaled vectors: bias, imputed numerics, then one-hot indicators."""
    df, encoding = _load_splits_and_fit_encoding(spark, data_dir)
    encoded_df = encoding.encode(df, scaled=False, bias=True)
    return encoded_df.select(CLICK_LOG.key, "split", CLICK_LOG.label, "features")


def feature_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each slot's scaling parameters: training mean and population standard deviation."""
    _, encoding = _load_splits_and_fit_encoding(spark, data_dir)
    records = [
        (slot, t.feature, t.token, t.center, t.spread)
        for slot, t in enumerate(encoding.terms())
    ]
    schema = "slot int, feature string, token string, center double, spread double"
    return small_table(spark, records[1:], schema)


def feature_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build standardised feature vectors for both splits and write them with their encoding."""
    df = read_split_impressions(spark, data_dir)
    return build_feature_table(df, CLICK_LOG, new_output_path(spark, "features"))


def one_hot_sparse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each impression as a sparse vector over the full training vocabulary."""
    df = read_split_impressions(spark, data_dir)
    return build_sparse_vectors(
        df, CLICK_LOG, new_output_path(spark, "sparse-features")
    )


def click_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute smoothed click rates for each impression's 26 tokens, using only earlier days."""
    df = read_impressions(spark, data_dir)
    return build_click_history(df, CLICK_LOG, new_output_path(spark, "click-history"))


def encode_new_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the saved training encoding to new traffic; count imputed, rare and unmapped cells."""
    _, fitted_encoding = _load_splits_and_fit_encoding(spark, data_dir)
    encoding_path = new_output_path(spark, "encoding")
    save_encoding(spark, fitted_encoding, encoding_path)

    loaded_encoding = load_encoding(spark, encoding_path)
    encoded_df = loaded_encoding.encode(
        loaded_encoding.audit(
            read_deduplicated_feed(spark, data_dir, *CLICK_LOG.features)
        )
    )
    return encoded_df.select(
        CLICK_LOG.key, "filled_cells", "rare_cells", "slotless_cells", "features"
    )


def slot_collinearity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise slot correlations on the training split; null if either slot is constant."""
    df, encoding = _load_splits_and_fit_encoding(spark, data_dir)
    terms = encoding.terms()
    gram_matrix = compute_gram_matrix(df.filter(is_training()), CLICK_LOG, terms)
    correlations = np.round(gram_matrix, CORRELATION_DECIMALS) + 0.0
    records = [
        (
            a,
            b,
            term_a.feature,
            term_b.feature,
            correlations[a, b] if term_a.spread and term_b.spread else None,
        )
        for a, term_a in enumerate(terms)
        for b, term_b in enumerate(terms[1:a], start=1)
    ]
    schema = (
        "slot_a int, slot_b int, feature_a string, feature_b string, correlation double"
    )
    return small_table(spark, records, schema)


def bucketing_information_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each categorical feature's mutual information with the click label.

    It is measured on the training split, before and after bucketing.
    """
    train_df = read_split_impressions(spark, data_dir).filter(is_training())
    return bucketing_mutual_information(train_df, CLICK_LOG)
