"""Univariate analysis of features against the click label, before any model is trained."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    expr,
    greatest,
    least,
    lit,
    log,
    try_divide,
    when,
)

from clickstat.functions.logistic import is_valid_label
from clickstat.operators.fitting import KEEP_COUNT, fit_buckets
from clickstat.operators.frequency import value_counts
from clickstat.operators.ordering import with_running_totals
from clickstat.roles import ColumnRoles
from clickstat.sources.workspace import checkpointed

INFORMATION_DECIMALS = 12


def click_counts(df: DataFrame, columns: tuple[str, ...], label_col: str) -> DataFrame:
    """Return the frequency table of ``columns`` with ``labelled_rows`` and ``click_rows``."""
    label = col(label_col)
    return value_counts(
        df, columns, labelled_rows=is_valid_label(label), click_rows=label == 1
    )


def rates_by_token(df: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Compute the click rate of each token, including null, and its lift over the overall rate."""
    overall_rate = (
        df.filter(is_valid_label(col(roles.label))).agg(avg(roles.label)).scalar()
    )
    click_rate = try_divide("click_rows", "labelled_rows")
    return click_counts(df, roles.categorical, roles.label).select(
        "feature",
        col("value").alias("token"),
        "row_count",
        "labelled_rows",
        "click_rows",
        click_rate.alias("click_rate"),
        try_divide(click_rate, overall_rate).alias("lift"),
    )


def rates_by_quantile_bin(
    df: DataFrame, roles: ColumnRoles, num_bins: int = 10
) -> DataFrame:
    """Compute the click rate per quantile bin of each numeric feature; missing values go to bin 0.

    Equal values share a bin, so a very frequent value leaves some of the following bins empty.
    """
    label = col(roles.label)
    counts = value_counts(
        df.filter(is_valid_label(label)),
        roles.numeric,
        click_rows=label == 1,
        other_rows=label == 0,
    ).withColumn("n", expr("if(value IS NULL, 0, click_rows + other_rows)"))
    bin_index = expr(
        f"int(if(value IS NULL, 0, {num_bins} * n_before div n_total + 1)) AS band"
    )
    return (
        with_running_totals(counts, ["feature"], "value", ["n"])
        .groupBy("feature", bin_index)
        .agg(
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            expr("sum(click_rows + other_rows) AS row_count"),
            F.sum("click_rows").alias("click_rows"),
        )
        .withColumn("click_rate", col("click_rows") / col("row_count"))
    )


def _label_entropy(clicks: Column, row_count: Column) -> Column:
    """Return the label entropy in nats, multiplied by ``row_count``."""

    def entropy_term(count: Column) -> Column:
        return when(count > 0, count * log(row_count / count)).otherwise(0.0)

    return entropy_term(clicks) + entropy_term(row_count - clicks)


def _mutual_information(counts: DataFrame, prefix: str) -> DataFrame:
    """Compute each feature's number of levels and its mutual information with the label."""
    clicks = col("click_rows")
    size = col("labelled_rows")
    total_gain = _label_entropy(F.sum(clicks), F.sum(size)) - F.sum(
        _label_entropy(clicks, size)
    )
    mutual_info = greatest(try_divide(total_gain, F.sum(size)), lit(0.0))
    return counts.groupBy("feature").agg(
        count_if(size > 0).alias(f"{prefix}_levels"),
        F.round(mutual_info, INFORMATION_DECIMALS).alias(f"{prefix}_information"),
    )


def bucketing_mutual_information(
    train_df: DataFrame, roles: ColumnRoles, keep_count: int = KEEP_COUNT
) -> DataFrame:
    """Compute each categorical feature's mutual information with the label, raw and bucketed.

    Bucketing includes imputation. One frequency table is reused for the fit and both measurements.
    """
    counts = checkpointed(click_counts(train_df, roles.categorical, roles.label))
    encoding = fit_buckets(counts, roles, keep_count)
    bucket = encoding.bucket_of(col("ordinal"), col("value"))
    bucket_counts = counts.groupBy("feature", bucket.alias("bucket")).agg(
        F.sum("labelled_rows").alias("labelled_rows"),
        F.sum("click_rows").alias("click_rows"),
    )
    return (
        _mutual_information(counts, "raw")
        .join(_mutual_information(bucket_counts, "bucketed"), "feature")
        .select(
            "feature",
            "raw_levels",
            "bucketed_levels",
            "raw_information",
            least("bucketed_information", "raw_information").alias(
                "bucketed_information"
            ),
        )
    )
