"""Feature drift between new traffic (the feed) and the log that a model was fitted on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, expr, lit, try_divide

from clickstat.operators.frequency import count_where, value_counts
from clickstat.operators.ordering import with_running_totals
from clickstat.roles import ColumnRoles

DISTANCE_DECIMALS = 9


def find_unseen_tokens(
    log_df: DataFrame, feed_df: DataFrame, columns: Sequence[str], day_col: str
) -> DataFrame:
    """Count the feed's tokens that never occur in the log, per feature and ``day_col`` value."""
    combined_df = log_df.select(*columns, lit(True).alias("in_log")).unionByName(
        feed_df.select(*columns, day_col, lit(False).alias("in_log")),
        allowMissingColumns=True,
    )
    # After aggregation, a token has at most one row for the log and one per day.
    token_window = Window.partitionBy("feature", "value")
    counts = value_counts(combined_df, columns, by=["in_log", day_col]).withColumns(
        {
            "unseen": col("value").isNotNull() & ~F.max("in_log").over(token_window),
            "first_day": F.min(day_col).over(token_window),
        }
    )
    is_unseen = col("unseen")
    return (
        counts.filter(~col("in_log"))
        .groupBy("feature", day_col)
        .agg(
            count_where(col("value").isNotNull()).alias("cells"),
            count_where(is_unseen).alias("unseen_cells"),
            count_if(is_unseen).alias("unseen_tokens"),
            count_if(is_unseen & (col(day_col) == col("first_day"))).alias(
                "first_time_tokens"
            ),
        )
    )


def _counts_by_source(combined_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per value in each source; the ``log`` and ``feed`` counts exclude nulls."""
    in_log = col("in_log")
    return value_counts(
        combined_df, columns, log_rows=in_log, feed_rows=~in_log
    ).withColumns(
        {
            source: expr(f"if(value IS NULL, 0, {source}_rows)")
            for source in ("log", "feed")
        }
    )


def _proportion_diff(log_count: Column, feed_count: Column) -> Column:
    return F.abs(
        try_divide(log_count, "log_total") - try_divide(feed_count, "feed_total")
    )


def _summarise_drift(counts: DataFrame, distance: Column) -> DataFrame:
    missing_rate_exprs = (
        f"try_divide(sum({source}_rows - {source}), sum({source}_rows)) AS {source}_missing_share"
        for source in ("log", "feed")
    )
    return counts.groupBy("feature").agg(
        *map(expr, missing_rate_exprs),
        F.round(distance, DISTANCE_DECIMALS).alias("distance"),
    )


def compute_feature_drift(
    log_df: DataFrame, feed_df: DataFrame, roles: ColumnRoles
) -> DataFrame:
    """Compute each feature's missing rate per source and the exact distance between distributions.

    Uses the Kolmogorov-Smirnov distance for numeric features and the total variation distance
    for categorical ones. Both lie between 0 and 1, and are null if either source has no values.
    """
    combined_df = log_df.select(*roles.features, lit(True).alias("in_log")).unionByName(
        feed_df.select(*roles.features, lit(False).alias("in_log"))
    )

    numeric_counts = _counts_by_source(combined_df, roles.numeric)
    numeric_counts = with_running_totals(
        numeric_counts, ["feature"], "value", ["log", "feed"]
    )
    ks_distance = F.max(
        _proportion_diff(expr("log_before + log"), expr("feed_before + feed"))
    )

    token_counts = _counts_by_source(combined_df, roles.categorical)
    # One row per feature, which makes it safe to broadcast.
    totals = token_counts.groupBy("feature").agg(
        F.sum("log").alias("log_total"), F.sum("feed").alias("feed_total")
    )
    token_counts = token_counts.join(broadcast(totals), "feature")
    tv_distance = F.sum(_proportion_diff(col("log"), col("feed"))) / 2

    return _summarise_drift(numeric_counts, ks_distance).unionByName(
        _summarise_drift(token_counts, tv_distance)
    )
