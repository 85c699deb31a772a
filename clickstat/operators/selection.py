"""Select impressions by model score."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, percentile_approx, posexplode, struct

from clickstat.functions.logistic import margin_sort_key
from clickstat.functions.wide import literal_column
from clickstat.operators.scoring import with_predictions


def best_per_group(scored_df: DataFrame, group_col: str, key_col: str) -> DataFrame:
    """Return each group's size, top-scoring row (ties broken by lowest key) and mean probability.

    The top row is selected with an aggregate rather than a window, so large groups are partially
    aggregated before the shuffle.
    """
    candidate = struct(
        -margin_sort_key(col("margin")), col(key_col).alias("key"), "probability"
    )
    return (
        with_predictions(scored_df)
        .groupBy(group_col)
        .agg(
            count("*").alias("row_count"),
            F.min(candidate)["key"].alias(f"best_{key_col}"),
            F.min(candidate)["probability"].alias("best_probability"),
            avg("probability").alias("mean_probability"),
        )
    )


def score_cutoffs(
    scored_df: DataFrame, top_percents: Sequence[int], rank_error: float = 0.0005
) -> DataFrame:
    """Return, per model, an observed probability that about ``top_pct`` percent of rows exceed."""
    quantile_levels = [1 - percent / 100 for percent in top_percents]
    quantiles = percentile_approx(
        "probability", quantile_levels, math.ceil(1 / rank_error)
    )
    return (
        with_predictions(scored_df)
        .groupBy("model_name")
        .agg(count("*").alias("row_count"), quantiles.alias("cutoffs"))
        .select(
            "model_name", "row_count", posexplode("cutoffs").alias("place", "cutoff")
        )
        .withColumn(
            "top_pct", literal_column(list(top_percents), "array<int>")[col("place")]
        )
        .select("model_name", "top_pct", "row_count", "cutoff")
    )
