"""Missing-value statistics and their relation to click rate. Null and NaN count as missing."""

from __future__ import annotations

from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    lit,
    lpad,
    posexplode,
    regexp_count,
    try_divide,
)

from clickstat.functions.logistic import label_or_null
from clickstat.functions.wide import name_at, nan_as_null
from clickstat.operators.frequency import count_where
from clickstat.roles import ColumnRoles

BITS_PER_MASK = 63


def missing_by_feature(rows: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Compute each feature's missing count and share, and click rates when missing and present."""
    counts_sql = ", ".join(
        f"count({expr})" for expr in nan_as_null(rows, roles.features)
    )
    counts_by_label = (
        rows.groupBy(label_or_null(col(roles.label)).alias("clicked"))
        .agg(count("*").alias("row_count"), F.expr(f"array({counts_sql}) AS counts"))
        .select(
            "clicked", "row_count", posexplode("counts").alias("ordinal", "present")
        )
        .withColumn("absent", col("row_count") - col("present"))
    )

    def click_rate(count_col: str) -> Column:
        clicked = col("clicked")
        return try_divide(
            count_where(clicked == 1, count_col),
            count_where(clicked.isNotNull(), count_col),
        )

    return counts_by_label.groupBy(name_at(roles.features).alias("feature")).agg(
        F.sum("absent").alias("missing"),
        (F.sum("absent") / F.sum("row_count")).alias("missing_share"),
        click_rate("absent").alias("rate_when_missing"),
        click_rate("present").alias("rate_when_present"),
    )


def count_missing_patterns(rows: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Count rows per observed missing-value pattern, encoded as one binary digit per feature."""
    total_rows = rows.agg(count("*")).scalar()
    feature_exprs = nan_as_null(rows, roles.features)
    # Group by bitmask so that pattern strings are built once per group, not once per row.
    masks, bit_strings = [], []
    for index, chunk in enumerate(batched(feature_exprs, BITS_PER_MASK)):
        bits = (
            f"if({expr} IS NULL, {1 << bit}L, 0L)"
            for bit, expr in enumerate(reversed(chunk))
        )
        masks.append(F.expr(f"{' | '.join(bits)} AS mask_{index}"))
        bit_strings.append(lpad(F.bin(f"mask_{index}"), len(chunk), "0"))
    return (
        rows.groupBy(*masks)
        .agg(
            count("*").alias("row_count"),
            avg(label_or_null(col(roles.label))).alias("click_rate"),
        )
        .withColumn("null_pattern", concat(*bit_strings))
        .select(
            "null_pattern",
            regexp_count("null_pattern", lit("1")).alias("missing_features"),
            "row_count",
            (col("row_count") / total_rows).alias("row_share"),
            "click_rate",
        )
    )
