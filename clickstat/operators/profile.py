"""Column profiling: label distributions, moments, quantiles and histograms."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    posexplode,
    stddev_samp,
    try_divide,
    when,
)
from pyspark.sql.types import IntegralType

from clickstat.functions.wide import literal_column, name_at, nan_as_null
from clickstat.operators.frequency import count_where
from clickstat.operators.ordering import with_running_totals
from clickstat.roles import ColumnRoles


def compute_label_distribution(rows: DataFrame, label_col: str) -> DataFrame:
    """Count rows per ``split`` and label, with the split size and the label's share of it."""
    counts = rows.groupBy("split", label_col).agg(count("*").alias("row_count"))
    split_totals = counts.groupBy("split").agg(F.sum("row_count").alias("split_rows"))
    share = col("row_count") / col("split_rows")
    return counts.join(split_totals, "split").withColumn("label_share", share)


def complete_cases(rows: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Return one row with the count and label statistics of rows missing no label or feature."""
    is_complete = " AND ".join(
        f"{expr} IS NOT NULL" for expr in nan_as_null(rows, roles.columns)
    )
    return rows.select(when(F.expr(is_complete), col(roles.label)).alias("label")).agg(
        count("*").alias("row_count"),
        count("label").alias("complete_rows"),
        avg("label").alias("label_mean"),
        stddev_samp("label").alias("label_stddev"),
        F.min("label").alias("label_min"),
        F.max("label").alias("label_max"),
    )


def _count_aggregates() -> list[Column]:
    """Return the frequency table aggregates that apply to any data type."""
    is_missing = col("value").isNull()
    return [
        count_where(~is_missing).alias("present"),
        count_where(is_missing).alias("missing"),
        count("value").alias("distinct_values"),
        F.max("row_count").alias("top_count"),
    ]


def compute_numeric_statistics(
    counts: DataFrame,
    percentiles: Sequence[int] = (50,),
    by: Sequence[str] = ("feature",),
) -> DataFrame:
    """Compute exact statistics for each feature in a numeric frequency table.

    The result has counts, minimum, maximum and ``mean``; ``squares`` and ``cubes``, the sums of
    squared and cubed deviations from the mean; and a column ``p<q>`` per percentile ``q``.
    Percentiles use the nearest rank, ``ceil(q * n / 100)``, so the median of 1, 2, 3, 4 is 2.
    """
    value = col("value")
    weighted_df = counts.withColumns(
        {
            "n": F.expr("if(value IS NULL, 0, row_count)"),
            "mass": F.expr("double(value) * row_count"),
        }
    )
    cumulative_df = with_running_totals(weighted_df, by, "value", ["n", "mass"])
    return (
        cumulative_df.withColumn("mean", try_divide("mass_total", "n_total"))
        .groupBy(*by)
        .agg(
            *_count_aggregates(),
            count_where(value < 0).alias("negatives"),
            count_where(value == 0).alias("zeros"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.max("mean").alias("mean"),
            F.expr("sum(n * pow(value - mean, 2)) AS squares"),
            F.expr("sum(n * pow(value - mean, 3)) AS cubes"),
            *(
                F.expr(
                    f"min(if(100 * (n_before + n) >= {q} * n_total, value, NULL)) AS p{q}"
                )
                for q in percentiles
            ),
        )
    )


def shape(
    counts: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 99)
) -> DataFrame:
    """Compute sign counts, exact quantiles and population skewness per frequency table feature."""
    skew = "if(min_value < max_value, sqrt(present) * cubes / pow(squares, 1.5), NULL) AS skew"
    return compute_numeric_statistics(counts, percentiles).selectExpr(
        "feature",
        "present",
        "negatives",
        "zeros",
        *(f"p{q}" for q in percentiles),
        skew,
    )


def describe(
    numeric_counts: DataFrame, token_counts: DataFrame, data_types: Mapping[str, str]
) -> DataFrame:
    """Summarise each column from its frequency table; token columns get null numeric statistics."""
    token_stats = token_counts.groupBy("feature").agg(*_count_aggregates())
    return (
        compute_numeric_statistics(numeric_counts)
        .unionByName(token_stats, allowMissingColumns=True)
        .select(
            col("feature").alias("column_name"),
            literal_column(data_types, "map<string, string>")[col("feature")].alias(
                "data_type"
            ),
            "present",
            "missing",
            "distinct_values",
            "top_count",
            "mean",
            F.expr("sqrt(try_divide(squares, present - 1)) AS sample_stddev"),
            "min_value",
            "max_value",
            col("p50").alias("median"),
        )
    )


def compute_column_overview(rows: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Compute each column's row count, missing count and mean in one scan, without grouping."""
    stat_exprs = [
        f"struct(count(*) AS rows, count(*) - count({expr}) AS missing, "
        f"{'double(NULL)' if name in roles.categorical else f'avg({expr})'} AS mean)"
        for name, expr in zip(roles.columns, nan_as_null(rows, roles.columns))
    ]
    return (
        rows.agg(F.expr(f"array({', '.join(stat_exprs)}) AS figures"))
        .select(posexplode("figures").alias("ordinal", "of_column"))
        .select(name_at(roles.columns).alias("column_name"), "of_column.*")
    )


def compute_histograms(counts: DataFrame, bins: int) -> DataFrame:
    """Compute equal-width histograms from a numeric frequency table, including empty bins.

    Bins span a feature's minimum to its maximum. Each includes its lower edge, and the last also
    includes the maximum. A constant feature has one bin, and an all-null feature has none. Integers
    are binned using exact arithmetic.
    """
    is_integral = isinstance(counts.schema["value"].dataType, IntegralType)
    # The row_count predicate is always true. It stops Spark from pruning the count out of the
    # branch that computes the ranges, so all branches share one scan and one shuffle.
    values = counts.filter("value IS NOT NULL AND row_count > 0").withColumn(
        "value", col("value").cast("bigint" if is_integral else "double")
    )
    # One row per feature, which makes it safe to broadcast.
    ranges = values.groupBy("ordinal", col("feature").alias("column_name")).agg(
        F.min("value").alias("lo"), F.max("value").alias("hi")
    )

    bin_index = (
        f"floor({bins} * (value - lo) {'div' if is_integral else '/'} (hi - lo))"
    )
    bin_counts = (
        values.join(broadcast(ranges), "ordinal")
        .groupBy(
            "ordinal",
            F.expr(f"int(if(lo = hi, 1, least({bin_index} + 1, {bins}))) AS bin"),
        )
        .agg(F.sum("row_count").alias("row_count"))
    )
    return (
        ranges.withColumn(
            "bin", F.expr(f"explode(sequence(1, if(lo = hi, 1, {bins})))")
        )
        .join(bin_counts, ["ordinal", "bin"], "left")
        .selectExpr(
            "column_name",
            "bin",
            f"lo + (bin - 1) * (hi - lo) / {bins} AS lower_edge",
            f"lo + bin * (hi - lo) / {bins} AS upper_edge",
            "coalesce(row_count, 0) AS row_count",
        )
    )
