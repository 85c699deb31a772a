"""Frequency tables, with one row per column and value, and the reports derived from them.

One scan and one shuffle count any number of columns. Map-side aggregation means that even a heavily
skewed value is shuffled only once per task. Null is counted like any other value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    posexplode,
    try_divide,
    when,
)

from clickstat.functions.wide import column_array, literal_column, name_at
from clickstat.operators.ordering import top_per_group
from clickstat.operators.split import is_training
from clickstat.sources.workspace import checkpointed


def cells(
    rows: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into rows of ``id_cols``, the column's ``ordinal`` and its ``value``."""
    return rows.select(
        *id_cols, posexplode(column_array(rows, columns)).alias("ordinal", "value")
    )


def value_counts(
    rows: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    **conditions: Column,
) -> DataFrame:
    """Count the values of ``columns``, which must be either all numeric or all strings.

    The result has the columns in ``by``, ``ordinal``, ``value``, ``row_count``, one count for
    each named condition on the rows, and ``feature``, the name of the counted column.
    """
    flagged_df = rows.withColumns(
        {f"_{name}": condition for name, condition in conditions.items()}
    )
    return (
        cells(flagged_df, columns, [*by, *(f"_{name}" for name in conditions)])
        .groupBy(*by, "ordinal", "value")
        .agg(
            count("*").alias("row_count"),
            *(count_if(f"_{name}").alias(name) for name in conditions),
        )
        .withColumn("feature", name_at(columns))
    )


def count_where(condition: Column, count_col: str = "row_count") -> Column:
    """Return an aggregate that sums ``count_col`` over rows matching ``condition``; 0 if none do."""
    return coalesce(F.sum(when(condition, col(count_col))), lit(0))


def get_top_values(
    counts: DataFrame, limit: int, count_col: str = "row_count"
) -> DataFrame:
    """Return each feature's ``limit`` most frequent values, with their rank in ``place``.

    Ties are broken by the value cast to string, in ascending UTF-8 byte order with nulls last.
    """
    sort_order = [desc(count_col), col("value").cast("string").asc_nulls_last()]
    return top_per_group(counts, ["feature"], sort_order, limit)


def pivot_top_counts(
    count_dfs: Sequence[DataFrame], features: Sequence[str], limit: int
) -> DataFrame:
    """Pivot the top counts of the frequency tables into a row per rank and a column per feature."""
    ranks_df = (
        count_dfs[0]
        .sparkSession.range(1, limit + 1, 1, 1)
        .selectExpr("int(id) AS place")
    )
    for df in count_dfs:
        counts = df.select("feature", "row_count")
        top_counts = top_per_group(counts, ["feature"], [desc("row_count")], limit)
        ranks_df = ranks_df.unionByName(top_counts, allowMissingColumns=True)
    return ranks_df.groupBy("place").pivot("feature", list(features)).max("row_count")


def compute_cardinality(counts: DataFrame) -> DataFrame:
    """Count each feature's distinct tokens, and the fewest covering 50% and 90% of non-null values.

    Tokens with equal counts are grouped together. ``n`` values allow fewer than ``sqrt(2n)``
    distinct counts, which bounds the window size regardless of cardinality.
    """
    histogram = (
        counts.groupBy("feature", "row_count")
        .agg(count("value").alias("tokens"))
        .withColumn("cells", col("row_count") * col("tokens"))
    )
    feature_window = Window.partitionBy("feature")
    preceding_window = feature_window.orderBy(desc("row_count")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    histogram = histogram.withColumns(
        {
            "covered": coalesce(F.sum("cells").over(preceding_window), lit(0)),
            "total": F.sum("cells").over(feature_window),
        }
    )

    def count_tokens_to_cover(percent: int) -> Column:
        remaining = f"greatest((total * {percent} + 99) div 100 - covered, 0)"
        return expr(f"sum(least(tokens, ({remaining} + row_count - 1) div row_count))")

    return histogram.groupBy("feature").agg(
        F.sum("cells").alias("present"),
        F.sum("tokens").alias("distinct_tokens"),
        count_where(col("row_count") == 1, "tokens").alias("singletons"),
        count_tokens_to_cover(50).alias("tokens_for_half"),
        count_tokens_to_cover(90).alias("tokens_for_90"),
    )


def compute_vocabulary_coverage(
    rows: DataFrame, columns: Sequence[str], keep_counts: Sequence[int]
) -> DataFrame:
    """Compute the fraction of each split's non-null values covered by the top training values.

    ``rows`` must have a ``split`` column. Null can count towards the vocabulary size, as it does
    when fitting an encoding, but adds no coverage.
    """
    counts = checkpointed(
        value_counts(rows, columns, train=is_training(), test=~is_training()).select(
            "feature", "value", "train", "test"
        )
    )
    is_not_null = col("value").isNotNull()
    exploded_keep_counts = explode(literal_column(list(keep_counts), "array<int>"))
    totals = counts.groupBy("feature").agg(
        count_where(is_not_null, "train").alias("train_cells"),
        count_where(is_not_null, "test").alias("test_cells"),
    )
    vocab_counts = (
        get_top_values(counts.filter(col("train") > 0), max(keep_counts), "train")
        .withColumn("keep_count", exploded_keep_counts)
        .filter(is_not_null & (col("place") <= col("keep_count")))
        .groupBy("feature", "keep_count")
        .agg(
            count("*").alias("kept_tokens"),
            F.sum("train").alias("train"),
            F.sum("test").alias("test"),
        )
    )
    return (
        totals.withColumn("keep_count", exploded_keep_counts)
        .join(vocab_counts, ["feature", "keep_count"], "left")
        .fillna(0)
        .select(
            "feature",
            "keep_count",
            "kept_tokens",
            try_divide("train", "train_cells").alias("train_coverage"),
            try_divide("test", "test_cells").alias("test_coverage"),
        )
    )
