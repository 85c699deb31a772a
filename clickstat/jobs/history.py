"""Target-encode tokens by historical click rate, so a small model can use long-tail tokens."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    struct,
    transform,
    try_divide,
)

from clickstat.functions.logistic import is_valid_label
from clickstat.functions.timestamps import day_of
from clickstat.operators.frequency import value_counts
from clickstat.operators.sparse import with_entries
from clickstat.roles import ColumnRoles
from clickstat.sources.tables import write_reports
from clickstat.sources.workspace import ScratchSpace

# Pseudo-count used to smooth each token's click rate towards the overall rate.
SMOOTHING_ROWS = 20
# Overall click rate to assume when there is no history yet.
INITIAL_PRIOR = 0.25

_DAY = "_day"


def _token_day_key(token: Column) -> Column:
    """Build a non-null composite join key from the day and token."""
    return concat_ws("", col(_DAY), concat(lit("="), token))


def _sum_over_prior_days(value_col: str, *keys: str) -> Column:
    """Sum ``value_col`` over all prior days. Undated rows sort first and are never counted."""
    prior_days_window = (
        Window.partitionBy(*keys)
        .orderBy(_DAY)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value_col).over(prior_days_window), lit(0))


def build_click_history(df: DataFrame, roles: ColumnRoles, output: str) -> DataFrame:
    """Write and return each row's ``prior``, with ``seen`` and ``rates`` per categorical column.

    To prevent label leakage, only labelled rows from earlier ``shown_at`` days are counted. Null
    is treated as a token. Token totals across all days are written to ``tokens`` for use on future
    traffic. Windows run over daily aggregates, which are joined back with :func:`with_entries`.
    """
    scratch = ScratchSpace(df.sparkSession, "history")
    columns = roles.categorical
    label_col = roles.label
    df = df.select(roles.key, label_col, day_of("shown_at").alias(_DAY), *columns)
    is_valid = is_valid_label(col(label_col)) & col(_DAY).isNotNull()
    daily_counts_df = value_counts(
        df, columns, [_DAY], seen=is_valid, clicks=is_valid & (col(label_col) == 1)
    )
    prior_counts = [
        _sum_over_prior_days(name, "ordinal", "value").alias(name)
        for name in ("seen", "clicks")
    ]
    daily_counts_df = scratch.keep(
        daily_counts_df.withColumn("entry", struct(*prior_counts))
    )

    total_exprs = F.sum("seen").alias("row_count"), F.sum("clicks").alias("click_rows")
    daily_totals_df = (
        daily_counts_df.filter("ordinal = 0").groupBy(_DAY).agg(*total_exprs)
    )
    overall_rate = try_divide(
        _sum_over_prior_days("click_rows"), _sum_over_prior_days("row_count")
    )
    priors_df = daily_totals_df.select(
        _DAY, coalesce(overall_rate, lit(INITIAL_PRIOR))
    ).toDF("_prior_day", "prior")

    def smooth_click_rate(entry: Column) -> Column:
        smoothed_clicks = entry["clicks"] + SMOOTHING_ROWS * col("prior")
        return smoothed_clicks / (entry["seen"] + SMOOTHING_ROWS)

    keyed_df = df.withColumns({name: _token_day_key(col(name)) for name in columns})
    history_df = (
        with_entries(
            keyed_df,
            columns,
            roles.key,
            daily_counts_df.withColumn("value", _token_day_key(col("value"))),
        )
        .join(broadcast(priors_df), col(_DAY).eqNullSafe(col("_prior_day")))
        .withColumns(
            {
                "seen": col("entries.seen"),
                "rates": transform("entries", smooth_click_rate),
            }
        )
        .select(roles.key, label_col, "prior", "seen", "rates")
    )
    token_totals_df = daily_counts_df.groupBy(
        "feature", col("value").alias("token")
    ).agg(*total_exprs)
    saved_reports = write_reports(output, rows=history_df, tokens=token_totals_df)
    scratch.release_all()
    return saved_reports["rows"]
