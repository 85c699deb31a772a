"""Profile each column in the training split of a raw log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickstat.jobs.ingestion import read_split_log
from clickstat.operators import frequency, profile
from clickstat.operators.correlation import correlations
from clickstat.operators.split import is_training, sample_values
from clickstat.roles import CLICK_LOG, ColumnRoles
from clickstat.runtime import persisted, run_concurrently
from clickstat.sources.click_log import read_click_log, read_lines, write_lines
from clickstat.sources.tables import write_reports
from clickstat.sources.workspace import ScratchSpace

HISTOGRAM_BINS = 15
SAMPLE_HISTOGRAM_BINS = 30
SAMPLE_FRACTION = 0.05
# Top values are reported for the first eleven counters, and top counts for all features.
TOP_VALUES = 20
TOP_VALUE_COUNTERS = 11
TOP_COUNTS = 3


def top_counter_values(counts_df: DataFrame) -> DataFrame:
    """Return each counter's most frequent values from a frequency table, including null."""
    return frequency.get_top_values(counts_df, TOP_VALUES).select(
        "feature", "place", col("value").alias("counter_value"), "row_count"
    )


def profile_table(
    df: DataFrame, roles: ColumnRoles, output: str, bins: int = HISTOGRAM_BINS
) -> dict[str, DataFrame]:
    """Write profiling reports for a table with a ``split`` column, and return them by name.

    ``labels`` covers both splits. ``columns``, ``top_values``, ``top_counts``, ``histograms``,
    ``correlations`` and ``complete_cases`` describe the training rows, regardless of label.
    """
    train_df = df.filter(is_training())
    with (
        persisted(df),
        persisted(
            frequency.value_counts(train_df, roles.label_and_numeric)
        ) as numeric_counts_df,
        persisted(
            frequency.value_counts(train_df, roles.categorical)
        ) as token_counts_df,
    ):
        # Materialise the cache first so that concurrent reports do not each recompute the input.
        df.count()
        counter_counts_df = numeric_counts_df.filter(
            col("feature").isin(*roles.numeric[:TOP_VALUE_COUNTERS])
        )
        return write_reports(
            output,
            columns=profile.describe(
                numeric_counts_df, token_counts_df, dict(df.dtypes)
            ),
            labels=profile.compute_label_distribution(df, roles.label),
            top_values=top_counter_values(counter_counts_df),
            top_counts=frequency.pivot_top_counts(
                [numeric_counts_df, token_counts_df], roles.features, TOP_COUNTS
            ),
            histograms=profile.compute_histograms(numeric_counts_df, bins),
            correlations=correlations(train_df, roles.label_and_numeric),
            complete_cases=profile.complete_cases(train_df, roles),
        )


def profile_log(
    spark: SparkSession,
    log_dir: str,
    output: str,
    bins: int = HISTOGRAM_BINS,
    roles: ColumnRoles = CLICK_LOG,
) -> dict[str, DataFrame]:
    """Read and split the log files in ``log_dir``, then write the :func:`profile_table` reports."""
    return profile_table(read_split_log(spark, log_dir, roles), roles, output, bins)


def profile_sample(
    spark: SparkSession, log_dir: str, output: str, roles: ColumnRoles = CLICK_LOG
) -> DataFrame:
    """Profile a sample of a log, and return its column statistics alongside the full log's.

    The sampled lines are written unchanged to ``lines``, which is the source for all sample
    reports. The 5% sample is deterministic and independent of file layout.
    """
    sample_dir = f"{output}/lines"
    scratch = ScratchSpace(spark, "sample")
    lines_df = read_lines(spark, log_dir)
    write_lines(sample_values(lines_df, "line", SAMPLE_FRACTION, scratch), sample_dir)
    scratch.release_all()

    def compute_stats(input_dir: str, prefix: str) -> DataFrame:
        overview_df = profile.compute_column_overview(
            read_click_log(spark, input_dir, roles), roles
        )
        return overview_df.withColumnsRenamed(
            {c: f"{prefix}_{c}" for c in overview_df.columns[1:]}
        )

    comparison_df = compute_stats(log_dir, "full").join(
        compute_stats(sample_dir, "sample"), "column_name"
    )
    saved_reports, _ = run_concurrently(
        spark,
        lambda: write_reports(output, comparison=comparison_df),
        lambda: profile_log(spark, sample_dir, output, SAMPLE_HISTOGRAM_BINS, roles),
    )
    return saved_reports["comparison"]
