"""Ingest raw log lines into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from clickstat.operators.split import with_split
from clickstat.roles import CLICK_LOG, ColumnRoles
from clickstat.runtime import repartition_small_input, persisted, run_concurrently
from clickstat.sources.click_log import (
    ACCEPTED,
    LINE_CLASSES,
    classify_lines,
    parse_lines,
    read_click_log,
    read_lines,
)
from clickstat.sources.tables import write_table


def read_split_log(spark: SparkSession, log_dir: str, roles: ColumnRoles) -> DataFrame:
    """Parse the log and add a ``split`` column, keyed on the raw line since logs have no row ID."""
    return parse_lines(
        with_split(read_lines(spark, log_dir), "line"), roles, keep=["split"]
    )


def load_log(
    spark: SparkSession, log_dir: str, output: str, roles: ColumnRoles = CLICK_LOG
) -> DataFrame:
    """Write the log files as a typed table, including malformed lines, and return that table."""
    return write_table(read_click_log(spark, log_dir, roles), output)


def validate_log(
    lines_df: DataFrame, output: str, roles: ColumnRoles = CLICK_LOG
) -> DataFrame:
    """Separate valid and malformed lines, and return the count of each line class per file.

    ``lines_df`` must have ``file_name`` and ``line`` columns. Valid lines are parsed and written to
    ``accepted``. The rest are written unchanged to ``quarantine`` with their file name and class.
    The counts are written to ``defects``.
    """
    is_accepted = col("line_class") == ACCEPTED
    class_counts = [
        count_if(col("line_class") == name).alias(name) for name in LINE_CLASSES
    ]
    lines_df = repartition_small_input(lines_df.select("file_name", "line"))
    with persisted(classify_lines(lines_df, roles)) as classified_df:
        defects_df = classified_df.groupBy("file_name").agg(
            count("*").alias("line_count"), *class_counts
        )
        saved_defects_df = write_table(defects_df, f"{output}/defects")
        parsed_df = parse_lines(
            classified_df.filter(is_accepted), roles, keep=["file_name"]
        )
        run_concurrently(
            lines_df.sparkSession,
            lambda: write_table(parsed_df, f"{output}/accepted"),
            lambda: write_table(
                classified_df.filter(~is_accepted), f"{output}/quarantine"
            ),
        )
    return saved_defects_df
