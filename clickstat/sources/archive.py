"""Restore raw log files from an archive table of ``line_id``, ``file_name`` and ``line``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from clickstat.runtime import repartition_small_input
from clickstat.sources.click_log import log_folder_name, write_lines, write_log_names
from clickstat.sources.workspace import new_output_path


def restore_log_files(archive_df: DataFrame) -> str:
    """Write archived lines as log files in the shared directory and return the output path."""
    output_dir = new_output_path(archive_df.sparkSession, "log-files")
    write_lines(repartition_small_input(archive_df), output_dir)
    return output_dir


def restore_named_log_files(archive_df: DataFrame) -> str:
    """Like :func:`restore_log_files`, but preserve each line's ``file_name`` for readers."""
    output_dir = new_output_path(archive_df.sparkSession, "log-files")
    lines_df = archive_df.select(log_folder_name(col("file_name")).alias("log"), "line")
    lines_df.write.partitionBy("log").text(output_dir)
    write_log_names(archive_df, output_dir)
    return output_dir
