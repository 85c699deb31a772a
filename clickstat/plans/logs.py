"""Queries that take raw log lines as input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickstat.jobs.evaluation import evaluate_log
from clickstat.jobs.ingestion import load_log, validate_log
from clickstat.jobs.profiling import profile_log, profile_sample
from clickstat.jobs.training import train_on_log
from clickstat.sources.archive import restore_log_files, restore_named_log_files
from clickstat.sources.tables import read_table
from clickstat.sources.workspace import new_output_path


def _restore_log_folder(spark: SparkSession, data_dir: str) -> str:
    return restore_log_files(read_table(spark, data_dir, "log_lines"))


def load_click_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the log files and write a typed 40-column table; malformed fields become null."""
    return load_log(
        spark, _restore_log_folder(spark, data_dir), new_output_path(spark, "click-log")
    )


def log_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid lines, quarantine the rest and return line counts by file and error type."""
    lines = read_table(spark, data_dir, "log_lines")
    return validate_log(lines, new_output_path(spark, "validation"))


def profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all profiling reports on the log files and return the training set's column profile."""
    return profile_log(
        spark, _restore_log_folder(spark, data_dir), new_output_path(spark, "profile")
    )["columns"]


def sample_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile a 5% sample and return its column statistics alongside those of the full log."""
    return profile_sample(
        spark,
        _restore_log_folder(spark, data_dir),
        new_output_path(spark, "sample-profile"),
    )


def click_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the click model on the log files and return its losses and test metrics.

    Training runs 500 gradient descent steps with a ridge penalty.
    """
    start_weights = read_table(spark, data_dir, "start_weights")
    output_path = new_output_path(spark, "click-model")
    exported = train_on_log(
        spark,
        _restore_log_folder(spark, data_dir),
        output_path,
        start_weights=start_weights,
    )
    return exported.read("metrics")


def log_evaluation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the scored log lines and return each stored model's loss and metrics per log file."""
    logs = restore_named_log_files(read_table(spark, data_dir, "log_lines"))
    terms = read_table(spark, data_dir, "model_terms")
    return evaluate_log(spark, logs, terms, new_output_path(spark, "log-evaluation"))[
        "files"
    ]
