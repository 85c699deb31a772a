"""Queries on the pre-encoded table with -1/+1 labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickstat.jobs.signed import predict_signed, train_signed
from clickstat.sources.tables import read_table
from clickstat.sources.workspace import new_output_path


def signed_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total loss and weights over five gradient descent steps using summed gradients."""
    examples = read_table(spark, data_dir, "signed_examples")
    start_weights = read_table(spark, data_dir, "start_weights")
    return train_signed(
        examples, start_weights, new_output_path(spark, "signed-training")
    )


def signed_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each example's standardised features, margin, prediction and loss using stored weights."""
    examples = read_table(spark, data_dir, "signed_examples")
    return predict_signed(examples, read_table(spark, data_dir, "start_weights"))
