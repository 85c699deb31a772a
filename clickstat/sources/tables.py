"""Schemas for the input Parquet tables, and helpers to read, create and write tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickstat.roles import CLICK_LOG
from clickstat.runtime import run_concurrently

_FEATURES = ", ".join(
    [f"{name} int" for name in CLICK_LOG.numeric]
    + [f"{name} string" for name in CLICK_LOG.categorical]
)

SCHEMAS = {
    "impressions": f"impression_id bigint, shown_at timestamp_ntz, label int, {_FEATURES}",
    "impression_feed": (
        "impression_id bigint, request_id bigint, shown_at timestamp_ntz, "
        f"received_at timestamp_ntz, {_FEATURES}"
    ),
    "label_reports": "report_id bigint, impression_id bigint, reported_at timestamp_ntz, label int",
    "log_lines": "line_id bigint, file_name string, line string",
    "signed_examples": (
        "example_id bigint, label bigint, i0 bigint, i1 bigint, c0 bigint, c1 bigint"
    ),
    "start_weights": "slot bigint, weight double",
    "model_terms": (
        "model_name string, feature string, token string, "
        "if_null double, center double, spread double, weight double"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if ``path`` already exists."""
    rows.write.partitionBy(*partition_by).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def small_table(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame for fitted state or results of bounded size."""
    spark_schema = StructType.fromDDL(schema)
    row_dicts = [
        dict(zip(spark_schema.names, record, strict=True)) for record in records
    ]
    arrow_table = pa.Table.from_pylist(row_dicts, to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema).coalesce(1)


def write_reports(output_dir: str, **reports: DataFrame) -> dict[str, DataFrame]:
    """Write independent tables concurrently and return the written tables, keyed by name."""
    spark = next(iter(reports.values())).sparkSession
    writes = [
        partial(write_table, df, f"{output_dir}/{name}") for name, df in reports.items()
    ]
    return dict(zip(reports, run_concurrently(spark, *writes)))
