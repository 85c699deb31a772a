"""Headerless TSV click logs, with a label, numeric features and categorical features per line.

Files are read as text and parsed with SQL expressions instead of the CSV reader. This preserves
the raw line for hash-based splitting and quarantine, and treats quotes as literal characters.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    expr,
    lit,
    regexp_extract,
    sha2,
    size,
)

from clickstat.functions.parsing import parse_integer_sql, is_blank, split_tab_fields
from clickstat.functions.wide import isolate_codegen, literal_column, quoted
from clickstat.roles import CLICK_LOG, ColumnRoles
from clickstat.sources.files import Folder

ACCEPTED = "accepted"
LINE_CLASSES = ("blank", "too_short", "too_long", "bad_label", "bad_number", ACCEPTED)

# Log readers skip this table because Spark ignores paths that start with an underscore.
_LOG_NAMES = "_log_names"


def log_folder_name(file_name: Column) -> Column:
    """Hash ``file_name`` into a short partition value that is safe on any file system.

    A log too large for one writer is stored as part files in the directory ``log=<hash>``.
    """
    return sha2(file_name, 256)


def write_log_names(lines_df: DataFrame, log_dir: str) -> None:
    """Write the lookup table used to map each log partition back to its ``file_name``."""
    lines_df.select("file_name").distinct().write.parquet(
        f"{log_dir}/{_LOG_NAMES}/table"
    )


def with_file_names(text_df: DataFrame, path: str) -> DataFrame:
    """Select ``file_name`` and ``line`` from a batch or streaming text source reading ``path``.

    File names are relative to ``path``, so files in different subdirectories do not collide.
    """
    folder = Folder(text_df.sparkSession, path)
    base_segments = list(takewhile(set("*?[{").isdisjoint, folder.levels()))
    scheme_and_host = "^[^/]*(?://[^/]*)?+"
    base_pattern = f"(?:/[^/]+){{{len(base_segments)}}}"
    relative_path = (
        f"regexp_extract(_metadata.file_path, '{scheme_and_host}{base_pattern}/(.+)')"
    )
    encoded_name = f"coalesce(nullif({relative_path}, ''), _metadata.file_name)"
    decoded_name = isolate_codegen(f"url_decode(replace({encoded_name}, '+', '%2B'))")
    lines_df = text_df.selectExpr(f"{decoded_name} AS file_name", "value AS line")
    if not folder.exists(_LOG_NAMES):
        return lines_df
    names_df = text_df.sparkSession.read.parquet(
        f"{folder.path}/{_LOG_NAMES}/table"
    ).toDF("log_name")
    log_hash = regexp_extract("file_name", "(?:^|/)log=([0-9a-f]+)/[^/]*$", 1)
    joined_df = lines_df.join(
        names_df, log_hash == log_folder_name(col("log_name")), "left"
    )
    return joined_df.select(
        coalesce("log_name", "file_name").alias("file_name"), "line"
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``file_name`` and ``line`` from a log file or directory tree, compressed or not."""
    return with_file_names(spark.read.text(path, recursiveFileLookup=True), path)


def write_lines(lines_df: DataFrame, path: str) -> None:
    """Write the ``line`` column verbatim to new log files."""
    lines_df.select("line").write.text(path)


def parse_lines(
    lines_df: DataFrame, roles: ColumnRoles = CLICK_LOG, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse each non-blank line into a typed row, with the ``keep`` columns first.

    Empty fields, missing fields and numbers that are not 32-bit integers become null. Extra
    fields are dropped, and categorical tokens are preserved verbatim.
    """
    integer_columns = roles.label_and_numeric
    fields_df = lines_df.filter(~is_blank(col("line"))).select(
        *keep, split_tab_fields(col("line")).alias("_fields")
    )
    return fields_df.selectExpr(
        *map(quoted, keep),
        *(
            f"{parse_integer_sql(f'get(_fields, {index})')} AS {quoted(name)}"
            for index, name in enumerate(integer_columns)
        ),
        *(
            f"nullif(get(_fields, {index}), '') AS {quoted(name)}"
            for index, name in enumerate(roles.categorical, start=len(integer_columns))
        ),
    )


def read_click_log(
    spark: SparkSession, path: str, roles: ColumnRoles = CLICK_LOG
) -> DataFrame:
    """Read the log files at ``path`` into a DataFrame with named, typed columns."""
    return parse_lines(read_lines(spark, path), roles)


def classify_lines(lines_df: DataFrame, roles: ColumnRoles = CLICK_LOG) -> DataFrame:
    """Add a ``line_class`` column with the first matching class in :data:`LINE_CLASSES`."""
    label, *numeric_fields = (
        f"get(_fields, {index})" for index in range(1 + len(roles.numeric))
    )
    invalid_lengths = [
        f"if({parse_integer_sql(field)} IS NULL, length({field}), 0)"
        for field in numeric_fields
    ]
    conditions = array(
        is_blank(col("line")),
        size("_fields") < len(roles.columns),
        size("_fields") > len(roles.columns),
        expr(f"coalesce({parse_integer_sql(label)}, -1) NOT IN (0, 1)"),
        expr(" + ".join(["0", *invalid_lengths])) > 0,
        lit(True),
    )
    line_class = literal_column(LINE_CLASSES, "array<string>")[
        array_position(conditions, True) - 1
    ]
    return (
        lines_df.withColumn("_fields", split_tab_fields(col("line")))
        .withColumn("line_class", line_class)
        .drop("_fields")
    )
