"""Expression builders for wide DataFrames.

Most helpers build SQL strings. Every ``Column`` operation is a call into the JVM, and with one
expression per feature or token that overhead would often exceed the query's own run time.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

# Maximum number of tokens to match with CASE WHEN before switching to a hash lookup.
MAX_COMPARED_TOKENS = 8


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def string_sql(value: str) -> str:
    """Render a string as SQL, hex-encoded to escape quotes, backslashes and ``${variable}``."""
    return f"CAST(X'{value.encode().hex()}' AS string)"


def double_sql(value: float) -> str:
    """Render a number as a SQL double without losing precision."""
    return f"CAST('{float(value)!r}' AS double)"


def literal_sql(value: Any, data_type: str) -> str:
    """Render a possibly nested list or dict as SQL that Catalyst constant-folds to one literal."""
    return f"from_json({string_sql(json.dumps(value))}, '{data_type}')"


def literal_column(value: Any, data_type: str) -> Column:
    """Return the result of :func:`literal_sql` as a column."""
    return expr(literal_sql(value, data_type))


def element_at_sql(values: Sequence[Any], element_type: str, index: str) -> str:
    """Build SQL that looks up the element of ``values`` at the zero-based ``index``."""
    return f"get({literal_sql(list(values), f'array<{element_type}>')}, {index})"


def name_at(names: Sequence[str], ordinal_col: str = "ordinal") -> Column:
    """Return the element of ``names`` at the zero-based index in ``ordinal_col``."""
    return expr(element_at_sql(names, "string", ordinal_col))


def isolate_codegen(expression: str) -> str:
    """Wrap an expression so that Spark compiles it into its own method. Its value is unchanged.

    Whole-stage code generation inlines a projection into one method. The JVM does not JIT-compile
    methods over 8,000 bytes, so they run several times slower. Repeating the expression triggers
    subexpression elimination, which moves it out of that method and evaluates it once.
    """
    return f"least({expression}, {expression})"


def nan_as_null(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Build a SQL expression for each of ``columns`` that replaces NaN with null."""
    float_cols = {name for name, dtype in df.dtypes if dtype in ("float", "double")}
    return [
        f"nanvl({quoted(c)}, NULL)" if c in float_cols else quoted(c) for c in columns
    ]


def column_array(df: DataFrame, columns: Sequence[str]) -> Column:
    """Combine all-numeric or all-string columns into an array, with null for missing values."""
    return expr(f"array({', '.join(nan_as_null(df, columns))})")


def sum_expressions(expressions: Sequence[str]) -> Column:
    """Sum the given SQL expressions, returning 0 if there are none."""
    return expr(isolate_codegen(" + ".join(expressions) or "0"))


def missing_count(df: DataFrame, columns: Sequence[str]) -> Column:
    """Count how many of ``columns`` are null or NaN in each row."""
    return sum_expressions(
        [f"if({col_sql} IS NULL, 1, 0)" for col_sql in nan_as_null(df, columns)]
    )


def token_code_sql(column: str, codes: Mapping[str, int], other: int, null: int) -> str:
    """Build SQL that maps a column's token to its integer code in ``codes``.

    Unknown tokens map to ``other`` and nulls to ``null``. Spark scans map literals linearly, so
    larger vocabularies are bucketed by CRC32 to keep lookup cost independent of vocabulary size.
    """
    token_sql = quoted(column)
    if len(codes) <= MAX_COMPARED_TOKENS:
        cases = " ".join(
            f"WHEN {token_sql} = {string_sql(t)} THEN {code}"
            for t, code in codes.items()
        )
        return isolate_codegen(
            f"CASE WHEN {token_sql} IS NULL THEN {null} {cases} ELSE {other} END"
        )

    buckets: list[list[str]] = [[] for _ in codes]
    for token in codes:
        buckets[zlib.crc32(token.encode()) % len(buckets)].append(token)
    bucket_sql = f"CAST(crc32({token_sql}) % {len(buckets)} AS int)"
    position_sql = f"CAST(array_position({element_at_sql(buckets, 'array<string>', bucket_sql)}, {token_sql}) AS int)"
    bucket_codes = [[other, *(codes[token] for token in bucket)] for bucket in buckets]
    code_sql = (
        f"get({element_at_sql(bucket_codes, 'array<int>', bucket_sql)}, {position_sql})"
    )
    return isolate_codegen(f"coalesce({code_sql}, {null})")
