"""Expressions that parse log lines without raising on malformed input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, ltrim, split

from clickstat.functions.wide import isolate_codegen, string_sql

INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
BLANK_CHARACTERS = " \t"
LINE_END_PATTERN = r"\r\n|\r|\n"


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces and tabs."""
    return ltrim(line, lit(BLANK_CHARACTERS)) == ""


def split_tab_fields(line: Column) -> Column:
    """Split a line on tabs, keeping empty fields. Quotes are treated as ordinary characters."""
    return split(line, "\t")


def parse_integer_sql(field: str) -> str:
    """Build SQL that parses a field as a 32-bit integer.

    Accepts ASCII digits with an optional sign and surrounding spaces; anything else gives null.
    The regex is stricter than a cast, which also trims control characters, and it avoids the cost
    of a cast exception for each of the many empty fields.
    """
    is_integer = f"{field} RLIKE {string_sql(INTEGER_PATTERN)}"
    return isolate_codegen(f"if({is_integer}, try_cast({field} AS int), NULL)")
