"""Test helpers for comparing tables regardless of row order."""

import math

import pyarrow as pa


def collect_tuples(table):
    """Collect the rows of a Spark DataFrame, DuckDB relation or Arrow table as tuples."""
    arrow_table = (
        table.toArrow() if hasattr(type(table), "toArrow") else pa.table(table)
    )
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def _is_close(left, right, tolerance):
    if isinstance(left, (list, tuple)):
        pairs = zip(left, right)
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in pairs
        )
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right


def assert_same_rows(actual, expected, tolerance=2e-9):
    """Assert that two tables match, ignoring row order; floats may differ by ``tolerance``."""
    tables = [
        table if isinstance(table, list) else collect_tuples(table)
        for table in (actual, expected)
    ]
    assert len(tables[0]) == len(tables[1])
    approx_indices = {
        index
        for table in tables
        for row in table
        for index, value in enumerate(row)
        if isinstance(value, (float, list))
    }

    def sort_key(row):
        return [
            repr(value)
            for index, value in enumerate(row)
            if index not in approx_indices
        ]

    for actual_row, expected_row in zip(
        *(sorted(table, key=sort_key) for table in tables)
    ):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{str(actual_row)[:600]} != {str(expected_row)[:600]}"


def get_physical_plan(df, capsys):
    """Return a DataFrame's physical plan as text."""
    df.explain("formatted")
    return capsys.readouterr().out
