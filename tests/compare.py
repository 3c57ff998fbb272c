"""Helpers for comparing tables regardless of row order and inspecting query plans."""

import math

import pyarrow as pa
from pyspark.sql import DataFrame


def to_tuples(table):
    """Convert a DataFrame, Arrow table or iterable of rows to tuples. Timestamp columns become microseconds."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if not isinstance(table, pa.Table):
        return [tuple(row) for row in table]
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def _sort_key(row):
    return [repr(value) for value in row if not isinstance(value, float)], repr(row)


def _values_match(left, right, tolerance):
    if isinstance(left, float) and isinstance(right, float):
        return (
            math.isclose(left, right, rel_tol=1e-9, abs_tol=tolerance)
            or math.isnan(left)
            and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual, expected, tolerance=1e-9):
    if isinstance(actual, DataFrame) and isinstance(expected, pa.Table):
        assert actual.columns == expected.column_names
    actual = sorted(to_tuples(actual), key=_sort_key)
    expected = sorted(to_tuples(expected), key=_sort_key)
    for left, right in zip(actual, expected):
        assert all(
            _values_match(*values, tolerance)
            for values in zip(left, right, strict=True)
        ), f"{left} != {right}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def get_final_plan(df):
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_initial_plan(df):
    """Return the query's initial physical plan without executing it."""
    return df._jdf.queryExecution().executedPlan().toString()
