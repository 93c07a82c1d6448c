"""Helpers for order-independent row comparison, with a tolerance for floating-point sums."""

import math
from collections import namedtuple
from datetime import datetime

import pyarrow as pa


def collect_rows(result) -> list[tuple]:
    """Collect a DataFrame or Arrow table as named tuples with timezone-naive UTC timestamps."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    row = namedtuple("Row", table.column_names, rename=True)
    columns = [
        [
            value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for value in values
        ]
        for values in (column.to_pylist() for column in table.columns)
    ]
    return [row(*values) for values in zip(*columns)]


def assert_same_rows(actual, expected, rel_tol=1e-9, abs_tol=1e-9) -> None:
    """Assert that rows match, including duplicates. Accepts DataFrames or lists of tuples."""
    actual, expected = (
        sorted(rows if isinstance(rows, list) else collect_rows(rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        matches = [
            _values_match(a, b, rel_tol, abs_tol)
            for a, b in zip(actual_row, expected_row, strict=True)
        ]
        assert all(
            matches
        ), f"got {tuple(actual_row)!r:.600}, expected {tuple(expected_row)!r:.600}"
    assert len(actual) == len(expected)


def get_physical_plan(df) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_key(row: tuple):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]


def _values_match(a, b, rel_tol: float, abs_tol: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=rel_tol, abs_tol=abs_tol)
    return a == b
