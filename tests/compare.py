"""Helpers for comparing DataFrames with expected rows or DuckDB results, and inspecting plans."""

import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from gradewood.schema import TABLE_SCHEMAS


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
):
    """Assert that rows match in any order, including duplicates, with a 1e-9 relative tolerance."""
    actual, expected = (
        sorted(map(tuple, _collect_rows(data)), key=_row_sort_key)
        for data in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _values_equal(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the result's columns and rows match a DuckDB query over the same tables."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        expected = conn.sql(sql)
        assert result.columns == list(expected.columns)
        assert_rows(result, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def _collect_rows(data):
    return data.collect() if isinstance(data, DataFrame) else data


def _row_sort_key(row: tuple) -> tuple:
    """Build a sort key with exact values first, so floating-point error cannot misalign rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [
        repr(round(value, 6) + 0.0) for value in row if isinstance(value, float)
    ]


def _values_equal(got, wanted) -> bool:
    if isinstance(got, list | tuple) and isinstance(wanted, list | tuple):
        return len(got) == len(wanted) and all(map(_values_equal, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return type(got) is type(wanted) and got == wanted
