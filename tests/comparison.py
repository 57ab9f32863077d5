"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, preserving order and converting timestamps to naive UTC."""
    return _arrow_to_rows(df.toArrow())


def collect_column(df: DataFrame, column_name: str, order_by: str = "row_id") -> list:
    """Collect the values of one column, sorted by ``order_by``."""
    return [
        row[0]
        for row in collect_rows(df.orderBy(order_by).select(df[f"`{column_name}`"]))
    ]


def assert_same_rows(
    actual: DataFrame, expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows are equal ignoring order, comparing floats with a tolerance of 1e-9."""
    expected_rows = (
        collect_rows(expected)
        if isinstance(expected, DataFrame)
        else list(map(tuple, expected))
    )
    actual_rows = collect_rows(actual)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for got, want in zip(
        sorted(actual_rows, key=_sort_key), sorted(expected_rows, key=_sort_key)
    ):
        rows_match = len(got) == len(want) and all(map(_values_match, got, want))
        assert rows_match, f"in columns {actual.columns}: {got} instead of {want}"


def assert_matches_sql(actual: DataFrame, query: str, data_dir: str) -> None:
    """Assert that columns and rows match DuckDB's result for ``query`` on the ``data_dir`` tables."""
    expected = run_sql(query, data_dir)
    assert actual.columns == expected.column_names
    assert_same_rows(actual, _arrow_to_rows(expected))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan that ``explain`` would print."""
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run ``query`` in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(file_pattern)).create_view(path.stem)
        return pa.table(conn.sql(query))


def _arrow_to_rows(table: pa.Table) -> list[tuple]:
    columns = [
        c.cast(pa.timestamp("us")) if pa.types.is_timestamp(c.type) else c
        for c in table
    ]
    return list(zip(*[column.to_pylist() for column in columns]))


def _sort_key(row: tuple) -> tuple:
    def format_value(value: object) -> str:
        is_number = isinstance(value, (int, float)) and not isinstance(value, bool)
        return f"{value + 0.0:.6f}" if is_number and abs(value) < 2**53 else repr(value)

    return tuple(map(format_value, row))


def _values_match(got: object, want: object) -> bool:
    if isinstance(got, float) and isinstance(want, (int, float)):
        both_nan = math.isnan(got) and math.isnan(want)
        return both_nan or math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9)
    return got == want
