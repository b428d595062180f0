"""Helpers to compare Spark results with DuckDB results or expected rows, ignoring row order."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from cinestrata.sources.inputs import INPUT_SCHEMAS


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame as sorted tuples with timezone-aware timestamps."""
    return _to_sorted_tuples((df.select(*columns) if columns else df).toArrow())


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    _assert_equal(rows(df), _sort_rows(map(tuple, expected)))


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL against the tables in an input directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(sql))


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return _to_sorted_tuples(run_sql(sql, data_dir))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` and the SQL result have the same column names, order, types and rows."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _get_column_types(actual) == _get_column_types(expected), (
        _get_column_types(actual),
        _get_column_types(expected),
    )
    _assert_equal(_to_sorted_tuples(actual), _to_sorted_tuples(expected))


def run_subtests(subtests: pytest.Subtests, cases: Iterable, check: Callable) -> None:
    """Run one subtest per case concurrently, since tiny Spark jobs spend most time waiting."""
    with ThreadPoolExecutor(6) as pool:
        for case, future in [(case, pool.submit(check, case)) for case in cases]:
            with subtests.test(getattr(case, "__name__", case)):
                future.result()


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _to_sorted_tuples(table: pa.Table) -> list[tuple]:
    return _sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def _sort_rows(tuples: Iterable[tuple]) -> list[tuple]:
    return sorted(tuples, key=lambda row: [(value is None, value) for value in row])


def _assert_equal(actual: list[tuple], expected: list[tuple]) -> None:
    for got, wanted in zip(actual, expected):
        matches = got == wanted or (
            len(got) == len(wanted) and all(map(_is_close, got, wanted))
        )
        assert matches, f"found {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
