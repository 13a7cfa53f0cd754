"""Helpers for order-insensitive result comparison and for running reference SQL in DuckDB."""

import math
from collections.abc import Iterable
from datetime import datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = ("reviews", "meta_data", "review_feed", "meta_feed")


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def records(result: DataFrame | pa.Table) -> list[dict]:
    """Return the rows as dictionaries, with timestamps converted to naive UTC."""
    rows = _table(result).to_pylist()
    return [{name: _to_naive_utc(value) for name, value in row.items()} for row in rows]


def to_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, with timestamps converted to naive UTC."""
    return [tuple(row.values()) for row in records(result)]


def assert_rows_equal(
    result: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows match in any order, counting duplicates and allowing for float rounding."""
    actual_rows = sorted(
        to_tuples(result) if isinstance(result, DataFrame) else result, key=_sort_key
    )
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(
    result: DataFrame | pa.Table, data_dir: str, statement: str
) -> None:
    """Assert that `result` has the same columns, types and rows as the SQL statement's output."""
    actual = _table(result)
    expected = run_sql(data_dir, statement)
    assert _column_types(actual) == _column_types(expected)
    assert_rows_equal(to_tuples(actual), to_tuples(expected))


def _table(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _to_naive_utc(value):
    if isinstance(value, datetime) and value.tzinfo:
        return (value - value.utcoffset()).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value:.9g}" if isinstance(value, float) else "" for value in row
    ]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-14)
    return type(left) is type(right) and left == right
