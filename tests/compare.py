"""Assertions for comparing Spark results with each other and with reference SQL queries."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPES = {"VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.read_parquet(str(files)).create_view(table_path.stem)
    return connection


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], ordered: bool = False
) -> None:
    """Assert that the rows match, including duplicates, with a float tolerance to allow for summation order."""
    actual, expected = [tuple(row) for row in actual], [tuple(row) for row in expected]
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if not ordered:
        actual.sort(key=_sort_key)
        expected.sort(key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_equal, got, wanted)
        ), f"{got} is not {wanted}"


def assert_same_frames(actual: DataFrame, expected: DataFrame) -> None:
    assert actual.dtypes == expected.dtypes
    assert_same_rows(actual.collect(), expected.collect())


def assert_matches_sql(
    result_df: DataFrame, sql: str, data_dir: str | Path, order_by: Sequence[str] = ()
) -> int:
    """Assert that `result_df` matches the DuckDB query's schema, rows and ordering on the `order_by` columns.

    Returns the number of rows.
    """
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(sql)
        types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
        ]
        assert dict(result_df.dtypes) == dict(zip(relation.columns, types))
        expected = [dict(zip(relation.columns, row)) for row in relation.fetchall()]
    actual = result_df.toArrow().to_pylist()
    assert_same_rows(
        _column_values(actual, result_df.columns),
        _column_values(expected, result_df.columns),
    )
    assert_same_rows(
        _column_values(actual, order_by),
        _column_values(expected, order_by),
        ordered=True,
    )
    return len(actual)


def _column_values(rows: Iterable[dict], columns: Sequence[str]) -> list[list]:
    return [[row[column] for column in columns] for row in rows]


def _values_equal(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _sort_key(row: tuple) -> tuple:
    """Return a sort key with non-float values first, so that rounding errors cannot misalign the compared rows."""
    exact_values = tuple(
        "" if isinstance(value, float) else repr(value) for value in row
    )
    return exact_values, tuple(
        float(f"{value:.9g}") for value in row if isinstance(value, float)
    )
