"""Compare a DataFrame's column names, types and rows with the result of a DuckDB query."""

import math
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def assert_rows(df: DataFrame, expected: list) -> None:
    assert_same_rows(df.collect(), expected)


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    expected = connect_duckdb(data_dir).sql(sql)
    duckdb_types = [
        str(data_type).lower().replace(" ", "") for data_type in expected.types
    ]
    spark_types = [_SPARK_TYPE_NAMES.get(name, name) for name in duckdb_types]
    assert df.dtypes == list(zip(expected.columns, spark_types))
    assert_same_rows(df.collect(), expected.fetchall())


def assert_same_rows(actual: list, expected: list) -> None:
    """Assert that the rows are equal as multisets. Only doubles are compared with a tolerance."""
    actual = Counter(map(tuple, actual))
    expected = Counter(map(tuple, expected))
    extra_rows = sorted((actual - expected).elements(), key=_row_sort_key)
    missing_rows = sorted((expected - actual).elements(), key=_row_sort_key)
    assert len(extra_rows) == len(
        missing_rows
    ), f"surplus {extra_rows[:3]}, lacking {missing_rows[:3]}"
    for actual_row, expected_row in zip(extra_rows, missing_rows):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"got {actual_row}, wanted {expected_row}"


def _row_sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [value for value in row if isinstance(value, float)]


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return got == wanted
