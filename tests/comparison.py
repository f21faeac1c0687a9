"""Assertions that compare Spark results with expected rows or DuckDB results on the same tables."""

import math
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import Column, DataFrame, SparkSession

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def query_duckdb(data_dir: str, sql: str) -> list[tuple]:
    """Run a query against the tables in ``data_dir`` and return its rows."""
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def _row_sort_key(row: Sequence) -> tuple:
    """Build a sort key that tolerates floating-point error: exact values, then rounded floats."""
    exact_values = [
        "float" if isinstance(value, float) else repr(value) for value in row
    ]
    return exact_values, [
        float(f"{value:.7g}") for value in row if isinstance(value, float)
    ]


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that ``df`` has exactly the expected rows, in any order, with doubles within 1e-9."""
    actual_rows = sorted(map(tuple, df.collect()), key=_row_sort_key)
    expected_rows = sorted(expected, key=_row_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_maps(
    spark: SparkSession,
    function: Callable[[Column], Column],
    data_type: str,
    cases: dict,
) -> None:
    """Assert that a column function maps each key of ``cases`` to its value."""
    input_df = spark.createDataFrame([(value,) for value in cases], f"x {data_type}")
    actual = [row[0] for row in input_df.select(function(input_df.x)).collect()]
    assert dict(zip(cases, actual, strict=True)) == cases


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same schema and rows as the DuckDB result for ``sql``."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        types = [_SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in expected.types]
        assert df.dtypes == list(zip(expected.columns, types, strict=True))
        assert_rows(df, expected.fetchall())
