"""Helpers for order-independent row comparison and for querying the same exports with DuckDB."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from loanloom.jobs.plain_sql import build_job_sql, with_shared_ctes
from loanloom.jobs.registry import all_jobs

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect_duckdb(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each exported table."""
    connection = duckdb.connect(config={"threads": 2})
    for path in Path(folder).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def query_records(folder: str | Path, query: str) -> list[dict]:
    """Run a DuckDB query and return its rows as dicts. The query may reference the jobs' shared CTEs."""
    result = connect_duckdb(folder).sql(with_shared_ctes(query))
    return [dict(zip(result.columns, row)) for row in result.fetchall()]


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return in_order(map(tuple, df.collect()))


def in_order(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows by their non-float values first, so that floating-point error doesn't change the order."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(value) if not isinstance(value, float) else "" for value in row
        ]
        return exact_values, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual, expected = (
        collect_sorted_rows(rows) if isinstance(rows, DataFrame) else in_order(rows)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(
    actual: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result."""
    expected = connection.sql(sql)
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert actual.dtypes == list(
        zip(expected.columns, expected_types)
    ), f"got {actual.dtypes}"
    assert_rows(actual, expected.fetchall())


def assert_job_matches_its_sql(spark: SparkSession, folder: Path, name: str) -> None:
    """Assert that the named job's output matches its reference SQL on the exports in ``folder``."""
    assert_matches_sql(
        all_jobs()[name](spark, str(folder)),
        connect_duckdb(folder),
        build_job_sql(name),
    )
