"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect(folder: str):
    """Return an in-memory DuckDB connection with a view for each table in ``folder``."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match, including duplicates, within a floating-point tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(map(_values_match, left, right)), (
            tuple(left),
            right,
        )
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame, query: str, folder: str) -> None:
    """Assert that the schema and rows match those of ``query`` run on the tables in ``folder``."""
    connection = connect(folder)
    columns = connection.sql(f"DESCRIBE {query}").fetchall()
    assert result.dtypes == [
        (c[0], _SPARK_TYPES.get(c[1], c[1].lower())) for c in columns
    ]
    assert_same_rows(result.collect(), connection.sql(query).fetchall())
