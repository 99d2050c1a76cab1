"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tidemill.sources.datasets import SCHEMAS, get_schema

BASE_TIME = datetime(2024, 3, 1, tzinfo=timezone.utc)


def time_at(
    seconds: float = 0, minutes: float = 0, hours: float = 0, days: float = 0
) -> datetime:
    """Return the timestamp at the given offset from ``BASE_TIME`` (2024-03-01 UTC)."""
    return BASE_TIME + timedelta(
        seconds=seconds, minutes=minutes, hours=hours, days=days
    )


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with the schema of the named platform table. Omitted columns are null."""
    schema = get_schema(name)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def bucket(spark: SparkSession, contents: Mapping[str, str | None]) -> DataFrame:
    """Create a ``bucket_objects`` DataFrame from a mapping of object name to content."""
    sizes = {name: len((content or "").encode()) for name, content in contents.items()}
    rows = [
        dict(
            object_name=name,
            size_bytes=sizes[name],
            created_at=BASE_TIME,
            content=contents[name],
        )
        for name in contents
    ]
    return table(spark, "bucket_objects", rows)


def sample(
    metric: str,
    seconds: float,
    value: float | None,
    delay: float = 0,
    **labels: str | None,
) -> dict:
    """Build a single ``metric_samples`` row."""
    series = (
        dict(metric=metric, deployment="north", environment="prod", instance="pod-0")
        | labels
    )
    return series | dict(
        ts=time_at(seconds), value=value, received_at=time_at(seconds + delay)
    )


def _arrow_to_tuples(arrow_table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (
                value is None,
                value if value is not None and not isinstance(value, float) else 0,
            )
            for value in row
        ]
        return exact_key, [
            math.inf if value != value else round(value, 6)
            for value in row
            if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect all or selected columns of a DataFrame as sorted tuples, nulls last. Timestamps are in UTC."""
    return _sort_rows(
        _arrow_to_tuples((df.select(*columns) if columns else df).toArrow())
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=2e-9) or (
            left != left and right != right
        )
    return left == right


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, with a tolerance for floating-point rounding in sums."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"found {actual_row}\nexpected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def run_duckdb_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the platform tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(sql).arrow())


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that a DataFrame's column names, types and rows match the result of a DuckDB query."""
    actual = df.toArrow()
    expected = run_duckdb_sql(data_dir, sql)
    assert actual.schema.names == expected.schema.names
    assert (
        actual.schema.types == expected.schema.types
    ), f"found {actual.schema}\nexpected {expected.schema}"
    assert_same_rows(_arrow_to_tuples(actual), _arrow_to_tuples(expected))
