"""Helpers for order-insensitive table comparison, with a tolerance for floating-point sums."""

import io
import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.types import TimestampType

TABLES = ("shop_events", "event_resends", "event_lines", "reject_lines", "csv_files")


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, converting `TimestampType` values to naive UTC datetimes."""
    timestamp_flags = [isinstance(field.dataType, TimestampType) for field in df.schema]
    table = df.toArrow()
    columns = [column.to_pylist() for column in table.columns]
    for column, is_timestamp in zip(columns, timestamp_flags):
        if is_timestamp:
            column[:] = [
                value and value.astimezone(UTC).replace(tzinfo=None) for value in column
            ]
    return list(zip(*columns))


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def run_sql(sql: str, data_dir: str | Path) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as conn:
        for table in TABLES:
            conn.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        result = conn.sql(sql)
        return list(result.columns), result.fetchall()


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]


def _values_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return (
            math.isnan(actual)
            and math.isnan(expected)
            or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-7)
        )
    return actual == expected and (
        type(actual) is type(expected) or isinstance(actual, datetime)
    )


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"
