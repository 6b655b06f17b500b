"""Helpers for running reference SQL in DuckDB and comparing results row by row."""

import datetime as dt
import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from trailmart import plain_sql

TABLES = (
    "geo_events",
    "geo_deliveries",
    "geo_cities",
    "geo_city_lines",
    "geo_localities",
    "geo_erasures",
)
# Disable spilling so that a brute-force query that exceeds the memory limit fails instead of filling the disk.
DUCKDB_SETTINGS = {"memory_limit": "4GB", "temp_directory": ""}


def run_reference_sql(name: str, data_dir: Path | str) -> tuple[list[str], list[tuple]]:
    """Run the named reference query on the tables in `data_dir` and return its column names and rows."""
    with duckdb.connect(config=DUCKDB_SETTINGS) as conn:
        for table in TABLES:
            conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        result = conn.execute(plain_sql.statement(name))
        return [column[0] for column in result.description], result.fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, converting timestamps to naive UTC datetimes."""
    columns = [
        [_to_naive_utc(value) for value in column.to_pylist()]
        for column in df.toArrow().columns
    ]
    return list(zip(*columns))


def get_physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a small tolerance."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, name: str, data_dir: Path | str) -> None:
    """Assert that the DataFrame has the same columns and rows as the named reference query."""
    columns, rows = run_reference_sql(name, data_dir)
    assert df.columns == columns
    assert_same_rows(df, rows)


def _to_naive_utc(value):
    if isinstance(value, dt.datetime) and value.tzinfo:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value:.6f}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
