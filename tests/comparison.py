"""Compare Spark and DuckDB results as multisets of rows."""

import math
from datetime import datetime, timezone

import duckdb

from telemill.sources.schemas import TABLE_SCHEMAS


def connect_duckdb(data_dir):
    """Open a DuckDB connection with the landing tables registered as views."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection


def assert_same_result(df, relation):
    assert df.columns == relation.columns
    found = _sorted_rows(df.toArrow())
    expected = _sorted_rows(relation.to_arrow_table())
    for found_row, expected_row in zip(found, expected):
        assert all(
            map(_values_equal, found_row, expected_row)
        ), f"{found_row} instead of {expected_row}"
    assert len(found) == len(expected)


def _sorted_rows(table):
    rows = zip(*(map(_normalize_value, column.to_pylist()) for column in table.columns))

    def floats_last_key(row):
        ordered = sorted(row, key=lambda value: isinstance(value, float))
        return [(type(value).__name__, value) for value in ordered]

    return sorted(rows, key=floats_last_key)


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo is not None:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _values_equal(found, expected):
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(found) is type(expected) and found == expected
