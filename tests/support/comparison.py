"""Helpers for comparing job output with expected rows."""

import math
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from quartermill.schemas import INPUT_SCHEMAS


def query_arrow_table(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a data directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in INPUT_SCHEMAS:
            if (path := Path(data_dir, f"{table_name}.parquet")).exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table_name)
        return connection.sql(query).to_arrow_table()


def query_rows(query: str, data_dir: str) -> list[dict]:
    return query_arrow_table(query, data_dir).to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    rows = collect_rows(df.select(*columns) if columns else df)
    return sorted((tuple(row.values()) for row in rows), key=_sort_key)


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the DataFrame and the query result have the same column names, column order, types and rows."""
    actual = df.toArrow()
    expected = query_arrow_table(query, data_dir)
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_same_rows(
    actual: list[dict],
    expected: list[dict],
    relative: float = 1e-9,
    absolute: float = 1e-9,
) -> None:
    """Assert that both lists contain the same rows, ignoring row order. The tolerances apply only to floats."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    sorted_lists = (
        sorted(rows, key=lambda row: _sort_key(list(row.values())))
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_lists):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        for column, value in expected_row.items():
            are_floats = isinstance(value, float) and isinstance(
                actual_row[column], float
            )
            is_close = are_floats and (
                math.isclose(
                    actual_row[column], value, rel_tol=relative, abs_tol=absolute
                )
                or (math.isnan(value) and math.isnan(actual_row[column]))
            )
            assert (
                is_close or actual_row[column] == value
            ), f"{column} differs:\n  found {actual_row}\n wanted {expected_row}"


def _sort_key(values: Sequence) -> tuple:
    """Build a sort key with non-float values first, so rounding error cannot reorder rows with different keys."""
    non_null_values = [
        (index, value) for index, value in enumerate(values) if value is not None
    ]
    exact_values = [
        (index, value)
        for index, value in non_null_values
        if not isinstance(value, float)
    ]
    return exact_values, [
        (index, value)
        for index, value in non_null_values
        if isinstance(value, float) and not math.isnan(value)
    ]
