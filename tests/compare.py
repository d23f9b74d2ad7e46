"""Helpers for comparing Spark results with reference SQL queries run in DuckDB."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from basketlens.sources.schemas import INPUTS

# Values are rounded to nine decimals, so allow one unit in the last place plus a margin.
TOLERANCE = 1.5e-9


def run_sql(query: str, data_dir: str | Path) -> pa.Table:
    """Run a query in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in INPUTS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.read_parquet(str(files)).create_view(name)
        return conn.sql(query).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sort_rows(actual), _sort_rows(expected)):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row
        ), f"{actual_row} is not {expected_row}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (column.name, str(getattr(column.type, "value_type", column.type)))
        for column in table.schema
    ]


def _sort_rows(table: pa.Table) -> list[tuple]:
    """Return rows sorted by non-float columns first, so rounding errors do not affect the order."""
    sort_columns = [
        column for column in table.schema if not pa.types.is_nested(column.type)
    ]
    sort_columns.sort(key=lambda column: pa.types.is_floating(column.type))
    sorted_table = table.sort_by(
        [(column.name, "ascending") for column in sort_columns]
    )
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, tuple | list) and isinstance(expected, tuple | list):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12, abs_tol=TOLERANCE)
    return actual == expected
