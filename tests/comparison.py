"""Helpers for comparing Spark results with DuckDB query results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(query: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        return conn.sql(query).to_arrow_table()


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding."""
    actual_table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert actual_table.column_names == expected.column_names
    assert actual_table.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual_table), _sorted_rows(expected), strict=True
    ):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as sorted tuples, with floats rounded to six decimal places."""
    return sorted((_normalize_value(row) for row in df.collect()), key=_nulls_first_key)


def _normalize_value(value):
    if isinstance(value, list):
        return [_normalize_value(item) for item in value]
    if isinstance(value, tuple):
        return tuple(_normalize_value(item) for item in value)
    return round(value, 6) if isinstance(value, float) else value


def _nulls_first_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns_floats_last = sorted(
        table.columns, key=lambda column: pa.types.is_floating(column.type)
    )
    return sorted(
        zip(*(column.to_pylist() for column in columns_floats_last)),
        key=_nulls_first_key,
    )


def _values_match(mine, theirs) -> bool:
    if isinstance(mine, float) and isinstance(theirs, float):
        return math.isclose(mine, theirs, rel_tol=1e-9, abs_tol=1e-12)
    return mine == theirs
