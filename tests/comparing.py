"""Helpers for comparing a job's output with the result of its reference SQL query."""

import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from zonelab.sources.schemas import INPUT_SCHEMAS


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as conn:
        for name in INPUT_SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return conn.sql(statement).to_arrow_table()


def sorted_rows(table: pa.Table) -> list[tuple]:
    """Return rows in a sort order that is robust to floating-point error."""
    is_float = [pa.types.is_floating(dtype) for dtype in table.schema.types]
    column_order = sorted(range(table.num_columns), key=is_float.__getitem__)

    def sort_key(row: tuple) -> list:
        values = (row[i] for i in column_order)
        return [
            (v is None, float(f"{v:.9f}") if isinstance(v, float) else str(v))
            for v in values
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def is_close(left: object, right: object) -> bool:
    """Compare two values recursively, allowing a small tolerance for floats."""
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(left, dict) and isinstance(right, dict):
        return left.keys() == right.keys() and all(
            is_close(left[k], right[k]) for k in left
        )
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(is_close, left, right))
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that two results have the same columns, types and rows, ignoring row order."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    pairs = zip(sorted_rows(actual), sorted_rows(expected))
    mismatches = [pair for pair in pairs if not is_close(*pair)]
    assert not mismatches, f"{len(mismatches)} rows differ, such as {mismatches[0]}"
