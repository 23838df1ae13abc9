"""Helpers for running the jobs' reference SQL in DuckDB and comparing results in any row order."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run `sql` in DuckDB with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, sorted by non-float columns first and float columns last."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    is_float = [pa.types.is_floating(field.type) for field in table.schema]
    column_order = sorted(range(table.num_columns), key=is_float.__getitem__)
    rows = zip(*[column.to_pylist() for column in table.columns])
    return sorted(rows, key=lambda row: [_sort_key(row[i]) for i in column_order])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    assert actual.schema.names == expected.schema.names
    actual_rows = sorted_rows(actual)
    expected_rows = sorted_rows(expected)
    for found, wanted in zip(actual_rows, expected_rows):
        assert found == wanted or all(
            map(_close, found, wanted)
        ), f"{found} instead of {wanted}"
    assert len(actual_rows) == len(expected_rows)


def _sort_key(value) -> tuple:
    if value is None:
        return (0,)
    return (2,) if value != value else (1, value)


def _close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
