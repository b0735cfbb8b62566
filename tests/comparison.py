"""Helpers for comparing Spark results with independently computed reference results."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

INPUT_TABLES = ("sessions", "titles", "session_feed", "title_feed")


def run_duckdb_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB statement against the input tables in a data folder.

    The files are loaded rather than queried in place, where DuckDB would rely on Parquet statistics that omit NaN.
    """
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in INPUT_TABLES:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create(table)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    *,
    ordered: bool = False,
) -> None:
    """Assert that columns, types and rows match. Floats are compared with a tolerance to allow for summation order."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    if not ordered:
        sort_fields = sorted(
            actual.schema, key=lambda field: pa.types.is_floating(field.type)
        )
        sort_keys = [(field.name, "ascending") for field in sort_fields]
        actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field, actual_col, expected_col in zip(
        actual.schema, actual.columns, expected.columns
    ):
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                err_msg=field.name,
            )
        elif not actual_col.equals(expected_col):
            mismatch_index = next(
                i
                for i, pair in enumerate(zip(actual_col, expected_col))
                if pair[0] != pair[1]
            )
            assert (
                actual.slice(mismatch_index, 1).to_pylist()
                == expected.slice(mismatch_index, 1).to_pylist()
            )


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as tuples, sorted with nulls last."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        (tuple(row) for row in rows),
        key=lambda row: [(value is None, value) for value in row],
    )


def initial_plan(df: DataFrame) -> str:
    """Return the physical plan of a query before execution."""
    return df._jdf.queryExecution().executedPlan().toString()


def final_plan(df: DataFrame) -> str:
    """Run a small query and return its final physical plan after adaptive query execution."""
    df.collect()
    return initial_plan(df).split("== Initial Plan ==")[0]


def data_files(folder: Path) -> dict[Path, int]:
    """Map the Parquet files under a folder to their modification times, for detecting rewrites."""
    files = {path: path.stat().st_mtime_ns for path in folder.rglob("part-*.parquet")}
    assert files
    return files
