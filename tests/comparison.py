"""Helpers for comparing a query's result with its reference SQL."""

import importlib
from collections.abc import Callable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa


def sql_of(query: Callable) -> str | None:
    """Return the query's reference SQL from the sibling ``_sql`` module, or None if it has none."""
    if importlib.util.find_spec(f"{query.__module__}_sql") is None:
        return None
    return getattr(
        importlib.import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )


def run_sql(data_dir: Path | str, statement: str) -> pa.Table:
    """Run SQL in DuckDB over the Parquet tables in ``data_dir``, each a single file or a directory of part files."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(statement).to_arrow_table()


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal schemas and rows, ignoring row order. Floats use a tolerance, as summation order can vary."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {field.name}"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=field.name,
            )
        else:
            assert actual_col.equals(expected_col), f"values differ in {field.name}"
