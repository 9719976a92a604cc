"""Helpers for comparing job output with its reference SQL definition in DuckDB."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from chainwright.registry import build_sql_definition


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    conn = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_glob = table_path / "*.parquet" if table_path.is_dir() else table_path
        conn.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{file_glob}')"
        )
    return conn


def get_reference_table(name: str, data_dir: str | Path) -> pa.Table:
    """Run the named SQL definition on the tables in ``data_dir`` and return an Arrow table."""
    with connect_duckdb(data_dir) as conn:
        return pa.table(conn.sql(build_sql_definition(name)))


def get_reference_rows(name: str, data_dir: str | Path) -> list[dict]:
    """Return the result of the named SQL definition as a list of dicts."""
    return get_reference_table(name, data_dir).to_pylist()


def assert_matches_definition(df: DataFrame, name: str, data_dir: str | Path) -> None:
    """Assert that ``df`` has the SQL definition's columns, types and rows, ignoring row order."""
    actual, expected = df.toArrow(), get_reference_table(name, data_dir)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows

    exact_cols = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    sort_keys = [(column, "ascending") for column in exact_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for row, expected_row in zip(
        actual.select(exact_cols).to_pylist(), expected.select(exact_cols).to_pylist()
    ):
        assert row == expected_row
    for column in set(actual.column_names) - set(exact_cols):
        expected_values = pytest.approx(
            expected[column].to_pylist(), rel=1e-9, abs=1e-9
        )
        assert actual[column].to_pylist() == expected_values


def _get_column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]
