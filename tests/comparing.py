"""Helpers for comparing query results against reference SQL run in DuckDB."""

import json
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa


def run_sql(statement: str, data_dir: str, **extra_tables: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            if table.stem not in extra_tables:
                connection.read_parquet(
                    str(table / "*.parquet" if table.is_dir() else table)
                ).create_view(table.stem)
        for name, table in extra_tables.items():
            connection.register(name, table)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats may differ within `tolerance`."""
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    sort_cols = [
        field.name
        for field in actual.schema
        if not (pa.types.is_floating(field.type) or pa.types.is_list(field.type))
    ]
    sort_keys = [(name, "ascending") for name in sort_cols]
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    ):
        assert (
            pa.types.is_list(actual_col.type) or actual_col.type == expected_col.type
        ), name
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.drop_null(),
                expected_col.drop_null(),
                tolerance,
                tolerance,
                False,
                name,
            )
        elif name == "coordinates":
            assert _parse_json_values(actual_col) == _parse_json_values(expected_col)
        elif not actual_col.equals(expected_col):
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def _parse_json_values(json_strings: pa.ChunkedArray) -> list:
    return [text and json.loads(text) for text in json_strings.to_pylist()]
