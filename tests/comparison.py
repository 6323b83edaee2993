"""Helpers for comparing a job's output with the result of its reference SQL."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from wardhouse import specifications


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    with connect(data_dir) as connection:
        return connection.sql(
            specifications.build_standalone_query(name)
        ).to_arrow_table()


def assert_matches_sql(actual: pa.Table, name: str, data_dir: str) -> None:
    assert_same_table(actual, run_reference_sql(name, data_dir))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns, types and rows, ignoring row order.

    Floats are compared with a tolerance because sums of doubles may differ in their last digits.
    """
    assert _get_column_types(actual) == _get_column_types(expected), set(
        _get_column_types(actual)
    ) ^ set(_get_column_types(expected))
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields_floats_last:
        left, right = actual[field.name], expected[field.name]
        if left.equals(right):
            continue
        if pa.types.is_floating(field.type):
            is_close = np.isclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-9, equal_nan=True
            )
            matches = is_close & (
                left.is_null().to_numpy() == right.is_null().to_numpy()
            )
        else:
            matches = np.array(
                [a == b for a, b in zip(left.to_pylist(), right.to_pylist())]
            )
        first_mismatch = int(matches.argmin())
        actual_row, expected_row = (
            table.slice(first_mismatch, 1).to_pylist() for table in (actual, expected)
        )
        assert matches.all(), f"{field.name}: {actual_row} instead of {expected_row}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).removeprefix("large_")) for field in table.schema
    ]
