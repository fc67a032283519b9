"""Helpers for comparing job output with the result of a SQL query."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidegauge.sources.tables import SCHEMAS


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            if Path(path := f"{data_dir}/{name}.parquet").exists():
                conn.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')"
                )
        return pa.table(conn.sql(statement))


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, rtol: float = 1e-9, atol: float = 1e-9
) -> None:
    """Assert that two tables have the same columns and rows, ignoring row order and allowing a float tolerance."""
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    actual = _normalise_table(actual)
    expected = _normalise_table(expected)
    assert actual.schema.types == expected.schema.types
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            is_equal = np.isclose(
                actual_col.to_numpy(), expected_col.to_numpy(), rtol, atol
            )
        else:
            is_equal = pc.equal(actual_col, expected_col).fill_null(False).to_numpy()
        mismatches = np.flatnonzero(
            ~(
                is_equal
                | pc.and_(actual_col.is_null(), expected_col.is_null()).to_numpy()
            )
        )
        assert not len(mismatches), (
            f"{name} differs in {len(mismatches)} rows, such as "
            f"{actual.take(mismatches[:1]).to_pylist()} instead of {expected.take(mismatches[:1]).to_pylist()}"
        )


def _normalise_table(table: pa.Table) -> pa.Table:
    columns = {}
    for name, column in zip(table.column_names, table.columns):
        if pa.types.is_timestamp(column.type):
            column = column.cast(pa.timestamp("us"))
        elif pa.types.is_nested(column.type):
            column = pa.array(map(repr, column.to_pylist()), pa.string())
        columns[name] = column
    sort_keys = sorted(
        columns, key=lambda name: pa.types.is_floating(columns[name].type)
    )
    return pa.table(columns).sort_by([(name, "ascending") for name in sort_keys])
