"""Compare a Spark result with the result of an equivalent DuckDB query."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Columns excluded from comparison because they hold free text or depend on the file format.
OPEN_COLUMNS = ("message", "sample", "n_bytes")

# Rounded columns and their precision. The two engines may round ties in different directions.
ROUNDED_COLUMNS = {
    "max_diff_pct": 1e-6,
    "mean_diff_pct": 1e-6,
    "residual": 1e-6,
    "rank_ic": 1e-9,
}


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run SQL in DuckDB with each Parquet dataset in the directory registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{pattern}')"
            )
        return pa.table(connection.sql(sql))


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_rows(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and comparing floats with a tolerance."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    actual = actual.drop_columns(
        [name for name in OPEN_COLUMNS if name in actual.column_names]
    )
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for field in actual.schema:
        left = actual[field.name]
        right = expected[field.name]
        assert left.is_null().equals(right.is_null()), f"nulls differ in {field.name}"
        if pa.types.is_floating(field.type):
            atol = (
                1.1 * ROUNDED_COLUMNS[field.name]
                if field.name in ROUNDED_COLUMNS
                else 1e-9
            )
            np.testing.assert_allclose(
                left.to_numpy(),
                right.to_numpy(),
                rtol=1e-9,
                atol=atol,
                err_msg=field.name,
            )
        else:
            assert left.equals(right), f"values differ in {field.name}"
