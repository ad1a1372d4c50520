"""Helpers for comparing query results regardless of row order."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        return pa.table(connection.sql(sql))


def _as_arrow(data: DataFrame | pd.DataFrame | pa.Table) -> pa.Table:
    if isinstance(data, DataFrame):
        return data.toArrow()
    return (
        pa.Table.from_pandas(data, preserve_index=False)
        if isinstance(data, pd.DataFrame)
        else data
    )


def assert_same_rows(actual, expected, rtol: float = 1e-9, atol: float = 1e-7) -> None:
    """Assert that two tables have the same columns and rows. Tolerances apply only to floating-point columns."""
    actual, expected = _as_arrow(actual), _as_arrow(expected)
    assert actual.num_rows == expected.num_rows
    if not expected.num_rows:
        return
    assert actual.column_names == expected.column_names
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_columns:
        pairs = zip(actual[name].to_pylist(), expected[name].to_pylist())
        mismatches = [
            (i, actual_value, expected_value)
            for i, (actual_value, expected_value) in enumerate(pairs)
            if actual_value != expected_value
        ]
        assert not mismatches[:5], name
    for name in float_columns:
        assert (
            actual[name].is_null().equals(expected[name].is_null())
        ), f"nulls differ in {name}"
        actual_values, expected_values = (
            table[name].cast(pa.float64()).drop_null().to_numpy()
            for table in (actual, expected)
        )
        np.testing.assert_allclose(
            actual_values, expected_values, rtol, atol, equal_nan=False, err_msg=name
        )


def column(df: DataFrame, name: str, order_by: str = "date") -> list:
    """Collect the values of column ``name``, sorted by ``order_by``."""
    return [row[name] for row in df.orderBy(order_by).collect()]
