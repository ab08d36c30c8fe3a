"""Helpers for comparing results against DuckDB or each other, ignoring row order."""

import os

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from beatcast.schemas import TABLES
from beatcast.sources.tables import table_path


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = table_path(data_dir, table)
            if os.path.exists(path):
                path_glob = f"{path}/*.parquet" if os.path.isdir(path) else path
                connection.execute(
                    f"CREATE VIEW {table} AS FROM read_parquet('{path_glob}')"
                )
        return pa.table(connection.sql(sql))


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same columns, types and rows. Floats are compared with a tolerance."""
    actual = _to_sorted_table(actual)
    expected = _to_sorted_table(expected)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert len(actual) == len(expected)
    for name in actual.column_names:
        actual_col = actual[name].combine_chunks()
        expected_col = expected[name].combine_chunks()
        if pa.types.is_list(actual_col.type):
            assert actual_col.value_lengths() == expected_col.value_lengths(), name
            actual_col = actual_col.flatten()
            expected_col = expected_col.flatten()
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null() == expected_col.is_null(), name
            np.testing.assert_allclose(
                np.array(actual_col),
                np.array(expected_col),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        elif actual_col != expected_col:
            pairs = zip(actual_col.to_pylist(), expected_col.to_pylist())
            raise AssertionError(
                f"{name} differs: {[pair for pair in pairs if pair[0] != pair[1]][:3]}"
            )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls last."""
    table = _to_sorted_table(df.select(*(columns or df.columns)))
    return [tuple(row.values()) for row in table.to_pylist()]


def index_by_key(df: DataFrame, *key_columns: str) -> pd.DataFrame:
    """Convert to a pandas DataFrame indexed and sorted by ``key_columns``, which must form a unique key."""
    return (
        df.toArrow()
        .to_pandas()
        .set_index(list(key_columns), verify_integrity=True)
        .sort_index()
    )


def _to_sorted_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data if isinstance(data, pa.Table) else data.toArrow()
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return (
        table.sort_by([(field.name, "ascending") for field in sort_fields])
        if scalar_fields
        else table
    )


def _get_column_types(table: pa.Table) -> list[tuple]:
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]
