"""Helpers for comparing Spark results with reference SQL run on the same tables."""

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roomcast.sources.inputs import INPUT_SCHEMAS


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run SQL in an in-process DuckDB, with the input tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(statement))


def assert_same_rows(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order. Float tolerance is 1e-9."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    assert actual.column_names == expected.column_names
    assert _type_names(actual) == _type_names(expected)
    assert actual.num_rows == expected.num_rows

    columns_floats_last = sorted(
        actual.schema, key=lambda column: pa.types.is_floating(column.type)
    )
    sort_keys = [(column.name, "ascending") for column in columns_floats_last]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for column in columns_floats_last:
        actual_values = actual[column.name]
        expected_values = expected[column.name].cast(column.type)
        assert actual_values.is_null().equals(
            expected_values.is_null()
        ), f"nulls differ in {column.name}"
        if pa.types.is_floating(column.type):
            np.testing.assert_allclose(
                actual_values,
                expected_values,
                rtol=1e-9,
                atol=1e-9,
                err_msg=column.name,
            )
        else:
            np.testing.assert_array_equal(
                actual_values, expected_values, err_msg=column.name
            )


def _type_names(table: pa.Table) -> list[str]:
    return [str(column.type).partition("[")[0] for column in table.schema]
