"""Helpers for comparing Spark results against DuckDB reference results."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartcast.queries.sql import build_statement
from cartcast.sources.inputs import SCHEMAS


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    connection.execute("SET enable_progress_bar = false")
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def expected(
    data_dir: str | Path, name: str, query: str = "SELECT * FROM stated"
) -> pa.Table:
    """Run the named SQL statement against ``data_dir``, optionally applying ``query`` to its result."""
    with connect(data_dir) as connection:
        return connection.sql(
            f"WITH stated AS ({build_statement(name)}) {query}"
        ).to_arrow_table()


def _format_type(data_type: pa.DataType) -> str:
    return (
        f"list<{data_type.value_type}>"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _sort_table(table: pa.Table) -> pa.Table:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_table(actual: pa.Table, reference: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Only doubles are compared with a tolerance."""
    assert [(f.name, _format_type(f.type)) for f in actual.schema] == [
        (f.name, _format_type(f.type)) for f in reference.schema
    ]
    assert actual.num_rows == reference.num_rows
    for name, left, right in zip(
        actual.column_names, _sort_table(actual).columns, _sort_table(reference).columns
    ):
        if pa.types.is_list(left.type):
            assert pc.list_value_length(left).equals(pc.list_value_length(right)), name
            left, right = pc.list_flatten(left), pc.list_flatten(right)
        assert left.is_null().equals(right.is_null()), f"nulls of {name}"
        if pa.types.is_float64(left.type):
            values = [column.drop_null().to_numpy() for column in (left, right)]
            np.testing.assert_allclose(
                *values, rtol=1e-10, atol=1e-12, equal_nan=False, err_msg=name
            )
        else:
            assert left.equals(right), name
